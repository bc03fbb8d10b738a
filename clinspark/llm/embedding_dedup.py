"""Near-duplicate vectors by lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the
E8 lattice. A cell is given by three such points, so that unrelated vectors hardly
ever meet in one, however many there are. In each of several tables a vector is
filed under its own cell and the closest neighbouring ones; vectors that share a
cell are compared by their exact cosine.

Equal vectors are merged first. Links are counted where they are found, each
pair in one cell only, so no list of pairs is made; crowded cells are compared
block by block. Only vectors that share a cell travel to it.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinspark.operators.components import connected_components

TABLES = 8
POINTS = 3  # lattice points that make a cell
PROBES = 3  # neighbouring cells per table
SCALE = 1.6  # lattice units per unit of distance between normalised vectors
BLOCK = 1500  # rows of a crowded cell that are compared with as many others
UNIT = 20_000  # rows of small cells handled together, about


@cache
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [
        [(a if k == i else b if k == j else 0) for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)
    ]
    half = [s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0]
    return np.array(whole + half, dtype=np.float64)


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: integers with an even sum, or those plus one half."""

    def even(v: np.ndarray) -> np.ndarray:
        near = np.rint(v)
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(v - near)[odd].argmax(1)
        gap = v[odd, worst] - near[odd, worst]
        near[odd, worst] += np.where(gap >= 0, 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def lattice_cells(unit: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cells of normalised vectors: ``rows x TABLES x (1 + PROBES)`` keys.

    A neighbouring cell has one of its lattice points moved to the next closest.
    """
    rng = np.random.default_rng([seed, unit.shape[1]])
    keys = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for t in range(TABLES):
        own, moves, costs = np.full(len(unit), t, np.int64), [], []
        for _ in range(POINTS):
            directions = rng.normal(size=(unit.shape[1], 8)) / np.sqrt(8)
            mix = rng.integers(1, 2**62, 8, dtype=np.int64) * 2 + 1
            x = unit @ directions * SCALE + rng.uniform(0, 2, 8)
            point = nearest_e8(x)
            towards = (x - point) @ _neighbours().T
            closest = np.argpartition(-towards, PROBES, axis=1)[:, :PROBES]
            own += (point * 2).astype(np.int64) @ mix
            moves.append(((_neighbours() * 2).astype(np.int64) @ mix)[closest])
            costs.append(-np.take_along_axis(towards, closest, 1))
        cheapest = np.argsort(np.hstack(costs), axis=1)[:, :PROBES]
        keys[:, t, 0] = own
        keys[:, t, 1:] = own[:, None] + np.take_along_axis(np.hstack(moves), cheapest, 1)
    return keys * np.int64(0x1E3779B97F4A7C15)


def _normalised(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(cell: int, keys: np.ndarray, unit: np.ndarray, block: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of one cell's rows, without those that another cell counts."""
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    if (block != block[0]).any():  # two blocks: only pairs across
        across = block[a] != block[b]
        a, b = a[across], b[across]
    table = int(np.nonzero((keys[0] == cell).any(1))[0][0])
    for t in range(table + 1):
        shared = np.zeros(len(a), bool)
        for i, j in product(range(1 + PROBES), repeat=2):
            same = keys[a, t, i] == keys[b, t, j]
            shared |= same & (keys[a, t, i] < cell) if t == table else same
        a, b = a[~shared], b[~shared]
    return a, b


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) whose
    labels are equal and whose vectors have a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (smallest id that links lead to). Rows with a
    null label, or a null, empty, zero or non-finite vector, or one with a null
    in it, link with nothing; so do vectors of different lengths. Repeated rows
    link with each other.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), vectors.schema["embedding"].dataType.containsNull)
    v = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", v.alias("v"))
    usable = F.expr(
        "label IS NOT NULL AND coalesce(size(v) > 0 AND exists(v, x -> coalesce(x != 0, false))"
        " AND forall(v, x -> coalesce(abs(x) < double('inf'), false)), false)"
    )

    @F.pandas_udf("array<bigint>")
    def cells(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for _, part in column.groupby(column.map(len)):
            keys = lattice_cells(_normalised(part))
            out[part.index] = pd.Series(list(keys.reshape(len(part), -1)), index=part.index, dtype=object)
        return out

    groups = (
        rows.where(usable)
        .groupBy("label", "v")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .select("*", F.monotonically_increasing_id().alias("node"), cells("v").alias("keys"))
        .checkpoint()  # fixes the node numbers
    )
    filed = groups.select("node", "label", F.size("v").alias("length"), F.explode(F.array_distinct("keys")).alias("own"))
    # Labels keep to themselves: they and the vector's length are part of the place.
    filed = filed.select("node", "own", F.xxhash64("own", "label", "length").alias("place"))
    sizes = filed.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = filed.join(sizes, "place").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other"), "bin": F.pmod("place", F.lit(1 + total // UNIT))}
    )
    unit = F.when(F.col("blocks") > 1, F.xxhash64("place", "low", "high")).otherwise(F.col("bin"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in part.groupby(["place", "low", "high"], sort=False):
            x = _normalised(cell["v"])
            keys = np.stack(cell["keys"].to_numpy()).reshape(len(x), TABLES, 1 + PROBES)
            block = cell["block"].to_numpy()
            if cell["low"].iloc[0] != cell["high"].iloc[0] and (block == block[0]).all():
                continue
            a, b = _links(cell["own"].iloc[0], keys, x, block, cosine)
            if len(a):
                found.append(_summary(a, b, cell["node"].to_numpy(), cell["copies"].to_numpy()))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")

    links = placed.select("node", "own", "place", "block", "low", "high", unit.alias("unit"))
    links = links.join(groups.select("node", "copies", "v", "keys"), "node")
    links = links.groupBy("unit").applyInPandas(compare, "a bigint, b bigint, links bigint").checkpoint()
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = groups.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(lowest, "root").select("label", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where(usable).join(nodes, ["label", "v"]).select("vec_id", "n_links", "component_id").union(alone)


def _summary(a: np.ndarray, b: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    """Per node: a node of its group here (``b``), and the rows it links with."""
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    own = np.flatnonzero(links)
    return pd.DataFrame({"a": nodes[own], "b": nodes[root[own]], "links": links[own].astype(np.int64)})

