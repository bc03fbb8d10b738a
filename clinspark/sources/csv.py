"""Delimited text at the edges of the pipeline.

Reads always take a declared schema (never ``inferSchema``: it turns ``001``
into 1 and ``1E5`` into 100000.0). Writes put a header line on each part and
write missing values as empty fields.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# :func:`csv_scan` reads a file by one task, since fields may hold line breaks.
ROWS_PER_FILE = 1_000_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header and a declared schema; empty fields are NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of byte ranges, which arrive in order.

    ``earlier`` has the quotes before a range. What a range holds of a record
    shared with others keeps its ``file`` and ``range``; ``opens`` marks the first part.
    """
    place, odd, opens, held = None, 0, False, []

    def rows(texts: pa.Array, header: bool = False, part: bool = False) -> pa.RecordBatch:
        n = len(texts)
        own = [place[0] if part else None] * n, [place[1] if part else None] * n
        columns = [texts, pa.array([header and i == 0 for i in range(n)], pa.bool_()), pa.array(own[0], pa.string()), pa.array(own[1], pa.int64()), pa.array([opens] * n, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["record", "header", "file", "range", "opens"])

    def shared() -> pa.RecordBatch:
        return rows(pa.array(["\n".join(held)], pa.string()), part=True)

    for batch in batches:
        file, start = batch["file"], batch["range"]
        turned = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
        turns = np.flatnonzero(turned.to_numpy(zero_copy_only=False)) + 1
        for low, high in pairwise([0, *turns.tolist(), batch.num_rows]):
            first = place != (here := (file[low].as_py(), start[low].as_py()))
            if first:
                if held:
                    yield shared()
                place, odd, opens, held = here, batch["earlier"][low].as_py() % 2, False, []
            lines = batch["line"][low:high]
            after = (odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            begins = np.flatnonzero(np.append(odd, after[:-1]) == 0)
            bounds = np.unique(np.concatenate([[0], begins, [high - low]]))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), "\n")
            header = first and here[1] == 0 and bounds[1] == 1 and after[0] == 0
            if odd:  # the first text goes on with an open record
                held.append(texts[0].as_py())
                texts = texts[1:]
                if len(texts) or not after[-1]:
                    yield rows(pa.array(["\n".join(held)], pa.string())) if opens else shared()
                    held = []
            if after[-1] and len(texts):
                opens, held = True, [texts[-1].as_py()]
                texts = texts[:-1]
            odd = int(after[-1])
            yield rows(texts, header)
    if held:
        yield shared()


def csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """The records of delivered CSV as text: ``record`` and ``header`` (true for the
    first one of each file).

    Quoted fields may hold line breaks, and a file of any size is read by many
    tasks. Each counts the quotes in its range of bytes; a running sum over the
    ranges, one row each, tells whether a range starts inside a field. Then each
    task joins its lines to records, and only parts of records that cross ranges
    are shuffled. Empty lines between records are passed over. A quote counts
    wherever it stands, so fields that hold one must be quoted and double it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "range").agg(F.sum(F.regexp_count("line", F.lit('"')) % 2).alias("n"))
    ranges = ranges.select("file", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    read = lines.join(F.broadcast(ranges), ["file", "range"]).select("line", "file", "range", "earlier")
    read = read.mapInArrow(_joined_lines, "record string, header boolean, file string, range bigint, opens boolean")
    whole = read.where("file IS NULL").select("record", "header")
    parts = read.where("file IS NOT NULL").withColumn("number", F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("range", "opens")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("range", "opens", "record"))), lambda x: x["record"]), "\n")
    crossing = parts.groupBy("file", "number").agg(text.alias("record")).select("record", F.lit(False).alias("header"))
    return whole.unionByName(crossing).withColumn("record", F.regexp_replace("record", "\r$", "")).where("record != ''")


def csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delivered CSV record by record, malformed ones included.

    Adds to the columns of ``schema``:

    - ``status``: ``field_count`` if fields are missing or extra, ``bad_value``
      if a field doesn't fit its column's type, else ``loaded``;
    - ``record``: the text as delivered, for records that aren't loaded.

    The fields of a malformed record that could be read keep their values. A
    header that doesn't name the schema's columns stops the read.
    """
    options = {
        "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record", "maxCharsPerColumn": "-1",
    }
    names = ",".join(schema.names)
    wrong = F.raise_error(F.concat(F.lit(f"{path}: the header should be {names}, not "), F.col("record")))
    bare = F.translate("record", '"\ufeff', "")
    texts = csv_texts(spark, path).where(F.when(~F.col("header"), True).when(bare == names, False).otherwise(wrong.cast("boolean")))

    def parsed(types: str) -> Column:
        return F.from_csv("record", f"{types}, record string", options)

    # Read as text, a record fails only by its number of fields.
    rows = texts.select(
        parsed(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)).alias("row"),
        parsed(", ".join(f"`{f.name}` string" for f in schema.fields))["record"].isNull().alias("complete"),
    )
    status = F.when(F.col("row.record").isNull(), "loaded").when(F.col("complete"), "bad_value").otherwise("field_count")
    return rows.select("row.*", status.alias("status"))


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows of ``df`` as CSV parts with headers.

    NULL is written as an empty field and an empty string as ``""``; both read
    back as NULL. Quotes inside a field are doubled. Leading and trailing blanks are kept
    (the writer would trim them by default), since ``'M '`` is not ``'M'``.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("escape", '"')
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )
