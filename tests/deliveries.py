"""Build a folder of tables where some tables arrive as several files, the
way a feed delivers them, for the incremental queries."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_delivery(src_dir: str, dst_dir: str, streamed: dict[str, int], keep_first: int | None = None) -> dict[str, list[str]]:
    """Copy every table of ``src_dir`` to ``dst_dir``; tables named in
    ``streamed`` are cut into that many parts by src_ord range, written as
    ``<name>-<k>.parquet`` with increasing modification times. With
    ``keep_first`` only the first parts are written now; the rest are returned
    for writing later (``deliver``)."""
    os.makedirs(dst_dir, exist_ok=True)
    pending: dict[str, list[str]] = {}
    for f in os.listdir(src_dir):
        name = f.removesuffix(".parquet")
        if name not in streamed:
            shutil.copy(os.path.join(src_dir, f), os.path.join(dst_dir, f))
    stamp = time.time() - 10_000
    for name, parts in streamed.items():
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        order = pc.sort_indices(table, sort_keys=[("src_ord", "ascending")])
        table = table.take(order)
        n = table.num_rows
        staged = os.path.join(dst_dir, "_staged")
        os.makedirs(staged, exist_ok=True)
        for k in range(parts):
            piece = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
            target = os.path.join(dst_dir if keep_first is None or k < keep_first else staged, f"{name}-{k:03d}.parquet")
            pq.write_table(piece, target)
            stamp += 10
            os.utime(target, (stamp, stamp))
            if keep_first is not None and k >= keep_first:
                pending.setdefault(name, []).append(target)
    return pending


def deliver(dst_dir: str, pending: dict[str, list[str]]) -> None:
    """Move staged parts into the feed folder, in order."""
    stamp = time.time()
    for paths in pending.values():
        for p in paths:
            target = os.path.join(dst_dir, os.path.basename(p))
            shutil.move(p, target)
            stamp += 10
            os.utime(target, (stamp, stamp))


def whole_table_dir(src_dir: str, dst_dir: str, names: list[str]) -> None:
    """A folder with every listed table as one file, for expected-result SQL."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))
