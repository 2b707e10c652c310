"""Shared pieces of the corpus jobs: table readers, size-checked broadcasts, Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers each: a broadcast of this many stays below some ten megabytes.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if its counted ``rows`` are few; else leave the join to shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def blocks(batch: pa.RecordBatch, column: int | str, size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch where the texts or bytes of ``column`` reach ``size`` bytes."""
    block = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


def join_counted(rows: DataFrame, table: DataFrame, key: str, hot: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key`` and counts its ``rows`` in ``n``.

    Keys with more than ``hot`` rows are few, at most one in ``hot`` of all rows.
    They are broadcast, so that none of them fills one task. ``table`` is read
    several times: pass a stored one.
    """
    frequent = table.where(F.col("n") > hot)
    found = frequent.count()
    if not found or found > BROADCAST_ROWS:
        return rows.join(table.drop("n"), key)
    frequent = F.broadcast(frequent.drop("n"))
    others = rows.join(frequent.select(key), key, "left_anti").join(table.where(F.col("n") <= hot).drop("n"), key)
    return rows.join(frequent, key).unionByName(others)
