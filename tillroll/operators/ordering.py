"""Global positions and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Here the rows
are range-partitioned on the sort keys instead, so each task holds one slice of
the order. The slices are checkpointed, because range bounds come from a sample
and must not change between the passes that use them. A tiny table of per-slice
counts and sums (one row per partition) gives each slice its offset, and the
offsets are broadcast back; its size is bounded by the partition count.

The sort keys must define a total order (end them with a unique key), so that
positions do not depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

_PID = "_slice"
_LOCAL = "_local_index"


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_slices(df: DataFrame, order: Sequence[Column | str], num_slices: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order``, sort each slice, and checkpoint it."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = _as_columns(order)
    # The range partitioner samples its input in a job of its own; keeping the
    # input for the length of the checkpoint stops that job and the shuffle from
    # each computing the upstream plan.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Without a slice count, adaptive execution may merge neighbouring
        # ranges up to its advisory partition size; merged slices are still
        # contiguous ranges, so positions stay exact.
        if num_slices:
            ranged = source.repartitionByRange(num_slices, *cols)
        else:
            ranged = source.repartitionByRange(*cols)
        return ranged.sortWithinPartitions(*cols).checkpoint(eager=True)
    finally:
        source.unpersist()


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_slices: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    No shuffle after the range partitioning.
    """
    return numbered(ordered_slices(df, order, num_slices), name)


def numbered(slices: DataFrame, name: str = "position") -> DataFrame:
    """Add each row's 1-based position in the order in which ``slices`` has its rows.

    Nothing is shuffled. ``slices`` is read twice and must have the same rows in
    the same partitions each time, as files and checkpoints do.
    """
    local = slices.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    counts = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: an unpartitioned window over it is bounded by the slice count.
    offsets = counts.select(
        _PID, (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_offset") + F.col(_LOCAL) + F.lit(1))
        .drop(_PID, _LOCAL, "_offset")
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: dict[str, Column],
    position: str | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``totals`` (name -> expression) in ``order``.

    Optionally also adds the 1-based ``position``. Within a slice the sums come
    from a window partitioned by slice, so no task holds more than one slice.
    """
    cols = _as_columns(order)
    slices = ordered_slices(df, cols, num_slices).withColumn(_PID, F.spark_partition_id())
    for key, expr in totals.items():
        slices = slices.withColumn(f"_v_{key}", expr)
    per_slice = slices.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{key}").alias(f"_s_{key}") for key in totals]
    )
    by_slice = Window.orderBy(_PID)
    offsets = per_slice.select(
        _PID,
        (F.sum("_n").over(by_slice) - F.col("_n")).alias("_offset_n"),
        *[
            (F.sum(f"_s_{key}").over(by_slice) - F.col(f"_s_{key}")).alias(f"_o_{key}")
            for key in totals
        ],
    )
    within = Window.partitionBy(_PID).orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = slices.join(F.broadcast(offsets), _PID)
    for key in totals:
        out = out.withColumn(key, F.coalesce(F.col(f"_o_{key}"), F.lit(0)) + F.sum(f"_v_{key}").over(within))
    if position:
        out = out.withColumn(
            position,
            F.col("_offset_n") + F.row_number().over(Window.partitionBy(_PID).orderBy(*cols)),
        )
    drop = [_PID, "_offset_n"] + [f"_v_{k}" for k in totals] + [f"_o_{k}" for k in totals]
    return out.drop(*drop)
