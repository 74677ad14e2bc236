"""Gap-free positions over a unique ordering column without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BLOCK = 1 << 20


def global_position(df: DataFrame, order_col: str, out: str = "position",
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Number rows 1, 2, ... by a unique BIGINT ``order_col``.

    A plain ``row_number()`` over an unpartitioned window moves every row into
    one task. Instead rows are cut into blocks of ``block_size`` consecutive
    order values: per-block counts (a partial aggregate), their running total
    over the few block rows, and a row number inside each block, which holds at
    most ``block_size`` rows however the values are spread.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_block",
        F.coalesce(F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy(order_col)
    return (blocked.join(offsets, "_block")
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_block", "_offset"))
