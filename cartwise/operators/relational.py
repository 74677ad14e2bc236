"""Small relational operators the reports are built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartwise.functions.money import percentage


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grouping ignores rows whose key has a null part."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value.

    The count is a partial (map-side) aggregate, so a hot value costs one row
    per task in the shuffle however many rows it holds.
    """
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(column)))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first k rows by ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Top k rows with a gap-free rank 1..k, over an already aggregated table."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(df: DataFrame, count_col: str, out: str = "percentage") -> DataFrame:
    """count / grand total * 100, rounded to 2 places, over an aggregated table.

    The total is a scalar subquery (a partial and a final sum), so rows are
    never moved into a single partition.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(out, percentage(F.col(count_col), total))


def fill_hour_spine(spark: SparkSession, counts: DataFrame, value_cols: Sequence[str],
                    key: str = "hour") -> DataFrame:
    """Left-join counts onto hours 0-23 so every hour appears, with 0 when empty."""
    spine = spark.range(24).select(F.col("id").cast("int").alias(key))
    joined = spine.join(F.broadcast(counts), key, "left")
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in value_cols])


def first_by_arrival(value: str, order: str = "seq") -> Column:
    """Value of the earliest row (smallest ``order``) among rows where it is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def last_by_arrival(value: str, order: str = "seq") -> Column:
    """Value of the latest row (largest ``order``) among rows where it is not null."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def first_last_by_arrival(df: DataFrame, keys: Sequence[str], first: Sequence[str] = (),
                          last: Sequence[str] = (), order: str = "seq") -> DataFrame:
    """One row per key with the first / last non-null value of each column.

    ``min_by``/``max_by`` are hash aggregates with a partial step, so hot keys
    do not concentrate rows in one task.
    """
    aggs = [first_by_arrival(c, order).alias(f"first_{c}") for c in first]
    aggs += [last_by_arrival(c, order).alias(f"last_{c}") for c in last]
    return df.groupBy(*keys).agg(*aggs)


def distinct_first_seen(df: DataFrame, column: str, order: str = "seq") -> DataFrame:
    """Distinct values (null included) with the smallest ``order`` each appears at."""
    return df.groupBy(column).agg(F.min(order).alias("first_seq"))


def union_logs(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union by column name: equal rows stay separate rows."""
    return existing.unionByName(new)
