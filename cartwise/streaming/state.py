"""Grouped measures of a stream, kept in tables and merged batch by batch.

Groups are dealt into buckets by their key. A micro-batch is aggregated first,
then only the buckets that it touches are read, merged and written anew; a marker
names the current version of every bucket. The numbers of all processed rows are
kept beside them as bitmaps, so rows that are delivered again, in whatever file
or batch, change nothing. A batch reads the versions before its own, so a batch
that runs again gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cartwise.sources.versions import Versions

BUCKETS = 16


class GroupState:
    """Rows ``keys + measures`` under ``path``; ``merge`` combines several rows of a group into one."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.keys, self.merge, self.buckets = spark, list(keys), merge, buckets
        self.versions = Versions(spark, path)

    def _about(self, before: int | None) -> dict:
        latest = self.versions.latest(before)
        return {"buckets": {}} if latest is None else self.versions.about(latest)

    def _read(self, about: dict, buckets: Sequence[str]) -> DataFrame | None:
        paths = [f"{self.versions.path}/version={about['buckets'][b]}/bucket={b}" for b in buckets if b in about["buckets"]]
        return self.spark.read.schema(StructType.fromJson(about["schema"])).parquet(*paths) if paths else None

    def current(self, before: int | None = None) -> DataFrame | None:
        """All groups, as of the last batch or of the one before ``before``; None if there are none."""
        about = self._about(before)
        return self._read(about, list(about["buckets"]))

    def add(self, partial: DataFrame, batch_id: int) -> bool:
        """Merge the rows of one batch; whether there were any."""
        about = self._about(batch_id)
        dealt = partial.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).persist()
        try:
            touched = [str(r["bucket"]) for r in dealt.select("bucket").distinct().collect()]
            if touched:
                old, new = self._read(about, touched), dealt.drop("bucket")
                merged = self.merge(old.unionByName(new) if old else new).select(*partial.columns)
                bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
                (merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
                 .parquet(self.versions.folder(batch_id)))
                about = {"schema": merged.schema.jsonValue(), "buckets": about["buckets"] | {b: batch_id for b in touched}}
                self.versions.commit(batch_id, about)
                # The version before stays for those who are still reading it.
                self.versions.remove_unused({*about["buckets"].values(), *self._about(batch_id)["buckets"].values()})
            return bool(touched)
        finally:
            dealt.unpersist()


def _bitmaps(rows: DataFrame) -> DataFrame:
    """The ``seq`` values of ``rows`` as one bitmap per range of numbers, with the number of rows."""
    return rows.groupBy(F.bitmap_bucket_number("seq").alias("seq_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"), F.count(F.lit(1)).alias("rows"))


def _total(bitmaps: DataFrame | None, measure: Column) -> int:
    return (bitmaps.agg(F.sum(measure)).first()[0] or 0) if bitmaps else 0


def one_of_each(rows: DataFrame) -> DataFrame:
    """One row of each ``seq``. Rows only have to meet by their numbers if any number repeats, which bitmaps tell first."""
    return rows if _total(_bitmaps(rows), F.col("rows") - F.bitmap_count("bits")) == 0 else rows.dropDuplicates(["seq"])


class SeenRows:
    """Which ``seq`` values a stream has brought so far, as bitmaps under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.state = GroupState(spark, path, ["seq_range"], lambda rows: rows.groupBy("seq_range").agg(F.bitmap_or_agg("bits").alias("bits")))

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Note the numbers of a batch, and give its rows whose seq no earlier batch had, one of each.

        Most batches bring nothing again. Then as many numbers are new as there are
        rows, and the batch is returned as it is, without comparing row by row.
        """
        brought, number = _bitmaps(batch).persist(), F.bitmap_count("bits")
        try:
            self.state.add(brought.drop("rows"), batch_id)
            count = _total(brought, F.col("rows"))
        finally:
            brought.unpersist()
        seen = self.state.current(batch_id)
        if _total(self.state.current(batch_id + 1), number) - _total(seen, number) == count:
            return batch
        rows = batch.dropDuplicates(["seq"])
        if seen is None:
            return rows
        at = F.bitmap_bit_position("seq")
        byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        known = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
        return (rows.join(seen, F.bitmap_bucket_number("seq") == F.col("seq_range"), "left")
                .filter(F.col("bits").isNull() | ~known).select(*batch.columns))


class StreamedMeasures:
    """Measures by group over all distinct rows of a stream whose rows carry a unique ``seq``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], measure: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame]):
        self.measure, self.seen = measure, SeenRows(spark, f"{path}/seen")
        self.groups = GroupState(spark, f"{path}/groups", keys, merge)

    def add(self, batch: DataFrame, batch_id: int) -> bool:
        """Count in the new rows of ``batch``; whether any group changed."""
        return self.groups.add(self.measure(self.seen.take(batch, batch_id)), batch_id)
