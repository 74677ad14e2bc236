"""Written intermediate tables and connected components, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwise.session import fresh_work_dir


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that `written` has made inside the current `last_table_stays`.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its own tasks, not the steps
    that led here, and values such as generated row numbers stay fixed. What was
    shuffled for the table is removed as soon as it is written; otherwise it would
    stay until the driver next collects its garbage, through many further steps.
    """
    spark, path = df.sparkSession, fresh_work_dir(df.sparkSession, name)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    if _MADE.get() is not None:
        _MADE.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def last_table_stays(spark: SparkSession) -> Iterator[None]:
    """Of the tables that :func:`written` makes inside, only the last is left at the end.

    For a job whose result is that table: what was written on the way to it would
    otherwise fill the disk during all later steps.
    """
    made: list[str] = []
    around = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(around)
        if _MADE.get() is not None:
            _MADE.get().extend(made[-1:])
    for folder in made[:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links: ``(id, component)``.

    ``component`` is the smallest id reachable. Only ids with a link to another
    id are returned. Links are rewritten into stars around ever smaller ids
    (alternating over larger and smaller neighbours), which needs few rounds
    even for long chains. Minimums are partial aggregates and the joins split
    skewed keys, so an id with very many links does not fill one task.
    """
    x, y = F.col(a), F.col(b)
    links = (links.filter(x != y)
             .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct())
    before = None
    while True:
        links = written(_star_smaller(_star_larger(links)), "component-links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state


def _star_larger(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of an id to the smallest id around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _star_smaller(links: DataFrame) -> DataFrame:
    """Tie an id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
