"""Exact duplicates by naming text blocks.

A text without its white space is cut into blocks of a fixed number of
characters. Every distinct block gets an integer name; then adjacent names are
paired and the pairs named in turn, until one name is left per document. Equal
names mean equal texts, with no chance of a false match: a name is the 64-bit
code of its content plus the content's rank among all contents, in sorted
order, that happen to share that code.

Everything is built-in column expressions. The block contents cross the
network once, as distinct values, so the copies of a hot text are collapsed
before the shuffle; later steps move names only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwise.llm.tables import written

BLOCK_CHARS = 16384
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def packed_text(text: str | Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, code_bits: int = 64) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose texts are equal but for white space.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Of equal texts the row with the most characters in its
    original text stays, then the smallest ``doc_id`` (a null id last), then
    one of fully repeated rows. Null and empty texts are equal to each other.
    Other columns are ignored. ``code_bits`` narrows the codes; results do not
    depend on it.
    """
    packed = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                         packed_text("text").alias("packed"))
    rows = packed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
        F.sha2(F.col("packed").cast("binary"), 256).alias("text_sha256"),
        F.regexp_extract_all("packed", F.lit("(?s).{1,%d}" % block_chars), F.lit(0)).alias("units"))
    rows = _named(rows, code_bits).withColumn("n_blocks", F.size("names"))
    rows = written(rows, "block-names")
    while rows.agg(F.max(F.size("names"))).first()[0] not in (None, 0, 1):
        pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("names") - 1, F.lit(0)), F.lit(2)),
                            lambda i: F.slice("names", i + 1, 2))
        rows = written(_named(rows.withColumn("units", pairs).drop("names"), code_bits), "block-names")

    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    groups = rows.groupBy("n_blocks", "names").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    return rows.join(groups, ["n_blocks", "names"]).select(
        "doc_id", F.bitwise_not("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"), "text_sha256")


def _named(rows: DataFrame, code_bits: int) -> DataFrame:
    """Replace the array ``units`` by ``names``, one ``(code, rank)`` per unit.

    Distinct units that share a code are ranked in sorted order. With 64-bit
    codes there are next to none, so the ranks are joined in only when a first
    pass over the distinct units has found some.
    """
    code = lambda unit: F.shiftrightunsigned(F.xxhash64(unit), 64 - code_bits)
    units = rows.select(F.explode("units").alias("unit")).select(code(F.col("unit")).alias("code"), "unit").distinct()
    shared = units.groupBy("code").count().filter("count > 1").select("code")
    if shared.isEmpty():
        return rows.withColumn("names", F.transform("units", lambda u: F.struct(
            code(u).alias("code"), F.lit(0).alias("rank")))).drop("units")
    ranks = units.join(shared, "code", "left_semi").withColumn(
        "rank", F.row_number().over(Window.partitionBy("code").orderBy("unit")))
    rows = written(rows, "block-units")
    names = (rows.select("row", F.posexplode("units").alias("pos", "unit"))
             .withColumn("code", code(F.col("unit"))).join(ranks, ["code", "unit"], "left")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "pos", "code", F.coalesce("rank", F.lit(0)).alias("rank")))).alias("named")))
    return rows.drop("units").join(names, "row", "left").withColumn("names", F.transform(
        F.coalesce("named", F.array().cast(names.schema["named"].dataType)),
        lambda n: F.struct(n["code"].alias("code"), n["rank"].alias("rank")))).drop("named")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    key = lambda sha: F.concat_ws("/", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), sha)
    kept = exact_duplicates(docs).filter("kept").select(key(F.col("text_sha256")).alias("kept_row"))
    own = docs.select(F.struct("*").alias("doc"), key(F.sha2(packed_text("text").cast("binary"), 256)).alias("kept_row"))
    # A repeated row has the key of the one that stays, so one row is left per key.
    return own.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select("doc.*")
