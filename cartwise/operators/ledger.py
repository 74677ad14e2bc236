"""The per-product stock rule, run over a table of orders.

For each product, with M its maximum order quantity, stock opens at
``opening*M``. Orders are taken in arrival order (seq). An order of q units is
rejected when stock < q (stock unchanged). Otherwise q is subtracted and, if
stock is then strictly under ``threshold*M``, ``refill*M`` is added once and
the order is marked as restocking. Each order records the stock before it and
after any refill.

The rule is serial within a product, and one product may hold a large share
of all orders, so neither path below sends a whole product to one task.
Orders are cut into blocks of ``block_size`` consecutive seq values; a
(product, block) group never holds more than ``block_size`` rows. The general
path joins a product's consecutive blocks while they hold few orders, so that it
has about as many groups as products; one holds less than twice ``block_size`` rows.

* Closed form. When opening >= threshold and every q lies in
  [0, min(threshold, refill)], no order can be rejected and stock never ends
  a step under the threshold. With C the running quantity of the product, the
  restocks so far are k = max(0, ceil((C + T - s0) / R)) and stock is
  s0 - C + k*R. C is a segmented prefix sum: per-block totals (a partial
  aggregate), their running sum over the block rows of each product, then a
  running sum inside each block. Everything stays in Spark SQL.

* General path, for products where a rejection is possible. Each block computes
  with numpy what it does to any stock before it. However many levels there are,
  this takes few ranges, each with the amount it adds: orders that can neither be
  rejected nor leave the stock under the threshold shift all levels alike, so only
  the others split a range. The ranges of a product are chained in block order to
  find each block's starting stock: runs of consecutive blocks (segments) are
  first chained into one, then the segments of a product, and each segment then
  walks its own blocks, so no group holds more than a segment's blocks or a
  product's segments. Then each block replays its own orders.

Products travel as a 64-bit id (a hash of the key, checked for collisions on
the catalogue) rather than as three strings, which keeps shuffles and sorts
of order rows narrow; the key is joined back only where an output needs it.
"""

from __future__ import annotations

import sys

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from cartwise.schemas import PRODUCT_KEY
from cartwise.session import checkpoint_dir

# The pandas functions here run on executors; shipping them by value means
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_SIZE = 1 << 20
# Rows x stock values held at once by the vectorised general path.
VECTOR_BUDGET = 4_000_000
# Largest stock domain the vectorised general path is used for.
VECTOR_DOMAIN = 256
# Largest catalogue (products with a known M) joined to orders by broadcast.
BROADCAST_PRODUCTS = 1_000_000


@dataclass(frozen=True)
class StockPolicy:
    """Multipliers of M: opening stock, restock threshold and refill amount.

    Opening stock and refill must come out whole for every M; the threshold
    may be fractional (stock is compared with it exactly).
    """

    opening: float = 100.0
    threshold: float = 100.0
    refill: float = 1000.0


DEFAULT_POLICY = StockPolicy()
TIGHT_POLICY = StockPolicy(opening=2.0, threshold=1.0, refill=2.0)
STARVED_POLICY = StockPolicy(opening=1.0, threshold=0.25, refill=1.0)

LEDGER_COLUMNS = ["seq", "accepted", "stock_before", "stock_after", "restocked"]
PID = "_pid"

_RANGES = [StructField("_from", ArrayType(LongType()), True), StructField("_add", ArrayType(LongType()), True)]
_TRANSFER_SCHEMA = StructType([
    StructField(PID, LongType(), True), StructField("_block", LongType(), True), *_RANGES])
_START_SCHEMA = StructType([
    StructField(PID, LongType(), True), StructField("_block", LongType(), True),
    StructField("_start", LongType(), True)])
_CARRIED = [PID, "seq", "q", "m", "s0"]
_LEDGER_SCHEMA = StructType([
    StructField(PID, LongType(), True), StructField("seq", LongType(), True),
    StructField("q", LongType(), True), StructField("m", LongType(), True),
    StructField("s0", LongType(), True),
    StructField("accepted", BooleanType(), True), StructField("stock_before", LongType(), True),
    StructField("stock_after", LongType(), True), StructField("restocked", BooleanType(), True)])


def catalog_products(catalog: DataFrame) -> DataFrame:
    """Catalogue products with a known M, one row per key, with a BIGINT product id.

    The id is a 64-bit hash of the key. Whether two keys share a hash is
    checked on the catalogue (a small aggregate); if they do, ids are
    numbered by key order instead, so the id is always exact. The same
    aggregate counts the catalogue, which decides whether it is broadcast.
    """
    cat = (catalog.select(*PRODUCT_KEY, F.col("max_order_quantity").alias("m"), "price",
                          F.col("production_price").alias("catalog_production_price"))
           .filter(F.col("m").isNotNull()).dropDuplicates(PRODUCT_KEY))
    hashed = cat.withColumn(PID, F.xxhash64(*PRODUCT_KEY))
    counts = hashed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(PID).alias("ids")).first()
    products = hashed if counts["n"] == counts["ids"] else cat.withColumn(
        PID, F.row_number().over(Window.orderBy(*PRODUCT_KEY)).cast("long"))
    # The count is a proven bound: a catalogue up to BROADCAST_PRODUCTS rows is
    # broadcast to the order rows; a larger one is left to a shuffle join.
    return F.broadcast(products) if counts["n"] <= BROADCAST_PRODUCTS else products


def processed_orders(order_log: DataFrame, products: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                     block_size: int = DEFAULT_BLOCK_SIZE, carried: DataFrame | None = None) -> DataFrame:
    """Orders the rule applies to, as (product id, seq, q) with the policy amounts and block.

    An order is processed when its key equals a catalogue key exactly and both
    its quantity and the product's M are known. ``products`` comes from
    ``catalog_products``, broadcast when its counted size allows; otherwise the
    join shuffles and adaptive execution splits a skewed partition.

    ``carried`` continues a ledger: rows (product id, stock, last_seq) give a
    product's stock so far, which replaces its opening stock, and orders at
    or below its last processed seq are left out.
    """
    orders = order_log.select("seq", *PRODUCT_KEY, "quantity").filter(F.col("quantity").isNotNull())
    m = F.col("m")
    rows = orders.join(products.select(*PRODUCT_KEY, PID, "m"), PRODUCT_KEY, "inner").select(
        PID, "seq", F.col("quantity").alias("q"), "m",
        F.rint(m * F.lit(policy.opening)).cast("long").alias("s0"),
        (m * F.lit(policy.threshold)).cast("double").alias("t"),
        F.rint(m * F.lit(policy.refill)).cast("long").alias("r"),
        F.floor(F.col("seq") / F.lit(block_size)).cast("long").alias("_block"))
    if carried is None:
        return rows
    state = carried.select(PID, F.col("stock").alias("_stock"), F.col("last_seq").alias("_last_seq"))
    return (rows.join(state, PID, "left")
            .filter(F.col("_last_seq").isNull() | (F.col("seq") > F.col("_last_seq")))
            .withColumn("s0", F.coalesce(F.col("_stock"), F.col("s0")))
            .drop("_stock", "_last_seq"))


def _block_stats(rows: DataFrame, block_size: int) -> DataFrame:
    """Per (product, block): totals, plus per-product facts via windows over block rows.

    ``_part`` joins consecutive blocks of a product that together hold few orders.
    """
    per_block = rows.groupBy(PID, "_block").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("q").alias("_bq"), F.min("q").alias("_bmin"), F.max("q").alias("_bmax"),
        F.sum(F.least(F.col("q"), F.lit(0))).alias("_bneg"),
        F.first("s0").alias("_s0"), F.first("t").alias("_t"), F.first("r").alias("_r"))
    by_product = Window.partitionBy(PID)
    ordered = by_product.orderBy("_block")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_part", F.floor(F.coalesce(F.sum("_bn").over(before), F.lit(0)) / F.lit(block_size)).cast("long"))
    q_cap = F.least(F.col("_t"), F.col("_r").cast("double"))
    eligible = ((F.col("_s0") >= F.col("_t")) & (F.min("_bmin").over(by_product) >= 0)
                & (F.max("_bmax").over(by_product) <= q_cap))
    neg = -F.sum("_bneg").over(by_product)
    domain = F.greatest(F.col("_s0"), F.ceil(F.col("_t")).cast("long") + F.col("_r")) + neg + 1
    return per_block.select(
        PID, "_block", "_part", F.coalesce(F.sum("_bq").over(before), F.lit(0)).alias("_offset"),
        eligible.alias("_eligible"),
        (F.max("_part").over(by_product) + 1).alias("_nparts"),
        domain.alias("_domain"), "_s0")


def _closed_form(rows: DataFrame) -> DataFrame:
    within = Window.partitionBy(PID, "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    c_after = F.col("_offset") + F.sum("q").over(within)
    c_before = F.col("_c") - F.col("q")
    s0, t, r = F.col("s0"), F.col("t"), F.col("r").cast("double")

    def restocks(c):
        # A refill of nothing is no restock.
        return F.when(r > 0, F.greatest(F.lit(0), F.ceil((c.cast("double") + t - s0) / r)).cast("long")).otherwise(F.lit(0))

    k_after, k_before = restocks(F.col("_c")), restocks(c_before)
    return (rows.withColumn("_c", c_after)
            .withColumn("stock_before", s0 - c_before + k_before * F.col("r"))
            .withColumn("stock_after", s0 - F.col("_c") + k_after * F.col("r"))
            .withColumn("restocked", k_after > k_before)
            .withColumn("accepted", F.lit(True))
            .drop("_c"))


def _step_tables(qs: np.ndarray, domain: int, t: float, r: int) -> np.ndarray:
    """One lookup table per order: stock after the order for each stock before it."""
    s = np.arange(domain, dtype=np.int64)[None, :]
    q = qs.astype(np.int64)[:, None]
    ok = s >= q
    after = np.where(ok, s - q, s)
    after = np.where(ok & (after < t), after + r, after)
    return np.clip(after, 0, domain - 1)


def _composed(tables: np.ndarray) -> np.ndarray:
    """All tables applied one after the other, as one table; halves their number until one is left."""
    while len(tables) > 1:
        pairs = np.take_along_axis(tables[1::2], tables[:len(tables) - 1:2], axis=1)
        tables = np.concatenate([pairs, tables[-1:]]) if len(tables) % 2 else pairs
    return tables[0]


def _chunks(n: int, domain: int):
    size = max(1, VECTOR_BUDGET // max(domain, 1))
    for lo in range(0, n, size):
        yield lo, min(n, lo + size)


# What orders do to the stock: (starts, amounts); a stock from starts[i] up to the
# next start becomes larger by amounts[i]. The first start is 0.
Ranges = tuple[np.ndarray, np.ndarray]


def _joined(starts: np.ndarray, amounts: np.ndarray) -> Ranges:
    new = np.append(True, amounts[1:] != amounts[:-1])
    return starts[new], amounts[new]


def _chain(first: Ranges, then: Ranges) -> Ranges:
    """The effect of ``first`` followed by ``then``."""
    starts, amounts = first
    # Which ranges of ``then`` each range of ``first`` ends up in; the last range has no end.
    low = np.searchsorted(then[0], starts + amounts, "right") - 1
    high = np.append(np.searchsorted(then[0], starts[1:] - 1 + amounts[:-1], "right") - 1, len(then[0]) - 1)
    counts = high - low + 1
    of = np.repeat(np.arange(len(starts)), counts)
    into = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + low[of]
    return _joined(np.maximum(starts[of], then[0][into] - amounts[of]), amounts[of] + then[1][into])


def _one_order(q: int, t: int, r: int) -> Ranges:
    """An order of ``q`` units: rejected under ``q``, refilled if less than ``t`` is left."""
    starts, amounts = np.array([0, max(q, 0), max(q + t, 0)]), np.array([0, r - q, -q])
    last = np.append(starts[1:] > starts[:-1], True)  # of equal starts the last counts
    return _joined(starts[last], amounts[last])


def _safe_orders(total: int, t: int, r: int, most: int) -> Ranges:
    """Orders of ``total`` units of which none can be rejected, for a stock from ``t`` to ``most``."""
    refills = np.arange(-(-total // r), max(0, -((most - t - total) // r)) - 1, -1)
    return np.append(0, t + total - refills[1:] * r), refills * r - total


def _transfer_ranges(pdf: pd.DataFrame) -> pd.DataFrame:
    """What this block does to any stock before it."""
    pdf = pdf.sort_values("seq")
    domain, r = int(pdf["_domain"].iat[0]), int(pdf["r"].iat[0])
    t, opening = max(0, int(np.ceil(pdf["t"].iat[0]))), int(pdf["s0"].iat[0])
    qs = pdf["q"].to_numpy(dtype=np.int64)
    if domain <= VECTOR_DOMAIN:
        total = np.arange(domain, dtype=np.int64)
        for lo, hi in _chunks(len(qs), domain):
            total = _composed(_step_tables(qs[lo:hi], domain, t, r))[total]
        total = _joined(np.arange(domain), total - np.arange(domain))
    else:
        # A refill that reaches the threshold by itself keeps the stock at or over it from the opening on.
        safe = (qs >= 0) & (qs <= t) if 0 < t <= min(r, opening) else np.zeros(len(qs), bool)
        total, done, sums = (np.array([0]), np.array([0])), 0, np.append(0, np.cumsum(np.where(safe, qs, 0)))
        for k in np.append(np.flatnonzero(~safe), len(qs)).tolist():
            if sums[k] > sums[done]:
                total = _chain(total, _safe_orders(int(sums[k] - sums[done]), t, r, domain))
            if k < len(qs):
                total = _chain(total, _one_order(int(qs[k]), t, r))
            done = k
    return pd.DataFrame({PID: [int(pdf[PID].iat[0])], "_block": [int(pdf["_block"].iat[0])], "_from": [total[0]], "_add": [total[1]]})


# Blocks chained per segment: no group holds the ranges of more than this many
# blocks of one product.
SEGMENT_BLOCKS = 256

_SEGMENT_SCHEMA = StructType([
    StructField(PID, LongType(), True), StructField("_segment", LongType(), True), *_RANGES])
_SEGMENT_START_SCHEMA = StructType([
    StructField(PID, LongType(), True), StructField("_segment", LongType(), True),
    StructField("_start", LongType(), True)])


def _ranges_of(pdf: pd.DataFrame) -> list[Ranges]:
    return [(np.asarray(a, np.int64), np.asarray(b, np.int64)) for a, b in zip(pdf["_from"], pdf["_add"])]


def _chain_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    """What a run of consecutive blocks does to any stock before it."""
    total = None
    for ranges in _ranges_of(pdf.sort_values("_block")):
        total = ranges if total is None else _chain(total, ranges)
    return pd.DataFrame({PID: [int(pdf[PID].iat[0])], "_segment": [int(pdf["_segment"].iat[0])],
                         "_from": [total[0]], "_add": [total[1]]})


def _starts(stock: int, parts: list[Ranges]) -> list[int]:
    """The stock before each part when they follow each other."""
    out = []
    for starts, amounts in parts:
        out.append(stock)
        stock += int(amounts[np.searchsorted(starts, stock, "right") - 1])
    return out


def _segment_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Starting stock of each segment of one product."""
    pdf = pdf.sort_values("_segment")
    return pdf[[PID, "_segment"]].assign(_start=_starts(int(pdf["_s0"].iat[0]), _ranges_of(pdf)))


def _block_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Starting stock of each block of one segment, from the segment's starting stock."""
    pdf = pdf.sort_values("_block")
    return pdf[[PID, "_block"]].assign(_start=_starts(int(pdf["_segment_start"].iat[0]), _ranges_of(pdf)))


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Run the rule over one block's orders from its known starting stock."""
    pdf = pdf.sort_values("seq")
    start = stock = int(pdf["_start"].iat[0])
    t = float(pdf["t"].iat[0])
    r = int(pdf["r"].iat[0])
    qs = pdf["q"].to_numpy(dtype=np.int64)
    # From a known stock one pass is far cheaper than working out all stock levels at once.
    left = []
    for q in qs.tolist():
        if stock >= q:
            stock -= q
            if stock < t:
                stock += r
        left.append(stock)
    after = np.array(left, dtype=np.int64)
    before = np.append(start, after[:-1])
    accepted = before >= qs
    restocked = accepted & ((before - qs) < t)
    out = pdf[_CARRIED].reset_index(drop=True)
    out["accepted"] = accepted
    out["stock_before"] = before
    out["stock_after"] = after
    out["restocked"] = restocked
    return out


def _general(rows: DataFrame, stats: DataFrame, multi_block: bool) -> DataFrame:
    with_start = rows.withColumn("_start", F.col("s0"))
    if multi_block:
        multi = rows.filter(F.col("_nparts") > 1)
        segment = F.floor(F.col("_block") / F.lit(SEGMENT_BLOCKS)).cast("long")
        # One row per block, read twice below: computed once and checkpointed.
        ranges = (multi.select(PID, "_block", "seq", "q", "s0", "t", "r", "_domain")
                  .groupBy(PID, "_block").applyInPandas(_transfer_ranges, _TRANSFER_SCHEMA)
                  .withColumn("_segment", segment)).checkpoint()
        segments = ranges.groupBy(PID, "_segment").applyInPandas(_chain_segment, _SEGMENT_SCHEMA)
        opening = stats.filter(F.col("_nparts") > 1).groupBy(PID).agg(F.first("_s0").alias("_s0"))
        segment_starts = (segments.join(opening, PID).groupBy(PID)
                          .applyInPandas(_segment_starts, _SEGMENT_START_SCHEMA)
                          .withColumnRenamed("_start", "_segment_start"))
        starts = (ranges.join(segment_starts, [PID, "_segment"])
                  .groupBy(PID, "_segment").applyInPandas(_block_starts, _START_SCHEMA))
        with_start = (rows.join(starts, [PID, "_block"], "left")
                      .withColumn("_start", F.coalesce(F.col("_start"), F.col("s0"))))
    return (with_start.select(*_CARRIED, "_block", "t", "r", "_start")
            .groupBy(PID, "_block").applyInPandas(_replay, _LEDGER_SCHEMA))


def run_ledger(rows: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply the rule to ``processed_orders`` rows; adds the five ledger columns.

    The per-(product, block) statistics are small (one row per block of each
    product) and both paths read them, so they are checkpointed once to the
    session's checkpoint folder. Which paths are needed is read from them, so
    a path with no products adds no stages to the plan.
    """
    checkpoint_dir(rows.sparkSession)
    stats = _block_stats(rows, block_size).checkpoint()
    needs = stats.agg(
        F.max(F.col("_eligible").cast("int")).alias("closed"),
        F.max((~F.col("_eligible")).cast("int")).alias("general"),
        F.max(F.when(~F.col("_eligible"), F.col("_nparts"))).alias("general_parts")).first()
    blocked = rows.join(stats.select(PID, "_block", "_part", "_offset", "_eligible", "_nparts", "_domain"),
                        [PID, "_block"])
    cols = [*_CARRIED, *LEDGER_COLUMNS[1:]]
    parts = []
    if needs["closed"]:
        parts.append(_closed_form(blocked.filter(F.col("_eligible"))).select(*cols))
    if needs["general"]:
        # Each group costs a call to Python, so products with few orders are not cut at every block.
        general_rows = blocked.filter(~F.col("_eligible")).drop("_block").withColumnRenamed("_part", "_block")
        multi_block = (needs["general_parts"] or 0) > 1
        parts.append(_general(general_rows, stats.filter(~F.col("_eligible")), multi_block).select(*cols))
    if not parts:
        return rows.sparkSession.createDataFrame([], _LEDGER_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def stock_ledger_rows(order_log: DataFrame, catalog: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Ledger rows keyed by product id, and the catalogue products with their ids."""
    products = catalog_products(catalog)
    return run_ledger(processed_orders(order_log, products, policy, block_size), block_size), products
