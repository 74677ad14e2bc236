"""Mergeable order measures.

Every order report is a small finishing step over a handful of measures
grouped at the report's grain. Each measure has a partial form (computed from
order rows) and a merge form (combining partial rows), so the same report code
runs over:

* the order log directly (one grouped aggregate),
* a coarser rollup of a finer base aggregate (the dashboard computes four
  base aggregates in one scan and derives fourteen reports from them),
* running state merged batch by batch (the streaming dashboard).

Base aggregates keep null keys; each report drops the null keys of its own
grain when finishing, so an order with no product still counts toward its
sub-category.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cartwise.functions.money import line_cents
from cartwise.functions.times import order_date, order_hour, parse_order_time
from cartwise.schemas import CLIENT_KEY, PRODUCT_KEY

ORDER_GRAINS = {
    "product_key": PRODUCT_KEY,
    "date_hour": ["date", "hour"],
    "client": CLIENT_KEY,
    "shipping": ["ship_mode", "ship_type", "method_of_payment"],
}


def order_facts(order_log: DataFrame) -> DataFrame:
    """Order rows with the derived columns every report uses.

    order_time is null for an invalid time; date and hour follow it. Revenue
    and cost are in cents and null when a factor is null. Catalyst prunes the
    columns a report does not use down to the Parquet scan.
    """
    ts = parse_order_time("order_datetime")
    return order_log.select(
        "seq", "first_name", "last_name", "product", "category", "sub_category",
        "quantity", "unit_price", "production_price", "method_of_payment",
        "ship_mode", "ship_type", "order_datetime",
        ts.alias("order_time"),
        order_date(ts).alias("date"),
        order_hour(ts).alias("hour"),
        line_cents("unit_price", "quantity").alias("revenue_cents"),
        line_cents("production_price", "quantity").alias("cost_cents"),
        (F.lower(F.col("ship_mode")) == F.lit("same day")).alias("is_express"),
    )


def _first_price_seq() -> Column:
    return F.when(F.col("unit_price").isNotNull(), F.col("seq"))


# name -> (partial aggregate over order facts, merge aggregate over partials)
MEASURES: dict[str, tuple] = {
    "rows": (lambda: F.count(F.lit(1)), lambda: F.sum("rows")),
    "dated_rows": (lambda: F.count("order_time"), lambda: F.sum("dated_rows")),
    "moded_rows": (lambda: F.count("ship_mode"), lambda: F.sum("moded_rows")),
    "quantity": (lambda: F.sum("quantity"), lambda: F.sum("quantity")),
    "revenue_cents": (lambda: F.sum("revenue_cents"), lambda: F.sum("revenue_cents")),
    "revenue_rows": (lambda: F.count("revenue_cents"), lambda: F.sum("revenue_rows")),
    "cost_cents": (lambda: F.sum("cost_cents"), lambda: F.sum("cost_cents")),
    "express_rows": (lambda: F.count_if(F.col("is_express")), lambda: F.sum("express_rows")),
    "first_seq": (lambda: F.min("seq"), lambda: F.min("first_seq")),
    "first_price_seq": (lambda: F.min(_first_price_seq()), lambda: F.min("first_price_seq")),
    "first_price": (lambda: F.min_by(F.col("unit_price"), _first_price_seq()),
                    lambda: F.min_by(F.col("first_price"), F.col("first_price_seq"))),
}

# Measures that depend on another one when merging.
_NEEDS = {"first_price": ["first_price_seq"]}


def _expand(names: Iterable[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        for m in _NEEDS.get(n, []) + [n]:
            if m not in out:
                out.append(m)
    return out


def measure(facts: DataFrame, keys: Sequence[str], names: Iterable[str]) -> DataFrame:
    """Partial measures of order facts grouped by ``keys`` (null keys kept)."""
    names = _expand(names)
    return facts.groupBy(*keys).agg(*[MEASURES[n][0]().alias(n) for n in names])


def merge(partials: DataFrame, keys: Sequence[str], names: Iterable[str]) -> DataFrame:
    """Merge partial measure rows to the grain ``keys`` (a rollup or a state merge)."""
    names = _expand(names)
    return partials.groupBy(*keys).agg(*[MEASURES[n][1]().alias(n) for n in names])


def base_aggregates(facts: DataFrame, names: Iterable[str] = tuple(MEASURES)) -> DataFrame:
    """All four base grains in one scan and one shuffle, via grouping sets.

    The result has every key column of every grain plus ``grain`` naming the
    grain of the row; keys outside a row's grain are null. Partial aggregation
    runs after the row expansion on the map side, so the shuffle carries one
    row per group and task.
    """
    names = _expand(names)
    all_keys: list[str] = []
    for keys in ORDER_GRAINS.values():
        all_keys += [k for k in keys if k not in all_keys]
    sets = [[F.col(k) for k in keys] for keys in ORDER_GRAINS.values()]
    agg = facts.groupingSets(sets, *[F.col(k) for k in all_keys]).agg(
        F.grouping_id().alias("_gid"), *[MEASURES[n][0]().alias(n) for n in names])
    # grouping_id sets bit (n-1-i) when key i is NOT grouped; map each set to its name.
    n = len(all_keys)
    gid_to_grain = {}
    for grain, keys in ORDER_GRAINS.items():
        gid = 0
        for i, k in enumerate(all_keys):
            if k not in keys:
                gid |= 1 << (n - 1 - i)
        gid_to_grain[gid] = grain
    grain = None
    for gid, name in gid_to_grain.items():
        cond = F.col("_gid") == F.lit(gid)
        grain = F.when(cond, F.lit(name)) if grain is None else grain.when(cond, F.lit(name))
    return agg.withColumn("grain", grain).drop("_gid")


def grain_rows(base: DataFrame, grain: str) -> DataFrame:
    """The rows of one grain of a base aggregate, with only that grain's keys."""
    keys = ORDER_GRAINS[grain]
    others = [c for c in base.columns if c not in keys and c != "grain"
              and not any(c in ks for ks in ORDER_GRAINS.values())]
    return base.filter(F.col("grain") == grain).select(*keys, *others)
