"""The stock ledger equals a plain sequential run of the rule, whatever the block size."""

import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from cartwise.operators import ledger
from cartwise.operators.ledger import DEFAULT_POLICY, STARVED_POLICY, TIGHT_POLICY, StockPolicy
from cartwise.plans import inventory
from cartwise.schemas import PRODUCT_MASTER
from cartwise.sources.tables import read_table


def brute_force(data_dir, policy: StockPolicy):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT o.seq, o.category, o.sub_category, o.product, o.quantity, p.max_order_quantity
        FROM read_parquet('{data_dir}/order_log.parquet') o
        JOIN read_parquet('{data_dir}/product_master.parquet') p USING (category, sub_category, product)
        WHERE o.quantity IS NOT NULL AND p.max_order_quantity IS NOT NULL ORDER BY o.seq""").fetchall()
    stock = {}
    out = {}
    for seq, c, s, p, q, m in rows:
        key = (c, s, p)
        if key not in stock:
            stock[key] = round(m * policy.opening)
        before = stock[key]
        accepted = before >= q
        restocked = False
        after = before
        if accepted:
            after = before - q
            if after < m * policy.threshold:
                after += round(m * policy.refill)
                restocked = True
        stock[key] = after
        out[seq] = (accepted, before, after, restocked)
    return out


def _ledger_case(spark, data_dir, policy, block_size):
    orders = read_table(spark, data_dir, "order_log")
    catalog = read_table(spark, data_dir, "product_master")
    got = {r.seq: (r.accepted, r.stock_before, r.stock_after, r.restocked)
           for r in inventory.stock_ledger(orders, catalog, policy, block_size).collect()}
    return got, brute_force(data_dir, policy)


# Opening under the threshold and a wide stock domain: the general path's loop fallback.
WIDE_POLICY = StockPolicy(opening=20.0, threshold=30.0, refill=20.0)


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, TIGHT_POLICY, STARVED_POLICY, WIDE_POLICY],
                         ids=["default", "tight", "starved", "wide"])
@pytest.mark.parametrize("block_size", [1 << 20, 9000])
def test_ledger_matches_sequential_rule(spark, data_root, policy, block_size):
    got, want = _ledger_case(spark, f"{data_root}/sf0.01", policy, block_size)
    assert len(got) == len(want)
    bad = [s for s in want if got.get(s) != want[s]]
    assert not bad, (bad[:5], [(got.get(s), want[s]) for s in bad[:5]])


def test_ledger_on_odd_rows(spark, data_root):
    got, want = _ledger_case(spark, f"{data_root}/odd", STARVED_POLICY, 7000)
    assert got == want


def test_reconciliation_balances(spark, data_root):
    d = f"{data_root}/sf0.01"
    rec = inventory.stock_reconciliation(read_table(spark, d, "order_log"), read_table(spark, d, "product_master"))
    assert rec.filter("NOT balanced").count() == 0
    assert rec.count() > 0


def test_ledger_composes_many_segments(spark, data_root, monkeypatch):
    monkeypatch.setattr(ledger, "SEGMENT_BLOCKS", 4)
    got, want = _ledger_case(spark, f"{data_root}/sf0.01", STARVED_POLICY, 2000)
    assert got == want


def sequential(orders, m, policy):
    stock, out = round(m * policy.opening), []
    for q in orders:
        before, accepted = stock, stock >= q
        if accepted:
            stock -= q
        restocked = accepted and stock < m * policy.threshold
        stock += round(m * policy.refill) if restocked else 0
        out.append((accepted, before, stock, restocked))
    return out


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, TIGHT_POLICY, WIDE_POLICY, StockPolicy(opening=1, threshold=2.5, refill=3)],
                         ids=["default", "tight", "wide", "low opening"])
@pytest.mark.parametrize("m", [3, 300])
def test_oversized_orders_and_returns(spark, policy, m):
    # Made-up orders of one product, with some far over the stock and large returns.
    rng = random.Random(m)
    orders = [rng.randint(0, m) for _ in range(600)]
    for k in range(7, 600, 41):
        orders[k] = rng.choice([101 * m, 1100 * m, 5000 * m, -70 * m, -300_000, 2 * m])
    log = spark.createDataFrame([(k, "c", "s", "p", q) for k, q in enumerate(orders)], "seq long, category string, sub_category string, product string, quantity long")
    catalog = spark.createDataFrame([("c", "s", "p", m, 1.0, 0, 1.0)], PRODUCT_MASTER)
    got = inventory.stock_ledger(log, catalog, policy, block_size=50).orderBy("seq").collect()
    assert [tuple(r)[1:] for r in got] == sequential(orders, m, policy)


def test_ranges_do_not_grow_with_the_stock():
    rows = pd.DataFrame({ledger.PID: 1, "_block": 0, "seq": range(4000), "q": 5, "s0": 10 ** 8, "t": 1e8, "r": 10 ** 9, "_domain": 3 * 10 ** 9})
    rows.loc[1000, "q"] = 2 * 10 ** 8
    assert len(ledger._transfer_ranges(rows)["_from"][0]) < 10


def test_composed_tables_equal_single_steps():
    for n in (1, 2, 3, 7, 8, 13):
        tables = np.random.default_rng(n).integers(0, 20, (n, 20))
        expected = np.arange(20)
        for table in tables:
            expected = table[expected]
        assert (ledger._composed(tables) == expected).all()


def test_products_with_few_orders_are_not_cut_at_every_block(spark):
    orders = [(1, k * 10, 1, 5, 5, 1.0, 5, k) for k in range(8)] + [(2, k, 1, 5, 5, 1.0, 5, k // 10) for k in range(30)]
    rows = spark.createDataFrame(orders, "_pid long, seq long, q long, m long, s0 long, t double, r long, _block long")
    parts = ledger._block_stats(rows, 10).select("_pid", "_part").distinct().groupBy("_pid").count()
    assert {tuple(r) for r in parts.collect()} == {(1, 1), (2, 3)}
