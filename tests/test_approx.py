"""Approximate reports stay within their error bounds of the exact answers."""

import math

import pytest

from cartwise import jobs
from cartwise.plans import approx
from tests.oracle import duck

VT = ("CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
      "THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.date: (r.approx_clients, r.orders) for r in jobs.approx_distinct_clients_by_day(spark, d).collect()}
    exact = duck(d, f"""SELECT CAST({VT} AS DATE) AS d, COUNT(DISTINCT (first_name, last_name)), COUNT(*)
                        FROM order_log WHERE first_name IS NOT NULL AND last_name IS NOT NULL
                        AND ({VT}) IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for day, clients, orders in exact:
        est, n = got[day]
        assert n == orders
        assert abs(est - clients) <= 0.05 * clients


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_window(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.method_of_payment: r for r in jobs.approx_order_value_percentiles(spark, d).collect()}
    values = {}
    for method, rev in duck(d, """SELECT method_of_payment, CAST(unit_price * quantity AS DOUBLE) FROM order_log
                                  WHERE method_of_payment IS NOT NULL AND unit_price IS NOT NULL
                                  AND quantity IS NOT NULL"""):
        values.setdefault(method, []).append(rev)
    assert set(got) == set(values)
    for method, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[method]
        assert row.orders == n
        assert row.p50 <= row.p90 <= row.p99
        for p, est in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.product: r.estimated_orders for r in jobs.approx_top_products(spark, d).collect()}
    exact = dict(duck(d, "SELECT product, COUNT(*) FROM order_log WHERE product IS NOT NULL GROUP BY 1"))
    n = sum(exact.values())
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
        if count < 0.009 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * n


def test_share_too_small_for_the_sketch_is_an_error(spark):
    with pytest.raises(ValueError, match="tracked items"):
        approx.approx_top_products(spark.createDataFrame([("p",)], "product string"), 1e-7)
