"""Operators on small built inputs, against direct computations."""

from pyspark.sql import Window, functions as F

from cartwise.operators.ordering import global_position
from cartwise.operators.relational import first_last_by_arrival, value_counts
from cartwise.plans.dashboard import publish_dashboard, published_report


def test_global_position_matches_plain_ranking(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 3 + 1).alias("k"))
    got = {r.k: r.position for r in global_position(df, "k", block_size=50).collect()}
    want = {r.k: r.p for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("p")).collect()}
    assert got == want


def test_first_last_skip_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 3, None), ("b", 1, None)],
                               "k string, seq long, v long")
    got = {r.k: (r.first_v, r.last_v) for r in first_last_by_arrival(df, ["k"], ["v"], ["v"]).collect()}
    assert got == {"a": (5, 5), "b": (None, None)}


def test_value_counts_order_and_nulls(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,), ("a",), ("x",)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("x", 2), ("y", 2), ("a", 1)]


def test_failed_report_is_isolated(spark, scratch):
    def broken():
        raise RuntimeError("made-up failure for the test")

    builders = {"good": lambda: spark.range(3), "broken": broken}
    manifest = {r.report: (r.row_count, r.status) for r in publish_dashboard(spark, builders, scratch).collect()}
    assert manifest == {"good": (3, "ok"), "broken": (None, "failed")}
    assert published_report(spark, scratch, "good").count() == 3


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from cartwise import jobs
    d = f"{data_root}/odd"
    names = ["message_lateness", "client_first_last_order", "sales_heatmap", "log_csv_round_trip"]

    def run():
        out = {}
        for n in names:
            df = getattr(jobs, n)(spark, d)
            out[n] = sorted(tuple(str(v) for v in r) for r in df.collect())
        return out

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for n in names:
        assert before[n] == after[n], n


def test_union_share_and_time_text(spark):
    from cartwise.functions.times import iso_time_text
    from cartwise.operators.relational import share_of_total, union_logs
    a = spark.createDataFrame([(1, "x"), (2, "x")], "seq long, v string")
    assert union_logs(a, a).count() == 4
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    assert {r.k: r.percentage for r in share_of_total(counts, "n").collect()} == {"a": 33.33, "b": 66.67}
    ts = spark.createDataFrame([("2025-05-06T14:10:00",)], "s string").select(
        iso_time_text(F.col("s").cast("timestamp_ntz")).alias("t"))
    assert ts.first().t == "2025-05-06T14:10:00"


def test_measures_merge_across_any_split(spark, data_root):
    """Measures of two halves, merged, equal the measures of the whole (the streaming basis)."""
    from cartwise.operators.measures import MEASURES, measure, merge, order_facts
    from cartwise.plans import warehouse
    from cartwise.schemas import PRODUCT_KEY
    from cartwise.sources.tables import read_table
    d = f"{data_root}/odd"
    facts = order_facts(read_table(spark, d, "order_log"))
    names = list(MEASURES)
    whole = measure(facts, PRODUCT_KEY, names)
    halves = measure(facts.filter("seq % 2 = 0"), PRODUCT_KEY, names).unionByName(
        measure(facts.filter("seq % 2 = 1"), PRODUCT_KEY, names))
    merged = merge(halves, PRODUCT_KEY, names)
    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(map(key, whole.collect())) == sorted(map(key, merged.select(*whole.columns).collect()))
    log = read_table(spark, d, "warehouse_log")
    parts = warehouse.restock_measures(log.filter("seq < 800")).unionByName(
        warehouse.restock_measures(log.filter("seq >= 800")))
    want = warehouse.restock_measures(log)
    got = warehouse.merge_restock_measures(parts).select(*want.columns)
    assert sorted(map(key, want.collect())) == sorted(map(key, got.collect()))
