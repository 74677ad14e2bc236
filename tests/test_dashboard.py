"""The dashboard publishes exactly the rows of each report's own query."""

from cartwise import jobs
from cartwise.plans.dashboard import ALL_REPORTS, published_path, published_report
from tests.oracle import rows_equal


def test_dashboard_publishes_every_report(spark, data_root, scratch):
    d = f"{data_root}/odd"
    out = f"{scratch}/dash"
    manifest = {r.report: r for r in jobs.dashboard_refresh(spark, d, out).collect()}
    assert sorted(manifest) == sorted(ALL_REPORTS)
    for name in ALL_REPORTS:
        assert manifest[name].status == "ok", name
        published = [tuple(r) for r in published_report(spark, out, name).collect()]
        direct = [tuple(r) for r in getattr(jobs, name)(spark, d).collect()]
        ok, why = rows_equal(published, direct)
        assert ok, (name, why)
        assert manifest[name].row_count == len(direct)


def test_refresh_replaces_snapshots_whole(spark, data_root, scratch):
    out = f"{scratch}/dash"
    jobs.dashboard_refresh(spark, f"{data_root}/sf0.01", out)
    manifest = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, f"{data_root}/sf0.001", out).collect()}
    for name, n in manifest.items():
        assert published_report(spark, out, name).count() == n
        assert spark.read.option("header", "true").csv(published_path(spark, out, name, "csv")).count() == n
