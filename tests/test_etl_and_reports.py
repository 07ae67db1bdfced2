"""Load, integrity, export and re-import jobs; streaming equals batch."""

from shoplens.plans import dashboard, reporting
from shoplens.sources import etl
from shoplens.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_load_and_checks(spark, sf001):
    loaded = {r.table_name: r.rows_written for r in etl.etl_full_load(spark, sf001).collect()}
    assert set(loaded) == {"orders", "order_items", "order_payments", "customers", "order_reviews",
                           "products", "geolocation", "sellers"}
    again = {r.table_name: r.rows_written for r in etl.etl_full_load(spark, sf001).collect()}
    assert loaded == again
    checks = {r.check_name: r for r in etl.etl_integrity_checks(spark, sf001).collect()}
    assert checks["null_key_orders"].passed and checks["unique_geolocation_zip"].passed
    orphans = etl.orphan_order_lines(spark, sf001).count()
    assert checks["items_order_exists"].violations == orphans


def test_dashboard_export_round_trip(spark, sf001):
    written = {r.export_name: r.rows_written for r in reporting.dashboard_export(spark, sf001).collect()}
    assert written["order_funnel"] == 4 and written["step_funnel"] == 3
    back = reporting.bi_csv_reimport(spark, sf001)
    cohorts = dashboard.cohort_retention(spark, sf001)
    assert _same(back.select(*cohorts.columns), cohorts)
    labels = {r.cohort_month: r.cohort_label for r in back.collect()}
    assert labels.get("2022-03", "Mar 22") == "Mar 22"


def test_hypothesis_verdict_format(spark):
    df = spark.createDataFrame([(0.0391, True), (0.0004, True), (None, None), (0.1305, False)],
                               "p double, s boolean")
    got = [r[0] for r in df.select(reporting.verdict_text(df.p, df.s)).collect()]
    assert got == ["p = 0.039 · significant", "p < 0.001 · significant",
                   "p = n/a · not significant", "p = 0.131 · not significant"]


def test_streams_equal_batch_and_resume(spark, sf001):
    pairs = [(streams.orders_stream_upsert, etl.load_orders),
             (streams.orders_stream_monthly_counts, dashboard.orders_by_month),
             (streams.order_funnel_stream, dashboard.order_funnel),
             (streams.reviews_stream_latest, etl.load_order_reviews),
             (streams.order_lines_stream_append, etl.load_order_items)]
    for stream, batch in pairs:
        first = stream(spark, sf001)
        assert _same(first, batch(spark, sf001)), stream.__name__
        resumed = stream(spark, sf001)
        assert _same(resumed, batch(spark, sf001)), stream.__name__


def test_later_writes_leave_earlier_results_readable(spark):
    from shoplens.sources.sinks import current_version, write_table
    first = write_table(spark.range(3), "versions", "test")
    second = write_table(spark.range(5), "versions", "test")
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(current_version(spark, "versions", "test")).count() == 5


def test_each_load_reads_the_raw_rows_afresh(spark, sf001, tmp_path):
    source, base = spark.read.parquet(f"{sf001}/products.parquet").dropDuplicates(["product_id"]), str(tmp_path)
    source.limit(16).write.parquet(f"{base}/products.parquet")
    assert etl.load_products(spark, base).count() == 16
    source.limit(40).write.mode("overwrite").parquet(f"{base}/products.parquet")
    assert etl.load_products(spark, base).count() == 40
