"""Plan shapes: filters reach the scan, Python runs only in page parsing, no query holds the fact in one task."""

from __future__ import annotations

from carlot.jobs.load import rebuild_wide_table
from carlot.operators.warehouse import wide_table
from carlot.plans import dashboard, pipeline, quality
from carlot.plans.context import REPORT_DATE, built_warehouse


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_in_warehouse_queries(spark, small_dir):
    for df in (pipeline.listings_wide_table(spark, small_dir), dashboard.listing_value_table(spark, small_dir),
               quality.check_price_stats_by_model(spark, small_dir)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_raw_checks_push_filters_to_the_scan(spark, small_dir):
    df = quality.check_missing_prices(spark, small_dir)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-04-01), IsNull(price)]" in plan_text(df)


def test_wide_table_prunes_old_fact_partitions(spark, small_dir):
    wh = built_warehouse(spark, small_dir)
    obt = rebuild_wide_table(wh, REPORT_DATE)
    assert obt.count() > 0
    plan = plan_text(wide_table(wh.table("listing_fact"), wh.table("date_dim"), wh.table("car_dim"),
                                wh.table("location_dim"), REPORT_DATE))
    assert "dynamicpruningexpression(date_key" in plan
    assert "SinglePartition" not in plan
