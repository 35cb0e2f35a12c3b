"""Cards are typed with one parse per field, and dates are read strictly."""

from pyspark.sql import functions as F

from carlot.operators.staging import scrape_date, stage_listings
from carlot.schemas import RAW_LISTING_SCHEMA


def test_each_date_is_parsed_once(spark):
    cards = spark.createDataFrame([], RAW_LISTING_SCHEMA)
    plan = stage_listings(cards, on_error="quarantine").listings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_only_whole_dates_are_dates(spark):
    # Made up for the test.
    texts = ["2024-02-29", "2023-02-29", "2024-1-05", "2024-01-05 ", "2024-01-05T", "2024-01", "12024-01-05", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "date string").select("date", scrape_date("date").alias("read"))
    assert [r["date"] for r in rows.filter("read is not null").collect()] == ["2024-02-29"]
    assert rows.filter(~F.col("read").eqNullSafe(F.try_to_date("date", "yyyy-MM-dd"))).isEmpty()
