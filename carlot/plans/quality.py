"""Data-quality queries over the raw cards, the staged listings and the warehouse.

Each query applies checks from :mod:`carlot.checks` with the thresholds a
data team would set for this marketplace, and returns the violations.
Several rules over one table are evaluated in one scan: either one aggregate
computes every statistic and the failing ones are unpivoted into rows, or
each row carries the names of the rules it violates (``rule_violations``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.checks import aggregates as G
from carlot.checks import reconcile as X
from carlot.checks import rows as V
from carlot.checks import timeseries as O
from carlot.checks.schema import export_obstacles, schema_drift
from carlot.operators.listings import days_on_market, days_on_market_by_model, days_to_sell_by_model, price_changes
from carlot.operators.reshape import pivot
from carlot.operators.sizing import bounded_broadcast
from carlot.operators.staging import dedupe_gazetteer
from carlot.operators.staging import gazetteer_coverage as coverage_of
from carlot.plans.context import REPORT_DATE, built_warehouse
from carlot.schemas import RAW_TABLE_CONTRACTS, STATE_CODES
from carlot.sources.tables import read_gazetteer, read_listing_cards, read_table

STAGED_COLUMNS = ["date", "price", "odometer", "year", "car_model", "type", "suburb", "state"]


def _staged(spark, data_dir) -> DataFrame:
    return built_warehouse(spark, data_dir).table("listings_staging").select(*STAGED_COLUMNS)


def _obt(spark, data_dir) -> DataFrame:
    return built_warehouse(spark, data_dir).table("listings_obt")


def _tagged(parts: list[tuple[str, DataFrame]], tag: str = "rule") -> DataFrame:
    """Union rule outputs, each tagged with its rule name in the first column."""
    frames = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in parts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_value(name: str) -> Column:
    """The value column of one rule in a fused statistics aggregate."""
    return F.col(f"_v_{name}")


def _failing_stats(grouped: DataFrame, keys: list[str], rules: dict[str, Column]) -> DataFrame:
    """Unpivot per-rule (value, ok) pairs computed in one aggregate into (keys, rule, value) violations."""
    stacked = grouped.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_v_{name}").cast("double").alias("value"),
                               ok.alias("ok")) for name, ok in rules.items()])
        ).alias("_r"),
    )
    return stacked.filter(~F.col("_r.ok")).select(*keys, F.col("_r.rule").alias("rule"), F.col("_r.value").alias("value"))


# Row checks on staged listings ----------------------------------------------

def check_odometer_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings whose distance exceeds 1,000,000 km."""
    return V.expression_is_true(_staged(spark, data_dir), F.col("odometer") <= F.lit(1_000_000))


def check_state_mean_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose mean staged price is outside 5,000 to 60,000."""
    return G.aggregate_between(_staged(spark, data_dir), F.avg("price"), 5000, 60000, False, ["state"],
                               value_name="mean_price")


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings priced below 1,000 or above 150,000."""
    return V.accepted_range(_staged(spark, data_dir), "price", 1000, 150000, inclusive=True)


# Row checks on raw cards -----------------------------------------------------

def check_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cards from April 2024 on without a price."""
    return V.values_not_null(read_listing_cards(spark, data_dir), "price", row_condition=F.col("date") >= F.lit("2024-04-01"))


def check_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cards whose state is not one of the eight codes (case-sensitive; NULL fails)."""
    return V.values_in_set(read_listing_cards(spark, data_dir), "state", STATE_CODES)


# Price texts that are not prices: on application, drive-away offers, call the dealer.
FORBIDDEN_PRICE_TEXTS = ["POA", "Drive Away", "Call"]


def check_forbidden_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.not_accepted_values(read_listing_cards(spark, data_dir), "price", FORBIDDEN_PRICE_TEXTS)


def check_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cards whose suburb or variant is empty after trimming all white space (one scan)."""
    cards = read_listing_cards(spark, data_dir)
    rules = {c: V.violates_empty_string(c) for c in ("suburb", "type")}
    return V.rule_violations(cards, rules, tag="column")


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes outside 2 to 3 characters and years not 4 characters long (one scan)."""
    cards = read_listing_cards(spark, data_dir)
    return V.rule_violations(cards, {
        "state_length_between": V.violates_length_between("state", 2, 3),
        "year_length_equal": V.violates_length_equal("year", 4),
    })


def check_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex and LIKE rules on raw price and distance text, single and list forms (one scan)."""
    cards = read_listing_cards(spark, data_dir).select("price", "odometer", "date")
    return V.rule_violations(cards, {
        "price_regex": V.violates_regex("price", r"^\$[0-9]{1,3}(,[0-9]{3})*$"),
        "price_not_regex": V.violates_not_regex("price", r"[A-Za-z]"),
        "odometer_regex_any": V.violates_regex_list("odometer", ["km$", "^N/A$"], "any"),
        "odometer_not_regex_any": V.violates_not_regex_list("odometer", ["^[0-9]", "km$"], "any"),
        "odometer_like": V.violates_like("odometer", "%km"),
        "odometer_not_like": V.violates_not_like("odometer", "0km"),
        "odometer_like_any": V.violates_like_list("odometer", ["%km", "N/A"], "any"),
    })


def listing_days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scrape date and days seen of every advertised listing value."""
    return days_on_market(_staged(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised price changes between consecutive scrape days of the same car at the same place."""
    return price_changes(_staged(spark, data_dir))


def model_days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings of each model stay advertised."""
    return days_on_market_by_model(listing_days_on_market(spark, data_dir))


def days_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings of each model stay on the market before they disappear."""
    staged = _staged(spark, data_dir)
    last_day = staged.agg(F.max("date")).first()[0]
    return days_to_sell_by_model(days_on_market(staged), last_day)


def gazetteer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw cards per scrape date and state whose suburb resolves to a gazetteer entry."""
    gazetteer = bounded_broadcast(dedupe_gazetteer(read_gazetteer(spark, data_dir)))
    return coverage_of(read_listing_cards(spark, data_dir), gazetteer)


def check_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering, equality and allowed-pair rules on listing spans (one pass)."""
    spans = listing_days_on_market(spark, data_dir)
    keys = ["year", "car_model", "type", "suburb", "state", "price", "odometer"]
    return V.rule_violations(spans, {
        "last_after_first": V.violates_pair_greater("last_seen", "first_seen", or_equal=True),
        "single_day_equal": (F.col("days_seen") == 1) & V.violates_pair_equal("last_seen", "first_seen"),
        "state_type_pair": (F.col("state") == "NT")
        & V.violates_pair_in_set("state", "type", [("NT", "NOT SPECIFIED"), ("NT", "GX")]),
    }).select("rule", *keys)


def check_distinct_within_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.unique_within_record(read_listing_cards(spark, data_dir), ["price", "odometer"], "all_values_are_missing")


# Aggregate checks -----------------------------------------------------------------

def check_price_stats_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: min, max, sum, mean, deviation, median and 90th percentile of price within bounds."""
    price = F.col("price")
    grouped = _obt(spark, data_dir).groupBy("car_model").agg(
        F.min(price).alias("_v_min"),
        F.max(price).alias("_v_max"),
        F.sum(price).alias("_v_sum"),
        F.avg(price).alias("_v_mean"),
        F.stddev_samp(price).alias("_v_stdev"),
        F.percentile(price, F.lit(0.5)).alias("_v_median"),
        F.percentile(price, F.lit(0.9)).alias("_v_p90"),
    )
    rules = {
        "min": V.between(rule_value("min"), 1000, None),
        "max": V.between(rule_value("max"), None, 150000),
        "sum": V.between(rule_value("sum"), 1, 10**12),
        "mean": V.between(rule_value("mean"), 8000, 90000),
        "stdev": V.between(rule_value("stdev"), None, 40000),
        "median": V.between(rule_value("median"), 5000, 90000),
        "p90": V.between(rule_value("p90"), None, 120000),
    }
    return _failing_stats(grouped, ["car_model"], {k: F.coalesce(ok, F.lit(True)) for k, ok in rules.items()})


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape date: distinct states and suburbs, and the distinct share of prices."""
    grouped = read_listing_cards(spark, data_dir).groupBy("date").agg(
        F.count_distinct("state").alias("_states"),
        F.count_distinct("suburb").alias("_v_suburb_count_between"),
        F.try_divide(F.count_distinct("price"), F.count("price")).alias("_v_price_unique_share"),
    ).select(
        "date",
        F.col("_states").alias("_v_state_count_equal"),
        F.col("_states").alias("_v_state_count_above"),
        F.col("_states").alias("_v_state_count_below"),
        "_v_suburb_count_between",
        "_v_price_unique_share",
    )
    rules = {
        "state_count_equal": rule_value("state_count_equal") == 8,
        "state_count_above": rule_value("state_count_above") > 6,
        "state_count_below": rule_value("state_count_below") < 9,
        "suburb_count_between": V.between(rule_value("suburb_count_between"), 50, 100000),
        "price_unique_share": V.between(rule_value("price_unique_share"), 0.001, 0.5),
    }
    return _failing_stats(grouped, ["date"], {k: F.coalesce(ok, F.lit(True)) for k, ok in rules.items()})


def check_state_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_values_equal_set(_staged(spark, data_dir), "state", STATE_CODES)


def check_most_common_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most listed staged model must be the HiLux (cleaned text, trailing space kept)."""
    return G.most_common_value_in_set(_staged(spark, data_dir), "car_model", ["HILUX "], top_n=1)


def check_gazetteer_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    gaz = read_gazetteer(spark, data_dir)
    ids = G.compound_unique(gaz, ["id"], "any_value_is_missing").select(
        F.lit("id_unique").alias("rule"), "id", F.lit(None).cast("string").alias("suburb"),
        F.lit(None).cast("string").alias("state"), "n_records")
    pairs = G.compound_unique(gaz, ["suburb", "state"], "all_values_are_missing").select(
        F.lit("suburb_state_unique").alias("rule"), F.lit(None).cast("bigint").alias("id"), "suburb", "state", "n_records")
    return ids.unionByName(pairs)


def check_suburb_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.consistent_casing(read_listing_cards(spark, data_dir), "suburb")


def check_price_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (date, state): some price, more than one distinct price, and at least 97% of prices present."""
    grouped = read_listing_cards(spark, data_dir).groupBy("date", "state").agg(
        F.count("price").alias("_present"),
        F.count_distinct("price").alias("_distinct"),
        F.try_divide(F.count("price"), F.count(F.lit(1))).alias("_share"),
    )
    checks = [
        ("at_least_one", F.col("_present") > 0),
        ("not_constant", F.col("_distinct") != 1),
        ("not_null_proportion", F.coalesce(V.between(F.col("_share"), 0.97, 1.0), F.lit(True))),
    ]
    stacked = grouped.select(
        "date", "state", F.col("_share").cast("double").alias("value"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), ok.alias("ok")) for n, ok in checks])).alias("_r"),
    )
    return stacked.filter(~F.col("_r.ok")).select("date", "state", F.col("_r.rule").alias("rule"), "value")


def state_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged model with a listing count per state code."""
    return pivot(_staged(spark, data_dir), ["car_model"], "state", STATE_CODES, agg="sum").select(
        "car_model", *[F.col(s).cast("bigint").alias(s) for s in STATE_CODES]
    )


def check_pivot_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot's state columns must add up to the staged rows in known states."""
    per_model = state_count_pivot(spark, data_dir).select(
        reduce(lambda a, b: a + b, [F.col(s) for s in STATE_CODES]).alias("n"))
    known = _staged(spark, data_dir).filter(F.col("state").isin(STATE_CODES))
    return X.equal_expression(per_model, F.sum("n"), known, F.count(F.lit(1))).select(
        F.col("left_value").cast("bigint").alias("column_total"),
        F.col("right_value").cast("bigint").alias("expected_total"))


def check_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape date: 1 to 400,000 raw cards with a state, and as many as staged rows."""
    cards = read_listing_cards(spark, data_dir).filter(F.col("state").isNotNull())
    raw = cards.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    staged = _staged(spark, data_dir).groupBy(F.date_format("date", "yyyy-MM-dd").alias("date")).agg(
        F.count(F.lit(1)).alias("_staged"))
    joined = raw.join(staged, "date", "left").withColumn("_staged", F.coalesce("_staged", F.lit(0)))
    between = joined.filter(~V.between(F.col("n_rows"), 1, 400000)).select(
        "date", F.lit("between").alias("rule"), "n_rows",
        F.when(F.col("n_rows") < 1, F.lit(1)).otherwise(F.lit(400000)).cast("bigint").alias("expected"))
    equal = joined.filter(F.col("n_rows") != F.col("_staged")).select(
        "date", F.lit("equal").alias("rule"), "n_rows", F.col("_staged").cast("bigint").alias("expected"))
    return between.unionByName(equal)


# Reconciliation -----------------------------------------------------------------

RECENT_FROM = dt.date(2024, 3, 30)


def reconcile_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: staged rows from the wide table's window start against wide-table rows."""
    staged = _staged(spark, data_dir).filter(F.col("date") >= F.lit(RECENT_FROM))
    return X.equal_expression(staged, F.count(F.lit(1)), _obt(spark, data_dir), group_by=["state"]).select(
        "state", F.col("left_value").cast("bigint").alias("left_value"), F.col("right_value").cast("bigint").alias("right_value"))


def reconcile_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: raw against staged rows, as equal counts, a factor of two and fewer-rows-than.

    Both sides are counted once; the three rules are columns over the counts.
    """
    raw = read_listing_cards(spark, data_dir).select("date")
    staged = _staged(spark, data_dir).select(F.date_format("date", "yyyy-MM-dd").alias("date"))
    counts = X.side_counts(raw, staged, ["date"]).select(
        "date", F.col("left_value").alias("raw_rows"), F.col("right_value").alias("staged_rows"))
    raw_n, staged_n = F.col("raw_rows"), F.col("staged_rows")
    rules = {
        "equal_rowcount": F.abs(raw_n - staged_n),
        "equal_times_factor": F.abs(raw_n - 2 * staged_n),
        "fewer_rows_than": F.when(staged_n >= raw_n, staged_n - raw_n + 1).otherwise(F.lit(0)),
    }
    stacked = counts.select("date", "raw_rows", "staged_rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), value.cast("bigint").alias("failures")) for name, value in rules.items()
    ])).alias("_r"))
    return stacked.filter(F.col("_r.failures") > 0).select(
        "date", F.col("_r.rule").alias("rule"), F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("staged_rows").cast("bigint").alias("staged_rows"), F.col("_r.failures").alias("failures"))


def reconcile_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = built_warehouse(spark, data_dir)
    return X.distinct_count_equal_other(_staged(spark, data_dir), "car_model", wh.table("car_dim")).select(
        F.col("left_value").cast("bigint").alias("left_value"), F.col("right_value").cast("bigint").alias("right_value"))


def reconcile_location_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = built_warehouse(spark, data_dir)
    return X.equality(_staged(spark, data_dir), wh.table("locations_staging"), ["suburb", "state"])


def reconcile_car_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = built_warehouse(spark, data_dir)
    return X.cardinality_equality(wh.table("listing_fact"), "car_key", _obt(spark, data_dir), "car_key").select(
        "side", F.col("value").alias("car_key"), "n")


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a parent (one scan of the fact); locations count only with both coordinates."""
    wh = built_warehouse(spark, data_dir)
    located = F.col("geolocation.latitude").isNotNull() & F.col("geolocation.longitude").isNotNull()
    return X.relationships_many(wh.table("listing_fact"), [
        ("date_key", "date_key", wh.table("date_dim"), "date_key", None),
        ("car_key", "car_key", wh.table("car_dim"), "car_key", None),
        ("location_key", "location_key", wh.table("location_dim"), "location_key", located),
    ])


# Order, range and time checks ---------------------------------------------------

def check_key_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = built_warehouse(spark, data_dir).table("date_dim").select("date_key", "date")
    flipped = dates.withColumn("_desc", F.lit(1_000_000) - F.col("date_key"))
    return _tagged([
        ("increasing", O.increasing(dates, "date_key", sort_column="date")),
        ("decreasing", O.decreasing(flipped, "_desc", sort_column="date_key").select("date_key", "date")),
        ("sequential_key", O.sequential_values(dates, "date_key", 1)),
        ("sequential_date", O.sequential_values(dates, "date", 1, datepart="day")),
    ]).select("rule", "date", "date_key")


def check_listing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-market ranges of different prices of one car at one place must not overlap."""
    spans = listing_days_on_market(spark, data_dir).select(
        "year", "car_model", "type", "suburb", "state", "odometer", "price",
        F.col("first_seen").alias("lower_bound"), F.date_add("last_seen", 1).alias("upper_bound"))
    return O.mutually_exclusive_ranges(
        spans, "lower_bound", "upper_bound", ["year", "car_model", "type", "suburb", "state", "odometer"],
        gaps="allowed", zero_length_range_allowed=False)


def check_state_recency(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return O.grouped_recent_data(_staged(spark, data_dir), ["state"], "date", "day", 2, as_of)


def check_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a staged listing in the Northern Territory."""
    return O.data_for_every_period(_staged(spark, data_dir), "date", "day", 1, row_condition=F.col("state") == "NT")


def check_suburb_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburbs whose listing count is more than three deviations from the mean across suburbs."""
    counted = _staged(spark, data_dir).withColumn("_one", F.lit(1))
    return O.within_n_stdevs(counted, "_one", ["state", "suburb"], 3.0).select(
        "state", "suburb", F.col("n").cast("bigint").alias("n"), "z")


def check_daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in the two weeks before 1 July 2024 whose change in card count is unusual.

    Cards whose date is not a calendar date belong to no day and are not counted.
    """
    cards = read_listing_cards(spark, data_dir).select(F.expr("try_cast(date as date)").alias("_day"), F.lit(1).alias("_one"))
    cards = cards.filter(F.col("_day").isNotNull())
    out = O.within_n_moving_stdevs(cards, "_one", "_day", dt.date(2024, 7, 1), lookback_periods=1, trend_periods=7,
                                   test_periods=14, sigma_threshold=3.0)
    return out.select(F.date_format("period", "yyyy-MM-dd").alias("date"), F.col("value").cast("bigint").alias("n"),
                      "diff", "z")


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each raw table's actual schema from its declared contract."""
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLE_CONTRACTS}
    return schema_drift(spark, tables, RAW_TABLE_CONTRACTS)



# Mainland Australia with Tasmania, in degrees.
LATITUDES = (-43.65, -10.68)
LONGITUDES = (113.15, 153.64)


def check_gazetteer_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer entries that no cleaned listing can match, or whose coordinates are faulty."""
    suburb = F.col("suburb")
    return V.rule_violations(read_gazetteer(spark, data_dir), {
        "latitude_range": ~F.col("latitude").between(*LATITUDES),
        "longitude_range": ~F.col("longitude").between(*LONGITUDES),
        "lone_coordinate": F.col("latitude").isNull() != F.col("longitude").isNull(),
        "unmatchable_text": suburb.contains("(") | suburb.contains(")") | suburb.startswith(" "),
        "not_upper_case": suburb != F.upper(suburb),
    }).select("id", "rule", "suburb", "state", "latitude", "longitude")


# Raw source text, too large and too wild for a flat file.
UNEXPORTED_COLUMNS = {"HTML", "LINE"}
FLAT_TYPES = {"string", "bigint", "int", "double", "boolean", "date", "timestamp"}
WAREHOUSE_TABLES = ["date_dim", "car_dim", "location_dim", "listing_fact", "listings_obt"]


def check_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that keep the raw and warehouse tables from being exported as flat files."""
    wh = built_warehouse(spark, data_dir)
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLE_CONTRACTS} | {name: wh.table(name) for name in WAREHOUSE_TABLES}
    found = [row for name, df in tables.items() for row in export_obstacles(name, df, UNEXPORTED_COLUMNS, FLAT_TYPES)]
    return spark.createDataFrame(found, "table_name string, rule string, column string, actual string")
