"""Declared schemas of the raw inputs and of the warehouse tables.

Raw inputs are always read with these schemas, never inferred, so that a
drifting upstream file fails loudly (or is reported by the schema contract
check) instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight text fields of a listing card, in the order the scraper emits them.
RAW_LISTING_COLUMNS = ["date", "price", "odometer", "year", "car_model", "type", "suburb", "state"]

RAW_LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_LISTING_COLUMNS])

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGED_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("price", T.LongType()),
        T.StructField("odometer", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("car_model", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

GEOLOCATION_TYPE = T.StructType(
    [T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())]
)

DATE_DIM_SCHEMA = T.StructType([T.StructField("date_key", T.LongType()), T.StructField("date", T.DateType())])

CAR_DIM_SCHEMA = T.StructType(
    [
        T.StructField("car_key", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("car_model", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

LOCATION_DIM_SCHEMA = T.StructType(
    [
        T.StructField("location_key", T.LongType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("geolocation", GEOLOCATION_TYPE),
    ]
)

LISTING_FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("car_key", T.LongType()),
        T.StructField("location_key", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("odometer", T.LongType()),
    ]
)

# Declared contracts of the raw tables: (column, type) in position order.
RAW_TABLE_CONTRACTS = {
    "listing_cards": [(c, "string") for c in RAW_LISTING_COLUMNS],
    "suburb_gazetteer": [
        ("id", "bigint"),
        ("suburb", "string"),
        ("state", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
    "result_pages": [("page_id", "bigint"), ("url", "string"), ("fetched_at", "timestamp"), ("html", "string")],
    "landing_lines": [("file_name", "string"), ("line_no", "bigint"), ("received_ms", "bigint"), ("line", "string")],
}

# The eight Australian state and territory codes, as listings display them.
STATE_CODES = ["NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT"]

# Lines of the current delivery of every landing file, stored one folder per file name.
DELIVERED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
