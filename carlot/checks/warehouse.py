"""The warehouse's declared data tests, plus natural-key versions of the weak ones.

The declared uniqueness of (date_key, date) cannot catch a repeated date, and
uniqueness of a suburb together with its coordinates cannot catch a repeated
suburb, so (date) and (suburb, state) are tested as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carlot.checks.core import TableTests

STAGED_COLUMNS = ["date", "price", "odometer", "year", "car_model", "type", "suburb", "state"]
AVERAGES = ["avg_price_national", "avg_price_state"]
STAGED_TYPES = {"date": "date", "price": "bigint", "odometer": "bigint", "year": "bigint"}


def staging_tests(
    listings_staging: DataFrame, locations_staging: DataFrame, stored_types: dict[str, str] | None = None,
    measured: dict[str, int] | None = None,
) -> list[TableTests]:
    return [
        TableTests("listings_staging", listings_staging, not_null=list(STAGED_COLUMNS), types=dict(STAGED_TYPES),
                   stored_types=stored_types, measured=measured),
        TableTests(
            "locations_staging",
            locations_staging,
            not_null=["suburb", "state", "latitude", "longitude"],
            unique_combinations=[["suburb", "state", "latitude", "longitude"], ["suburb", "state"]],
        ),
    ]


def dimension_tests(date_dim: DataFrame, car_dim: DataFrame, location_dim: DataFrame) -> list[TableTests]:
    return [
        TableTests(
            "date_dim",
            date_dim,
            not_null=["date_key"],
            unique=["date_key"],
            unique_combinations=[["date_key", "date"], ["date"]],
        ),
        TableTests(
            "car_dim",
            car_dim,
            not_null=["car_key"],
            unique=["car_key"],
            unique_combinations=[["year", "car_model", "type"]],
        ),
        TableTests(
            "location_dim",
            location_dim,
            not_null=["location_key"],
            unique=["location_key"],
            unique_combinations=[["suburb", "state"]],
        ),
    ]


def fact_tests(listing_fact: DataFrame) -> list[TableTests]:
    return [
        TableTests(
            "listing_fact",
            listing_fact,
            unique_combinations=[["date_key", "car_key", "location_key", "price", "odometer"]],
        )
    ]


def wide_table_tests(listings_obt: DataFrame, measured: dict[str, int] | None = None) -> list[TableTests]:
    return [TableTests("listings_obt", listings_obt, not_null=list(AVERAGES), measured=measured)]


# Valid coordinate ranges in degrees.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def coordinate_tests(location_dim: DataFrame) -> list[TableTests]:
    """Stored points must be valid coordinates (NULL passes)."""
    return [
        TableTests(
            "location_dim",
            location_dim,
            ranges={"geolocation.latitude": LATITUDE_RANGE, "geolocation.longitude": LONGITUDE_RANGE},
        )
    ]
