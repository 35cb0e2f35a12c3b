"""Growing the star schema from a batch of staged listings.

One algorithm serves the full backfill, the daily load and every streaming
micro-batch.  It gives exactly the result of loading the batch's snapshot
dates one at a time, oldest first, but in one pass:

* a dimension row is new when its natural key is absent from the current
  dimension; new rows are keyed after the current maximum in order of the
  date they were first seen, then the natural key;
* a location counts as known for a listing dated ``d`` when it was in the
  location dimension before the batch, or was first seen in the batch on or
  before ``d``;
* a fact row is the earliest resolvable sighting of a (car, location, price,
  odometer) tuple not already in the fact table.  The date is not part of the
  identity, so a price that returns to an earlier value adds nothing.

Dimensions are bounded by their domains (days, gazetteer entries, car
variants) and are broadcast only after a size check; the fact side is never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.operators.keys import number_by_first_seen
from carlot.operators.sizing import bounded_broadcast, spread_by_keys

CAR_KEY_COLUMNS = ["year", "car_model", "type"]
LOCATION_KEY_COLUMNS = ["suburb", "state"]
FACT_IDENTITY = ["car_key", "location_key", "price", "odometer"]


def new_dates(staged: DataFrame, date_dim: DataFrame, start_after: int) -> DataFrame:
    """Dates of the batch not yet in the date dimension, keyed in date order."""
    dates = staged.select("date").distinct().join(date_dim.select("date"), "date", "left_anti")
    return number_by_first_seen(dates, "date", ["date"], "date_key", start_after).select("date_key", "date")


def new_cars(staged: DataFrame, car_dim: DataFrame, start_after: int) -> DataFrame:
    """(year, model, variant) triples not yet in the car dimension, keyed by first-seen order."""
    firsts = staged.groupBy(*CAR_KEY_COLUMNS).agg(F.min("date").alias("first_date"))
    fresh = firsts.join(car_dim.select(*CAR_KEY_COLUMNS), CAR_KEY_COLUMNS, "left_anti")
    numbered = number_by_first_seen(fresh, "first_date", CAR_KEY_COLUMNS, "car_key", start_after)
    return numbered.select("car_key", *CAR_KEY_COLUMNS)


def new_locations(located: DataFrame, location_dim: DataFrame, start_after: int) -> DataFrame:
    """Geocoded pairs not yet in the location dimension, keyed by first-seen order.

    ``located`` holds (suburb, state, first_date, latitude, longitude) for the
    batch.  The point is stored longitude first; later coordinate changes of a
    known pair are ignored.  ``first_date`` is kept: it is when the new pair
    becomes usable by listings of the same batch.  Pairs seen on no readable date
    are left out.
    """
    fresh = located.filter(F.col("first_date").isNotNull()).join(location_dim.select(*LOCATION_KEY_COLUMNS), LOCATION_KEY_COLUMNS, "left_anti")
    numbered = number_by_first_seen(fresh, "first_date", LOCATION_KEY_COLUMNS, "location_key", start_after)
    return numbered.select(
        "location_key",
        *LOCATION_KEY_COLUMNS,
        F.struct(F.col("longitude"), F.col("latitude")).alias("geolocation"),
        F.try_to_date(F.col("first_date"), "yyyy-MM-dd").alias("known_from"),
    )


def resolvable_listings(staged: DataFrame, location_dim: DataFrame, known_from: DataFrame) -> DataFrame:
    """Staged listings with their location key, when the location was known on the listing's date.

    ``known_from`` is (suburb, state, known_from) for locations added by the
    current batch; locations loaded before it are known on every date.
    """
    locations = location_dim.select("location_key", *LOCATION_KEY_COLUMNS).join(
        known_from, LOCATION_KEY_COLUMNS, "left"
    )
    return staged.join(bounded_broadcast(locations), LOCATION_KEY_COLUMNS, "inner").filter(
        F.col("known_from").isNull() | (F.col("known_from") <= F.col("date"))
    )


def unresolvable_listings(staged: DataFrame, location_dim: DataFrame, known_from: DataFrame) -> DataFrame:
    """Staged listings that cannot reach the fact: no location known on their date."""
    locations = location_dim.select(*LOCATION_KEY_COLUMNS, F.lit(True).alias("_in_dim")).join(
        known_from, LOCATION_KEY_COLUMNS, "left"
    )
    return (
        staged.join(bounded_broadcast(locations), LOCATION_KEY_COLUMNS, "left_outer")
        .filter(F.col("_in_dim").isNull() | (F.col("known_from") > F.col("date")))
        .select(*staged.columns)
    )


def fact_candidates(resolved: DataFrame, date_dim: DataFrame, car_dim: DataFrame, n_listings: int | None = None) -> DataFrame:
    """First sighting in the batch of each (car, location, price, odometer) tuple, keyed.

    The minimum date is taken per tuple before the dimension joins, so these
    see one row per tuple.  ``n_listings``, the number of staged listings where it
    is known, bounds what one task holds.
    """
    identity = [*CAR_KEY_COLUMNS, "location_key", "price", "odometer"]
    sightings = spread_by_keys(resolved.select(*identity, "date"), identity, n_listings)
    firsts = sightings.groupBy(*identity).agg(F.min("date").alias("date"))
    keyed = firsts.join(car_dim.select("car_key", *CAR_KEY_COLUMNS), CAR_KEY_COLUMNS, "inner").join(
        date_dim, "date", "inner"
    )
    return keyed.select("date_key", *FACT_IDENTITY)


def recent_fact(fact: DataFrame, date_dim: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Fact rows dated on or after ``as_of`` minus ``months`` calendar months (no upper bound).

    The date dimension is filtered first and joined on ``date_key``, which is
    how the fact is partitioned, so dynamic partition pruning skips old days.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -months)
    recent_dates = date_dim.filter(F.col("date") >= cutoff)
    return fact.join(F.broadcast(recent_dates), "date_key", "inner")


def wide_table(
    fact: DataFrame,
    date_dim: DataFrame,
    car_dim: DataFrame,
    location_dim: DataFrame,
    as_of,
    months: int = 3,
    broadcast_averages: bool = True,
) -> DataFrame:
    """Recent fact rows with their dimensions and national and state mean prices.

    Means are per (year, car_model) and (state, year, car_model); the variant
    is not a key.  They are computed as a grouped aggregate (combined
    map-side, so a dominant model does not land on one task) and joined back,
    rather than as windows that would shuffle every wide row by model.  The
    state sums roll up into the national means.
    """
    rows = (
        recent_fact(fact, date_dim, as_of, months)
        .join(car_dim, "car_key", "inner")
        .join(location_dim, "location_key", "inner")
    )
    by_state = rows.groupBy("state", "year", "car_model").agg(
        F.sum(F.col("price").cast("decimal(28,0)")).alias("_sum"), F.count("price").alias("_n")
    )
    national = by_state.groupBy("year", "car_model").agg(
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("avg_price_national")
    )
    state = by_state.select("state", "year", "car_model", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_price_state"))
    if broadcast_averages:
        national, state = F.broadcast(national), F.broadcast(state)
    return rows.join(national, ["year", "car_model"], "inner").join(state, ["state", "year", "car_model"], "inner").select(
        "date_key",
        "car_key",
        "location_key",
        "date",
        "suburb",
        "state",
        "geolocation",
        "year",
        "car_model",
        "type",
        "price",
        "odometer",
        "avg_price_national",
        "avg_price_state",
    )
