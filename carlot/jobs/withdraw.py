"""Taking one bad scrape day back out of the warehouse.

A fact can only change when it is dated on that day, or when its location was first seen on
that day and is now known later or not at all.  Only these facts are looked up again among the
remaining listings.  The corrected warehouse is written beside the old one, so readers switch
from one consistent state to the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.jobs.identities import by_date_key
from carlot.jobs.load import DIMENSION_BROADCAST_BYTES, rebuild_wide_table
from carlot.operators.warehouse import FACT_IDENTITY
from carlot.storage import Warehouse

PLACE = ["suburb", "state"]
VALUES = ["year", "car_model", "type", *PLACE, "price", "odometer"]


def withdraw_day(wh: Warehouse, corrected: Warehouse, raw: DataFrame, day: dt.date, as_of) -> DataFrame:
    """Write to ``corrected`` what ``wh`` would hold without the cards of ``day``; return the facts that changed.

    ``raw`` is every raw card.  Columns: the listing's values, ``old_date`` and ``new_date``, NULL for
    a fact that is gone.  Cars known only from that day stay in their dimension, unused.
    """
    withdrawn = F.lit(day)
    corrected.replace(wh.table("australian_suburbs"), "australian_suburbs")
    staged = corrected.replace(wh.table("listings_staging").filter(F.col("date") != withdrawn), "listings_staging")
    seen = corrected.replace(_seen_without(raw, day).join(wh.table("location_dim").select(*PLACE), PLACE, "left_semi"), "work/seen")
    corrected.replace(wh.table("date_dim").filter(F.col("date") != withdrawn), "date_dim")
    corrected.replace(wh.table("car_dim"), "car_dim")
    corrected.replace(wh.table("location_dim").join(seen.filter("remains"), PLACE, "left_semi"), "location_dim")

    fact = wh.table("listing_fact")
    locations = corrected.broadcastable("work/seen", DIMENSION_BROADCAST_BYTES)
    suspects = corrected.replace(
        fact.join(wh.broadcastable("date_dim", DIMENSION_BROADCAST_BYTES), "date_key")
        .join(wh.broadcastable("location_dim", DIMENSION_BROADCAST_BYTES).drop("geolocation"), "location_key")
        .join(locations, PLACE)
        .filter((F.col("date") == withdrawn) | F.col("opened"))
        .join(wh.broadcastable("car_dim", DIMENSION_BROADCAST_BYTES), "car_key"),
        "work/suspect_facts",
    )
    again = (
        staged.withColumnRenamed("date", "sighting").join(suspects.filter("remains"), VALUES)
        .filter(F.col("known_from").isNull() | (F.col("known_from") <= F.col("sighting")))
        .groupBy("date_key", *FACT_IDENTITY).agg(F.min("sighting").alias("new_date"))
    )
    changes = corrected.replace(
        suspects.withColumnRenamed("date", "old_date").join(again, ["date_key", *FACT_IDENTITY], "left")
        .filter(~F.col("old_date").eqNullSafe(F.col("new_date"))).select("date_key", "car_key", "location_key", *VALUES, "old_date", "new_date"),
        "withdrawn_facts",
    )
    kept = fact.join(changes, ["date_key", *FACT_IDENTITY], "left_anti")
    moved = changes.drop("date_key").join(corrected.table("date_dim"), F.col("new_date") == F.col("date")).select(*fact.columns)
    corrected.replace(by_date_key(kept.unionByName(moved)), "listing_fact", partition_by=["date_key"])
    rebuild_wide_table(corrected, as_of)
    return changes.select(*VALUES, "old_date", "new_date")


def _seen_without(raw: DataFrame, day: dt.date) -> DataFrame:
    """Per displayed (suburb, state): whether ``day`` ``opened`` it, whether it ``remains`` without it, and ``known_from`` when."""
    on_day = F.col("date").eqNullSafe(F.lit(day.isoformat()))
    return (
        # Distinct first: for the least of texts Spark sorts its input.
        raw.filter(F.col("suburb").isNotNull()).select(F.upper("suburb").alias("suburb"), "state", "date").distinct()
        .groupBy(*PLACE)
        .agg(F.min("date").alias("_first"), F.min(F.when(~on_day, F.col("date"))).alias("_rest"), F.bool_or(~on_day).alias("remains"))
        .select(*PLACE, (F.col("_first").eqNullSafe(F.lit(day.isoformat()))).alias("opened"), "remains",
                F.try_to_date("_rest", "yyyy-MM-dd").alias("known_from"))
    )
