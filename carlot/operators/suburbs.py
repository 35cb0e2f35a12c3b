"""Repairing suburbs: gazetteer entries closest to the ones that listings name in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast


def suggest_suburbs(staged: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per (suburb, state) missing from the gazetteer: its listings and the closest entry of the same state.

    Closeness is the edit distance to the upper-cased entry, ties go to the lowest id, and states
    are compared without case.  The gazetteer is a fixed reference list, so each state's entries
    travel as one array, and a lost suburb finds its best entry without a row per comparison.
    """
    place = ["suburb", "state"]
    known = gazetteer.select(*place).distinct()
    lost = staged.groupBy(*place).agg(F.count("*").alias("lost_listings")).join(known, place, "left_anti")
    entry = F.struct(F.upper("suburb").alias("upper"), "id", "suburb", "state")
    entries = gazetteer.filter("suburb IS NOT NULL").groupBy(F.upper("state").alias("_state")).agg(F.collect_list(entry).alias("_entries"))
    distances = F.transform("_entries", lambda e: F.struct(
        F.levenshtein("suburb", e["upper"]).alias("distance"), e["id"].alias("id"), e["suburb"].alias("suburb"), e["state"].alias("state")))
    # Few rows with much work each: spread them over all cores.
    spread = lost.repartition(staged.sparkSession.sparkContext.defaultParallelism)
    return (
        spread.join(bounded_broadcast(entries), F.upper("state") == F.col("_state"), "left")
        .withColumn("_best", F.array_min(distances))
        .select(*place, "lost_listings", F.col("_best.id").alias("gazetteer_id"), F.col("_best.suburb").alias("gazetteer_suburb"),
                F.col("_best.state").alias("gazetteer_state"), F.col("_best.distance").alias("edit_distance"))
    )
