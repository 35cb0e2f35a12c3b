"""Cleaning raw listing cards into typed listings, and geocoding their suburbs.

All steps are native column expressions fused by Catalyst into one projection
over the scan.  The cleaned rows are shuffled once, by their whole content, and
made distinct where they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.operators.sizing import spread_by_keys
from carlot.schemas import RAW_LISTING_COLUMNS

# Price text that marks an auction rather than an advertised price.
AUCTION_PRICE = "For Auction"
# Model spellings collapsed to one canonical model name: any upper-cased model
# containing the key becomes the value, whatever else the name holds.
MODEL_ALIASES = {"LAND CRUISER": "LANDCRUISER"}
# Variant shown when a card carries none.
UNSPECIFIED_VARIANT = "NOT SPECIFIED"

# Fields parsed while typing a listing, in the order failures are reported.
PARSED_FIELDS = ["date", "price", "odometer", "year"]

# The form of nearly every date, which a cast reads much faster than a pattern does.
PLAIN_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Leading white space in any Unicode form, newlines and no-break spaces included.
LEADING_SPACE = r"(?U)^\s+"


def is_complete(prefix: str = "") -> Column:
    """A card with all eight fields, an advertised price and a distance in km (never NULL).

    Case-sensitive; an empty string is not NULL.
    """
    present = reduce(lambda a, b: a & b, [F.col(prefix + c).isNotNull() for c in RAW_LISTING_COLUMNS])
    usable = (F.col(prefix + "price") != F.lit(AUCTION_PRICE)) & F.col(prefix + "odometer").endswith("km")
    return F.coalesce(present & usable, F.lit(False))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep only complete cards (see :func:`is_complete`)."""
    return raw.filter(is_complete())


def canonical_model(model: Column, variant: Column, aliases: dict[str, str], trim: bool = False) -> Column:
    """The upper-cased model without the variant text, or its alias.

    Every occurrence of the raw (upper-cased) variant is removed, before the
    variant's parentheses are stripped and without trimming, so ``COROLLA
    ASCENT`` with variant ``ASCENT`` becomes ``COROLLA `` with its space
    unless ``trim`` is set.  A model containing an alias key becomes the
    alias value.
    """
    cleaned = F.replace(model, variant, F.lit(""))
    if trim:
        cleaned = F.regexp_replace(F.regexp_replace(cleaned, LEADING_SPACE, ""), r"(?U)\s+$", "")
    for key, value in reversed(list(aliases.items())):
        cleaned = F.when(model.contains(key), F.lit(value)).otherwise(cleaned)
    return cleaned


def scrape_date(text: str) -> Column:
    """The date that a column's text gives as ``yyyy-MM-dd``, NULL if it gives none."""
    plain = F.col(text).rlike(PLAIN_DATE)
    return F.when(plain, F.col(text).try_cast("date")).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


def _without(text: Column, *parts: str) -> Column:
    """A text without any occurrence of the parts."""
    return reduce(lambda rest, part: F.replace(rest, F.lit(part), F.lit("")), parts, text)


def canonical_text(df: DataFrame, aliases: dict[str, str] | None = None, trim_model: bool = False) -> DataFrame:
    """Upper-case, strip units and canonicalise model, variant and suburb.

    See :func:`canonical_model` for the model.  An empty variant becomes
    ``NOT SPECIFIED``, otherwise it loses its parentheses; the suburb loses
    parentheses and then all leading white space.  The state is left exactly
    as displayed.
    """
    model, variant = F.col("_model"), F.col("_variant")
    # Upper-cased ahead, as both are used several times.
    return df.select(*RAW_LISTING_COLUMNS, F.upper("car_model").alias("_model"), F.upper("type").alias("_variant")).select(
        F.col("date"),
        _without(F.col("price"), "$", ",").alias("price"),
        _without(F.col("odometer"), "km", ",").alias("odometer"),
        F.col("year"),
        canonical_model(model, variant, MODEL_ALIASES if aliases is None else aliases, trim_model).alias("car_model"),
        F.when(variant == F.lit(""), F.lit(UNSPECIFIED_VARIANT)).otherwise(_without(variant, "(", ")")).alias("type"),
        F.regexp_replace(_without(F.upper("suburb"), "(", ")"), LEADING_SPACE, "").alias("suburb"),
        F.col("state"),
        *[F.col(c).alias(f"_raw_{c}") for c in RAW_LISTING_COLUMNS],
    )


def _typed_columns() -> dict[str, Column]:
    return {
        "date": scrape_date("date"),
        "price": F.col("price").try_cast("bigint"),
        "odometer": F.col("odometer").try_cast("bigint"),
        "year": F.col("year").try_cast("bigint"),
    }


def parse_failure_reason(typed: dict[str, Column]) -> Column:
    """The first field, in parse order, whose text did not convert."""
    reason = F.lit(None).cast("string")
    for field in reversed(PARSED_FIELDS):
        reason = F.when(typed[field].isNull(), F.lit(field)).otherwise(reason)
    return reason


@dataclass
class StagedListings:
    """Distinct typed listings, quarantined raw cards and the suburbs seen.

    ``listings`` holds a row for each distinct complete card: the typed row, or its raw
    values when a field does not parse.  ``seen`` has any card's upper-cased suburb and state,
    with the first scrape date.  ``combined`` is both in one table.  Materialise it once and
    select the parts from the stored copy.
    """

    rows: DataFrame
    quarantine: DataFrame
    seen: DataFrame
    listings: DataFrame
    combined: DataFrame


STAGED_COLUMNS = ["date", "price", "odometer", "year", "car_model", "type", "suburb", "state"]
STAGED_PART = "staged"
SEEN_PART = "seen"


def split_staged(combined: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined raw cards) from the combined staging aggregate, with its columns ``keep``."""
    keep = keep or []
    staged = combined.filter(F.col("part") == F.lit(STAGED_PART))
    rows = staged.filter(F.col("reason").isNull()).select(*STAGED_COLUMNS, *keep)
    quarantine = staged.filter(F.col("reason").isNotNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in RAW_LISTING_COLUMNS], "reason", "n_rows", *keep
    )
    return rows, quarantine


def seen_from(combined: DataFrame) -> DataFrame:
    """Distinct (upper(suburb), state) of raw cards with a suburb, with their first scrape date."""
    return combined.filter(F.col("part") == F.lit(SEEN_PART)).select("suburb", "state", "first_date")


def stage_listings(
    raw: DataFrame,
    on_error: str = "fail",
    aliases: dict[str, str] | None = None,
    trim_model: bool = False,
    n_cards: int | None = None,
) -> StagedListings:
    """Clean raw cards into distinct typed listings.

    ``on_error="fail"`` aborts the job at the first complete card whose date
    or number does not parse (raised inside the tasks, no extra pass over the
    data); ``on_error="quarantine"`` routes such cards, with their raw values
    and the failing field, to ``quarantine`` and keeps going.  ``n_cards``, the number of raw
    cards where it is known, bounds what one task holds.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    cleaned = canonical_text(raw, aliases, trim_model)
    # Parsed ahead, as the reason and the row both use the values.
    parsed = cleaned.withColumns({f"_typed_{c}": value for c, value in _typed_columns().items()})
    typed = {c: F.col(f"_typed_{c}") for c in PARSED_FIELDS}
    with_reason = parsed.withColumn("_complete", is_complete("_raw_")).withColumn(
        "reason", F.when(F.col("_complete"), parse_failure_reason(typed))
    )
    if on_error == "fail":
        failure = F.concat(
            F.lit("listing card does not parse: field "),
            F.col("reason"),
            F.lit(" of card dated "),
            F.coalesce(F.col("_raw_date"), F.lit("NULL")),
            F.lit(", price "),
            F.coalesce(F.col("_raw_price"), F.lit("NULL")),
        )
        with_reason = with_reason.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(failure)))
    good = F.col("reason").isNull()
    complete = with_reason.filter("_complete").select(
        *[F.when(good, typed[c] if c in typed else F.col(c)).alias(c) for c in STAGED_COLUMNS],
        "reason",
        F.when(~good, F.struct(*[F.col(f"_raw_{c}").alias(c) for c in RAW_LISTING_COLUMNS])).alias("_raw"),
    )
    # Few cards are alike, so combining them before the shuffle would only hold each task's whole input in memory.
    keys = complete.columns
    counted = spread_by_keys(complete, keys, n_cards).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    listings = counted.select(
        *STAGED_COLUMNS, "reason", *[F.col("_raw")[c].alias(f"_raw_{c}") for c in RAW_LISTING_COLUMNS], "n_rows", F.lit(STAGED_PART).alias("part"))
    seen = seen_locations(raw)
    combined = listings.unionByName(seen.withColumn("part", F.lit(SEEN_PART)), allowMissingColumns=True)
    rows, quarantine = split_staged(listings)
    return StagedListings(rows, quarantine, seen, listings, combined)


def dedupe_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer entry per exact (suburb, state): the one with the lowest id.

    Written as an aggregate (``min_by``) rather than a ranking window so that
    a suburb repeated many times is combined map-side.
    """
    best = F.min_by(F.struct("id", "latitude", "longitude"), F.col("id"))
    return (
        gazetteer.filter(F.col("id").isNotNull())
        .groupBy("suburb", "state")
        .agg(best.alias("_best"))
        .select("suburb", "state", F.col("_best.id").alias("id"), "_best.latitude", "_best.longitude")
    )


def seen_locations(raw: DataFrame) -> DataFrame:
    """Distinct (upper(suburb), state) of raw cards with a suburb, with the first scrape date (NULL if none can be read).

    The raw suburb is only upper-cased, so spellings in parentheses or with
    leading spaces are kept as they are and match no gazetteer entry.  The least date is taken
    as a date, since for the least of texts Spark would sort all cards.
    """
    return (
        raw.filter(F.col("suburb").isNotNull())
        .groupBy(F.upper("suburb").alias("suburb"), F.col("state"))
        .agg(F.min(scrape_date("date")).cast("string").alias("first_date"))
    )


def geocode(seen: DataFrame, gazetteer_best: DataFrame) -> DataFrame:
    """Inner join of seen (suburb, state) pairs to the deduplicated gazetteer.

    The gazetteer is a fixed reference list whose size does not grow with the
    listings; callers broadcast it after checking its stored size.
    """
    return seen.join(gazetteer_best, ["suburb", "state"], "inner")


def stage_locations(raw: DataFrame, gazetteer_best: DataFrame) -> DataFrame:
    """Geocoded (suburb, state) pairs seen in raw cards, one row per known pair."""
    return geocode(seen_locations(raw), gazetteer_best).select("suburb", "state", "latitude", "longitude")


def gazetteer_coverage(raw: DataFrame, gazetteer_best: DataFrame) -> DataFrame:
    """Per scrape date and state: raw cards with a suburb, and the share that resolve to a gazetteer entry.

    Matching is exactly as geocoding does it (upper-cased raw suburb, state as
    displayed), so the share shows how many cards can reach the location
    dimension.  The gazetteer side is a fixed reference list, broadcast by the
    caller after a size check.
    """
    keyed = gazetteer_best.select("suburb", "state", F.lit(True).alias("_known"))
    cards = raw.filter(F.col("suburb").isNotNull()).select("date", F.upper("suburb").alias("suburb"), "state")
    return (
        cards.join(keyed, ["suburb", "state"], "left")
        .groupBy("date", "state")
        .agg(F.count(F.lit(1)).alias("cards"), F.count_if(F.col("_known").isNotNull()).alias("resolved"))
        .select("date", "state", "cards", "resolved", (F.col("resolved") / F.col("cards")).alias("resolved_share"))
    )
