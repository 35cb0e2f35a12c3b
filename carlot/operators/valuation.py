"""What a listing should cost: a fitted fair price, and the prices asked nearby."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.functions.columns import EARTH_RADIUS_MI, KM_PER_MILE, haversine_miles
from carlot.operators.sizing import bounded_broadcast

VARIANT = ["car_model", "type"]
LISTING = ["year", *VARIANT, "suburb", "state", "price", "odometer"]
PLACE = ["suburb", "state"]
CAR = ["year", "car_model"]


def fair_prices(listings: DataFrame) -> DataFrame:
    """Every listing priced above 0 with its ``fair_price`` and ``price_ratio`` (below 1: cheaper than expected).

    Least squares of the log price on year and odometer, with a constant per variant.  Taking
    each variant's means off first leaves a fit of two numbers, so two grouped aggregates
    replace a model matrix with a column per variant.
    """
    priced = listings.filter("price > 0").select(*LISTING, F.ln("price").alias("_log"))
    means = priced.groupBy(*VARIANT).agg(
        F.avg("_log").alias("_log_mean"), F.avg("year").alias("_year_mean"), F.avg("odometer").alias("_odometer_mean"))
    centred = priced.join(bounded_broadcast(means), VARIANT).withColumns({
        "_y": F.col("year") - F.col("_year_mean"),
        "_o": F.col("odometer") - F.col("_odometer_mean"),
        "_p": F.col("_log") - F.col("_log_mean"),
    })
    per_year, per_km = _slopes(centred)
    fair = F.exp(F.col("_log_mean") + F.col("_y") * per_year + F.col("_o") * per_km)
    return centred.withColumn("fair_price", fair).select(*LISTING, "fair_price", (F.col("price") / F.col("fair_price")).alias("price_ratio"))


def _slopes(centred: DataFrame) -> tuple[float, float]:
    """Least-squares slopes of the centred log price; the smallest ones where several fit equally well."""
    products = {"yy": ("_y", "_y"), "oo": ("_o", "_o"), "yo": ("_y", "_o"), "yp": ("_y", "_p"), "op": ("_o", "_p")}
    s = centred.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in products.items()]).first()
    scale = np.sqrt([s.yy or 1.0, s.oo or 1.0])
    normal = np.array([[s.yy, s.yo], [s.yo, s.oo]]) / np.outer(scale, scale)
    slopes = np.linalg.pinv(normal, rcond=1e-10, hermitian=True) @ (np.array([s.yp, s.op]) / scale) / scale
    return float(slopes[0]), float(slopes[1])


def nearby_locations(locations: DataFrame, max_km: float) -> DataFrame:
    """Pairs of a location (``suburb``, ``state``) and one near it (``near_suburb``, ``near_state``), itself included.

    ``locations`` holds each place once with its ``geolocation``; one without a full point is near
    only itself.  Points are binned into cubes as wide as the distance, in space rather than in
    degrees, so only the neighbouring cubes are compared, at any latitude.
    """
    la, lo = F.radians("geolocation.latitude"), F.radians("geolocation.longitude")
    cubes = EARTH_RADIUS_MI * KM_PER_MILE / (max_km * 1.001)
    placed = locations.filter(F.cos(la + lo).isNotNull() & ~F.isnan(F.cos(la + lo))).select(
        *PLACE, "geolocation", F.floor(F.cos(la) * F.cos(lo) * cubes).alias("x"),
        F.floor(F.cos(la) * F.sin(lo) * cubes).alias("y"), F.floor(F.sin(la) * cubes).alias("z"))
    around = placed
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = placed.select(*[F.col(c).alias(f"near_{c}") for c in (*PLACE, "geolocation")], "x", "y", "z")
    miles = haversine_miles("geolocation.latitude", "geolocation.longitude", "near_geolocation.latitude", "near_geolocation.longitude")
    same = (F.col("suburb") == F.col("near_suburb")) & (F.col("state") == F.col("near_state"))
    pairs = around.join(others, ["x", "y", "z"]).filter(~same & (miles * KM_PER_MILE <= max_km))
    columns = [*PLACE, "near_suburb", "near_state"]
    itself = locations.select(*PLACE, *[F.col(c).alias(f"near_{c}") for c in PLACE])
    return pairs.select(*columns).unionByName(itself)


def nearby_prices(listings: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Per suburb, year and model listed there: mean price within ``max_km`` against the national mean.

    Listings are summed per suburb and car before they meet their neighbourhood, so the join
    grows with places and cars, not with listings.
    """
    levels = listings.groupBy(*PLACE, *CAR).agg(
        F.sum(F.col("price").cast("decimal(28,0)")).alias("_sum"), F.count("price").alias("_n"),
        F.max("avg_price_national").alias("national_mean_price"))
    places = listings.groupBy(*PLACE).agg(F.first("geolocation").alias("geolocation"))
    there = levels.select(*[F.col(c).alias(f"near_{c}") for c in PLACE], *CAR, "_sum", "_n")
    around = nearby_locations(places, max_km).join(there, ["near_suburb", "near_state"]).groupBy(*PLACE, *CAR).agg(
        F.sum("_n").alias("nearby_listings"), (F.sum("_sum").cast("double") / F.sum("_n")).alias("nearby_mean_price"))
    return levels.drop("_sum", "_n").join(around, [*PLACE, *CAR]).select(
        *PLACE, *CAR, "nearby_listings", "nearby_mean_price", "national_mean_price",
        F.try_divide("nearby_mean_price", "national_mean_price").alias("price_ratio"))
