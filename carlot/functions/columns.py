"""Per-row column builders: URL parts, hash keys, distances, safe arithmetic, time.

Each returns a native ``Column`` expression, so enrichment jobs stay inside
whole-stage code generation.  None depends on the session time zone: times are
derived from epoch microseconds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL schemes removed before a host or path is read.
URL_SCHEMES = ["http://", "https://", "android-app://"]
# Text standing in for NULL fields in a hash key, or '' to hash NULL as empty text.
HASH_NULL_TEXT = ""
# Earth radius in miles and the mile-to-kilometre factor used for distances.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_scheme(url) -> Column:
    """The URL without a leading ``http://``, ``https://`` or ``android-app://``."""
    pattern = "^(" + "|".join(_escape(s) for s in URL_SCHEMES) + ")"
    return F.regexp_replace(_col(url), pattern, "")


def url_host(url) -> Column:
    """Host: the scheme-less URL cut at the first ``/`` or ``?``."""
    return F.regexp_extract(strip_scheme(url), r"^([^/?]*)", 1)


def url_path(url) -> Column:
    """Path without its leading slash or query: after the first ``/``, up to the first ``?``."""
    return F.regexp_extract(strip_scheme(url), r"^[^/]*/([^?]*)", 1)


def url_parameter(url, name: str) -> Column:
    """Value of query parameter ``name`` (after ``?name=`` or ``&name=``, up to ``&``); empty or absent is NULL."""
    value = F.regexp_extract(_col(url), r"[?&]" + _escape(name) + r"=([^&]*)", 1)
    return F.nullif(value, F.lit(""))


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def hash_key(*fields, null_text: str = HASH_NULL_TEXT) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; NULL fields count as ``null_text``."""
    parts = [F.coalesce(_col(f).cast("string"), F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MI) -> Column:
    """Great-circle distance in miles; NULL when any coordinate is NULL."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def safe_add(*fields) -> Column:
    """Left-to-right sum with NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_subtract(*fields) -> Column:
    """Left-to-right difference with NULL counted as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_divide(numerator, denominator) -> Column:
    """Quotient, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def equal_width_bucket(value, low, high, buckets: int) -> Column:
    """Bucket 1..n of [low, high); 0 below the range and n + 1 at or above its top."""
    return F.width_bucket(_col(value), F.lit(low), F.lit(high), F.lit(buckets))


def log_natural(value) -> Column:
    """Natural log, NULL for non-positive input."""
    v = _col(value)
    return F.when(v > 0, F.ln(v))


def random_uniform(seed: int) -> Column:
    """Uniform random number in [0, 1), reproducible for a fixed seed and partitioning."""
    return F.rand(seed)


# Time ---------------------------------------------------------------------------

def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_millis(ms) -> Column:
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def utc_wall_time(ts) -> Column:
    """The instant's UTC wall-clock time as a zone-less timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def local_wall_time(ts, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving applied), zone-less."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, fractions dropped."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def nearest_utc_midnight(ts) -> Column:
    """The UTC midnight nearest the instant; noon rounds up."""
    micros = F.unix_micros(_col(ts)) + F.lit(MICROS_PER_DAY // 2)
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def from_epoch(value, unit: str = "seconds") -> Column:
    """Epoch seconds, milliseconds or microseconds to a timestamp."""
    v = _col(value)
    if unit == "seconds":
        return F.timestamp_seconds(v)
    if unit == "milliseconds":
        return F.timestamp_millis(v)
    if unit == "microseconds":
        return F.timestamp_micros(v)
    raise ValueError("unit must be seconds, milliseconds or microseconds")


def convert_time_zone(ts_ntz, target_zone: str, source_zone: str = "UTC") -> Column:
    """Wall time in ``source_zone`` re-expressed as wall time in ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), _col(ts_ntz))
