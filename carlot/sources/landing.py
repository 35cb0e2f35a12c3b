"""Loading delivered snapshot files (one row per text line) into raw listing rows.

Lines are parsed with Spark's native JSON functions, so loading runs in the JVM.  A redelivered file replaces its earlier delivery: only lines of
the latest delivery of each file count.  The latest delivery is found with a
grouped maximum per file joined back, so no file's lines are ranked in one
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.columns import utc_date_of_millis
from carlot.schemas import RAW_LISTING_COLUMNS
from carlot.storage import Warehouse

# Snapshot date inside a delivered file name (listings-yyyy-MM-dd-sNNN.json).
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A number outside strings, after everything since the number before it.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'
_BLANK_LINE = r"(?U)^\s*$"


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, one row per (file_name, line_no).

    Rows equal in (file_name, line_no, received_ms) are copies of one line.
    """
    latest = lines.groupBy("file_name").agg(F.max("received_ms").alias("received_ms"))
    return lines.join(latest, ["file_name", "received_ms"], "left_semi").dropDuplicates(["file_name", "line_no"])


def snapshot_date(file_name) -> F.Column:
    return F.try_to_date(F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def json_object(line) -> F.Column:
    """The fields of a line that is one whole JSON object, as a map of texts; NULL for any other line.

    The parser ignores text after the first value, so the line must also parse as the only
    content of an array and of an object: no text after an object fits into both.  Of a
    repeated key, the last value counts.
    """
    in_object = F.from_json(F.concat(F.lit('{"_":'), line, F.lit("}")), "_ map<string,string>", _STRICT_JSON)["_"]
    in_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", _STRICT_JSON)
    return F.when(F.get(in_array, F.lit(0)).isNotNull(), in_object)


def exact_texts(line) -> F.Column:
    """The fields of a JSON object with every number as the line writes it (``1.50``, ``1e5``).

    The parser reformats numbers, so they are put in quotes first.
    """
    return F.from_json(F.regexp_replace(line, _NUMBER, '$1"$2"'), "map<string,string>", _STRICT_JSON)


def field_text(plain, exact, name: str) -> F.Column:
    """A field as text.  Objects and arrays come from ``plain``, where the numbers in them have no quotes."""
    def last(fields) -> F.Column:
        return F.try_element_at(F.filter(F.map_entries(fields), lambda e: e["key"] == name), F.lit(-1))["value"]

    return F.when(last(plain).rlike(r"^[\[{]"), last(plain)).otherwise(last(exact))


@dataclass
class LoadedLines:
    """Parsed rows and quarantined lines, both selected from ``parsed``.

    ``parsed`` holds every non-blank line once, with its fields and a
    ``malformed`` flag; materialise it once when both outputs are written.
    """

    rows: DataFrame
    quarantine: DataFrame
    parsed: DataFrame


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from parsed lines."""
    rows = parsed.filter(~F.col("malformed")).select("file_name", "line_no", *RAW_LISTING_COLUMNS)
    quarantine = parsed.filter(F.col("malformed")).select("file_name", "line_no", "line", F.lit("malformed").alias("reason"))
    return rows, quarantine


def parse_lines(lines: DataFrame, on_error: str = "quarantine") -> LoadedLines:
    """Parse non-blank lines into the eight raw fields as text.

    A JSON string keeps its exact characters (escapes decoded), a number
    becomes its JSON text, null or a missing key gives NULL and unknown keys
    are ignored.  A line that is not a JSON object is quarantined, or fails
    the job when ``on_error="fail"``.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    kept = lines.filter(~F.col("line").rlike(_BLANK_LINE))
    # An array of one, as filters on the fields would otherwise be evaluated before it, parsing the line again for each use.
    fields = F.struct(json_object(F.col("line")).alias("plain"), exact_texts(F.col("line")).alias("exact"))
    parses = kept.select("file_name", "line_no", "line", F.explode(F.array(fields)).alias("_fields"))
    checked = parses.withColumn("_plain", F.col("_fields.plain")).withColumn("_valid", F.col("_plain").isNotNull())
    if on_error == "fail":
        message = F.concat(F.lit("malformed line "), F.col("line_no").cast("string"), F.lit(" in "), F.col("file_name"))
        checked = checked.filter(F.when(F.col("_valid"), F.lit(True)).otherwise(F.raise_error(message)))
    parsed = checked.withColumn("_exact", F.when(F.col("_valid"), F.col("_fields.exact"))).select(
        "file_name",
        "line_no",
        "line",
        (~F.col("_valid")).alias("malformed"),
        *[field_text(F.col("_plain"), F.col("_exact"), c).alias(c) for c in RAW_LISTING_COLUMNS],
    )
    rows, quarantine = split_parsed(parsed)
    return LoadedLines(rows, quarantine, parsed)


def load_landing_files(lines: DataFrame, on_error: str = "quarantine") -> LoadedLines:
    """Latest deliveries parsed into raw listing rows with (file_name, line_no)."""
    return parse_lines(latest_deliveries(lines), on_error)


def land_raw_listings(wh: Warehouse, loaded: DataFrame, table: str = "listings_raw") -> DataFrame:
    """Write parsed rows into the raw table, replacing only the snapshot dates present."""
    with_day = loaded.withColumn("snapshot_date", F.date_format(snapshot_date("file_name"), "yyyy-MM-dd"))
    # Gather each date's rows into few tasks (split again when one date is large).
    return wh.replace_partitions(with_day.hint("rebalance", "snapshot_date"), table, ["snapshot_date"])


def matching_files(lines: DataFrame, pattern: str, exclude: str | None = None) -> DataFrame:
    """All rows of files whose name matches a case-insensitive LIKE pattern (minus an exclude pattern)."""
    out = lines.filter(F.col("file_name").ilike(pattern))
    if exclude:
        out = out.filter(~F.col("file_name").ilike(exclude))
    return out


def delivery_report(lines: DataFrame) -> DataFrame:
    """Arrival and lateness of every delivery of every file.

    One row per (file_name, received_ms) with its line count; a delivery is a
    redelivery when an earlier one of the same file exists.  The window runs
    over one row per delivery.
    """
    deliveries = lines.groupBy("file_name", "received_ms").agg(F.count(F.lit(1)).alias("lines"))
    first = F.min("received_ms").over(Window.partitionBy("file_name"))
    day = snapshot_date("file_name")
    return deliveries.select(
        "file_name",
        "received_ms",
        day.alias("snapshot_date"),
        F.timestamp_millis(F.col("received_ms")).alias("received_at"),
        F.datediff(utc_date_of_millis("received_ms"), day).cast("int").alias("days_late"),
        "lines",
        (F.col("received_ms") > first).alias("redelivery"),
    )
