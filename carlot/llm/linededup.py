"""Drop lines that many documents repeat, in DataFrame functions only.

Lines are exploded with their positions and compared by the hash of their normalised text,
so only hashes are shuffled and counted.  A line that occurs less often than the limit cannot
lie in that many documents; these rare lines, most of any corpus, are gone after one combined
count.  Of the rest, the distinct documents per hash decide.  Each text is then put together
again from the positions it keeps.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

MIN_DOCUMENTS = 10
MIN_CHARS = 1
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line):
    """A line as it is compared: without ASCII white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def text_lines(text_col: str):
    """The lines of a text as an array; a null or empty text is one empty line."""
    return F.split(F.coalesce(text_col, F.lit("")), "\n", -1)


def row_key(id_col: str, text_col: str):
    """Names a row by its id and text.  Rows that share it lose the same lines."""
    return F.xxhash64(id_col, text_col)


def common_lines(docs: DataFrame, id_col: str, text_col: str, min_documents: int, min_chars: int) -> DataFrame:
    """Every occurrence of a line that lies in ``min_documents`` documents: ``row``, ``position``."""
    shared_dir(docs.sparkSession)
    document = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    lines = (
        docs.select(row_key(id_col, text_col).alias("row"), document.alias("document"), F.posexplode(text_lines(text_col)).alias("position", "line"))
        .select("row", "document", "position", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("row", "document", "position", F.unhex(F.md5("key")).alias("hash"))
    )
    frequent = lines.groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).select("hash").checkpoint()
    repeated = lines.join(bounded_broadcast(frequent), "hash", "left_semi").checkpoint()
    common = (
        repeated.groupBy("hash", "document").agg(F.lit(1).alias("one"))
        .groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).select("hash").checkpoint()
    )
    return repeated.join(bounded_broadcast(common), "hash", "left_semi").select("row", "position")


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The documents without the lines that at least ``min_documents`` of them hold.

    Lines are equal when they differ only in ASCII white space at their ends and in the case of
    A-Z; lines left with fewer than ``min_chars`` characters stay.  All rows and columns come
    back, the text rebuilt from its other lines (a null one as the empty text), with ``n_lines``
    and ``n_dropped`` added; input columns of these names are replaced.  Rows with equal ids count as one
    document, rows without an id as one per text.  An empty table gives an empty result.
    """
    dropped = common_lines(docs, id_col, text_col, min_documents, min_chars).groupBy("row").agg(F.collect_set("position").alias("dropped"))
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"))
    lost = F.coalesce("dropped", F.array().cast("array<int>"))
    # The one-element array makes Spark split each text once and not once per kept line.
    rebuilt = F.transform(F.array(text_lines("text")), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost), lambda i: F.get(lines, i)), "\n").alias("text")))[0]
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.join(dropped, "row", "left").select("doc", rebuilt.alias("rebuilt"), F.size(lost).cast("long").alias("n_dropped")).select(
        *[F.col("rebuilt.text" if c == text_col else f"doc.`{c}`").alias(c) for c in others], "rebuilt.n_lines", "n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten of them share: line counts and the digest of the text that stays."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
