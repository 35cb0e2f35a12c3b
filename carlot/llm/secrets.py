"""Secret scan with corpus-wide ownership frequency, in DataFrame functions only.

Three patterns find credentials in every text: assignments to a secret-like name, cloud
access keys and long hexadecimal strings.  A fourth collects other long mixed tokens.  The
hash of each found value is then counted over the corpus: by the repositories and by the
owners that hold it.  A value is a copied example only when many owners hold it in many
different texts; every other one looks live, also when copies of one document spread it.
Pattern matches are always reported, other tokens only when they look live.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

# Kind, pattern, group holding the value, least length of that value.  A shorter match is dropped.
BASE_KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
TOKEN_KIND = ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
KINDS = (*BASE_KINDS, TOKEN_KIND)
# A value is an example from so many owners and repositories on.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 5
SHINGLE_WORDS = 4
SIGNATURES = 3
MASK = "[SECRET]"
LIVE_ROWS = 500_000
RUN = 256


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column) -> Column:
    """Running sums of an array of longs, built run by run so that long arrays stay cheap."""
    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<bigint>"), lambda done, x: F.concat(
            done, F.array(x + F.when(F.size(done) > 0, done[F.size(done) - 1]).otherwise(0))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(RUN))
    runs = F.transform(starts, lambda at: sums(F.slice(numbers, at, RUN)))
    return _bound(runs, lambda parts: _bound(
        sums(F.transform(parts, lambda p: F.coalesce(F.try_element_at(p, F.lit(-1)), F.lit(0).cast("long")))),
        lambda ends: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda x: x + F.when(i > 0, ends[i - 1]).otherwise(0)))),
    ))


def _matches(text: Column, kind: tuple[str, str, int, int]) -> Column:
    """Spans of one kind in a text: ``start``, ``end``, ``rank`` of the kind, ``kind`` and ``value_hash``.

    Positions count code points.  The text between matches and the matches themselves alternate,
    so their lengths add up to the positions.
    """
    name, pattern, group, least = kind
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long")).alias("gap"),
        F.transform(found, lambda x: F.length(x).cast("long")).alias("width"),
        F.transform(values, lambda v: F.struct(
            F.length(v).alias("n"), F.xxhash64(v).alias("hash"),
            (v.rlike("[0-9]") & v.rlike("[A-Za-z]")).alias("mixed"))).alias("value"),
    )
    matched = _bound(pieces, lambda zipped: _bound(
        _running_sums(F.transform(zipped, lambda p: p["gap"] + F.coalesce(p["width"], F.lit(0)))),
        lambda ends: F.transform(zipped, lambda p, i: F.struct(
            (ends[i] - p["width"]).alias("start"), ends[i].alias("end"),
            F.lit([k[0] for k in KINDS].index(name)).alias("rank"), F.lit(name).alias("kind"),
            p["value"]["hash"].alias("value_hash"), p["value"]["n"].alias("n"), p["value"]["mixed"].alias("mixed"))),
    ))
    wanted = F.filter(matched, lambda m: (m["n"] >= least) & (m["mixed"] if kind is TOKEN_KIND else F.lit(True)))
    spans = F.transform(wanted, lambda m: F.struct(m["start"], m["end"], m["rank"], m["kind"], m["value_hash"]))
    none = F.array().cast("array<struct<start: bigint, end: bigint, rank: int, kind: string, value_hash: bigint>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _signatures(text: Column, own: Column) -> Column:
    """Least hashes of a text's word shingles, which near copies mostly share; ``own`` for a text too short to be called a copy."""
    def least(words: Column) -> Column:
        shingles = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, SHINGLE_WORDS)]))
        return _bound(shingles, lambda hashes: F.array(*[
            F.array_min(F.transform(hashes, lambda h, n=n: F.xxhash64(h, F.lit(n)))) for n in range(SIGNATURES)]))

    words = F.transform(F.split(F.trim(text), r"\s+"), lambda w: F.xxhash64(w))
    return _bound(words, lambda w: F.when(F.size(w) >= SHINGLE_WORDS, least(w)).otherwise(F.array_repeat(own, SIGNATURES)))


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """Every document's candidate spans, stored once: ``id``, ``owner``, ``repository``, ``signatures``, ``base``, ``tokens``.

    ``tokens`` leaves out tokens that touch a pattern match.  ``signatures`` tell near copies
    and are null where no pattern matches.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    matching = reduce(or_, [text.rlike(pattern) for _, pattern, *_ in KINDS])
    found = docs.select(
        F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
        F.when(matching, _signatures(text, F.xxhash64(owner_col, repository_col))).alias("signatures"),
        F.array_sort(F.concat(*[_matches(text, kind) for kind in BASE_KINDS])).alias("base"),
        _matches(text, TOKEN_KIND).alias("tokens"),
    ).checkpoint()
    clear = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.withColumn("tokens", clear)


def ownership(found: DataFrame) -> DataFrame:
    """How widely each candidate value is held: ``value_hash``, ``n_repositories``, ``n_owners``.

    A null owner or repository counts as one of its own.  Repositories that hold near copies
    of one text count about once: with shares p of the different texts, ``n_repositories`` is
    1 / sum(p * p).  Counting first per owner and per text keeps a value that fills a third of
    the corpus from gathering in one task.
    """
    held = found.select("owner", "repository", "signatures", _values().alias("value_hash")).groupBy(
        "value_hash", "owner", "repository").agg(F.min("signatures").alias("signatures"))
    owners = held.groupBy("value_hash", "owner").agg(F.lit(1).alias("one")).groupBy("value_hash").agg(F.count("*").alias("n_owners"))
    texts = (
        held.select("value_hash", F.posexplode("signatures").alias("place", "signature"))
        .groupBy("value_hash", "place", "signature").agg(F.count("*").cast("double").alias("n"))
        .groupBy("value_hash", "place").agg((F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))).alias("n"))
        .groupBy("value_hash").agg(F.min("n").alias("n_repositories"))
    )
    return texts.join(owners, "value_hash").select("value_hash", "n_repositories", "n_owners")


def _values() -> Column:
    """One row for each different candidate value of a document."""
    return F.explode(F.array_distinct(F.transform(F.concat("base", "tokens"), lambda s: s["value_hash"])))


def _live_values(found: DataFrame) -> DataFrame:
    """Per document that holds any, the hashes of its live-looking values: ``live_id``, ``live``."""
    examples = ownership(found).filter(
        (F.col("n_owners") >= EXAMPLE_OWNERS) & (F.col("n_repositories") >= EXAMPLE_REPOSITORIES)).select("value_hash").checkpoint()
    held = found.select("id", _values().alias("value_hash")).join(bounded_broadcast(examples), "value_hash", "left_anti")
    return held.groupBy(F.col("id").alias("live_id")).agg(F.collect_set("value_hash").alias("live"))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id"
) -> DataFrame:
    """Secrets of every document.

    Columns: ``id_col``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256`` over the pattern
    matches as ``kind:start:end``, comma-joined; ``spans``, all spans in that form, live-looking
    tokens included; ``n_live``, how many spans hold a live-looking value.  Null and empty texts
    have no spans.  Repeated rows come back repeated; rows with equal ids share what is known to
    be live.  Other input columns are ignored.  An empty table gives an empty result.
    """
    found = candidates(docs, id_col, text_col, owner_col, repository_col)
    rows = found.join(_live_values(found), F.col("id").eqNullSafe(F.col("live_id")), "left").withColumn(
        "live", F.coalesce("live", F.array().cast("array<bigint>")))
    owned = F.filter("tokens", lambda t: F.array_contains("live", t["value_hash"]))
    spans = F.array_sort(F.concat("base", owned))
    return rows.withColumn("spans", spans).select(
        F.col("id").alias(id_col),
        *[_count_of(name).alias(f"n_{name}") for name, *_ in BASE_KINDS],
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: F.array_contains("live", s["value_hash"]))).cast("long").alias("n_live"),
    )


def _count_of(name: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """The documents with every live-looking secret replaced by ``[SECRET]``; all rows and columns stay.

    Widely copied examples stay too, and so does a null text.  Rows with equal ids, null ones
    included, share what is known to be live.
    """
    live = _live_values(candidates(docs, id_col, text_col, owner_col, id_col)).checkpoint()
    text = F.col("text")
    for kind in KINDS:
        text = _masked(text, kind)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(bounded_broadcast(live, LIVE_ROWS), F.col("id").eqNullSafe(F.col("live_id")), "left").select(
        "row", F.when(F.col("live").isNotNull(), text).otherwise(F.col("text")).alias("masked"))
    return marked.select(*[F.col("masked" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def _masked(text: Column, kind: tuple[str, str, int, int]) -> Column:
    """A text with those matches of one kind masked whose value is live."""
    _, pattern, group, _least = kind

    def masked(whole: Column) -> Column:
        pieces = F.arrays_zip(
            F.split(whole, pattern, -1).alias("gap"),
            F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(whole, F.lit(pattern), F.lit(group)).alias("value"))
        return F.array_join(F.transform(pieces, lambda p: F.concat(p["gap"], F.when(
            F.array_contains("live", F.xxhash64(p["value"])), MASK).otherwise(F.coalesce(p["match"], F.lit(""))))), "")

    return _bound(text, masked)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; its source is the owner, the document itself the repository."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
