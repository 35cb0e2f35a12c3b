"""Mix sources to target weights with hash-threshold histograms.

Every document gets a fixed pseudo-random position from its id.  A source reaches
its target by taking all its documents a whole number of times and, once more, those
whose position lies below the source's threshold.  Thresholds come from histograms:
sizes are summed per source and position bucket, the bucket where the budget runs out
is split into finer buckets, and only its documents are read again.  Documents are
never sorted, and a larger budget always contains the smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.operators.reshape import ranked
from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
LEVELS, LEVEL_BITS = 3, 10
POSITIONS = 1 << (LEVELS * LEVEL_BITS)


def position(id_col: str):
    """Pseudo-random position of a document in [0, 2**30), the same in every run."""
    return F.xxhash64(id_col).bitwiseAND(POSITIONS - 1)


def word_count(text_col: str):
    """Number of words split at ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_plan(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """How much to take of each source, from rows of ``source``, ``size`` and ``position``.

    Columns: ``source``, ``source_size``, ``target``, ``whole_copies``, ``threshold``.
    Sources in code point order, null last, carry the weights in turn.  A source takes at
    most ``most_copies`` times its size; what it cannot take is shared again by weight.
    """
    shared_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("source_no") - 1, F.lit(len(weights))).cast("int")
    sources = (
        ranked(sources, [F.col("source").asc_nulls_last()], "source_no")
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("most", F.col("source_size") * float(most_copies))
        .checkpoint()
    )
    rate = _fill_rate(sources, total_share)
    plan = (
        sources.withColumn("target", F.least("most", F.col("weight") * rate))
        .withColumn("whole_copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
        .select("source_no", "source", "source_size", "target", "whole_copies", "rest")
        .checkpoint()
    )
    return (
        plan.join(_thresholds(sizes, plan), "source_no", "left")
        .withColumn("threshold", F.coalesce("threshold", F.when(F.col("rest") > 0, POSITIONS).otherwise(0)))
        .select("source", "source_size", "target", "whole_copies", "threshold")
        .checkpoint()
    )


def _fill_rate(sources: DataFrame, total_share: float) -> float:
    """Size per unit of weight at which the targets, held at their limits, use up the whole budget."""
    rate = 0.0
    while True:
        full = F.col("most") < F.col("weight") * rate
        held, weight, total = sources.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.sum("source_size")
        ).first()
        if not weight:
            return rate
        raised = ((total or 0) * total_share - (held or 0.0)) / weight
        if raised <= rate:
            return rate
        rate = raised


def _thresholds(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The position per ``source_no`` below which sizes add up to ``rest``, to within one document."""
    bounds = plan.select("source_no", "source", "rest", F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        fine = POSITIONS.bit_length() - 1 - (level + 1) * LEVEL_BITS
        limits = bounded_broadcast(bounds.select("source_no", F.col("source").alias("of_source"), "rest", "prefix"))
        bucket = F.shiftright("position", fine)
        histogram = (
            sizes.join(limits, F.col("source").eqNullSafe(F.col("of_source")))
            .filter(F.shiftright(bucket, LEVEL_BITS) == F.col("prefix"))
            .groupBy("source_no", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("rest").alias("rest"), F.first("of_source").alias("source"))
        )
        up_to = F.sum("size").over(Window.partitionBy("source_no").orderBy("bucket"))
        bounds = (
            histogram.withColumn("up_to", up_to)
            .filter(F.col("up_to") > F.col("rest"))
            .groupBy("source_no")
            .agg(F.min(F.struct("bucket", (F.col("rest") - F.col("up_to") + F.col("size")).alias("rest"), "size", "source")).alias("b"))
            .select("source_no", "b.source", "b.rest", "b.size", F.col("b.bucket").alias("prefix"))
            .checkpoint()
        )
    nearer_with = (F.col("rest") * 2 > F.col("size")).cast("int")
    return bounds.select("source_no", (F.col("prefix") + nearer_with).alias("threshold"))


def with_copies(docs: DataFrame, plan: DataFrame, source_col: str, at, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each row, without moving the rows.

    The plan has one row per source and is broadcast only when it is small.
    """
    per_source = bounded_broadcast(plan.withColumnRenamed("source", "plan_source"))
    copies = F.least(F.col("whole_copies") + (at < F.col("threshold")).cast("int"), F.lit(most_copies))
    return docs.join(per_source, F.col(source_col).eqNullSafe(F.col("plan_source"))).withColumn("copies", copies)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id``, ``source``, ``size`` in words and ``position`` of every document, stored once."""
    shared_dir(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), position(id_col).alias("position"),
    ).checkpoint()


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """What the mix takes of every document: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Documents of a null source form a source; null and blank texts have size 0.  Rows with
    equal ids share a position and are taken or left together.  Other input columns are
    ignored.  An empty table gives an empty result.
    """
    sizes = document_sizes(docs, id_col, source_col, text_col)
    return with_copies(sizes, mixing_plan(sizes), "source", F.col("position")).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: the input's columns, each row as often as the mix takes it."""
    plan = mixing_plan(document_sizes(docs, id_col, source_col, text_col))
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("row_source"), position(id_col).alias("row_position"))
    taken = with_copies(row, plan, "row_source", F.col("row_position")).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents: weights 3, 1, 2 in turn, 150% of the corpus, at most two copies of a source."""
    return mix_sources(read_table(spark, data_dir, "documents"))
