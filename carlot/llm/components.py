"""Connected components of a link table, by randomised neighbour contraction.

Each round every node hooks onto the neighbour (or itself) with the smallest
pseudo-random priority, links are rewritten to the chosen nodes, and loops
vanish.  Priorities change each round, so long chains shrink by a constant
factor and the number of rounds grows with the logarithm of the longest chain.
Only links are shuffled, and every join is a shuffled one: a broadcast would pass
through the driver once per join.  Nothing but an emptiness test reaches the driver.
Each round's tables are stored, so plans and their size estimates do not grow with
the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.session import stored


def component_roots(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Map every linked node to one member of its component: columns ``node``, ``root``.

    Nulls on either side are no links.  Repeated links, loops and both directions
    of a link are allowed.  An empty table gives an empty result.
    """
    edges = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b").distinct(), "links")
    roots = None
    round_no = 0
    while roots is None or not edges.isEmpty():
        hooks = _hooks(edges, round_no)
        if roots is None:
            roots = hooks.withColumnsRenamed({"from": "node", "to": "root"})
        else:
            roots = look_up(roots, "root", hooks).select("node", F.coalesce("to", "root").alias("root"))
        roots = stored(roots, "roots")
        moved = look_up(edges, "a", hooks).withColumnRenamed("to", "a2")
        edges = stored(
            look_up(moved, "b", hooks).withColumnRenamed("to", "b2")
            .filter("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "links",
        )
        round_no += 1
    return roots


def look_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` with the ``to`` that ``table`` gives for ``key`` as its ``from``, NULL if it has none.

    Both sides are shuffled straight into the join, so adaptive execution can split the rows of a
    member that thousands of others point to.
    """
    return rows.join(table.withColumnRenamed("from", key).hint("merge"), key, "left")


def _hooks(edges: DataFrame, round_no: int) -> DataFrame:
    """For each node, the member of its closed neighbourhood with the least priority."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("from"), F.col("b").alias("to")),
        F.struct(F.col("b").alias("from"), F.col("a").alias("to")),
        F.struct(F.col("a").alias("from"), F.col("a").alias("to")),
        F.struct(F.col("b").alias("from"), F.col("b").alias("to")),
    )).alias("e")).select("e.from", "e.to")
    return stored(
        ends.groupBy("from")
        .agg(F.min(F.struct(F.xxhash64(F.lit(round_no), "to").alias("p"), "to")).alias("best"))
        .select("from", F.col("best.to").alias("to")),
        "hooks",
    )
