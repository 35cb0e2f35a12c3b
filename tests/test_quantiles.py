"""Exact quantiles by narrowing histograms against Spark's own ``percentile``."""

import math
import random

import pytest
from pyspark.sql import functions as F

from carlot.operators.quantiles import exact_quantiles

QUANTILES = [0.0, 0.1, 0.5, 0.9, 1.0]


def _same(a, b):
    return (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_equals_percentile_in_every_group(spark):
    pick = random.Random(11)
    rows = [("hot", pick.lognormvariate(0, 3)) for _ in range(3000)]
    rows += [(None, float(pick.randrange(5))) for _ in range(200)] + [("one", 7.5), ("none", None), ("pair", 1.0), ("pair", 2.0)]
    rows += [("wide", v) for v in (-1.7e308, 1.7e308, 0.0, 5e-324, 1e-323, -0.0, 1.0, None)]
    rows += [("odd", v) for v in (float("inf"), float("-inf"), float("nan"), 3.0, 4.0, 4.0, float("inf"))]
    table = spark.createDataFrame(rows, "name string, v double")
    found = {r["name"]: r for r in exact_quantiles(table, "v", QUANTILES, ["name"]).collect()}
    expected = table.groupBy("name").agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, QUANTILES))).alias("q")).collect()
    assert len(found) == len(expected)
    for r in expected:
        mine = found[r["name"]]
        assert mine["n"] == r["n"]
        assert (mine["quantiles"] is None) == (r["q"] is None)
        assert all(map(_same, mine["quantiles"] or [], r["q"] or [])), (r, mine)


@pytest.mark.parametrize("rows, expected", [([(1,), (4,), (None,)], [(2, [2.5])]), ([(None,)], [(0, None)]), ([], [])])
def test_whole_tables(spark, rows, expected):
    table = spark.createDataFrame(rows, "v int")
    assert [tuple(r) for r in exact_quantiles(table, "v", [0.5]).collect()] == expected
