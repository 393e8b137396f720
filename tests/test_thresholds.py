"""Tests that split thresholds for large training sets match Spark ML's and take few passes over the data to find."""

import re

import pytest
from pyspark.sql import functions as F

from sparkspread.models import trees
from sparkspread.models.settings import MAX_BINS, Tree


@pytest.mark.parametrize(
    "energy", ["double(hash(id))", "pow(1 + pmod(hash(id), 9973), 4)"]
)
def test_balanced_tree_finds_all_spark_ml_split_thresholds(spark, monkeypatch, energy):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        f"{energy} AS a", "id % 3 AS b", "id % 2 AS c"
    )
    original_fit, depths = trees._fit_pipeline, []
    random_label_tree = original_fit(
        df.withColumn("cost", F.rand(1)), ["a"], Tree(max_depth=30)
    ).stages[-1]
    expected = sorted(
        map(float, re.findall(r"<= (\S+)\)", random_label_tree.toDebugString))
    )

    def fit_and_record_depth(*args):
        model = original_fit(*args)
        depths.append(model.stages[-1].depth)
        return model

    monkeypatch.setattr(trees, "_fit_pipeline", fit_and_record_depth)
    assert trees._find_split_thresholds(df, ["a", "b", "c"], 20_000) == {
        "a": expected,
        "b": [0.5, 1.5],
        "c": [0.5],
    }
    assert len(expected) == MAX_BINS - 1 and sum(depths) <= 8
