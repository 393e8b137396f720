"""Test that shards preserve per-tree sampling masks and the generated code is small enough to JIT-compile."""

import re

import numpy as np
from pyspark.sql import functions as F

from sparkspread.models import ensembles, search

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_HUGE_METHOD_LIMIT = 8_000


def test_shards_preserve_100_sampling_masks_within_jit_method_limit(
    spark, monkeypatch, capsys
):
    input_df = spark.range(0, 3_000, 1, 3).selectExpr(
        "id AS row_id", "id % 7 AS a", "id AS cost", "1 AS fold_no"
    )
    masks = [F.rand(seed) < 0.7 for seed in range(100)]
    materialize = search.materialize

    def explain_and_materialize(df):
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr(search, "materialize", explain_and_materialize)
    actual = np.full((3_000, 100), -1)
    for shard in search._shards(
        input_df, ["row_id"], {"a": list(range(6))}, 4, masks
    ).collect():
        actual[shard.costs.astype(int)] = np.transpose(
            [ensembles._compute_sample_counts(shard, i, 0.7) for i in range(100)]
        )
    assert np.array_equal(actual, input_df.select(*masks).collect())
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT
