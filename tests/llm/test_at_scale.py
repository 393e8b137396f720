"""Tests for scalability properties and for correctness after executor loss."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sparkspread.llm import near_duplicates, queries
from sparkspread.llm.salting import join_salted, salt_bitmask
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_prose, make_texts_df, write_corpus
from tests.test_lost_executors import losing_shuffle_output


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(1)
    texts = [generate_prose(rng, 120) for _ in range(100)]
    documents = [
        (doc_id, f"{rng.choice(texts)} {doc_id % 3}", "en", "ab"[doc_id % 2])
        for doc_id in range(300)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)


def _executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [queries.token_digests, queries.secret_findings, queries.toxicity_scores]
)
def test_text_jobs_use_single_python_pass_without_shuffle(spark, corpus_dir, job):
    plan = _executed_plan(job(spark, corpus_dir))
    assert (
        plan.count("over_portions(") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_source_mix_avoids_python_udfs_and_cross_joins(spark, corpus_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        _executed_plan(queries.source_mix(spark, corpus_dir)),
    )


def test_comparison_count_is_linear_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(2)
    candidate_counts = []
    original_confirm = near_duplicates._confirm
    base_text = generate_prose(rng, 150)
    shared_passage = generate_prose(rng, 80)
    texts = [
        *(f"{base_text} {i}" for i in range(1_500)),
        *(f"{shared_passage} {generate_prose(rng, 40)}" for _ in range(1_500)),
    ]

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert (
        near_duplicates.find_near_duplicates(make_texts_df(spark, texts))
        .where("kept")
        .count()
        == 1 + 1_500
    )
    assert sum(candidate_counts) < 1_600


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(2_000).withColumn("key", F.least("id", F.lit(1)))
    joined_df = join_salted(
        skewed_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("n"), salt_bitmask("id")),
        "key",
        "id",
    )
    partition_sizes = (
        joined_df.where("n = 1999")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == 1_999 and partition_sizes.max() < 600


@pytest.mark.parametrize("job", [queries.near_duplicate_groups, queries.source_mix])
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, job):
    baseline_rows = job(spark, corpus_dir).collect()
    with losing_shuffle_output(spark):
        assert_rows_equal(job(spark, corpus_dir), baseline_rows)
