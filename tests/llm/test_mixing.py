"""Tests for source mixing: targets are checked against an iterative reference, and blocks against their documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkspread.llm import queries
from sparkspread.llm.mixing import MixSettings, mix_sources, permuted_index, word_count
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus

WEIGHT_COLUMNS = "source string, weight double"


def _reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, [3, 1, 2] * len(sources))), set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sources if source not in capped
        )
        if not (
            over_cap := {
                source
                for source in sources
                if source not in capped and scale * weights[source] > 2 * sizes[source]
            }
        ):
            return {
                source: (
                    2 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sources
            }
        capped |= over_cap


def test_sources_meet_targets_regardless_of_row_order(spark, tmp_path_factory):
    rng = random.Random(1)
    sources = ["big"] * 8 + ["B", "a", "a", "É", "😀", "\uffee", None, None, ""]
    documents = [
        (doc_id, "w " * rng.randrange(400), "en", rng.choice(sources))
        for doc_id in range(600)
    ]
    documents += [
        (700 + offset, text, None, "odd") for offset, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [(800, None, None, "void")]
    forward_result, reversed_result = (
        sorted(
            queries.source_mix(
                spark, write_corpus(tmp_path_factory.mktemp("mix"), documents=rows)
            ).collect()
        )
        for rows in (documents, documents[::-1])
    )
    assert forward_result == reversed_result
    assert [row.size for row in forward_result] == [
        len((text or "").encode().split()) for _, text, *_ in documents
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in forward_result:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = _reference_targets(source_sizes)
    for row in forward_result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_sizes[row.source] - row.target) <= 0.5
        )


def test_blocks_and_documents_contain_same_words(spark):
    rng = random.Random(2)
    texts = [
        " "
        + "\n ".join(f"{row_index}:{position}" for position in range(rng.randrange(40)))
        + "\t"
        for row_index in range(300)
    ]
    rows = [
        (row_index % 100 or None, text, "xyz"[row_index % 3])
        for row_index, text in enumerate(texts)
    ]
    documents_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string"),
        "row",
        "size",
        "taken",
    )
    weights_df = create_small_dataframe(
        spark, [("x", 3.0), ("y", 1.0), ("absent", 5.0)], WEIGHT_COLUMNS
    )
    mix = mix_sources(
        documents_df,
        weights_df,
        word_count("text"),
        MixSettings(volume=0.7, block_tokens=16, shard_blocks=40),
    )

    blocks = mix.blocks().collect()
    mixed_documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert (
        word_counts
        == Counter(word for row in mixed_documents for word in row.text.split())
        and max(word_counts.values()) == 2
    )
    words_per_row = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert_rows_equal(
        mix.taken().select("text", "taken"),
        [(text, words_per_row[row_index]) for row_index, text in enumerate(texts)],
    )
    assert {row.size for row in mixed_documents} == {"clutter"} and any(
        row.text in texts for row in mixed_documents
    )

    assert {block.source for block in blocks} == {"x", "y"} and sum(
        len(block.tokens) != 16 for block in blocks
    ) <= 3
    assert sorted(block.slot for block in blocks if block.shard == 0) == list(range(40))


def test_source_counts_per_shard_are_multinomial(spark):
    documents_df = create_small_dataframe(
        spark, [(1, "x"), (2, "y")], "doc_id long, source string"
    )
    weights_df = create_small_dataframe(spark, [("x", 3.0), ("y", 1.0)], WEIGHT_COLUMNS)
    mix = mix_sources(
        documents_df,
        weights_df,
        F.lit(20_000),
        MixSettings(volume=0.5, block_tokens=1, shard_blocks=40),
    )
    shard_counts_df = (
        mix.pieces.join(mix.rows, "row")
        .filter("source = 'x' AND shard < 480")
        .groupBy("shard")
        .count()
    )
    mean, variance = shard_counts_df.agg(F.avg("count"), F.variance("count")).first()
    assert mean == pytest.approx(40 * 0.75, abs=0.4) and variance == pytest.approx(
        40 * 0.75 * 0.25, rel=0.2
    )


def test_counts_duplicate_rows_separately_and_caps_excess_volume(spark):
    documents_df = create_small_dataframe(
        spark, [(1, "a b c", None)] * 2, "doc_id long, text string, source string"
    )
    weights_df = create_small_dataframe(spark, [(None, 1.0)], WEIGHT_COLUMNS)
    mix = mix_sources(
        documents_df, weights_df, word_count("text"), MixSettings(volume=9)
    )
    assert_rows_equal(mix.documents(), [(1, "a b c", None)] * 4)


def test_indices_are_permuted_differently_for_each_key(spark):
    cases_df = spark.range(1, 40).selectExpr("id AS n", "explode(array(1, 2)) AS key")
    permutation_col = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda index: permuted_index(index, F.col("n"), F.col("key")),
    )
    permutations = {
        (n, key): indices
        for n, key, indices in cases_df.select("n", "key", permutation_col).collect()
    }
    assert all(
        sorted(indices) == list(range(n)) for (n, _), indices in permutations.items()
    )
    assert permutations[39, 1] != permutations[39, 2] != list(range(39))
