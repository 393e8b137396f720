"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sparkspread.llm import near_duplicates, queries
from sparkspread.llm.components import merge_components
from sparkspread.llm.minmax_hash import (
    SimilaritySettings,
    meets_similarity_threshold,
    difference_lower_bounds,
    parity_bitmap,
    compute_signatures,
)
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)


def _brute_force_groups(texts, shingle_size):
    tokenized_texts = [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            intersection_size := len(shingle_sets[left] & shingle_sets[right])
        ) and 100 * intersection_size >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            min_label, max_label = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def _make_words(prefix, count, start=0):
    return [f"{prefix}{i}" for i in range(start, start + count)]


def _replace_random_words(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_groups_match_brute_force_for_chains_copies_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    chained_texts = [
        " ".join(_make_words("c", 60, start)) for start in range(0, 100, 5)
    ]
    edited_copies = [
        _replace_random_words(rng, _make_words("a", 80), rng.randrange(4))
        for _ in range(60)
    ]
    extra_edge_cases = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        EDGE_CASE_TEXTS[-1] + " and more",
        None,
        "",
    ]
    texts = [*chained_texts, *edited_copies, *extra_edge_cases, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    result_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert_rows_equal(result_df, _brute_force_groups(texts, 4))


def test_multi_tile_buckets_preserve_edges_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(near_duplicates, "PROPOSALS_PER_LANE", 6)
    rng = random.Random(2)
    borderline_texts = [
        _replace_random_words(rng, _make_words("b", 130), 3) for _ in range(120)
    ]
    suffixes = [_make_words(f"own{i // 2}-", rng.randrange(8, 30)) for i in range(160)]
    texts = [
        *borderline_texts,
        *(" ".join(_make_words("passage", 70) + suffix) for suffix in suffixes),
    ]
    rng.shuffle(texts)
    expected = _brute_force_groups(texts, 5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        near_duplicates.find_near_duplicates(make_texts_df(spark, texts)), expected
    )


def test_deduplicates_rows_and_keeps_null_ids_and_texts(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A b"), (None, "a b"), (8, None), (9, None)]
    documents_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string"),
        "kept",
        "id",
        "n_rows",
    )
    expected = [(*row, *["clutter"] * 3) for row in (rows[0], *rows[3:])]
    assert_rows_equal(near_duplicates.drop_near_duplicates(documents_df), expected)


def test_similarity_threshold_is_inclusive():
    full_text, at_threshold, below_threshold = (
        " ".join(_make_words("w", 4 + num_shingles)) for num_shingles in (100, 80, 79)
    )
    is_similar = meets_similarity_threshold(
        pa.array([full_text, full_text, ""]),
        pa.array([at_threshold, below_threshold, ""]),
        SimilaritySettings(),
    )
    assert is_similar.tolist() == [True, False, False]


def test_minmax_hash_is_unbiased_with_lower_variance_than_equal_length_minhash():
    universes = (
        np.random.default_rng(3).integers(0, 2**63, (4_000, 4)).astype(np.uint64)
    )
    left_signatures, right_signatures = (
        compute_signatures(list(subsets), 64, seed=1)
        for subsets in (universes[:, :3], universes[:, 1:])
    )
    matches = left_signatures == right_signatures
    assert [matches[:, :64].mean(), matches[:, 64:].mean()] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    assert (
        np.hstack((matches[:, :32], matches[:, 64:96])).mean(axis=1).var()
        < 0.8 * matches[:, :64].mean(axis=1).var()
    )


def test_mixed_width_bitmaps_give_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(4).integers(0, 2**63, 700).astype(np.uint64)
    hash_sets = [
        hashes[start:end]
        for start, end in ((0, 1), (0, 120), (9, 135), (0, 500), (40, 560), (0, 700))
    ]
    left_indices, right_indices = np.array(
        list(combinations(range(len(hash_sets)), 2))
    ).T
    bounds = difference_lower_bounds(
        [parity_bitmap(hash_set) for hash_set in hash_sets], left_indices, right_indices
    )
    exact_differences = np.array(
        [
            len(np.setxor1d(hash_sets[left], hash_sets[right]))
            for left, right in zip(left_indices, right_indices)
        ]
    )
    assert (bounds <= exact_differences).all() and bounds[
        (left_indices == 3) & (right_indices == 4)
    ] > 80


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(5).sample(range(60), 60)
    edges_df = create_small_dataframe(
        spark,
        [*zip(path, path[1:]), (71, 70), (70, 71), (80, 80)],
        "one long, other long",
    )
    components_df = merge_components(
        create_small_dataframe(spark, [(99, 71)], "id long, component long"), edges_df
    )
    assert_rows_equal(
        components_df, [*((node_id, 0) for node_id in range(1, 60)), (71, 70), (99, 70)]
    )
