"""Tests for the linear-chain CRF against brute force, and for held-out accuracy. The insults are made-up words."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from sparkspread.llm import queries
from sparkspread.llm.chain_crf import forward_backward
from sparkspread.llm.toxicity import score_toxicity, train_toxicity
from sparkspread.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ["zworfhead", "zworfy", "zworfling", "quxx", "vjerk"]


@pytest.fixture(scope="module")
def corpus():
    """Return (text, toxicity label) pairs, including many near-duplicates of one toxic text."""
    rng, examples = random.Random(1), []
    for doc_id in range(600):
        words = generate_prose(rng, rng.randrange(20, 200)).split()
        for _ in range(3 * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        examples.append((" ".join(words), int(doc_id % 6 == 0)))
    return examples + [(f"{examples[0][0]} Harmless copy{i}", 1) for i in range(100)]


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(2).normal(0, 2, 12)
    offsets = np.array([0, 0, 7, 8, 12, 12])
    expected_marginals = []
    expected_adjacent_pairs = 0.0
    for doc_scores in np.split(scores, [7, 8]):
        tags = np.array(list(product((0, 1), repeat=len(doc_scores))))
        adjacent_pairs = (tags[:, 1:] & tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ doc_scores + 1.5 * adjacent_pairs)
        expected_marginals += list(weights @ tags / weights.sum())
        expected_adjacent_pairs += weights @ adjacent_pairs / weights.sum()
    actual = forward_backward(scores, offsets, 1.5)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_adjacent_pairs)


def test_very_long_span_does_not_overflow():
    assert forward_backward(np.full(200_000, 50.0), np.array([0, 200_000]), 8.0)[
        0
    ] == pytest.approx(1)


def test_classifies_held_out_documents_correctly_despite_flipped_labels(
    spark, tmp_path, corpus
):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(corpus))
    ]
    labels = [
        (doc_id, None, toxic ^ held_out[doc_id])
        for doc_id, (_, toxic) in enumerate(corpus)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, text) for doc_id, (text, _) in enumerate(corpus)],
        labels=labels,
    )
    rows = queries.toxicity_scores(spark, data_dir).orderBy("doc_id").collect()
    assert [row.held_out for row in rows] == held_out
    assert (
        [row.predicted for row in rows]
        == [toxic for _, toxic in corpus]
        == [row.score >= 0.5 for row in rows]
    )


def test_toxic_spans_for_edge_case_texts_and_unseen_word_forms(spark, corpus):
    labels = [*enumerate(toxic for _, toxic in corpus), (0, 1), (1, None), (None, 1)]
    model = train_toxicity(
        make_texts_df(spark, [text for text, _ in corpus]),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )
    texts = [
        "İ 😀 you (QUXX), vjerk! Said the zworfmonger.",
        f"{EDGE_CASE_TEXTS[-1]} quxx",
        "Harmless",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_texts_df(spark, texts), "toxicity", "toxic_spans"
        ),
        model,
    )
    rows = scored_df.orderBy("doc_id").collect()
    spans = [[row.text[start:end] for start, end in row.toxic_spans] for row in rows]
    assert spans == [
        ["QUXX), vjerk", "zworfmonger"],
        ["quxx"],
        *[[]] * (len(texts) - 2),
    ]
    assert rows[0].toxicity > 0.5 and all(0 <= row.toxicity < 0.5 for row in rows[2:])


def test_scores_are_zero_when_trained_without_toxic_examples(spark):
    documents_df = make_texts_df(spark, ["quxx", None])
    model = train_toxicity(
        documents_df,
        create_small_dataframe(spark, [(0, 0), (1, 0)], "doc_id long, toxic int"),
    )
    assert [row.toxicity for row in score_toxicity(documents_df, model).collect()] == [
        0,
        0,
    ]
