"""Tests for PII patterns against reference regexes, and for the skip-chain CRF. All personal data is synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sparkspread.llm import queries, skip_chain
from sparkspread.llm.entity_examples import generate_synthetic_examples
from sparkspread.llm.entity_tagger import fit_tagger, tag_entities
from sparkspread.llm.personal_data import PII_PATTERNS, find_personal_data
from sparkspread.llm.skip_chain import Graph, SkipChainCrf, marginals
from sparkspread.llm.spans import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

SAMPLE_LETTER = "We met Dr. Alice Vance in Berlin. Later Vance said that Berlin was nice, and we thanked Vance's team."


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    return fit_tagger(
        generate_synthetic_examples(
            [generate_prose(rng, 200) for _ in range(400)], 1_200
        )
    )


def _reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in patterns.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def _extract_entities(text, tagger):
    return [
        (kind, text[start:end])
        for kind, start, end in tag_entities(pa.array([text]), tagger).get(0, [])
    ]


def test_pii_patterns_match_reference_regexes():
    rng = random.Random(2)
    fragments = [
        "a",
        "@b.c",
        "@",
        ".",
        ".1",
        "256",
        "007",
        "1.2.3",
        "4111 1111-1111 1111",
        "+1 (555) 010",
        " ",
        "-",
        "😀",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    expected = [_reference_spans(text) for text in texts]
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4
    assert find_pattern_spans(pa.array(texts), PII_PATTERNS) == expected


def test_pii_patterns_handle_very_long_digit_sequence():
    assert find_pattern_spans(
        pa.array(["1" * 10**6 + " a@b.c,1.1.1.1"]), PII_PATTERNS
    ) == [[("email", 10**6 + 1, 10**6 + 6), ("ip", 10**6 + 7, 10**6 + 14)]]


@pytest.mark.parametrize(
    "skips, tolerance",
    [([[2], [3]], 0.005), ([[0, 2], [4, 3]], 0.03)],
    ids=["tree", "loop"],
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(3)
    model = SkipChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)))
    graph = Graph(
        np.arange(5)[None], (np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips))
    )
    unnormalised_marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            potential[labels[edges[0]], labels[edges[1]]].sum()
            for potential, edges in zip(model.potentials, graph.edges)
        )
        unnormalised_marginals[labels, range(5)] += np.exp(
            model.weights[labels, range(5)].sum() + pairwise_score
        )
    assert marginals(model, graph) == pytest.approx(
        unnormalised_marginals / unnormalised_marginals.sum(axis=0), abs=tolerance
    )


def test_tagging_mentions_without_cues_requires_skip_edges(tagger):
    assert _extract_entities(SAMPLE_LETTER, tagger) == [
        ("person", "Alice Vance"),
        ("person", "Vance"),
        ("person", "Vance"),
    ]
    assert _extract_entities(SAMPLE_LETTER.partition("Berlin.")[2], tagger) == []
    linear_chain_crf = replace(
        tagger.field,
        potentials=tagger.field.potentials * np.array([1, 0])[:, None, None],
    )
    assert _extract_entities(
        SAMPLE_LETTER, replace(tagger, field=linear_chain_crf)
    ) == [("person", "Alice Vance")]


@pytest.mark.parametrize("repeats", [1_000, 50_000])
def test_single_cue_propagates_to_all_earlier_and_later_mentions(tagger, repeats):
    text_without_cues = "and then Vance said that it was so. " * repeats
    entities = _extract_entities(
        f"{text_without_cues}We met Dr. Vance in the hall, {text_without_cues}", tagger
    )
    assert len(entities) == 2 * repeats + 1 and set(entities) == {("person", "Vance")}


def test_tags_consecutive_mentions_of_same_name(tagger):
    entities = _extract_entities(
        "We met Dr. Vance and called: Vance, Vance, Vance, come here.", tagger
    )
    assert entities == [("person", "Vance")] * 4


@pytest.mark.parametrize("kind", [0, 1], ids=["chain", "skip"])
def test_single_sweep_computes_exact_marginals_on_disjoint_paths(monkeypatch, kind):
    monkeypatch.setattr(skip_chain, "MAX_SWEEPS", 1)
    rng = np.random.default_rng(6)
    edges = [np.zeros((2, 0), int)] * 2
    model = SkipChainCrf(rng.normal(size=(3, 9)), 2 * rng.normal(size=(2, 3, 3)))
    sources, targets = edges[kind] = np.array(
        [[0, 2, 4, 1, 3, 5, 7], [2, 4, 6, 3, 5, 7, 8]]
    )
    labels = np.array(list(product(range(3), repeat=9)))
    pairwise_scores = model.potentials[kind][
        labels[:, sources], labels[:, targets]
    ].sum(axis=1)
    sequence_weights = np.exp(
        model.weights[labels, range(9)].sum(axis=1) + pairwise_scores
    )
    if kind:
        sequence_weights /= np.where(
            labels[:, sources] == labels[:, targets], 1, [3, 3, 3, 4, 4, 4, 4]
        ).prod(axis=1)
    exact_marginals = (
        np.array([sequence_weights @ (labels == label) for label in range(3)])
        / sequence_weights.sum()
    )
    assert marginals(model, Graph(np.arange(9)[None], tuple(edges))) == pytest.approx(
        exact_marginals
    )


def test_cues_do_not_leak_across_documents(tagger):
    assert list(
        tag_entities(
            pa.array(["Ask Mrs Okafor or Mrs", "Okafor is far from Okafor."]), tagger
        )
    ) == [0]


def test_detects_unseen_entities_without_tagging_plain_prose(tagger):
    rng = random.Random(4)
    examples = generate_synthetic_examples(
        [generate_prose(rng, 300) for _ in range(300)], 300, seed=5
    )
    predicted = {
        (row_index, *span)
        for row_index, spans in tag_entities(
            pa.array(dict(examples).keys()), tagger
        ).items()
        for span in spans
    }
    expected = {
        (row_index, *span)
        for row_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    assert len(predicted & expected) > 0.85 * max(len(predicted), len(expected))
    assert all(examples[row_index][1] for row_index, *_ in predicted)


def test_handles_edge_case_texts_and_conflicting_columns(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "Señor Ávila: a@b.es, SSN 123-45-6789",
        f"{EDGE_CASE_TEXTS[-1]} Mrs Okafor",
    ]
    result_df = find_personal_data(
        with_conflicting_columns(make_texts_df(spark, texts), "spans", "redacted"),
        tagger,
    ).orderBy("doc_id")
    expected = [
        *EDGE_CASE_TEXTS,
        "Señor [PERSON]: [EMAIL], SSN [NUMBER]",
        f"{EDGE_CASE_TEXTS[-1]} Mrs [PERSON]",
    ]
    assert [row.redacted for row in result_df.collect()] == expected


def test_summary_separates_pattern_matches_from_entities(spark, tmp_path):
    documents = [(1, "😀 10.0.0.1 a@b.co Dr. Vance")] * 2 + [(2, None)]
    first_row, duplicate_row, null_text_row = sorted(
        queries.personal_data_findings(
            spark, write_corpus(tmp_path, documents=documents)
        ).collect()
    )
    pattern_spans = "email:11:17,ip:2:10"
    assert (
        first_row
        == duplicate_row
        == (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},person:22:27",
        )
    )
    assert null_text_row == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
