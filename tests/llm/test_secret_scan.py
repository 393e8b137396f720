"""Tests for known secret patterns, randomness tests and false discovery rate control. All credentials are fake."""

import hashlib
import random

import numpy as np
import pytest

from sparkspread.llm import queries
from sparkspread.llm.randomness import ALPHABETS, combine_p_values, run_randomness_tests
from sparkspread.llm.secret_scan import (
    THRESHOLDS,
    calibrate_thresholds,
    choose_threshold,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)


def _run_battery_on_tokens(*tokens):
    return run_randomness_tests(
        np.frombuffer("".join(tokens).encode(), np.uint8),
        np.array([len(token) for token in tokens]),
    )


def _random_token(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_tokens_have_correct_encoding_and_near_uniform_p_values(encoding):
    rng = random.Random(1)
    assert (
        list(ALPHABETS)[_run_battery_on_tokens(_random_token(rng, encoding, 500))[0][0]]
        == encoding
    )
    p_values = combine_p_values(
        _run_battery_on_tokens(
            *(_random_token(rng, encoding, 32) for _ in range(3_000))
        )[1]
    )
    assert (p_values < 0.5).mean() == pytest.approx(0.5, abs=0.08) and (
        p_values < THRESHOLDS[0]
    ).mean() < 0.01


@pytest.mark.parametrize(
    "token, test",
    [
        ("a3" * 8 + "3a" * 8, "symbols"),
        ("TheQuickBrownFoxJumpsOverALazyDogAgain", "symbol_groups"),
        ("08192a3b4c5d6e7f" * 2, "runs"),
        ("0123456789abcdeffedcba9876543210", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert _run_battery_on_tokens(token)[1][test][0] < 0.001


def test_threshold_increases_when_non_random_tokens_dominate_stratum():
    random_counts = 1_000 * np.diff([0, *THRESHOLDS, 1])
    non_random_counts = np.array([50_000, 900, 400, 200, 90, 10, 0, 0, 0, 0, 0])
    assert (
        choose_threshold(random_counts, 0.05)
        == choose_threshold(np.eye(11)[4], 0.05)
        == THRESHOLDS[0]
    )
    assert choose_threshold(random_counts + non_random_counts, 0.05) == 0.02
    assert choose_threshold(non_random_counts, 0.05) == 0.1


def test_detects_secrets_among_many_identifiers(spark):
    rng = random.Random(2)
    secrets = [
        _random_token(rng, encoding, length)
        for encoding in ALPHABETS
        for length in (22, 32, 44) * 8
    ]
    identifiers = [
        "".join(map(str.capitalize, rng.sample(VOCABULARY, rng.randrange(4, 9))))
        for _ in range(5_000)
    ]
    scanned_rows = scan_secrets(
        make_texts_df(spark, [f"é 😀 {token}, ok" for token in secrets + identifiers])
    ).collect()
    flagged_rows = [row for row in scanned_rows if row.spans]
    assert sum(row.doc_id < len(secrets) for row in flagged_rows) > 0.9 * max(
        len(secrets), len(flagged_rows)
    )
    assert {row.redacted for row in flagged_rows} == {
        "é 😀 [RANDOM], ok",
        "é 😀 [HEX], ok",
    }


def test_detects_keys_in_paths_and_after_prefixes(spark):
    # These keys are fake test data.
    keys_by_template = {
        "é https://x.com/api-keys/{} ok": "q8Zr2LmX0vTn5Wb7KcY3hJd9RfA1sGe6",
        "sk_live_{}": "k3x9a0qz7m2vd8r1t5ybe6wn4hc0uj7f",
        "x.com/api-keys/{}/read_only": "q8Zr2LmX0v-n5Wb7KcY3h_d9RfA1sGe6",
        "sk_test_{}": "q8Zr2LmX0v+n5Wb7KcY3h/d9RfA1sGe6",
        "{}": "q8Zr2LmX0vTn5Wb7Kc-Y3hJd9RfA1sGe6uP4o",
    }
    scanned_df = scan_secrets(
        make_texts_df(
            spark, [template.format(key) for template, key in keys_by_template.items()]
        )
    ).orderBy("doc_id")
    assert [(row.redacted, len(row.spans)) for row in scanned_df.collect()] == [
        (template.format("[RANDOM]"), 1) for template in keys_by_template
    ]


def test_token_segments_use_same_strata_as_whole_tokens(spark):
    rng = random.Random(3)
    tokens = np.array([_random_token(rng, "base62", 32) for _ in range(5_000)])
    low_p_value_tokens = tokens[
        combine_p_values(_run_battery_on_tokens(*tokens)[1]) < 0.05
    ].tolist()
    standalone_thresholds, path_thresholds = (
        calibrate_thresholds(
            make_texts_df(spark, [prefix + token for token in low_p_value_tokens])
        ).reshape(len(ALPHABETS), -1)
        for prefix in ("", "x.com/user-guide/")
    )
    base62_index = list(ALPHABETS).index("base62")
    assert (
        standalone_thresholds[base62_index].max() > THRESHOLDS[0]
        and path_thresholds[base62_index].tolist()
        == standalone_thresholds[base62_index].tolist()
    )


def test_edge_case_texts_are_unchanged_and_tokens_do_not_span_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "q8Zr2LmX0v", "Tn5Wb7KcY3", "internationalization"]
    scanned_df = scan_secrets(
        with_conflicting_columns(
            make_texts_df(spark, texts).coalesce(1), "spans", "redacted", "tokens"
        )
    )
    assert [
        (row.spans, row.redacted) for row in scanned_df.orderBy("doc_id").collect()
    ] == [([], text) for text in texts]


def test_pattern_matches_are_sorted_by_start_offset(spark, tmp_path):
    expected = {
        "é AKIA"
        + "A" * 16
        + ' API_key" = "'
        + "a" * 24: (1, 1, 1, "access:2:22,assign:23:59,hex:35:59"),
        "token=short AKIA"
        + "A" * 15
        + " "
        + "a" * 23
        + " to\u212aen=abcdefg": (0, 0, 0, ""),
        "secret:token = abcdefg": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    data_dir = write_corpus(tmp_path, documents=list(enumerate(expected)) * 2)
    findings = sorted(queries.secret_findings(spark, data_dir).collect())
    assert findings[::2] == findings[1::2]
    for row, (*counts, formatted_spans) in zip(
        findings[::2], expected.values(), strict=True
    ):
        assert row[1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
