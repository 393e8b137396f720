"""Secret detection using regex patterns for known credential formats and randomness tests for the rest.

Every long token is scored with the tests in `randomness`. Thresholds are calibrated over the whole corpus,
separately for each encoding and length bin, because the tests have much less power on short tokens than on long
ones. Within each stratum, p-values are uniform for random tokens and near 0 for the others. The count of p-values
above 0.5 therefore estimates the number of random tokens (Storey, 2002), and hence the share of false positives
above any threshold. The lowest threshold that meets the target false discovery rate is chosen.

Keys often appear in a path or after a prefix, so long segments of a run are also scored as tokens, in the same strata.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from sparkspread.llm.randomness import ALPHABETS, combine_p_values, run_randomness_tests
from sparkspread.llm.spans import (
    Pattern,
    Span,
    find_pattern_spans,
    filter_uncovered_spans,
    with_spans,
)
from sparkspread.llm.words import map_texts, utf8_bytes

# Known credential formats: assignments to a sensitive name, access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        hint=_ASSIGNMENT_PATTERN,
        accept=lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Pattern("hex", r"[0-9a-f]{24,}", hint=r"[0-9a-f]{24}"),
)
RANDOM_KIND = "random"

# Minimum token length of each bin.
LENGTH_BINS = np.array([16, 20, 24, 32, 48, 64, 128])
# Candidate p-value thresholds. Tokens above the highest one are assumed to be random.
THRESHOLDS = np.array([0.001, 0.003, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5])
N_STRATA = len(ALPHABETS) * len(LENGTH_BINS)

TOKEN_BATCH_SIZE = 10_000

_SMALL, _CAPITAL, _DIGIT, _SIGN = 1, 2, 4, 8
_CLASS_MEMBERS = {
    _SMALL: ascii_lowercase,
    _CAPITAL: ascii_uppercase,
    _DIGIT: digits,
    _SIGN: "+/-_",
}
_BYTE_TO_CLASS = bytes(
    sum(flag for flag, members in _CLASS_MEMBERS.items() if chr(byte) in members)
    for byte in range(256)
)

# Long segments of a run, delimited by any punctuation or only by punctuation absent from a base64 or base64url key.
_SEGMENT_PATTERNS = [
    re.compile(b"[^%b]{%d,}" % (delimiters, LENGTH_BINS[0]))
    for delimiters in (b"+/_-", b"/_-", b"_-", b"+/")
]
_PLAIN_WORDS = re.compile(rb"(?:[a-z]{2,}[+/_-])*")


@dataclass(frozen=True)
class _ScoredTokens:
    """Scored tokens in text order. Positions are byte offsets into the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    strata: np.ndarray
    p_values: np.ndarray


def _find_long_runs(
    char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of long runs of encoding symbols. Runs never cross text boundaries."""
    is_symbol = char_classes > 0
    continues_run = np.concatenate(([False], is_symbol[1:] & is_symbol[:-1], [False]))
    continues_run[offsets] = False
    starts, inclusive_ends = (
        np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
    )
    long_enough = inclusive_ends - starts + 1 >= LENGTH_BINS[0]
    return starts[long_enough], (inclusive_ends - starts + 1)[long_enough]


def _filter_mixed_class_runs(
    char_classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep runs that mix at least two of lowercase, uppercase and digits, ignoring the first character."""
    class_flags = np.bitwise_or.reduceat(
        char_classes[concat_ranges(starts + 1, lengths - 1)],
        lengths_to_offsets(lengths - 1)[:-1],
    )
    is_mixed = np.bitwise_count(class_flags & (_SMALL | _CAPITAL | _DIGIT)) >= 2
    return starts[is_mixed], lengths[is_mixed]


def _add_run_segments(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return starts and lengths of the runs and their long segments (trimmed of plain words), sorted by start."""
    candidates = set(zip(starts.tolist(), lengths.tolist()))
    for start, length in list(candidates):
        for seg_start, seg_end in {
            match.span()
            for pattern in _SEGMENT_PATTERNS
            for match in pattern.finditer(text, start, start + length)
        }:
            seg_start = _PLAIN_WORDS.match(text, seg_start, seg_end).end()
            seg_end -= _PLAIN_WORDS.match(text[seg_start:seg_end][::-1]).end()
            if seg_end - seg_start >= LENGTH_BINS[0]:
                candidates.add((seg_start, seg_end - seg_start))
    return np.array(sorted(candidates), np.int64).reshape(-1, 2).T


def _score_candidate_tokens(data: np.ndarray, offsets: np.ndarray) -> _ScoredTokens:
    """Run the randomness tests on every long run or segment that mixes character classes."""
    text = data.tobytes()
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    runs = _filter_mixed_class_runs(
        char_classes, *_find_long_runs(char_classes, offsets)
    )
    starts, lengths = _filter_mixed_class_runs(
        char_classes, *_add_run_segments(text, *runs)
    )
    encodings = np.zeros(len(starts), np.int64)
    p_values = np.zeros(len(starts))
    for batch in (
        slice(i, i + TOKEN_BATCH_SIZE) for i in range(0, len(starts), TOKEN_BATCH_SIZE)
    ):
        encodings[batch], test_p_values = run_randomness_tests(
            data[concat_ranges(starts[batch], lengths[batch])], lengths[batch]
        )
        p_values[batch] = combine_p_values(test_p_values)
    strata = (
        encodings * len(LENGTH_BINS)
        + np.searchsorted(LENGTH_BINS, lengths, "right")
        - 1
    )
    return _ScoredTokens(starts, starts + lengths, strata, p_values)


def _bin_tokens(texts: pa.Array) -> pa.Array:
    """Return the fingerprint, stratum and grade (number of thresholds met) of each candidate token, per text."""
    data, offsets = utf8_bytes(texts)
    tokens = _score_candidate_tokens(data, offsets)
    fingerprints = [
        xxhash.xxh3_64_intdigest(data[start:end]) >> 1
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    columns = [
        pa.array(fingerprints, pa.int64()),
        tokens.strata,
        np.searchsorted(THRESHOLDS, tokens.p_values, "right"),
    ]
    binned = pa.StructArray.from_arrays(columns, ["fingerprint", "stratum", "grade"])
    return to_list_array(np.searchsorted(tokens.starts, offsets), binned)


def choose_threshold(counts: np.ndarray, false_discovery_rate: float) -> float:
    """Choose the threshold for a stratum in which `counts[g]` tokens meet exactly `g` of the `THRESHOLDS`.

    The count of p-values of at least 0.5 is padded by two standard errors, plus up to one token when most tokens
    pass, so that sampling noise does not hide the secrets in a small stratum.
    """
    n_passing = np.cumsum(counts[::-1])[::-1][1:]
    n_upper_half = (
        n_passing[-1] + 2 * np.sqrt(n_passing[-1]) + n_passing[0] / max(counts.sum(), 1)
    )
    estimated_random = n_upper_half * (1 - THRESHOLDS) / (1 - THRESHOLDS[-1])
    return float(
        THRESHOLDS[
            np.argmax(n_passing - estimated_random <= false_discovery_rate * n_passing)
        ]
    )


def calibrate_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.05, text_column: str = "text"
) -> np.ndarray:
    """Compute each stratum's threshold from the corpus's distinct tokens. Only a small histogram is collected."""
    binned = map_texts(
        _bin_tokens,
        text_column,
        "array<struct<fingerprint: long, stratum: long, grade: long>>",
    )
    tokens = (
        documents.select(binned.alias("tokens")).select(F.inline("tokens")).distinct()
    )
    histogram = np.zeros((N_STRATA, len(THRESHOLDS) + 1))
    for stratum, grade, count in tokens.groupBy("stratum", "grade").count().collect():
        histogram[stratum, grade] = count
    return np.array(
        [choose_threshold(counts, false_discovery_rate) for counts in histogram]
    )


def _find_random_spans(
    texts: pa.Array, thresholds: np.ndarray
) -> dict[int, list[Span]]:
    data, offsets = utf8_bytes(texts)
    tokens = _score_candidate_tokens(data, offsets)
    is_random = tokens.p_values >= thresholds[tokens.strata]
    starts = tokens.starts[is_random]
    max_ends = np.maximum.accumulate(tokens.ends[is_random])
    # Merge overlapping tokens into one span, so segments are reported separately only when the full run fails.
    is_span_start = starts >= np.append(0, max_ends)[:-1]
    starts, lengths = (
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)] - starts[is_span_start],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    extra_bytes = np.searchsorted(continuation_offsets, starts) - np.searchsorted(
        continuation_offsets, offsets[rows]
    )
    spans_by_row = defaultdict(list)
    for row, start, length in zip(
        rows.tolist(), (starts - offsets[rows] - extra_bytes).tolist(), lengths.tolist()
    ):
        spans_by_row[row].append((RANDOM_KIND, start, start + length))
    return spans_by_row


def scan_secrets(
    documents: DataFrame,
    thresholds: np.ndarray | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the `spans` of all detected secrets and the `redacted` text, overwriting columns with those names.

    Spans are sorted by start, then in `SECRET_PATTERNS` order. Pattern matches are always reported; a random-looking
    token is added unless they fully cover it. If `thresholds` is omitted, `calibrate_thresholds` computes them in an
    extra pass over the documents.

    A null or empty text has no spans and is returned unchanged. Texts are scanned in full and never shuffled.
    Duplicate rows get the same result, and duplicate tokens do not affect the thresholds.
    """
    resolved_thresholds = (
        calibrate_thresholds(documents, text_column=text_column)
        if thresholds is None
        else thresholds
    )

    def find_secret_spans(texts: pa.Array) -> list[list[Span]]:
        spans_by_row = find_pattern_spans(texts, SECRET_PATTERNS)
        for row, spans in _find_random_spans(texts, resolved_thresholds).items():
            spans_by_row[row] += filter_uncovered_spans(spans, spans_by_row[row])
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return with_spans(documents, find_secret_spans, text_column)
