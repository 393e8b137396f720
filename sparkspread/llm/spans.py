"""Utilities for matching, formatting and redacting labelled text spans."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.words import map_texts

# (kind, start, end). Positions are 0-based code point offsets, and the end is exclusive.
Span = tuple[str, int, int]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_FINDINGS_TYPE = (
    "struct<spans: array<struct<kind: string, start: int, end: int>>, redacted: string>"
)


@dataclass(frozen=True)
class Pattern:
    """A rule for one kind of span: the leftmost, non-overlapping matches of `regex` that satisfy `accept`.

    `hint` is an RE2 prefilter that must match every text containing such a span. It lets most texts skip the slower
    regex search.
    """

    kind: str
    regex: str
    hint: str
    accept: Callable[[re.Match], bool] = bool


def find_pattern_spans(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> list[list[Span]]:
    """Return the matching spans for each text, ordered by pattern and then by start."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for pattern in patterns:
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.hint)):
            matches = filter(
                pattern.accept, re.finditer(pattern.regex, texts[row].as_py(), re.ASCII)
            )
            spans_by_row[row] += [(pattern.kind, *match.span()) for match in matches]
    return spans_by_row


def filter_uncovered_spans(
    candidates: list[Span], existing_spans: list[Span]
) -> list[Span]:
    """Return the candidates that are not fully covered by `existing_spans`."""
    if not candidates or not existing_spans:
        return candidates
    covered = np.zeros(max(end for _, _, end in candidates), bool)
    for _, start, end in existing_spans:
        covered[start:end] = True
    return [
        (kind, start, end)
        for kind, start, end in candidates
        if not covered[start:end].all()
    ]


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the kind of the first."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def with_spans(
    documents: DataFrame,
    find_spans: Callable[[pa.Array], list[list[Span]]],
    text_column: str,
) -> DataFrame:
    """Add a `spans` column computed by `find_spans` and a `redacted` column with those spans masked in the text."""

    def find_and_redact(texts: pa.Array) -> pa.Array:
        spans = find_spans(texts)
        redacted = [
            redact(texts[row].as_py(), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]
        columns = [pa.array(spans, _SPANS_ARROW_TYPE), pa.array(redacted, pa.string())]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    findings = documents.withColumn(
        "spans", map_texts(find_and_redact, text_column, _FINDINGS_TYPE)
    )
    return findings.withColumns(
        {
            "spans": F.col("spans.spans"),
            "redacted": F.coalesce("spans.redacted", text_column),
        }
    )


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
