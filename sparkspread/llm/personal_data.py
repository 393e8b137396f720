"""PII detection: regexes for structured formats, and contextual tagging for names, addresses and personal numbers.

The tagger is a skip-chain conditional random field, so a name identified by its context once, as in
"Dr. Vance", is also detected wherever else it appears in the same document.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.entity_examples import generate_synthetic_examples
from sparkspread.llm.entity_tagger import ENTITY_KINDS, Tagger, fit_tagger, tag_entities
from sparkspread.llm.learning import limit_by_bytes
from sparkspread.llm.spans import (
    Pattern,
    Span,
    find_pattern_spans,
    filter_uncovered_spans,
    with_spans,
)
from sparkspread.llm.words import sanitize_text


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


# Patterns for structured PII. The email and IP regexes skip a non-matching run in a single pass, because
# retrying from each of its characters would take quadratic time.
_EMAIL_DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
PII_PATTERNS = (
    Pattern(
        "email",
        rf"[A-Za-z0-9._%+-]+({_EMAIL_DOMAIN_PATTERN})?",
        hint=_EMAIL_DOMAIN_PATTERN,
        accept=lambda match: bool(match[1]),
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        hint=r"[0-9](\.[0-9]+){3}",
        accept=_is_ip_address,
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=r"[0-9]([\x20-]?[0-9]){12}",
        accept=_is_card_number,
    ),
    Pattern(
        "phone",
        _PHONE_PATTERN,
        hint=_PHONE_PATTERN,
        accept=lambda match: 9 <= len(_digits(match)) <= 15,
    ),
)


def bootstrap_tagger(
    documents: DataFrame,
    n_examples: int = 1_500,
    sample_bytes: int = 4 << 20,
    text_column: str = "text",
) -> Tagger:
    """Train a tagger for an unannotated corpus. If annotations are available, use `fit_tagger` instead.

    Synthetic entities are inserted into sentences from up to `n_examples` distinct documents, limited to
    `sample_bytes` in total, so the corpus also supplies negative examples. An empty corpus falls back to synthetic
    words.
    """
    texts = documents.select(sanitize_text(text_column).alias("text")).withColumn(
        "id", F.xxhash64("text")
    )
    sample_ids = F.broadcast(
        texts.select("id").distinct().orderBy("id").limit(n_examples)
    )
    sample = limit_by_bytes(texts.join(sample_ids, "id").distinct(), sample_bytes)
    return fit_tagger(
        generate_synthetic_examples([row.text for row in sample.collect()], n_examples)
    )


def find_personal_data(
    documents: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Add the detected PII `spans` and the `redacted` text, overwriting existing columns with those names.

    Spans are ordered by kind (`PII_PATTERNS`, then `ENTITY_KINDS`) and then by start offset. Pattern matches are
    always included; tagged entities are added unless pattern matches cover them. Null or empty texts have no spans
    and are left unchanged. Texts are scanned in full without a shuffle. Duplicate rows are preserved and get the same
    result.
    """

    def find_spans(texts: pa.Array) -> list[list[Span]]:
        spans = find_pattern_spans(texts, PII_PATTERNS)
        for row, entities in tag_entities(texts, tagger).items():
            spans[row] += sorted(
                filter_uncovered_spans(entities, spans[row]),
                key=lambda span: ENTITY_KINDS.index(span[0]),
            )
        return spans

    return with_spans(documents, find_spans, text_column)
