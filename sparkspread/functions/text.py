"""Text cleaning: missing-value handling and mojibake repair."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "NA"
LATIN_1 = "ISO-8859-1"

# A UTF-8 lead byte and a continuation byte, decoded as Latin-1. Text without such a pair needs no repair.
_UTF_8_BYTE_PAIR = r"[\xC2-\xF4][\x80-\xBF]"


def clean_text(text: Column) -> Column:
    """Trim spaces and convert empty strings and the missing-value marker to null."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin("", MISSING_MARKER), trimmed)


def is_null_or_not_in(text: Column, values: Collection[str]) -> Column:
    """Apply a null-safe NOT IN, treating null as absent from `values`."""
    return text.isNull() | ~text.isin(list(values))


def repair_encoding(text: Column) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as ISO-8859-1 any number of times.

    Return a struct of the repaired `text` and the number of `steps` applied. Each step at least halves
    the number of non-ASCII characters, so the logarithm of the length bounds the step count.
    """

    def repair_once(state: Column, _: Column) -> Column:
        is_latin_1 = ~state["text"].rlike(r"[^\x00-\xFF]")
        decoded = F.when(
            is_latin_1,
            F.try_validate_utf8(F.encode(state["text"], LATIN_1).cast("string")),
        )
        repaired = F.struct(decoded.alias("text"), (state["steps"] + 1).alias("steps"))
        return F.when(decoded != state["text"], repaired).otherwise(state)

    initial = F.struct(text.alias("text"), F.lit(0).alias("steps"))
    attempts = F.sequence(F.lit(0), F.log2(F.length(text)).cast("int"))
    return F.when(
        text.rlike(_UTF_8_BYTE_PAIR), F.aggregate(attempts, initial, repair_once)
    ).otherwise(initial)
