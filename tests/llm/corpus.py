"""Builders for small test corpora. All texts, names and credentials in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.runtime import create_small_dataframe

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string"}),
}

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=2 + seed % 2))
    for seed in range(2_000)
]
_FREQUENCIES = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of up to ten words with Zipf-like word frequencies."""
    words = rng.choices(VOCABULARY, _FREQUENCIES, k=n_words)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00 \xa0\u2028 😀 ÀÉ",
    "x" * 300_000,
    generate_prose(random.Random(0), 60_000),
]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its `doc_id`."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator creates."""
    return df.withColumns({name: F.lit("clutter") for name in column_names})


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Rows may omit trailing values, and unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
