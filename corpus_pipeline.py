"""Pipeline from raw documents to a tokenized training mix: filter, deduplicate, redact, mix and encode.

Every stage takes the session, the output of the previous stage, and the data directory. Columns outside the
`documents` schema are dropped, and an empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.llm.bpe import load_vocabulary, round_trip
from sparkspread.llm.mixing import mix_sources, word_count
from sparkspread.llm.near_duplicates import drop_near_duplicates
from sparkspread.llm.quality import filter_high_quality, train_quality
from sparkspread.llm.queries import assign_cyclic_weights
from sparkspread.llm.secret_scan import scan_secrets
from sparkspread.llm.tables import conform_to_schema, read_corpus_table
from sparkspread.sources.outputs import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents rated high quality by a classifier co-trained on `docs` and the `labels` table.

    Null, empty and blank texts are dropped. Other columns may be null, and duplicate rows get the same prediction.
    """
    documents = conform_to_schema(docs, "documents")
    return filter_high_quality(
        documents, train_quality(documents, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Documents with no words or a null id are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(conform_to_schema(docs, "documents"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Rows without secrets are unchanged; all are kept."""
    scanned = scan_secrets(conform_to_schema(docs, "documents"))
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return conform_to_schema(
        scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars}),
        "documents",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the corpus word count, allocated across sources by weight, and recompute `n_chars`.

    A document keeps its id and appears up to twice, either in full or as the words in its sampled blocks.
    Documents with no words are never sampled. Null is treated as its own source, and duplicate rows count separately.
    """
    documents = conform_to_schema(docs, "documents")
    mixed = mix_sources(
        documents, assign_cyclic_weights(documents), word_count("text")
    ).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's untruncated token ids and the SHA-256 of their decoded text. A null text has no tokens."""
    encoded = round_trip(conform_to_schema(docs, "documents"), load_vocabulary())
    n_tokens = F.size("token_ids").cast("long")
    digest = F.sha2("decoded", 256)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage writes Parquet under its name for the next to read."""
    outputs = OutputFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
