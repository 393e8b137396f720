"""Queries that run each corpus operator on a full table in a data directory and return easily comparable results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.llm import bpe, personal_data, secret_scan
from sparkspread.llm.minmax_hash import SimilaritySettings
from sparkspread.llm.mixing import mix_sources, word_count
from sparkspread.llm.near_duplicates import find_near_duplicates
from sparkspread.llm.permutation_index import (
    build_permutation_index,
    nearest_neighbours,
)
from sparkspread.llm.quality import score_quality, train_quality
from sparkspread.llm.spans import Pattern, filter_spans_by_kind, format_spans
from sparkspread.llm.tables import read_corpus_table
from sparkspread.llm.toxicity import score_toxicity, train_toxicity
from sparkspread.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from sparkspread.runtime import create_small_dataframe

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)

# Rows whose id is a multiple of this value are used as queries in both search jobs.
QUERY_STRIDE = 50


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign each source a weight from `WEIGHT_CYCLE`. Source names are sorted by code point, nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(WEIGHT_CYCLE)
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(WEIGHT_CYCLE)), weight_index))
    )


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _summarize_spans(findings: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus all spans formatted as a string."""
    kinds = [pattern.kind for pattern in patterns]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind("spans", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% four-word shingle similarity and flag the one to keep in each group."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(
        build_permutation_index(embeddings), queries, k=5
    ).withColumnRenamed("id", "vec_id")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document: emails, IP addresses, card and phone numbers, person names and addresses."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = personal_data.find_personal_data(
        documents, personal_data.bootstrap_tagger(documents)
    )
    return _summarize_spans(findings, personal_data.PII_PATTERNS)


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        bpe.load_vocabulary(vocabulary_path),
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, then score every document and list its toxic spans."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_toxicity(
        documents, train_toxicity(documents, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        format_spans(
            F.transform(
                "toxic_spans", lambda span: span.withField("kind", F.lit("toxic"))
            )
        ).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a classifier on 80% of the labels, then score every document and flag the high-quality ones."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = score_quality(
        documents, train_quality(documents, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id",
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).alias("kept"),
        _is_held_out().alias("held_out"),
        "content_quality",
        "metadata_quality",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pattern-matched credentials and random-looking tokens in each document."""
    findings = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _summarize_spans(findings, secret_scan.SECRET_PATTERNS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight to 150% of the corpus size and return the number of words sampled per document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    sampled = mix_sources(
        sizes, assign_cyclic_weights(documents), F.col("size")
    ).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")
