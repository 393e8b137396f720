"""Tests for the full pipeline on a small corpus, and for every job on empty tables. All credentials are fake."""

import inspect
import random
from collections import Counter

import pytest

import corpus_pipeline
from sparkspread.llm import queries
from sparkspread.sources.outputs import OutputFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)

JOBS = [
    job
    for job in vars(queries).values()
    if inspect.isfunction(job) and job.__module__ == queries.__name__
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, output_dir):
    rng = random.Random(1)
    texts = {
        doc_id: generate_prose(rng, rng.randrange(80, 200)) for doc_id in range(300)
    }
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(0, 300, 5)
    }
    texts |= {
        301: texts[1],
        302: f"{texts[2]} More.",
        3: f"{texts[3]} password=hunter2000",
        303: None,
        304: "",
    }
    documents = [
        (doc_id, text, "en", rng.choice(["a", "b", None]), len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(150)]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    result = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    stage_outputs = [
        OutputFolder(spark, output_dir).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == SCHEMAS["documents"].names for df in stage_outputs)
    high_quality, deduplicated, redacted, mixed = (
        sorted(df.collect(), key=lambda row: row[:2]) for df in stage_outputs
    )
    clean_ids = [doc_id for doc_id in range(300) if doc_id % 5]
    assert [row.doc_id for row in high_quality] == [*clean_ids, 301, 302] and [
        row.doc_id for row in deduplicated
    ] == clean_ids
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert redacted_row.text.endswith(". [ASSIGN]") and all(
        row.n_chars == len(row.text) for row in redacted + mixed
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert Counter(row.doc_id for row in result) == Counter(row.doc_id for row in mixed)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    documents = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (None, None)]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=[(3, 1, None), (None, None, None)]
    )
    input_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "id",
        "spans",
        "row",
        "token_ids",
    )
    doc_ids = [
        row.doc_id
        for row in stage(spark, input_df, data_dir).select("doc_id").collect()
    ]
    expected_row_counts = {
        "quality_classifier": 6,
        "near_dedup": 9,
        "secret_scan": 10,
        "bpe_encoding": 10,
    }
    assert {3, 4, 5, 6, None} <= set(doc_ids) and len(
        doc_ids
    ) == expected_row_counts.get(name, len(doc_ids))


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, *(job for job in JOBS if "spark" in job.__annotations__)],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
