"""Tests for co-training on a small labelled set, evaluated on the unlabelled documents."""

import random

import numpy as np
import pytest

from sparkspread.llm.quality import (
    CoTrainingSettings,
    filter_high_quality,
    score_quality,
    train_quality,
)
from sparkspread.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

COLUMNS = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    """Build a corpus where odd IDs are link-farm spam: all caps below ID 300, all caps or menu-like text above it."""
    rng, rows = random.Random(1), []
    for doc_id in range(1_500):
        text = generate_prose(
            rng, rng.randrange(20, 40) if doc_id % 2 else rng.randrange(90, 200)
        )
        spam_text = (
            text.replace(" ", "| ")
            if doc_id > 300 and doc_id % 4 == 1
            else text.upper().replace(" ", "! ")
        )
        rows.append(
            (doc_id, spam_text, "farm", "en")
            if doc_id % 2
            else (doc_id, text, rng.choice(["news", None]), "en")
        )
    return create_small_dataframe(spark, rows, COLUMNS).coalesce(3)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(300)),
        (0, 1),
        (301, None),
        (None, 0),
        (9_999, 0),
    ]
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(documents, labels):
    return train_quality(documents, labels)


def test_content_view_learns_unlabelled_spam_type_from_metadata_view(
    documents, labels, model
):
    def compute_menu_rejection_rate(trained_model):
        menus_pdf = score_quality(
            documents.where("text LIKE '%|%'"), trained_model
        ).toPandas()
        return (menus_pdf.content_quality < 0.5).mean()

    assert (
        compute_menu_rejection_rate(
            train_quality(documents, labels, CoTrainingSettings(rounds=0))
        )
        < 0.5
    )
    assert compute_menu_rejection_rate(model) > 0.95 and min(model.received) > 0


def test_classifies_unlabelled_documents_accurately(documents, model):
    scored_pdf = score_quality(documents.where("doc_id >= 300"), model).toPandas()
    assert ((scored_pdf.quality >= 0.5) == (scored_pdf.doc_id % 2 == 0)).mean() > 0.98
    assert scored_pdf.quality.mean() == pytest.approx(0.5, abs=0.05)


def test_model_is_independent_of_partitioning(documents, labels, model):
    retrained_model = train_quality(documents.repartition(5), labels.repartition(2))
    assert np.array_equal(retrained_model.blend.weights, model.blend.weights)


def test_handles_edge_case_rows_and_conflicting_columns(spark, documents, model):
    high_quality_row = documents.first()
    rows = [tuple(high_quality_row)] * 2 + [
        (None, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    edge_case_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, COLUMNS),
        "quality",
        "document",
        "content_quality",
    )
    scores = [row.quality for row in score_quality(edge_case_df, model).collect()]
    assert (
        scores[0] == scores[1] > 0.5
        and scores[2:5] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    assert filter_high_quality(edge_case_df, model).collect() == [
        row for row, score in zip(edge_case_df.collect(), scores) if score >= 0.5
    ]


@pytest.mark.parametrize(
    "known", [[], [(0, 1)], [(0, 1), (2, 1)]], ids=["none", "one", "one class"]
)
def test_keeps_all_documents_when_trained_without_negative_labels(
    spark, documents, known
):
    sample_df = documents.limit(20)
    model = train_quality(
        sample_df,
        create_small_dataframe(spark, known, "doc_id long, quality int"),
        CoTrainingSettings(rounds=1),
    )
    assert filter_high_quality(sample_df, model).count() == 20
