"""Semi-supervised quality classifier, co-trained on a few labelled and many unlabelled documents.

One logistic regression uses content features and another uses page metadata (see `quality_views`). In each round,
both score all unlabelled documents and pass their most confident predictions to the other as pseudo-labels (Blum
and Mitchell, 1998). Held-out labelled documents are then used to calibrate the two and blend them into one score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm.arrays import lists_to_matrix, matrix_to_lists, split_by_budget
from sparkspread.llm.learning import Logistic, fit_logistic, sample_labels, sigmoid
from sparkspread.llm.quality_views import views
from sparkspread.llm.words import CHUNK_BYTES, WORD_PATTERN, sanitize_text
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.runtime import materialize

VIEWS = ("content", "metadata")

L2_PENALTY = 0.1
CALIBRATION_FOLDS = 4
MERGED_PARTITIONS = 64


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for co-training.

    The classifiers are fitted on up to `rows_per_class` labelled documents per class. In each of the `rounds`, each
    view contributes up to `exchanged_per_class` pseudo-labels per class, with a probability of at least `confidence`.
    """

    rows_per_class: int = 3_000
    rounds: int = 3
    exchanged_per_class: int = 200
    confidence: float = 0.95
    metadata_columns: tuple[str, ...] = ("source", "lang")
    id_column: str = "doc_id"
    text_column: str = "text"


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, calibrators and received pseudo-label counts, plus the model that blends the views."""

    classifiers: tuple[Logistic, ...]
    calibrations: tuple[Logistic, ...]
    received: tuple[int, ...]
    blend: Logistic
    settings: CoTrainingSettings

    def chances(self, *features: np.ndarray) -> np.ndarray:
        """Return each document's calibrated probability of high quality: one column per view, then the blend."""
        per_view = zip(self.classifiers, self.calibrations, features)
        calibrated = np.column_stack(
            [
                calibrator.log_odds(model.log_odds(matrix)[:, None])
                for model, calibrator, matrix in per_view
            ]
        )
        return sigmoid(np.column_stack((calibrated, self.blend.log_odds(calibrated))))


def _map_views(
    func: Callable[..., pa.Array], result_type: str, settings: CoTrainingSettings
) -> Column:
    """Build a column by applying `func` to both feature views of each chunk of documents."""
    n_fields = len(settings.metadata_columns)

    def map_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            batch = pa.record_batch({"text": texts.cast(pa.string()), "hashes": hashes})
            for chunk in split_by_budget(
                batch, pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                yield func(
                    *views(chunk["text"], lists_to_matrix(chunk["hashes"], n_fields))
                )

    hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in settings.metadata_columns)
    ).cast("array<long>")
    return F.arrow_udf(map_chunks, result_type).asNondeterministic()(
        sanitize_text(settings.text_column), hashes
    )


def _has_words(settings: CoTrainingSettings) -> Column:
    return F.coalesce(F.col(settings.text_column).rlike(WORD_PATTERN), F.lit(False))


def _featurize(documents: DataFrame, settings: CoTrainingSettings) -> DataFrame:
    """Return the `id`, both feature views and a deduplication `key` for each document that contains words."""

    def to_struct_array(*features: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [matrix_to_lists(matrix) for matrix in features], VIEWS
        )

    views_column = _map_views(
        to_struct_array,
        "struct<content: array<float>, metadata: array<float>>",
        settings,
    )
    rows = documents.filter(_has_words(settings)).select(
        F.col(settings.id_column).alias("id"), views_column.alias("views")
    )
    return materialize(rows.select("id", "views.*", F.xxhash64("views").alias("key")))


def _get_feature_matrix(rows: pa.Table | pa.RecordBatch, view: int) -> np.ndarray:
    n_features = views(pa.array([""]), np.zeros((1, 0), np.int64))[view].shape[1]
    return lists_to_matrix(rows[VIEWS[view]], n_features)


def _fit(labelled: pa.Table, pseudo_labelled: pa.Table, view: int) -> Logistic:
    """Fit one view's classifier, capping the total weight of the pseudo-labels at that of the true labels."""
    true_weights = labelled["weight"].to_numpy()
    weights = np.append(
        true_weights,
        np.full(
            len(pseudo_labelled),
            min(1, true_weights.sum() / max(len(pseudo_labelled), 1)),
        ),
    )
    features = np.vstack(
        [_get_feature_matrix(rows, view) for rows in (labelled, pseudo_labelled)]
    )
    return fit_logistic(
        features,
        np.append(labelled["label"], pseudo_labelled["label"]),
        weights,
        L2_PENALTY,
    )


def _select_most_confident(
    batches: Iterator[pa.RecordBatch],
    classifiers: list[Logistic],
    used_keys: np.ndarray,
    settings: CoTrainingSettings,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, first_indices = np.unique(batch["key"], return_index=True)
        candidates = batch.take(first_indices[~np.isin(keys, used_keys)])
        for teacher, classifier in enumerate(classifiers):
            log_odds = classifier.log_odds(_get_feature_matrix(candidates, teacher))
            for label, margins in enumerate((-log_odds, log_odds)):
                top_indices = np.argsort(-margins, kind="stable")[
                    : settings.exchanged_per_class
                ]
                top_indices = top_indices[
                    sigmoid(margins[top_indices]) >= settings.confidence
                ]
                predictions = {
                    "teacher": np.full(len(top_indices), teacher),
                    "label": np.full(len(top_indices), label),
                    "margin": margins[top_indices],
                }
                yield pa.record_batch(
                    {
                        name: candidates[name].take(top_indices)
                        for name in ("key", *VIEWS)
                    }
                    | predictions
                )


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: list[Logistic],
    used_keys: np.ndarray,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Return the most confident predictions of each view (the `teacher`) for documents not yet pseudo-labelled."""
    select_confident = partial(
        _select_most_confident,
        classifiers=classifiers,
        used_keys=used_keys,
        settings=settings,
    )
    schema = "key long, content array<float>, metadata array<float>, teacher long, label long, margin double"
    candidates = unlabelled.mapInArrow(select_confident, schema)
    # Merge the per-task results in two stages so that no single task receives them all.
    for merge_group in (F.spark_partition_id() % MERGED_PARTITIONS, F.lit(0)):
        rank = F.dense_rank().over(
            Window.partitionBy("teacher", "label", "part").orderBy(
                F.desc("margin"), "key"
            )
        )
        ranked = candidates.withColumn("part", merge_group).withColumn("rank", rank)
        candidates = ranked.filter(F.col("rank") <= settings.exchanged_per_class)
    return (
        candidates.dropDuplicates(["teacher", "label", "key"]).toArrow().sort_by("key")
    )


def _out_of_fold_log_odds(
    labelled: pa.Table, pseudo_labelled: pa.Table, view: int
) -> np.ndarray:
    """Return each labelled document's log-odds from a classifier fitted without its fold."""
    folds = np.arange(len(labelled)) % CALIBRATION_FOLDS
    log_odds = np.zeros(len(labelled))
    for fold in range(CALIBRATION_FOLDS):
        classifier = _fit(labelled.filter(folds != fold), pseudo_labelled, view)
        log_odds[folds == fold] = classifier.log_odds(
            _get_feature_matrix(labelled, view)[folds == fold]
        )
    return log_odds[:, None]


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a model on the `quality` column of `labels` (1 for high quality) and on all unlabelled documents.

    The texts are read once. Null labels and documents without words are ignored, and only one copy of a duplicated
    document is pseudo-labelled. With no labels the model scores 0.5; with a single class it predicts that class.
    """
    features = _featurize(documents, settings)
    label_sample = sample_labels(
        labels, settings.id_column, "quality", settings.rows_per_class
    )
    deduplicated = features.join(label_sample, "id").dropDuplicates(["id"])
    labelled = deduplicated.toArrow().sort_by(
        [("label", "ascending"), ("id", "ascending")]
    )
    labelled_ids = labels.filter(F.col("quality").isin(0, 1)).select(
        F.col(settings.id_column).alias("id")
    )
    unlabelled = features.join(broadcast_if_small(labelled_ids), "id", "left_anti")

    pseudo_labelled = [labelled.select(["key", *VIEWS, "label"]).slice(0, 0)] * len(
        VIEWS
    )
    classifiers = [
        _fit(labelled, rows, view) for view, rows in enumerate(pseudo_labelled)
    ]
    for _ in range(settings.rounds):
        predictions = _generate_pseudo_labels(
            unlabelled,
            classifiers,
            np.concatenate([rows["key"] for rows in pseudo_labelled]),
            settings,
        )
        for view, rows in enumerate(pseudo_labelled):
            new_rows = predictions.filter(pc.field("teacher") != view).select(
                rows.column_names
            )
            pseudo_labelled[view] = pa.concat_tables(
                [rows, new_rows], promote_options="permissive"
            )
            classifiers[view] = _fit(labelled, pseudo_labelled[view], view)

    targets = labelled["label"].to_numpy()
    weights = labelled["weight"].to_numpy()
    oof_log_odds = [
        _out_of_fold_log_odds(labelled, rows, view)
        for view, rows in enumerate(pseudo_labelled)
    ]
    calibrators = [
        fit_logistic(log_odds, targets, weights) for log_odds in oof_log_odds
    ]
    calibrated = np.column_stack(
        [
            calibrator.log_odds(log_odds)
            for calibrator, log_odds in zip(calibrators, oof_log_odds)
        ]
    )
    blend = fit_logistic(calibrated, targets, weights)
    return QualityModel(
        tuple(classifiers),
        tuple(calibrators),
        tuple(map(len, pseudo_labelled)),
        blend,
        settings,
    )


def _build_score_column(model: QualityModel) -> Column:
    probabilities = _map_views(
        lambda *features: matrix_to_lists(model.chances(*features)),
        "array<double>",
        model.settings,
    )
    return F.when(_has_words(model.settings), probabilities).otherwise(
        F.lit([0.0] * (len(VIEWS) + 1))
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the probability of high quality as `quality`, and per view as `content_quality` and `metadata_quality`.

    Existing columns with these names are overwritten, and no shuffle is needed. Texts are scored in full; null, empty
    or blank texts score 0. Null metadata is treated as its own category. Duplicate rows are preserved and get the
    same scores.
    """
    score_columns = [*(f"{view}_quality" for view in VIEWS), "quality"]
    scored = documents.withColumn("quality", _build_score_column(model))
    return scored.withColumns(
        {
            name: F.col("quality")[position]
            for position, name in enumerate(score_columns)
        }
    )


def filter_high_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents with a quality score of at least `threshold`, with their columns unchanged."""
    scored = documents.select(
        F.struct("*").alias("document"),
        _build_score_column(model)[len(VIEWS)].alias("quality"),
    )
    return scored.filter(F.col("quality") >= threshold).select("document.*")
