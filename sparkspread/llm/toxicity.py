"""Toxic span detection and document toxicity scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, token labels are derived from them: a
token in a toxic document is toxic if it or one of its prefixes is a cue, meaning that it occurs in toxic documents
far more often than expected by chance. Both outputs come from the forward-backward marginals. Runs of likely toxic
tokens form the spans, and a logistic regression on the marginals' sum, density and maximum gives the document score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.arrays import to_list_array, parent_indices, reduce_lists
from sparkspread.llm.chain_crf import (
    ChainCrf,
    lookup_feature_indices,
    fit_chain_crf,
    extract_token_features,
)
from sparkspread.llm.learning import (
    Logistic,
    fit_logistic,
    sample_labels,
    sigmoid,
    limit_by_bytes,
)
from sparkspread.llm.minmax_hash import (
    SimilaritySettings,
    compute_band_buckets,
    compute_shingle_sets,
)
from sparkspread.llm.words import (
    TokenizedTexts,
    replace_separators,
    map_texts,
    split_terms,
    word_positions,
)

# Minimum odds ratio and log-likelihood ratio for a feature to count as a toxicity cue.
CUE_ODDS_RATIO = 15.0
CUE_EVIDENCE = 9.0

# Ignore tiny marginals when summing. Every token has one, so a clean text could otherwise be flagged on length alone.
MARGINAL_THRESHOLD = 0.02

_SAMPLE_DEDUP_SETTINGS = SimilaritySettings(shingle_words=3, bands=8)
_RESULT_TYPE = "struct<score: double, spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic calibration that maps its marginals to a document score."""

    tagger: ChainCrf
    calibration: Logistic


def _first_occurrence_mask(texts: pa.Array) -> np.ndarray:
    """Flag texts that share no LSH bucket with an earlier text. Duplicates would turn all their words into cues."""
    buckets = compute_band_buckets(
        compute_shingle_sets(texts, _SAMPLE_DEDUP_SETTINGS.shingle_words),
        _SAMPLE_DEDUP_SETTINGS,
    )
    is_first = np.zeros(buckets.size, bool)
    is_first[np.unique(buckets, return_index=True)[1]] = True
    return is_first.reshape(buckets.shape).all(axis=1)


def label_tokens(terms: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token-level toxicity labels from document-level labels."""
    features = extract_token_features(terms.vocabulary).drop_null().unique()
    feature_ids = lookup_feature_indices(terms.vocabulary, features)
    token_rows = parent_indices(terms.offsets)
    # Count each distinct (text, token) pair once, so a prefix shared by several tokens in a text gets more weight.
    pair_keys = np.sort(token_rows << 32 | terms.codes)
    rows, token_ids = np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], 1 << 32)
    n_toxic, n_clean = (
        np.bincount(
            feature_ids[:, token_ids[mask[rows]]].ravel(), minlength=len(features) + 1
        )[:-1]
        for mask in (is_toxic, ~is_toxic)
    )

    # Longer texts have more features, so compute the base rate from feature counts rather than document counts.
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    n_total = np.maximum(n_toxic + n_clean, 1)
    class_stats = ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (n_total * prior))
        for count, prior in class_stats
    )
    is_cue = (log_likelihood_ratio >= CUE_EVIDENCE) & (
        n_toxic * (1 - base_rate) >= CUE_ODDS_RATIO * base_rate * n_clean
    )
    return (
        np.append(is_cue, False)[feature_ids].any(axis=0)[terms.codes]
        & is_toxic[token_rows]
    )


def _aggregate_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's expected toxic token count and rate per 100 tokens (both log1p), and its maximum marginal."""
    expected = reduce_lists(
        np.add, marginals * (marginals >= MARGINAL_THRESHOLD), offsets
    )
    density = 100 * expected / np.maximum(np.diff(offsets), 100)
    return np.column_stack(
        (
            np.log1p(expected),
            np.log1p(density),
            reduce_lists(np.maximum, marginals, offsets),
        )
    )


def fit_toxicity(
    terms: TokenizedTexts,
    token_labels: np.ndarray,
    doc_labels: np.ndarray,
    weights: np.ndarray,
) -> ToxicityModel:
    """Fit the tagger on annotated or derived token labels, and the score calibration on document labels."""
    tagger = fit_chain_crf(terms, token_labels)
    features = _aggregate_marginals(tagger.marginals(terms), terms.offsets)
    if not doc_labels.any():
        return ToxicityModel(tagger, Logistic(np.zeros(features.shape[1]), -np.inf))
    return ToxicityModel(
        tagger, fit_logistic(features, doc_labels.astype(float), weights, penalty=0.1)
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    sample_bytes: int = 10 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on the `toxic` column of `labels`.

    The training sample has at most `rows_per_class` documents per class and is capped at `sample_bytes` in total.
    Null labels are ignored and near-duplicates count once. With no toxic examples, the model scores everything 0.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labelled = texts.join(
        sample_labels(labels, id_column, "toxic", rows_per_class), "id"
    )
    sample = limit_by_bytes(labelled, sample_bytes).toArrow()
    if len(sample):
        sample = sample.filter(_first_occurrence_mask(sample["text"].combine_chunks()))
    terms = split_terms(sample["text"].combine_chunks().cast(pa.string()))
    is_toxic = sample["label"].to_numpy() == 1
    return fit_toxicity(
        terms, label_tokens(terms, is_toxic), is_toxic, sample["weight"].to_numpy()
    )


def _extract_toxic_spans(
    texts: pa.Array, offsets: np.ndarray, toxic_idx: np.ndarray
) -> pa.Array:
    """Merge consecutive toxic tokens in each text into spans with code point offsets."""
    rows = np.searchsorted(offsets, toxic_idx, "right") - 1
    is_span_start = np.diff(toxic_idx + rows, prepend=-2) > 1
    first_tokens, last_tokens, rows = (
        toxic_idx[is_span_start],
        toxic_idx[np.roll(is_span_start, -1)],
        rows[is_span_start],
    )
    toxic_rows = np.unique(rows)
    positions = dict(
        zip(
            toxic_rows,
            map(word_positions, replace_separators(texts.take(toxic_rows)).to_pylist()),
        )
    )
    starts = pa.array(
        [
            positions[row][token][0]
            for row, token in zip(rows, first_tokens - offsets[rows])
        ],
        pa.int32(),
    )
    ends = pa.array(
        [
            positions[row][token][1]
            for row, token in zip(rows, last_tokens - offsets[rows])
        ],
        pa.int32(),
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(np.searchsorted(rows, np.arange(len(offsets))), spans)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    terms = split_terms(texts)
    marginals = model.tagger.marginals(terms)
    # Round off floating-point noise that depends on a text's position in its batch.
    scores = sigmoid(
        model.calibration.log_odds(_aggregate_marginals(marginals, terms.offsets))
    ).round(9)
    spans = _extract_toxic_spans(texts, terms.offsets, np.flatnonzero(marginals >= 0.5))
    return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_spans` (start and end offsets), overwriting columns with those names.

    Scoring uses only the text, without truncation, and needs no shuffle. A null or empty text has no spans and gets
    the baseline score of a text with no evidence of toxicity. Duplicate rows are preserved and get the same result.
    """
    scored = documents.withColumn(
        "toxicity",
        map_texts(partial(_score_texts, model=model), text_column, _RESULT_TYPE),
    )
    return scored.withColumns(
        {"toxicity": F.col("toxicity.score"), "toxic_spans": F.col("toxicity.spans")}
    )
