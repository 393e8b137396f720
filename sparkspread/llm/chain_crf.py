"""A linear-chain conditional random field that tags each token as inside or outside a span.

A token's emission score is the sum of the weights of its features: the token itself and its prefixes. Two adjacent
tokens that are both inside add the `coupling` weight; with two tags, this can represent any transition matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkspread.llm.learning import descend
from sparkspread.llm.words import TokenizedTexts

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
STEM_LENGTH = 5

TRAINING_STEPS = 40
LEARNING_RATE = 0.5
L2_PENALTY = 0.1
DROPOUT = 0.3

_MAX_SCORE = 30.0


def extract_token_features(tokens: pa.Array) -> pa.Array:
    """Return all tokens with an end marker, then their prefixes grouped by length (null if a token is too short)."""
    lengths = pc.utf8_length(tokens)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(tokens, 0, length),
            None,
        )
        for length in PREFIX_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(tokens, "$", ""), *prefixes])


def lookup_feature_indices(tokens: pa.Array, features: pa.Array) -> np.ndarray:
    """Return a matrix of indices into `features`, one column per token. Unknown features map to `len(features)`."""
    indices = pc.index_in(extract_token_features(tokens), features).fill_null(
        len(features)
    )
    return indices.to_numpy().reshape(1 + len(PREFIX_LENGTHS), len(tokens))


def _run_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute x[i] = (a[i] x[i-1] + b[i]) / (c[i] x[i-1] + 1) for all i, starting from x = 0.

    Two steps compose into one step of the same form, so a recursive prefix scan replaces a sequential loop.
    """
    values = b.copy()
    if len(b) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            (a[part], b[part], c[part]) for part in (slice(0, -1, 2), slice(1, None, 2))
        )
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _run_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Return each token's exact in-span marginal probability and the expected number of adjacent in-span pairs.

    Messages are stored as odds. Texts are concatenated into one chain, separated by sentinel tokens fixed as outside.
    """
    odds = np.insert(np.exp(np.minimum(scores, _MAX_SCORE)), offsets, 0.0)
    pair_potential = np.exp(coupling)
    forward = _run_recurrence(odds * pair_potential, odds, np.ones(len(odds)))
    backward = _run_recurrence(
        odds[::-1] * pair_potential, odds[::-1], np.ones(len(odds))
    )[::-1]
    left, right = forward[:-1], backward[1:]
    joint = left * right * pair_potential
    total = 1 + left + right + joint
    return np.delete(
        (left + joint) / total, offsets[:-1] + np.arange(len(offsets) - 1)
    ), float((joint / total).sum())


@dataclass(frozen=True)
class ChainCrf:
    """A trained linear-chain CRF tagger."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's probability of being inside a span."""
        scores = (
            np.append(self.weights, 0)[
                lookup_feature_indices(tokens.vocabulary, self.features)
            ].sum(axis=0)
            + self.bias
        )
        return forward_backward(scores[tokens.codes], tokens.offsets, self.coupling)[0]


def fit_chain_crf(tokens: TokenizedTexts, in_span: np.ndarray) -> ChainCrf:
    """Fit a CRF to the `in_span` tags by L2-regularised maximum likelihood, using only features of in-span tokens."""
    features = (
        extract_token_features(tokens.vocabulary.take(np.unique(tokens.codes[in_span])))
        .drop_null()
        .unique()
    )
    feature_ids = lookup_feature_indices(tokens.vocabulary, features)
    padded_tags = np.insert(in_span, tokens.offsets, False)
    observed_pairs = np.count_nonzero(padded_tags[1:] & padded_tags[:-1])
    is_droppable = np.array([np.inf, *PREFIX_LENGTHS])[:, None] > STEM_LENGTH
    rng = np.random.default_rng(0)

    def gradient(params: np.ndarray) -> np.ndarray:
        # Feature dropout: randomly keep only a token's short prefixes so that they generalise to unseen tokens.
        active_ids = np.where(
            is_droppable & (rng.random(len(tokens.vocabulary)) < DROPOUT),
            len(features),
            feature_ids,
        )
        scores = np.append(params[:-2], 0)[active_ids].sum(axis=0) + params[-2]
        marginals, expected_pairs = forward_backward(
            scores[tokens.codes], tokens.offsets, params[-1]
        )
        residuals = np.bincount(tokens.codes, marginals - in_span, len(scores))
        weight_gradient = np.bincount(
            active_ids.ravel(), np.tile(residuals, len(active_ids)), len(features) + 1
        )[:-1]
        return (
            np.append(
                weight_gradient, [residuals.sum(), expected_pairs - observed_pairs]
            )
            + L2_PENALTY * params
        )

    initial_params = np.append(
        np.zeros(len(features)), [np.log((in_span.sum() + 1) / (len(in_span) + 2)), 0]
    )
    fitted = descend(gradient, initial_params, TRAINING_STEPS, LEARNING_RATE)
    return ChainCrf(features, fitted[:-2], float(fitted[-2]), float(fitted[-1]))
