"""Statistical tests of whether a token was drawn uniformly at random from its encoding's alphabet.

Each test returns a p-value that is roughly uniform for random tokens and near 0 for words, paths, counters and padding.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from sparkspread.llm.arrays import lengths_to_offsets, parent_indices

# Each encoding's symbols, ordered by value. A token is assigned the first encoding that contains all its symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ALPHABETS.values()])
_SYMBOL_VALUES = np.array(
    [
        [alphabet.find(chr(byte)) for byte in range(128)]
        for alphabet in ALPHABETS.values()
    ],
    np.int8,
)

# Digits, uppercase, lowercase vowels, lowercase consonants and punctuation: coarse enough to count in short tokens.
_GROUPS = (digits, ascii_uppercase, "aeiou", "bcdfghjklmnpqrstvwxyz", "+/-_")
_BYTE_TO_GROUP = np.array(
    [
        max(range(len(_GROUPS)), key=lambda group: chr(byte) in _GROUPS[group])
        for byte in range(128)
    ]
)
_GROUP_SIZES = np.array(
    [
        [len(set(group) & set(alphabet)) for group in _GROUPS]
        for alphabet in ALPHABETS.values()
    ]
)

# The tests are correlated, which inflates the variance of their combined statistic by this factor.
_BROWN_CORRECTION = 1.4


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, z / math.sqrt(2)), float, len(z)) / 2


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray | float) -> np.ndarray:
    """Return the upper-tail probability using the Wilson-Hilferty (1931) cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _uniformity_p_values(
    token_idx: np.ndarray, bins: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Run Pearson's chi-squared test on each token's bin counts."""
    counts = np.bincount(
        token_idx * expected.shape[1] + bins, minlength=expected.size
    ).reshape(expected.shape)
    terms = np.divide(
        (counts - expected) ** 2,
        expected,
        out=np.zeros(expected.shape),
        where=expected > 0,
    )
    return _chi_squared_tail(terms.sum(axis=1), (expected > 0).sum(axis=1) - 1)


def _serial_correlation_p_values(
    token_idx: np.ndarray, z_scores: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run a two-sided test for lag-1 autocorrelation on values with mean 0 and variance 1."""
    products = z_scores[1:] * z_scores[:-1] * (token_idx[1:] == token_idx[:-1])
    return 2 * _normal_tail(
        np.abs(np.bincount(token_idx[1:], products, len(lengths)))
        / np.sqrt(lengths - 1)
    )


def run_randomness_tests(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each token's encoding, as an index into `ALPHABETS`, and its p-value for each test.

    `symbols` holds the concatenated bytes of all tokens. A token that matches no alphabet fails every test.
    """
    offsets = lengths_to_offsets(lengths)
    token_idx = parent_indices(offsets)
    matches_alphabet = np.logical_and.reduceat(
        _SYMBOL_VALUES[:, symbols] >= 0, offsets[:-1], axis=1
    )
    encoding = matches_alphabet.argmax(axis=0)
    radix = _ALPHABET_SIZES[encoding]
    values = np.maximum(_SYMBOL_VALUES[encoding[token_idx], symbols], 0)
    expected = (lengths / radix)[:, None]
    z_scores = (values - (radix[token_idx] - 1) / 2) / np.sqrt(
        (radix[token_idx] ** 2 - 1) / 12
    )
    p_values = {
        "symbols": _uniformity_p_values(
            token_idx,
            values,
            expected * (np.arange(_ALPHABET_SIZES.max()) < radix[:, None]),
        ),
        "symbol_groups": _uniformity_p_values(
            token_idx, _BYTE_TO_GROUP[symbols], expected * _GROUP_SIZES[encoding]
        ),
        # Runs test: the products of adjacent signs determine the number of runs above and below the alphabet midpoint.
        "runs": _serial_correlation_p_values(token_idx, np.sign(z_scores), lengths),
        "serial_correlation": _serial_correlation_p_values(
            token_idx, z_scores, lengths
        ),
    }
    return encoding, {
        name: p * matches_alphabet.any(axis=0) for name, p in p_values.items()
    }


def combine_p_values(p_values: dict[str, np.ndarray]) -> np.ndarray:
    """Combine the per-test p-values using Fisher's method with Brown's correction for correlated tests."""
    log_p_values = np.log(np.maximum(list(p_values.values()), np.finfo(float).tiny))
    return _chi_squared_tail(
        -2 * log_p_values.sum(axis=0) / _BROWN_CORRECTION,
        2 * len(p_values) / _BROWN_CORRECTION,
    )
