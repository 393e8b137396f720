"""Feature extraction for the two views used by the quality classifier.

The content view describes the words and characters in the text. The metadata view describes only the page's source,
size and line length. All features range from roughly 0 to 1.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkspread.llm.arrays import parent_indices, reduce_lists
from sparkspread.llm.words import TokenizedTexts, split_words, utf8_bytes

WORD_BUCKETS = 64
VALUE_BUCKETS = 64
SIZE_STEPS = 16

# Character classes whose presence in a word is a feature. An implicit last class covers all other ASCII characters.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".", ",;:", "!?", "\"'()-")
_BYTE_TO_CLASS = [
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(128)
]
_CHAR_CLASS_FLAGS = np.array(
    [1 << class_id for class_id in _BYTE_TO_CLASS] + [0] * 128, np.uint8
)

# Smoothing term added to each text's word count, so that very short texts do not produce extreme ratios.
_PRIOR_WORDS = 5


def _extract_word_features(vocabulary: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_bytes(vocabulary)
    flags = np.bitwise_or.reduceat(
        np.append(_CHAR_CLASS_FLAGS[data], np.uint8(0)), offsets[:-1]
    )
    is_uppercase = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    return [
        *(flags >> class_id & 1 for class_id in range(len(_CHAR_CLASSES) + 1)),
        is_uppercase,
        np.diff(offsets) > 30,
    ]


def _build_content_view(words: TokenizedTexts) -> np.ndarray:
    text_indices = parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    text_word_keys = text_indices << 32 | words.codes
    indicators = [
        feature[words.codes] for feature in _extract_word_features(words.vocabulary)
    ]
    indicators += [
        text_word_keys == np.append(np.full(lag, -1), text_word_keys)[:-lag]
        for lag in (1, 2)
    ]
    indicators.append(np.diff(np.sort(text_word_keys), prepend=-1) == 0)
    ratios = [
        reduce_lists(np.add, indicator, words.offsets) / (word_counts + _PRIOR_WORDS)
        for indicator in indicators
    ]

    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)[words.codes]
    bag_of_words = np.bincount(
        text_indices * WORD_BUCKETS + buckets, minlength=len(word_counts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return np.column_stack(
        (*ratios, bag_of_words / (word_counts + _PRIOR_WORDS)[:, None])
    )


def _steps(
    values: np.ndarray, min_threshold: float, max_threshold: float
) -> np.ndarray:
    """Thermometer-encode values against log-spaced thresholds so that a linear model can fit nonlinear effects."""
    return (
        values[:, None] >= np.geomspace(min_threshold, max_threshold, SIZE_STEPS)
    ) / np.sqrt(SIZE_STEPS)


def _build_metadata_view(
    texts: pa.Array, words: TokenizedTexts, value_hashes: np.ndarray
) -> np.ndarray:
    n_chars = pc.utf8_length(texts).to_numpy()
    n_words = np.maximum(np.diff(words.offsets), 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    hashed_features = np.zeros((len(texts), VALUE_BUCKETS))
    np.put_along_axis(
        hashed_features, value_hashes % VALUE_BUCKETS, 1 / np.sqrt(SIZE_STEPS), axis=1
    )
    size_features = (
        _steps(n_chars, 16, 1e5),
        _steps(n_words / n_lines, 2, 1e3),
        _steps(n_chars / n_words, 3, 14),
    )
    return np.column_stack((hashed_features, *size_features))


def views(texts: pa.Array, value_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's content and metadata features. `value_hashes` has one column per field, such as source."""
    words = split_words(texts)
    return _build_content_view(words).astype(np.float32), _build_metadata_view(
        texts, words, value_hashes
    ).astype(np.float32)
