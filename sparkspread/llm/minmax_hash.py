"""Shingle sets and their sketches: min-max signatures to find candidate pairs, and parity bitmaps to prune them.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum under each permutation. Each matches
between two sets with a probability equal to their Jaccard similarity, so a signature needs half as many permutations
as MinHash. The two are negatively correlated, which also reduces the variance of the estimate.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparkspread.llm.arrays import matrix_to_lists, lengths_to_offsets
from sparkspread.llm.words import split_words

SKETCH_TYPE = "struct<size: long, digest: binary, buckets: array<long>, bitmap: binary>"

# Minimum and maximum log2 of the bitmap size in bits. Within these bounds, a bitmap has two to four bits per shingle.
_NARROWEST, _WIDEST = 8, 18

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` percent.
    Two sets with similarity s share no band with a probability of at most (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 1.3e-7 at the threshold; a lower threshold needs more bands or fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError("Bands come in pairs, one of minima and one of maxima.")

    def allowed_difference(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference size that meets the threshold, given the sum of two set sizes."""
        return size_sum * (100 - self.percent) // (100 + self.percent)


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` into the state of an order-dependent hash."""
    mixed = (state ^ values) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
    )
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        shingles = _update_hash(shingles, padded[position : position + len(shingles)])
    sets = []
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        offset = start + row * shingle_size
        count = max(end - start - shingle_size + 1, min(end - start, 1))
        hashes = np.sort(shingles[offset : offset + count])
        sets.append(np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])))
    return sets


def compute_signatures(
    sets: list[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return one signature row per set: its minima under all permutations, then its maxima. Empty sets get zeros."""
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    values = np.concatenate(sets).astype(np.uint32)
    starts = offsets[non_empty]
    extrema = np.zeros((2, n_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i in range(n_permutations):
        # Multiplying by an odd number permutes the 32-bit values.
        np.multiply(
            values,
            np.uint32(xxhash.xxh32_intdigest(str(i).encode(), seed) | 1),
            out=permuted,
        )
        extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return extrema.reshape(2 * n_permutations, len(sets)).T


def compute_band_buckets(
    sets: list[np.ndarray], similarity: SimilaritySettings
) -> np.ndarray:
    """Return one row per set with an LSH bucket for each band. A band's values come from different permutations."""
    bands = similarity.bands
    rows = similarity.band_rows
    signatures = compute_signatures(sets, bands * rows // 2, similarity.seed).reshape(
        len(sets), bands, rows
    )
    buckets = np.arange(1, bands + 1, dtype=np.uint64) * _MULTIPLIER
    for row in range(rows):
        buckets = _update_hash(buckets, signatures[:, :, row])
    return buckets.astype(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit (Sandes et al., 2020). Shared shingles cancel under XOR."""
    bits = 1 << min(max((2 * len(shingles)).bit_length(), _NARROWEST), _WIDEST)
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (bits - 1), minlength=bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def difference_lower_bounds(
    bitmaps: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of indices into `bitmaps`."""
    widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])
    pair_widths = np.minimum(widths[left], widths[right])
    lower_bounds = np.zeros(len(left), np.int64)
    for width in np.unique(pair_widths):
        pairs, is_used = np.flatnonzero(pair_widths == width), np.zeros(
            len(bitmaps), bool
        )
        is_used[left[pairs]] = is_used[right[pairs]] = True
        stacked = (
            np.frombuffer(bitmaps[index], np.uint64).reshape(-1, width)
            for index in np.flatnonzero(is_used)
        )
        folded = np.array([np.bitwise_xor.reduce(chunks) for chunks in stacked])
        row = np.cumsum(is_used) - 1
        for batch in np.array_split(pairs, 1 + len(pairs) * width // (1 << 17)):
            lower_bounds[batch] = np.bitwise_count(
                folded[row[left[batch]]] ^ folded[row[right[batch]]]
            ).sum(axis=1)
    return lower_bounds


def sketch(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute a `SKETCH_TYPE` struct for each text. Texts with identical shingle sets have the same digest."""
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    columns = {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "buckets": matrix_to_lists(compute_band_buckets(sets, similarity)),
        "bitmap": pa.array(map(parity_bitmap, sets), pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def meets_similarity_threshold(
    left: pa.Array, right: pa.Array, similarity: SimilaritySettings
) -> np.ndarray:
    """Check whether each pair of texts meets the Jaccard threshold, using their full shingle sets."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    sets = compute_shingle_sets(encoded.dictionary, similarity.shingle_words)
    pairs = [(sets[i], sets[j]) for i, j in encoded.indices.to_numpy().reshape(2, -1).T]
    size_sums = np.array([len(a) + len(b) for a, b in pairs])
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return (intersection_sizes > 0) & (
        size_sums - 2 * intersection_sizes <= similarity.allowed_difference(size_sums)
    )
