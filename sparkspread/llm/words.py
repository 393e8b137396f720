"""Dictionary-encoded tokenization, so that a task processes each distinct word once rather than per occurrence."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.llm.arrays import to_list_array, split_by_budget

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_SEPARATOR = r"[^\pL\pM\pN]"

# Bytes of text a task processes at a time. A larger text is never split; it gets its own chunk.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def expand(self, replacements: pa.ListArray) -> pa.ListArray:
        """Replace each token with the list given for its vocabulary entry, and concatenate the lists per text."""
        replaced = replacements.take(self.codes)
        return to_list_array(
            replaced.offsets.to_numpy()[self.offsets], replaced.flatten()
        )


def _drop_empty_tokens(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    empty_idx = np.flatnonzero(codes == vocabulary.index("").as_py())
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, which is equivalent to matching `WORD_PATTERN`."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    return _drop_empty_tokens(
        encoded.dictionary, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    )


def replace_separators(texts: pa.Array) -> pa.Array:
    """Replace each character that is not a letter, mark or digit with a space, preserving character positions."""
    return pc.replace_substring_regex(texts, TERM_SEPARATOR, " ")


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, marks and digits."""
    words = split_words(texts)
    word_terms = pc.ascii_split_whitespace(
        pc.utf8_lower(replace_separators(words.vocabulary))
    )
    encoded = word_terms.flatten().dictionary_encode()
    terms = words.expand(pa.ListArray.from_arrays(word_terms.offsets, encoded.indices))
    return _drop_empty_tokens(
        encoded.dictionary, terms.values.to_numpy(), terms.offsets.to_numpy()
    )


def word_positions(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each word in `text`, in code points."""
    return [match.span() for match in re.finditer(WORD_PATTERN, text)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a batch of texts in chunks of about `CHUNK_BYTES`."""
    for chunk in split_by_budget(
        texts, pc.binary_length(texts).to_numpy(), CHUNK_BYTES
    ):
        yield chunk.cast(pa.string())


def sanitize_text(text: Column | str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to chunks of whole texts in an Arrow UDF, without a shuffle."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield func(chunk)
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(map_chunks, result_type).asNondeterministic()(
        sanitize_text(text)
    )
