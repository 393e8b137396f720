"""Byte-pair encoding and decoding with a pretrained byte-level vocabulary that uses an end-of-word suffix.

This kind of tokenizer drops whitespace, so a word's tokens do not depend on its context. Each task therefore
pre-tokenizes only the distinct words in a batch, merges only the distinct pieces (see `merge_queue`), and maps the
tokens back to all occurrences.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkspread.llm.arrays import to_list_array, lengths_to_offsets, split_by_budget
from sparkspread.llm.merge_queue import Merges, merge_pieces
from sparkspread.llm.words import TokenizedTexts, map_texts, split_words, utf8_bytes

DEFAULT_FILE = "word_bpe_49k.json"

DECODE_BATCH_TOKENS = 1 << 19

# Byte-level vocabularies map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Visible Latin characters. They normalise independently of each other and identically in all Unicode versions.
_LATIN = (*range(0x21, 0x7F), *range(0xA1, 0x180))
_NON_LATIN_PATTERN = r"[^\x21-\x7E\xA1-\x{17F}]"


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file. `text_rules` is its JSON without the tokens, for normalisation and pre-tokenization."""

    strings: pa.Array
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    merges: Merges
    piece_pattern: str
    text_rules: str


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [step["type"] for step in steps] != ["Split", "ByteLevel"] or not model.get(
        "end_of_word_suffix"
    ):
        return False
    unsupported_options = [
        config["decoder"],
        steps[1]["add_prefix_space"],
        steps[1]["use_regex"],
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "normalized")
    ]
    return (
        steps[0]["invert"]
        and steps[0]["behavior"] == "Removed"
        and not any(unsupported_options)
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizer.json`, defaulting to `DEFAULT_FILE` in $TOKENIZER_DIR.

    Raises ValueError if the file uses unsupported options that would cause incorrect encoding or decoding.
    """
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text("utf-8")
    )
    if not _is_supported(config):
        raise ValueError(
            "Expected byte-level BPE with a split pattern, an end-of-word suffix and no decoder."
        )
    model = config["model"]
    split = config["pre_tokenizer"]["pretokenizers"][0]
    ids = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {token_id: token for token, token_id in (ids | special_ids).items()}
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_chars = [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    overrides = {
        "added_tokens": [],
        "pre_tokenizer": split,
        "model": model | {"vocab": {}, "merges": []},
    }
    return Vocabulary(
        strings=pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        ),
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        last_byte_ids=np.array(
            [ids[char + model["end_of_word_suffix"]] for char in byte_chars], np.int32
        ),
        special_ids=special_ids,
        merges=Merges.of(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ),
        piece_pattern=split["pattern"]["Regex"],
        text_rules=json.dumps(config | overrides),
    )


def _pre_tokenize(words: pa.Array, vocabulary: Vocabulary) -> TokenizedTexts:
    """Normalise each word and split it into pieces, keeping each special token as a single piece.

    Latin words are split together in one regex pass. For other scripts the result depends on the Unicode
    tables, so they are delegated to the `tokenizers` package.
    """
    tokenizer = Tokenizer.from_str(vocabulary.text_rules)
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split_on_specials = regex.compile(
        r"(\L<specials>)", specials=list(vocabulary.special_ids) or [" "]
    ).split

    def pre_tokenize_word(word: str) -> Iterator[str]:
        for part in split_on_specials(word):
            if part in vocabulary.special_ids:
                yield part
            else:
                yield from (
                    piece
                    for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                        normalise(part)
                    )
                )

    needs_fallback = pc.match_substring_regex(
        words,
        "|".join([_NON_LATIN_PATTERN, *map(regex.escape, vocabulary.special_ids)]),
    )
    lines = "\n".join(
        pc.if_else(needs_fallback, "", words).to_numpy(zero_copy_only=False)
    )
    lines = lines.translate(
        {code_point: normalise(chr(code_point)) for code_point in _LATIN}
        | {ord("\n"): "\n"}
    )
    latin_pieces = pc.split_pattern(
        " ".join(regex.findall(rf"\n|{vocabulary.piece_pattern}", lines)), "\n"
    ).values
    fallback_pieces = pa.array(
        [
            " ".join(pre_tokenize_word(word))
            for word in words.filter(needs_fallback).to_pylist()
        ],
        pa.string(),
    )
    return split_words(
        pc.replace_with_mask(
            latin_pieces[: len(words)], needs_fallback, fallback_pieces
        )
    )


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    words = split_words(texts)
    pieces = _pre_tokenize(words.vocabulary, vocabulary)
    data, offsets = utf8_bytes(pieces.vocabulary)
    symbols = vocabulary.byte_ids[data]
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    symbols[last_indices] = vocabulary.last_byte_ids[data[last_indices]]
    merged = merge_pieces(symbols, offsets, vocabulary.merges)

    special_indices = pc.index_in(
        pieces.vocabulary, pa.array(list(vocabulary.special_ids), pa.string())
    )
    special_lists = pa.array(
        [[token_id] for token_id in vocabulary.special_ids.values()], merged.type
    )
    return words.expand(
        pieces.expand(pc.coalesce(special_lists.take(special_indices), merged))
    )


def decode(id_lists: pa.Array, id_to_token: pa.Array) -> pa.Array:
    """Decode each list of ids to its token strings, joined by spaces."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = id_to_token.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token))))
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    unknown_indices = np.flatnonzero(tokens.is_null())
    return pc.binary_join(
        to_list_array(
            offsets - np.searchsorted(unknown_indices, offsets), tokens.drop_null()
        ),
        " ",
    )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `token_ids` column, without a shuffle, extra tokens, truncation or padding.

    A null, empty or blank text has no tokens. Special tokens in the text map to their ids. Duplicate rows are kept.
    """
    token_ids = map_texts(
        partial(encode, vocabulary=vocabulary), text_column, "array<int>"
    )
    return documents.withColumn("token_ids", token_ids)


def decode_tokens(
    documents: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the `decoded` column, which holds the token strings joined by spaces.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    id_to_token = vocabulary.strings

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in split_by_budget(
                batch, batch.value_lengths().to_numpy(), DECODE_BATCH_TOKENS
            ):
                yield decode(id_lists, id_to_token)

    token_ids = F.coalesce(F.col(ids_column).cast("array<int>"), F.array())
    return documents.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(token_ids)
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [token_ids, decode(token_ids, vocabulary.strings)], ["token_ids", "decoded"]
        )

    encoded = documents.withColumn(
        "token_ids",
        map_texts(
            encode_and_decode,
            text_column,
            "struct<token_ids: array<int>, decoded: string>",
        ),
    )
    return encoded.withColumns(
        {
            "token_ids": F.col("token_ids.token_ids"),
            "decoded": F.col("token_ids.decoded"),
        }
    )
