"""Named entity tagging for persons, addresses and personal numbers, using a skip-chain CRF."""

import re
from collections import defaultdict
from dataclasses import dataclass
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkspread.llm.arrays import parent_indices, concat_ranges
from sparkspread.llm.skip_chain import (
    NO_FEATURE,
    Graph,
    SkipChainCrf,
    fit_skip_chain,
    marginals,
)
from sparkspread.llm.spans import Span
from sparkspread.llm.words import (
    TokenizedTexts,
    split_words,
    utf8_bytes,
    word_positions,
)

ENTITY_KINDS = ("person", "address", "number")

# A span is reported only if at least one of its tokens reaches this marginal probability for its label.
MIN_CONFIDENCE = 0.9

# Context window offsets, relative to the current token, for the word, shape and trailing punctuation features.
WORD_OFFSETS = (-2, -1, 0, 1, 2)
SHAPE_OFFSETS = (0, -1, 1)
ENDING_OFFSETS = (-1, 0)
_N_TEMPLATES = len(WORD_OFFSETS + SHAPE_OFFSETS + ENDING_OFFSETS)

# A cue word must appear in or near an entity in this many training texts, and in this fraction of its occurrences.
MIN_CUE_COUNT = 8
MIN_CUE_FRACTION = 0.3

(
    _OTHER,
    _SMALL,
    _CAPITALISED,
    _CAPITALS,
    _FEW_DIGITS,
    _SOME_DIGITS,
    _MANY_DIGITS,
    _MIXED,
    _MAILBOX,
) = range(9)
_N_SHAPES = 9
_ENTITY_SHAPES = (_CAPITALISED, _FEW_DIGITS, _SOME_DIGITS, _MANY_DIGITS)

_ENDINGS = ("", ".!?", ",;", ":")
_FULL_STOP = 1
_BYTE_TO_ENDING = np.array(
    [
        max(range(len(_ENDINGS)), key=lambda n: chr(byte) in _ENDINGS[n])
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([chr(byte) in ascii_letters or byte > 127 for byte in range(256)])
_PUNCTUATION = punctuation + "«»„“”‘’¿¡"
_POSSESSIVE = r"['’]s$"


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the cue word vocabulary used by its features."""

    cues: pa.Array
    field: SkipChainCrf


def _extract_word_attributes(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the shape, trailing punctuation class and stem of each word.

    Stems are lowercased and stripped of surrounding punctuation, possessive suffixes and email domains.
    """
    data, offsets = utf8_bytes(vocabulary)
    data = np.append(data, np.uint8(0))
    masks = (data - np.uint8(ord("0")) < 10, _IS_LETTER[data], data == ord("@"))
    n_digits, n_letters, n_at_signs = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int32) for mask in masks
    )
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
    cases = {
        _MAILBOX: n_at_signs > 0,
        _MIXED: (n_digits > 0) & (n_letters > 1),
        _MANY_DIGITS: n_digits > 6,
        _SOME_DIGITS: n_digits > 3,
        _FEW_DIGITS: n_digits > 0,
        _CAPITALS: np.asarray(pc.utf8_is_upper(trimmed)) & (n_letters > 1),
        _CAPITALISED: np.asarray(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(trimmed, 0, 1))
        ),
        _SMALL: n_letters > 0,
    }
    stems = pc.utf8_lower(trimmed)
    has_suffix = pc.match_substring_regex(stems, "['’@]")
    without_suffix = pc.replace_substring_regex(
        stems.filter(has_suffix), f"@.*|{_POSSESSIVE}", ""
    )
    stems = pc.replace_with_mask(stems, has_suffix, without_suffix).dictionary_encode()
    return (
        np.select(list(cases.values()), list(cases), _OTHER),
        _BYTE_TO_ENDING[data[offsets[1:] - 1]],
        stems,
    )


def _extract_features(
    words: TokenizedTexts,
    tokens: np.ndarray,
    cues: np.ndarray,
    shapes: np.ndarray,
    endings: np.ndarray,
) -> np.ndarray:
    """Return the feature ids of `tokens`, given the cue id, shape and ending of each vocabulary entry."""
    rows = np.searchsorted(words.offsets, tokens, "right")
    text_starts = words.offsets[rows - 1]
    text_ends = words.offsets[rows]

    def lookup(values: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        positions = tokens + offset
        return values[words.codes.take(positions, mode="clip")] * (
            (positions >= text_starts) & (positions < text_ends)
        )

    def lookup_cue(offset: int) -> np.ndarray:
        """Return the cue at `offset` within the sentence. A name's second word uses the left context of its first."""
        if offset >= 0:
            return lookup(cues, offset) * np.all(
                [lookup(endings, i) != _FULL_STOP for i in range(offset)], axis=0
            )
        shift = (
            (lookup(shapes, -1) == _CAPITALISED)
            & (lookup(endings, -1) == 0)
            & (lookup(cues, -1) == 0)
        )
        same_sentence = [
            lookup(endings, i - shift) != _FULL_STOP for i in range(offset + 1, 0)
        ]
        return lookup(cues, offset - shift) * np.all(same_sentence, axis=0)

    columns = [lookup(shapes, i) for i in SHAPE_OFFSETS] + [
        lookup(endings, i) for i in ENDING_OFFSETS
    ]
    columns += map(lookup_cue, WORD_OFFSETS)
    return np.array(columns) * _N_TEMPLATES + np.arange(_N_TEMPLATES)[:, None]


def _build_edges(
    tokens: np.ndarray, mention_keys: np.ndarray, can_link: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the chain and skip edges. `mention_keys` packs each token's text index (high 32 bits) and stem id.

    A skip edge links a token only to the next mention of its stem in the same text, so the cost stays linear for
    frequent words. Adjacent repeat mentions get no chain edge. Otherwise a repeated line would create many cycles
    with no evidence, in which message passing amplifies noise.
    """
    by_mention = np.flatnonzero(can_link)[
        np.argsort(mention_keys[can_link], kind="stable")
    ]
    repeats = np.flatnonzero(np.diff(mention_keys[by_mention]) == 0)
    is_repeat = np.isin(np.arange(len(tokens)), by_mention[repeats + 1])
    is_adjacent = (
        (np.diff(tokens) == 1)
        & (np.diff(mention_keys >> 32) == 0)
        & (np.diff(mention_keys) != 0)
    )
    chain_starts = np.flatnonzero(is_adjacent & ~(is_repeat[:-1] & is_repeat[1:]))
    return np.array([chain_starts, chain_starts + 1]), np.array(
        [by_mention[repeats], by_mention[repeats + 1]]
    )


def _build_graph(words: TokenizedTexts, cues: pa.Array) -> tuple[Graph, np.ndarray]:
    """Return the CRF graph over candidate entity tokens, and their positions in the full token sequence.

    Candidates are capitalised words and numbers, plus all-caps words and email addresses that share a stem with one.
    Consecutive duplicates are excluded. Words that also appear in lowercase in the same text are treated as common
    words and get no skip edges.
    """
    shapes, endings, stems = _extract_word_attributes(words.vocabulary)
    mention_keys = (
        parent_indices(words.offsets) << 32 | stems.indices.to_numpy()[words.codes]
    )
    repeats_previous = (np.diff(mention_keys, prepend=-1) == 0) & (
        np.diff(words.codes, prepend=-1) == 0
    )

    def occurs_with_shape(
        target_shapes: tuple[int, ...], tokens: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(
            np.append(mention_keys[np.isin(shapes, target_shapes)[words.codes]], -1)
        )
        return (
            keys.take(np.searchsorted(keys, mention_keys[tokens]), mode="clip")
            == mention_keys[tokens]
        )

    tokens = np.flatnonzero(
        np.isin(shapes, (*_ENTITY_SHAPES, _CAPITALS, _MAILBOX))[words.codes]
        & ~repeats_previous
    )
    tokens = tokens[occurs_with_shape(_ENTITY_SHAPES, tokens)]
    chain_edges, skip_edges = _build_edges(
        tokens, mention_keys[tokens], ~occurs_with_shape((_SMALL,), tokens)
    )

    # A trailing full stop makes a word a separate cue: "Dr." introduces a name, but "name." does not.
    cue_ids = (
        pc.index_in(stems.dictionary, cues).fill_null(-1).to_numpy()[stems.indices] + 1
    )
    features = _extract_features(
        words,
        tokens,
        np.maximum(2 * cue_ids - (endings == _FULL_STOP), 0),
        shapes,
        endings,
    )
    # Keep only cue features for repeat mentions, so that a word's other evidence is not counted again each time.
    repeat_features = features[:, skip_edges[1]]
    is_cue = (repeat_features % _N_TEMPLATES >= _N_TEMPLATES - len(WORD_OFFSETS)) & (
        repeat_features >= _N_TEMPLATES
    )
    features[:, skip_edges[1]] = np.where(is_cue, repeat_features, NO_FEATURE)
    return Graph(features, (chain_edges, skip_edges)), tokens


def _spans_to_token_labels(text: str, spans: list[Span]) -> np.ndarray:
    starts, ends = np.array(word_positions(text), np.int64).reshape(-1, 2).T
    labels = np.zeros(len(starts), np.int64)
    for kind, start, end in spans:
        labels[(ends > start) & (starts < end)] = 1 + ENTITY_KINDS.index(kind)
    return labels


def _select_cue_words(words: TokenizedTexts, labels: np.ndarray) -> pa.Array:
    """Return the stems that frequently occur in or near entities across multiple texts."""
    stems = _extract_word_attributes(words.vocabulary)[2]
    stem_ids = stems.indices.to_numpy()[words.codes]
    n_stems = len(stems.dictionary)
    is_near = np.convolve(labels > 0, np.ones(len(WORD_OFFSETS)), "same") > 0
    doc_frequency = np.bincount(
        np.unique((parent_indices(words.offsets) * n_stems + stem_ids)[is_near])
        % n_stems,
        minlength=n_stems,
    )
    often_near = np.bincount(
        stem_ids, is_near, n_stems
    ) >= MIN_CUE_FRACTION * np.bincount(stem_ids, minlength=n_stems)
    return stems.dictionary.filter((doc_frequency >= MIN_CUE_COUNT) & often_near)


def fit_tagger(examples: list[tuple[str, list[Span]]]) -> Tagger:
    """Train a tagger on texts annotated with spans of `ENTITY_KINDS`."""
    words = split_words(pa.array([text for text, _ in examples]))
    labels = np.concatenate(
        [_spans_to_token_labels(text, spans) for text, spans in examples]
    )
    cues = _select_cue_words(words, labels)
    graph, tokens = _build_graph(words, cues)
    n_features = _N_TEMPLATES * max(2 * len(cues) + 1, _N_SHAPES)
    return Tagger(
        cues, fit_skip_chain(graph, labels[tokens], 1 + len(ENTITY_KINDS), n_features)
    )


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    start = end - len(text[start:end].lstrip(_PUNCTUATION))
    return start, start + len(
        re.sub(_POSSESSIVE, "", text[start:end].rstrip(_PUNCTUATION))
    )


def _count_consecutive_repeats(words: TokenizedTexts, tokens: np.ndarray) -> np.ndarray:
    """Return the run length of identical words starting at each of `tokens`, within the same text."""
    is_boundary = np.diff(words.codes, prepend=-1, append=-1) != 0
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[np.searchsorted(boundaries, tokens, "right")] - tokens


def tag_entities(texts: pa.Array, tagger: Tagger) -> dict[int, list[Span]]:
    """Return ordered entity spans by row index, omitting texts with no entities.

    Adjacent tokens with the same predicted label are merged into one span.
    """
    words = split_words(texts)
    graph, tokens = _build_graph(words, tagger.cues)
    probs = marginals(tagger.field, graph)
    tagged = np.flatnonzero(probs[1:].max(axis=0) > probs[0])
    # Consecutive duplicates are not in the graph, so they inherit the label of the first word in their run.
    run_lengths = _count_consecutive_repeats(words, tokens[tagged])
    tokens = concat_ranges(tokens[tagged], run_lengths)
    probs = probs[:, tagged.repeat(run_lengths)]
    labels = probs.argmax(axis=0)
    confidence = probs.max(axis=0)
    rows = np.searchsorted(words.offsets, tokens, "right") - 1
    ends_span = np.asarray(
        pc.match_substring_regex(
            words.vocabulary.take(words.codes[tokens]), r"[!?,;:]$|..\.$"
        )
    )
    starts_span = (
        np.roll(ends_span, 1)
        | (np.diff(tokens + rows, prepend=-2) > 1)
        | (np.diff(labels, prepend=0) != 0)
    )
    span_starts = np.flatnonzero(starts_span)
    span_ends = np.flatnonzero(np.roll(starts_span, -1))
    is_confident = np.maximum.reduceat(confidence, span_starts) >= MIN_CONFIDENCE

    spans_by_row = defaultdict(list)
    word_indices = tokens - words.offsets[rows]
    for first, last in zip(span_starts[is_confident], span_ends[is_confident]):
        spans_by_row[int(rows[first])].append(
            (ENTITY_KINDS[labels[first] - 1], word_indices[first], word_indices[last])
        )
    entities = {}
    for row, spans in spans_by_row.items():
        text = texts[row].as_py()
        offsets = word_positions(text)
        entities[row] = [
            (kind, *_trim_span(text, offsets[first][0], offsets[last][1]))
            for kind, first, last in spans
        ]
    return entities
