"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or a single punctuation mark. A secret such as ``abc_12-XY==`` therefore spans
several consecutive tokens, and the name and assignment operator before it are separate tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwake.llm.slabs import TextBuffer, to_arrow_strings

# Keywords that typically precede a credential, and keywords that precede a similar-looking non-secret value.
SECRET_WORDS = (
    "password passwd pwd pass passphrase secret token key apikey credential credentials auth authorization bearer basic"
).split()
NON_SECRET_WORDS = "id uuid commit checksum sha digest version order card phone serial isbn ref etag build".split()
LINKING_WORDS = "is was to set".split()

# Number of feature indices reserved for each feature template.
TEMPLATE_RANGE = 1 << 13
TEMPLATE_COUNT = 14
FEATURE_COUNT = TEMPLATE_COUNT * TEMPLATE_RANGE

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_CHAR_CLASSES = np.full(256, _MARK, np.uint8)
_CHAR_CLASSES[128:] = _FOREIGN
for _first, _last, _bits in (
    ("0", "9", _DIGIT),
    ("a", "f", _LOWER),
    ("g", "z", _LOWER | _NOT_HEX),
    ("A", "F", _UPPER),
    ("G", "Z", _UPPER | _NOT_HEX),
):
    _CHAR_CLASSES[ord(_first) : ord(_last) + 1] = _bits

_LEXICON = [
    word.encode()
    for words in (SECRET_WORDS, NON_SECRET_WORDS, LINKING_WORDS)
    for word in words
]
_WORD_KINDS = np.repeat(
    [129, 130, 131, 128],
    [len(SECRET_WORDS), len(NON_SECRET_WORDS), len(LINKING_WORDS), 1],
)
_SECRET_WORD_KIND = 129

_LENGTH_BUCKETS = np.searchsorted([2, 4, 6, 8, 12, 16, 24], np.arange(25), "right")


@dataclass(frozen=True)
class Tokens:
    """A tokenized buffer: token byte ranges, token counts per text, and one array of feature indices per template."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    features: Sequence[np.ndarray]


def tokenize(buffer: TextBuffer) -> Tokens:
    """Tokenize a buffer and extract features from each token's shape, neighbours, enclosing word and document."""
    classes = _CHAR_CLASSES.take(buffer.data)
    non_space = buffer.in_word()
    is_alnum = classes != _MARK
    continues = np.zeros(len(classes) + 1, bool)
    continues[1:-1] = is_alnum[1:] & is_alnum[:-1]
    continues[buffer.offsets] = False
    starts = np.flatnonzero(non_space & ~continues[:-1])
    ends = np.flatnonzero(non_space & ~continues[1:]) + 1
    token_counts = buffer.count(starts)
    if not starts.size:
        return Tokens(starts, ends, token_counts, [starts] * TEMPLATE_COUNT)

    encoded = to_arrow_strings(
        buffer.data[non_space], ends - starts
    ).dictionary_encode()
    class_masks, shapes, kinds = (
        values[encoded.indices.to_numpy()]
        for values in _extract_type_features(encoded.dictionary)
    )
    rows = buffer.rows_of(starts)

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead (behind if negative), or zero past the text boundary."""
        return (
            np.roll(values, -offset)
            * (np.roll(rows, -offset) == rows)
            * _has_neighbour_at(len(rows), offset)
        )

    adjacent_to_prev = shift(ends, -1) == starts
    adjacent_to_prev[0] = False
    adjacency = 2 * adjacent_to_prev + shift(adjacent_to_prev, 1)
    word_starts = np.flatnonzero(~adjacent_to_prev)
    word_lengths = _bucketize_lengths(np.add.reduceat(ends - starts, word_starts) // 2)
    word_shapes = np.repeat(
        np.bitwise_or.reduceat(class_masks, word_starts) * 8 + word_lengths,
        np.diff(word_starts, append=len(rows)),
    )
    prev_kinds = [shift(kinds, -offset) for offset in range(1, 5)]
    follows_secret_word = np.logical_or.reduce(
        [kind == _SECRET_WORD_KIND for kind in prev_kinds]
    )
    doc_features = _extract_document_features(buffer, token_counts, starts, kinds)[rows]
    templates = [
        shapes,
        class_masks * 4 + adjacency,
        shapes * 2 + follows_secret_word,
        kinds * 4 + adjacency,
        prev_kinds[0] * 4 + adjacency,
        prev_kinds[1],
        prev_kinds[2],
        shift(kinds, 1) * 4 + adjacency,
        shift(shapes, -1) * 2 + adjacent_to_prev,
        shift(shapes, 1) * 2 + adjacency % 2,
        word_shapes * 4 + adjacency,
        word_shapes // 8 * 2 + follows_secret_word,
        prev_kinds[0] * 32 + follows_secret_word * 16 + class_masks % 16,
        doc_features * 64 + class_masks,
    ]
    return Tokens(
        starts,
        ends,
        token_counts,
        [values + TEMPLATE_RANGE * i for i, values in enumerate(templates)],
    )


def _has_neighbour_at(num_tokens: int, offset: int) -> np.ndarray:
    in_bounds = np.ones(num_tokens, bool)
    in_bounds[slice(-offset, None) if offset > 0 else slice(-offset)] = False
    return in_bounds


def _extract_type_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct token's character class bitmask, nonzero shape id, and word kind or punctuation byte.

    The shape combines the bitmask, the length and the number of character class transitions, which distinguishes
    random strings from identifiers.
    """
    offsets = np.frombuffer(vocabulary.buffers()[1], np.int64)[: len(vocabulary) + 1]
    data = np.frombuffer(vocabulary.buffers()[2], np.uint8)[: offsets[-1]]
    starts, lengths = offsets[:-1], np.diff(offsets)
    classes = _CHAR_CLASSES.take(data)
    class_masks = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    transitions = np.append(
        False, (classes[1:] ^ classes[:-1]) & (_LOWER | _UPPER | _DIGIT) > 0
    )
    transitions[starts] = False
    transition_buckets = np.searchsorted(
        [1, 2, 4], np.add.reduceat(transitions, starts, dtype=np.int32), "right"
    )
    lowercased = to_arrow_strings(
        data | (classes & _UPPER > 0).view(np.uint8) << 5, lengths
    )
    lexicon_ids = (
        pc.index_in(lowercased, pa.array(_LEXICON, pa.large_binary()))
        .fill_null(len(_LEXICON))
        .to_numpy()
    )
    kinds = np.where(class_masks == _MARK, data[starts], _WORD_KINDS[lexicon_ids])
    return (
        class_masks,
        (class_masks * 8 + _bucketize_lengths(lengths)) * 4 + transition_buckets,
        kinds,
    )


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_BUCKETS.take(lengths, mode="clip")


def _extract_document_features(
    buffer: TextBuffer, token_counts: np.ndarray, starts: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Encode each text's assignment density (config vs. prose) and whether it contains a credential keyword."""
    assignments = buffer.count(starts[(kinds == ord("=")) | (kinds == ord(":"))])
    density_buckets = np.searchsorted(
        [0.02, 0.08], assignments / np.maximum(token_counts, 1)
    )
    return density_buckets * 2 + (buffer.count(starts[kinds == _SECRET_WORD_KIND]) > 0)
