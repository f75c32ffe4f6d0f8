"""Word-shape features. They encode a token's form but not its content, so a model holds no personal data."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from logkeep.llm.arrays import run_indices, run_starts
from logkeep.llm.words import (
    DIGIT,
    SYMBOL,
    UPPER,
    WORDS_AND_SYMBOLS,
    Characters,
    Tokens,
)

FEATURE_BITS = 17

# Feature templates: windows of token shapes, as inclusive offsets from the current token.
_WINDOWS = [(0, 0), (-1, 0), (0, 1), (-1, 1), (-3, 0), (-2, 1), (-1, 2), (0, 3)]
_CONTEXT_RADIUS = 3
# Punctuation counted in each whitespace-delimited group of tokens, with the cap on each count.
_MARKS = {"@": 1, ".": 3, ":": 3, "-": 3}
_HASH_FACTOR = np.uint32(0x9E3779B1)


class ShapeFeatures(NamedTuple):
    """``tokens`` with spans relative to their own texts, their ``features`` by template, and token counts per line."""

    tokens: Tokens
    features: np.ndarray
    line_lengths: np.ndarray


def extract_shape_features(texts: Sequence[str]) -> ShapeFeatures:
    """Tokenize texts into alphanumeric runs and single symbols, and hash each token's shape with its context."""
    characters = Characters(texts)
    tokens = characters.tokens(WORDS_AND_SYMBOLS, split_symbols=True)
    line_ends = np.searchsorted(
        tokens.starts, np.flatnonzero(characters.codes == ord("\n"))
    )
    line_lengths = np.diff(np.union1d([0], line_ends))
    n_digits = characters.count(characters.classes == DIGIT, tokens.starts, tokens.ends)
    is_attached = tokens.starts == np.roll(tokens.ends, 1)
    shapes = (2 * _token_shapes(characters, tokens, n_digits) + is_attached).astype(
        np.uint32
    )

    # Pad lines with shape 0 so that context windows never reach into another line.
    positions = np.arange(len(shapes)) + _CONTEXT_RADIUS * run_indices(line_lengths)
    width = len(shapes) + _CONTEXT_RADIUS * len(line_lengths)
    padded = np.zeros(width + 2 * _CONTEXT_RADIUS, np.uint32)
    padded[positions + _CONTEXT_RADIUS] = shapes
    features = [
        _hash_features(
            template,
            [
                padded[_CONTEXT_RADIUS + offset :][:width]
                for offset in range(first, last + 1)
            ],
        )[positions]
        for template, (first, last) in enumerate(_WINDOWS)
    ]
    marks, group_digits = _group_shapes(
        characters.codes[tokens.starts], n_digits, is_attached
    )
    features += [
        _hash_features(len(_WINDOWS), [shapes, marks]),
        _hash_features(len(_WINDOWS) + 1, [shapes, marks, group_digits]),
    ]
    row_starts = characters.row_starts[tokens.rows]
    return ShapeFeatures(
        Tokens(tokens.rows, tokens.starts - row_starts, tokens.ends - row_starts),
        np.stack(features),
        line_lengths,
    )


def _token_shapes(
    characters: Characters, tokens: Tokens, n_digits: np.ndarray
) -> np.ndarray:
    """Encode symbols by code point, numbers by length, words by case, and mixed tokens by case and length bucket."""
    lengths = tokens.ends - tokens.starts
    first_class = characters.classes[tokens.starts]
    n_upper = characters.count(characters.classes == UPPER, tokens.starts, tokens.ends)
    case = (n_upper > 0).astype(np.int64) + (n_upper == lengths - n_digits)
    shapes = np.where(
        first_class == SYMBOL,
        np.minimum(characters.codes[tokens.starts], 128) + 1,
        200 + case,
    )
    indices = np.flatnonzero(n_digits)
    mixed = 400 + 10 * np.searchsorted([4, 14, 34], lengths[indices]) + case[indices]
    shapes[indices] = np.where(
        n_digits[indices] == lengths[indices],
        300 + np.minimum(lengths[indices], 20),
        mixed,
    )
    return shapes


def _group_shapes(
    first_chars: np.ndarray, n_digits: np.ndarray, is_attached: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed punctuation counts and the digit count of each token's whitespace-delimited group."""
    group = np.cumsum(~is_attached) - 1
    marks = np.zeros(len(run_starts(group)), np.int64)
    for mark, limit in _MARKS.items():
        marks = marks * (limit + 1) + np.minimum(
            np.bincount(group[first_chars == ord(mark)], minlength=len(marks)), limit
        )
    return (
        marks.astype(np.uint32)[group],
        np.minimum(np.bincount(group, n_digits), 20).astype(np.uint32)[group],
    )


def _hash_features(template: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), (template + 1) << 16, np.uint32)
    for part in parts:
        hashes += part
        hashes *= _HASH_FACTOR
        hashes ^= hashes >> 15
    return (hashes * _HASH_FACTOR >> 32 - FEATURE_BITS).view(np.int32)
