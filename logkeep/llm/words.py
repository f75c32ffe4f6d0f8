"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import regex

from logkeep.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_combine,
    mix64,
    offsets,
    run_indices,
    concat_ranges,
)

SPACE, SYMBOL, DIGIT, UPPER, LOWER = range(5)

# Tokenization modes. Each maps the five character classes to groups; a token is a run of one non-zero group.
BY_SPACES = np.array([0, 1, 1, 1, 1], np.uint8)
WORDS = np.array([0, 0, 1, 1, 1], np.uint8)
WORDS_AND_SYMBOLS = np.array([0, 2, 1, 1, 1], np.uint8)

_CLASS_RUN = regex.compile(
    r"(\s+)|([^\s\p{L}\p{M}\p{N}]+)|(\p{N}+)|(\p{Lu}+)|([\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+)"
)
_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def _class_runs() -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return np.array(
        [
            (run.lastindex - 1, len(run[0]))
            for run in _CLASS_RUN.finditer(all_characters)
        ],
        np.int32,
    )


_CLASS_RUNS = _class_runs()


class Tokens(NamedTuple):
    """Tokens in text order: each token's row index and its span in the concatenated texts."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Characters:
    """The code points of a batch of texts in one array, with a newline after each text."""

    def __init__(self, texts: Sequence[str], lower: bool = False):
        texts = [text.lower() for text in texts] if lower else texts
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.classes = np.repeat(
            _CLASS_RUNS[:, 0].astype(np.uint8), _CLASS_RUNS[:, 1]
        ).take(self.codes)
        self.row_starts = offsets(np.array([len(text) + 1 for text in texts], np.int64))

    def tokens(self, class_groups: np.ndarray, split_symbols: bool = False) -> Tokens:
        """Tokenize the texts. With ``split_symbols``, every symbol is a separate token."""
        groups = class_groups.take(self.classes)
        is_boundary = np.diff(groups, prepend=np.uint8(0)) != 0
        bounds = np.flatnonzero(
            is_boundary | (self.classes == SYMBOL) if split_symbols else is_boundary
        )
        start_indices = np.flatnonzero(groups[bounds])
        starts = bounds[start_indices]
        return Tokens(
            run_indices(np.diff(np.searchsorted(starts, self.row_starts))),
            starts,
            bounds[start_indices + 1],
        )

    def count(
        self, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the characters selected by ``mask`` in each span."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.int32)
        np.cumsum(mask, out=prefix_sums[1:])
        return prefix_sums[ends] - prefix_sums[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each span, computed from prefix sums."""
        size = len(self.codes)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_RATIO_64, size) * (self.codes + np.uint32(1)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * _powers(_INVERSE, size)[starts]
        )


def shingles(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of ``size`` lower-cased words; a shorter text is one shingle."""
    characters = Characters(texts, lower=True)
    words = characters.tokens(BY_SPACES)
    n_words = np.bincount(words.rows, minlength=len(texts))
    bounds = offsets(np.maximum(n_words, size))
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1], n_words)] = characters.hashes(
        words.starts, words.ends
    )
    hashes = padded
    for width in range(1, size):
        hashes = hash_combine(hashes[:-1], padded[width:])
    n_shingles = np.diff(bounds) - size + 1
    return run_indices(n_shingles), hashes[concat_ranges(bounds[:-1], n_shingles)]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    low_powers = np.cumprod(np.full(1024, base))
    return np.outer(
        np.cumprod(np.full(count // 1024 + 1, low_powers[-1])), low_powers
    ).ravel()[:count]
