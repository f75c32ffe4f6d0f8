"""Byte-level BPE, vectorised over all distinct words in a block of the corpus.

Each word's bytes form a linked list stored in flat arrays. An inverted index maps each merge to the positions
of its token pairs. Merges are applied in rank order, each to all of its positions in one step, and only the
two neighbours of a merged pair are looked up and reindexed.
"""

import base64
import heapq
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from logkeep.llm.arrays import find, run_indices, run_starts
from logkeep.llm.byte_words import split_into_words, group_ids_by_word, join_word_chunks
from logkeep.llm.columns import (
    make_batch_udf,
    list_array,
    text_or_empty,
    with_struct_fields,
)

# GPT-2 pre-tokenisation pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1


class Vocabulary:
    """Mapping of token bytes to ranks. Two tokens merge if their concatenation is a token, at that token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.token_bytes = np.zeros(self.size, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        merges = sorted(
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = left * self.size + right
        self._merged = np.append(merged, _NONE).astype(np.int32)
        # Flag tokens that are part of a lower-rank token: creating one can enable a merge that must run next.
        self.revives_earlier = np.isin(
            np.arange(self.size), [*left[merged < left], *right[merged < right]]
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the merged token for each pair, or -1 if the pair cannot be merged."""
        return self._merged[
            find(self._pairs, left.astype(np.int64) * self.size + right)
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 7 << 20
) -> DataFrame:
    """Tokenise each text into ``ids`` without a shuffle. Empty texts yield no ids, and no special tokens are added.

    Each ``SPLIT_PATTERN`` match is encoded independently. A task applies the merges once per ``block_bytes`` of
    text, which bounds memory usage and does not affect the ids.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        pa.default_memory_pool().release_unused()
        words, text_offsets = split_into_words(texts)
        words, find_matches = (
            words.dictionary_encode(),
            regex.compile(SPLIT_PATTERN).findall,
        )
        matches = [
            match.encode()
            for chunk in join_word_chunks(words.dictionary)
            for match in find_matches(chunk)
        ]
        flat_ids = encode_words(matches, vocabulary).values.to_numpy()
        ids = group_ids_by_word(
            words.dictionary, flat_ids, vocabulary.token_bytes
        ).take(words.indices)
        return [pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)]

    return with_struct_fields(
        docs,
        make_batch_udf("ids array<int>", lambda: encode, block_bytes)(text_or_empty()),
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(map(tokens_by_rank.get, range(vocabulary.size + 1)), pa.binary())

    def decode(ids: pa.Array) -> list[pa.Array]:
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        decoded_tokens = tokens.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
            )
        )
        return [
            pc.binary_join(
                list_array(ids.value_lengths().fill_null(0).to_numpy(), decoded_tokens),
                b"",
            )
        ]

    return with_struct_fields(
        encoded_df, make_batch_udf("decoded binary", lambda: decode)("ids")
    )


def encode_words(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids. A word in the vocabulary maps directly to its id, even if no merges produce it."""
    state = _MergeState(words, vocabulary)
    while state.due:
        state.apply_next_merge()
    has_token = state.tokens != _NONE
    return list_array(
        np.bincount(state.word[has_token], minlength=len(words)),
        state.tokens[has_token],
    )


class _MergeState:
    """Per-word linked lists of tokens and a heap of pending merges. Each token is stored at its first byte's offset."""

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.word = run_indices(sizes).astype(np.int32)
        is_first = np.diff(self.word, prepend=_NONE) != 0
        is_last = np.diff(self.word, append=_NONE) != 0
        positions = np.arange(len(self.word), dtype=np.int32)
        self._before = np.where(is_first, _NONE, positions - 1)
        self._after = np.where(is_last, _NONE, positions + 1)

        whole_word_ids = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
        )[self.word]
        byte_ids = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self.tokens = np.where(
            whole_word_ids == _NONE, byte_ids, np.where(is_first, whole_word_ids, _NONE)
        )

        self.due: list[int] = []
        self._index: dict[int, list[np.ndarray]] = {}
        self._pair_rank = np.full(len(positions), _NONE, np.int32)
        for chunk in np.array_split(positions[~is_last & (whole_word_ids == _NONE)], 8):
            self._index_pairs(chunk)

    def apply_next_merge(self) -> None:
        rank = heapq.heappop(self.due)
        candidates = np.concatenate(self._index.pop(rank))
        # Drop stale entries for pairs that have changed since they were indexed.
        left = np.sort(candidates[self._pair_rank[candidates] == rank])
        if not len(left):
            return
        if len(left) > 1:
            left = (
                self._first_per_word(left)
                if self._vocabulary.revives_earlier[rank]
                else self._apart(left)
            )

        right = self._after[left]
        prev_pos = self._before[left]
        next_pos = self._after[right]
        self.tokens[left], self.tokens[right] = rank, _NONE
        self._pair_rank[left] = self._pair_rank[right] = _NONE
        self._after[left] = next_pos
        has_next = next_pos != _NONE
        self._before[next_pos[has_next]] = left[has_next]
        prev_pos = prev_pos[(prev_pos != _NONE) & (self.tokens[prev_pos] != _NONE)]
        self._index_pairs(np.concatenate([prev_pos, left[has_next]]))

    def _apart(self, left: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right, e.g. every other pair in a run of the same letter."""
        overlaps = self._after[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left[(indices - run_start) % 2 == 0]

    def _first_per_word(self, left: np.ndarray) -> np.ndarray:
        """Select each word's first pair and requeue the rest, since a new lower-rank merge may take priority."""
        first_indices = run_starts(self.word[left])
        self._index_pairs(np.delete(left, first_indices))
        return left[first_indices]

    def _index_pairs(self, left: np.ndarray) -> None:
        self._pair_rank[left] = ranks = self._vocabulary.merge_ranks(
            self.tokens[left], self.tokens[self._after[left]]
        )
        order = ranks.argsort()
        left, ranks = left[order], ranks[order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(left)]
        ):
            if rank in self._index:
                self._index[rank].append(left[start:end])
            elif rank != _NONE:
                self._index[rank] = [left[start:end]]
                heapq.heappush(self.due, rank)
