"""Tokenization with the ``tokenizers`` library, and range partitioning of a corpus by ``doc_id``."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logkeep.llm.byte_words import split_into_words, group_ids_by_word, join_word_chunks
from logkeep.llm.columns import ROW_BYTES, text_or_empty
from logkeep.operators.ordered import with_preceding_aggregates, with_even_slices

# An encoder clears its cache once the cached words and token ids exceed this size.
CACHE_BYTES = 24 << 20
# Bytes of text encoded per slice. Each slice costs one pass over the cache.
ENCODER_SLICE_BYTES = 7 << 20
# Partitions grow beyond their target size if needed to keep the number of boundaries within this limit.
MAX_RANGE_PARTITIONS = 1 << 22

_WORDS_PER_BATCH = 1 << 14
_MIN_ID = -(1 << 63)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as token ids using a tokenizer file. Special token strings are treated as ordinary text.

    A plain byte-level tokenizer never merges across words. For such a tokenizer, each distinct word is
    encoded once and cached, which is several times faster on natural text. The file's contents are serialized
    with the tasks, so executors need no copy of it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _is_plain_byte_level(json.loads(self._definition))
        vocabulary = self.load().get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def start(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function that encodes a batch of non-null texts as one array of token ids per text."""
        # Spark already runs one task per core, so disable the tokenizer's own parallelism.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = self.load()
        if self._by_words:
            return _WordCache(tokenizer, self._token_bytes).encode
        return lambda texts: [_ids(tokenizer, [text.as_py()]) for text in texts]


class _WordCache:
    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        pa.default_memory_pool().release_unused()
        words, text_offsets = split_into_words(texts)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        n_cached, self._words = len(self._words), dict_encoded.dictionary
        batches = (
            self._words.slice(start, _WORDS_PER_BATCH)
            for start in range(n_cached, len(self._words), _WORDS_PER_BATCH)
        )
        new_ids = [
            group_ids_by_word(
                batch, _ids(self._tokenizer, join_word_chunks(batch)), self._token_bytes
            )
            for batch in batches
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


class CorpusRangePartitioner:
    """Range-partitions a corpus by ``doc_id``, nulls first, with about ``stretch_bytes`` of text per partition.

    Boundaries are computed from the sizes of all documents rather than a sample, so they are deterministic.
    Rows of an id that spans several partitions are distributed across them round-robin.
    """

    def __init__(self, documents: DataFrame, stretch_bytes: int):
        size = F.sum(
            F.octet_length(text_or_empty()) + F.lit(ROW_BYTES).cast("long")
        ).alias("size")
        key_sizes = with_even_slices(
            documents.groupBy(self.key().alias("key")).agg(size), [], ["key"]
        )
        total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
        step = max(stretch_bytes, total_bytes // MAX_RANGE_PARTITIONS + 1)
        bounds = (
            with_preceding_aggregates(
                key_sizes, [], ["key"], before=(F.sum, F.col("size"))
            )
            .withColumn(
                "crossed",
                F.expr(f"CAST((before + size) DIV {step} - before DIV {step} AS INT)"),
            )
            .select(F.explode(F.array_repeat("key", F.col("crossed"))))
        )
        self._last_keys = np.sort(bounds.toArrow()[0].to_numpy())

    @staticmethod
    def key() -> Column:
        """Return the partition key column that ``of`` expects."""
        return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_ID))

    def of(self, keys: pa.Array) -> np.ndarray:
        """Return the partition index for each key."""
        start, end = (
            np.searchsorted(self._last_keys, keys.to_numpy(), side)
            for side in ("left", "right")
        )
        return start + np.arange(len(keys)) % np.maximum(end - start, 1)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _ids(tokenizer: Tokenizer, texts: Sequence[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
