"""Pack documents, in order, into training sequences, choosing split points by dynamic programming.

The cost of a sequence is its padding plus a split penalty: zero at a document boundary, small at a sentence
boundary, and larger mid-sentence. The minimum cost at each split point depends on the cheapest split point at
most one sequence length earlier, a sliding-window minimum that a monotonic queue gives in amortised constant time.
"""

import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logkeep.llm.arrays import offsets, concat_ranges
from logkeep.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from logkeep.llm.tokens import ENCODER_SLICE_BYTES, Encoder, CorpusRangePartitioner

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A token ends a sentence if it contains a newline, or ends in terminal punctuation plus any closing quotes or brackets.
_SENTENCE_END = re.compile(r"""\n|[.!?。！？]["')\]”’»]*\s*$""")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    A sentence may be split only if it is longer than ``long_sentence`` tokens or than the sequence length.
    """

    between_sentences: int = 32
    inside_sentence: int = 96
    long_sentence: int = 256


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    stretch_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    Each document is tokenized and terminated with ``end_id``, so an empty document has one token. A piece covers
    ``length`` of the document's ``doc_tokens`` tokens from ``start``, stored as little-endian 32-bit ``ids``, and
    is placed at ``offset`` in sequence ``sequence_id``. Sequence ids increase with ``doc_id`` (nulls first) but
    are not consecutive.

    Null text is treated as empty, and long texts are split into as many pieces as needed. Rows with a duplicate
    ``doc_id`` are all packed, ordered by their encoded bytes. Other columns are ignored, and empty input gives
    empty output.

    Each range partition of ``stretch_bytes`` of text is packed optimally on its own, which leaves one partially
    filled sequence per partition.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = Encoder(tokenizer_path)
    partitioner = CorpusRangePartitioner(documents, stretch_bytes)
    ends_sentence = _sentence_end_mask(encoder, end_id)
    id_dtype = np.min_scalar_type(len(ends_sentence) - 1)

    def make_encode_fn() -> Callable:
        tokenize = encoder.start()
        end_bytes = id_dtype.type(end_id).tobytes()
        return lambda keys, texts: (
            partitioner.of(keys),
            [ids.astype(id_dtype).tobytes() + end_bytes for ids in tokenize(texts)],
        )

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(
            [("doc_id", "ascending"), ("ids", "ascending")], null_placement="at_start"
        )
        serialized = partition["ids"].to_pylist()
        ids = np.frombuffer(b"".join(serialized), id_dtype)
        doc_bounds = offsets(
            [len(document) // id_dtype.itemsize for document in serialized]
        )
        positions, costs = find_split_candidates(
            ends_sentence[ids], doc_bounds, sequence_length, penalties
        )
        splits = np.array(
            find_optimal_splits(positions.tolist(), costs.tolist(), sequence_length)
        )
        return _build_pieces_table(
            partition["doc_id"],
            ids,
            doc_bounds,
            splits,
            first_sequence=partition["stretch"][0].as_py() << 32,
        )

    encode_udf = make_batch_udf(
        "stretch long, ids binary", make_encode_fn, ENCODER_SLICE_BYTES
    )
    texts = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    encoded = with_struct_fields(texts, encode_udf(partitioner.key(), "text")).drop(
        "text"
    )
    return encoded.groupBy("stretch").applyInArrow(pack_partition, PIECES_SCHEMA)


def find_split_candidates(
    ends_sentence: np.ndarray,
    doc_bounds: np.ndarray,
    sequence_length: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions at which a sequence may end, and the penalty for each."""
    costs = np.full(len(ends_sentence) + 1, -1, np.int32)
    costs[1:][ends_sentence] = penalties.between_sentences
    # Keep the end-of-document token with the document's last sentence.
    costs[doc_bounds[1:] - 1] = -1
    costs[doc_bounds] = 0
    bounds = np.flatnonzero(costs >= 0)
    sizes = np.diff(bounds)
    is_long = sizes > min(penalties.long_sentence, sequence_length)
    costs[concat_ranges(bounds[:-1][is_long] + 1, sizes[is_long] - 1)] = (
        penalties.inside_sentence
    )
    positions = np.flatnonzero(costs >= 0)
    return positions, costs[positions]


def find_optimal_splits(
    positions: list[int], penalties: list[int], sequence_length: int
) -> list[int]:
    """Return the split points, from the first position to the last, that minimise padding plus penalties.

    Adjacent positions must be at most ``sequence_length`` apart. Ties are broken in favour of later splits.
    """
    # Padding is total capacity minus a fixed token count, so the cost only needs to track capacity plus penalties.
    min_queue = deque([(0, 0)])
    predecessors = [0] * len(positions)
    for i in range(1, len(positions)):
        while positions[min_queue[0][1]] < positions[i] - sequence_length:
            min_queue.popleft()
        cost, predecessors[i] = min_queue[0]
        cost += sequence_length + penalties[i]
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, i))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _sentence_end_mask(encoder: Encoder, end_id: int) -> np.ndarray:
    tokenizer = encoder.load()
    token_ids = range(max(encoder.n_ids, end_id + 1))
    return np.array(
        [
            bool(_SENTENCE_END.search(tokenizer.decode([token_id])))
            for token_id in token_ids
        ]
    )


def _build_pieces_table(
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    doc_bounds: np.ndarray,
    splits: np.ndarray,
    first_sequence: int,
) -> pa.Table:
    bounds = np.union1d(doc_bounds, splits)
    starts = bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (doc_bounds, splits)
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": [
                piece.tobytes() for piece in np.split(ids.astype("<u4"), starts[1:])
            ],
        }
    )
