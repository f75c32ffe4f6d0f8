"""Read and write token ids, compressed per document with a shared zstandard dictionary.

The dictionary improves compression of short documents, and the index allows random access to any
document with one small read::

    <root>/format/            one row: the dictionary, its SHA-256 and the bytes per id
    <root>/shards/<name>.bin  MAGIC, the dictionary's SHA-256, then one zstandard frame per document
    <root>/index/             doc_id, start, n_tokens, shard, offset, size

A frame stores a document's ids as little-endian unsigned integers. Shard names and offsets increase with ``doc_id``.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkeep.llm.arrays import offsets, run_starts
from logkeep.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from logkeep.llm.tokens import ENCODER_SLICE_BYTES, Encoder, CorpusRangePartitioner
from logkeep.llm.training import bounded_sample
from logkeep.operators.ordered import SLICE_COLUMN, with_preceding_aggregates
from logkeep.session import materialize
from logkeep.sources.files import SharedFolder

MAGIC = b"TOKZ0001"
INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, size long"
)

_FORMAT_SCHEMA = "dictionary binary, dictionary_sha256 binary, id_bytes int"
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2_000,
    sample_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
    level: int = 3,
) -> None:
    """Tokenize every document, append ``end_id``, and write the ids under ``root``, which must be a new path.

    The dictionary is trained on at most ``sample_documents`` texts totalling at most ``sample_bytes``, and is
    empty if the sample is too small to train on. Each shard covers about ``shard_bytes`` of text.

    Null or empty text is encoded as just ``end_id``, and each document is one frame regardless of length. Null
    ``doc_id`` values sort first, and rows with a duplicate ``doc_id`` each get a frame, ordered by frame bytes.
    Other columns are ignored, and empty input gives an empty index.

    Each task attempt writes to a unique file name, and the index references only shards from successful
    attempts. The index is written last, so the corpus becomes visible to readers atomically.
    """
    spark = documents.sparkSession
    encoder = Encoder(tokenizer_path)
    texts = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    id_dtype = np.dtype("<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4")

    def serialize(tokenize: Callable, texts: pa.Array) -> list[bytes]:
        end_bytes = np.array(end_id, id_dtype).tobytes()
        return [ids.astype(id_dtype).tobytes() + end_bytes for ids in tokenize(texts)]

    sample = bounded_sample(
        texts.select("text"), sample_documents, sample_bytes
    ).toArrow()["text"]
    dictionary = _train_dictionary(
        serialize(encoder.start(), sample.combine_chunks().sort()),
        dictionary_bytes,
        level,
    )
    digest = hashlib.sha256(dictionary).digest()
    metadata = pa.table(
        {
            "dictionary": [dictionary],
            "dictionary_sha256": [digest],
            "id_bytes": [id_dtype.itemsize],
        }
    )
    spark.createDataFrame(metadata, _FORMAT_SCHEMA).write.parquet(f"{root}/format")

    partitioner = CorpusRangePartitioner(texts, shard_bytes)
    shards = SharedFolder(spark, f"{root}/shards")
    shards.fs.create_dir(shards.path())

    def make_compress_fn() -> Callable:
        tokenize = encoder.start()
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )

        def compress_batch(
            keys: pa.Array, texts: pa.Array
        ) -> tuple[np.ndarray, list[int], list[bytes]]:
            serialized = serialize(tokenize, texts)
            token_counts = [len(ids) // id_dtype.itemsize for ids in serialized]
            return (
                partitioner.of(keys),
                token_counts,
                list(map(compressor.compress, serialized)),
            )

        return compress_batch

    def write_shard(frames: pa.Table) -> pa.Table:
        frames = frames.sort_by(
            [("doc_id", "ascending"), ("frame", "ascending")], null_placement="at_start"
        )
        name = f"{frames[SLICE_COLUMN][0].as_py():07d}-{uuid.uuid4().hex}.bin"
        with shards.fs.open_output_stream(shards.path(name), compression=None) as file:
            header_size = file.write(MAGIC + digest)
            sizes = np.array(
                [file.write(frame.as_buffer()) for frame in frames["frame"]]
            )
        locations = {
            "shard": [name] * len(sizes),
            "offset": header_size + offsets(sizes)[:-1],
            "size": sizes,
        }
        return pa.table(
            {column: frames[column] for column in (SLICE_COLUMN, "doc_id", "n_tokens")}
            | locations
        )

    compress_udf = make_batch_udf(
        f"{SLICE_COLUMN} long, n_tokens long, frame binary",
        make_compress_fn,
        ENCODER_SLICE_BYTES,
    )
    frames = with_struct_fields(texts, compress_udf(partitioner.key(), "text")).drop(
        "text"
    )
    entry_schema = f"{SLICE_COLUMN} long, doc_id long, n_tokens long, shard string, offset long, size long"
    entries = materialize(
        frames.groupBy(SLICE_COLUMN).applyInArrow(write_shard, entry_schema)
    )
    index = with_preceding_aggregates(
        entries, [], ["offset"], start=(F.sum, F.col("n_tokens"))
    )
    index.select(
        "doc_id", "start", "n_tokens", "shard", "offset", "size"
    ).write.parquet(f"{root}/index")


def read_token_files(
    spark: SparkSession, root: str, where: Column | str = "true"
) -> DataFrame:
    """Read the documents whose index rows match ``where``, fetching only their frames.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, and ``ids`` as
    little-endian 32-bit integers. The job fails on a corrupt frame or a shard written with a different dictionary.
    """
    dictionary, digest, id_bytes = (
        spark.read.schema(_FORMAT_SCHEMA).parquet(f"{root}/format").first()
    )
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(f"The dictionary in {root} is damaged.")
    shards = SharedFolder(spark, f"{root}/shards")

    def fetch_ids(
        entries: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        for name, shard_entries in groupby(
            entries.to_pylist(), lambda entry: entry["shard"]
        ):
            with shards.open(name) as file:
                if file.read(len(MAGIC + digest)) != MAGIC + digest:
                    raise ValueError(
                        f"The shard {name} was not written with this dictionary."
                    )
                for frame in _read_ranges(
                    file,
                    np.array(
                        [(entry["offset"], entry["size"]) for entry in shard_entries]
                    ),
                ):
                    yield np.frombuffer(
                        decompressor.decompress(frame), f"<u{id_bytes}"
                    ).astype("<u4").tobytes()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            slice_starts = run_starts(
                offsets(batch["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_BATCH
            )
            for entries in map(
                batch.slice, slice_starts, np.diff(slice_starts, append=len(batch))
            ):
                ids = list(fetch_ids(entries, decompressor))
                columns = {
                    "n_tokens": [len(document) // 4 for document in ids],
                    "ids": ids,
                }
                yield pa.record_batch(
                    {"doc_id": entries["doc_id"], "start": entries["start"]} | columns
                )

    # Set the partition count explicitly: index rows are tiny compared with their frames, so Spark would use too few.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{root}/index")
        .filter(where)
        .repartition(n_partitions, "shard")
    )
    return index.sortWithinPartitions("start").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _read_ranges(file: pa.NativeFile, ranges: np.ndarray) -> Iterator[bytes]:
    """Yield the bytes of each (offset, size) range, coalescing contiguous ranges into a single read."""
    for run in np.split(
        ranges, np.flatnonzero(ranges[1:, 0] != ranges[:-1].sum(axis=1)) + 1
    ):
        base_offset = int(run[0, 0])
        data = file.read_at(int(run[:, 1].sum()), base_offset)
        yield from (
            data[offset - base_offset : offset - base_offset + size]
            for offset, size in run.tolist()
        )
