"""Tests for encoding, packing and token files, using the tokenizer as the reference."""

from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from logkeep.llm.packing import find_optimal_splits, pack_documents
from logkeep.llm.token_files import MAGIC, read_token_files, write_token_files
from logkeep.llm.tokens import Encoder, CorpusRangePartitioner
from tests.llm.brute_force import token_ids, tokenizer, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("ab1's.,é漢🙂«—   \n\t\r\x1c\x85\xa0 　"), max_size=25
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    return Encoder(tokenizer_path).start()


def unpack_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def is_sorted_by_id(rows):
    keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    return keys == sorted(keys)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    assert [ids.tolist() for ids in ids_of(pa.array(["skipped", *texts])[1:])] == list(
        map(token_ids, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_with_cache_disabled(name, monkeypatch):
    monkeypatch.setattr("logkeep.llm.tokens.CACHE_BYTES", 0)
    encode = Encoder(vocabulary_path(name)).start()
    for text in EDGE_CASE_TEXTS[1:]:
        assert encode(pa.array([text]))[0].tolist() == token_ids(text, name)


def test_skewed_doc_id_is_split_across_range_partitions(spark):
    doc_ids = sorted([*range(200), *[100] * 100])
    partition_ids = CorpusRangePartitioner(
        make_documents_df(spark, ((doc_id, "x" * 744) for doc_id in doc_ids)), 10_000
    ).of(pa.array(doc_ids))
    assert max(Counter(partition_ids).values()) <= 20
    assert [doc_id for _, doc_id in sorted(zip(partition_ids, doc_ids))] == doc_ids


@HYPOTHESIS_SETTINGS
@given(
    steps=st.lists(
        st.tuples(st.integers(1, 8), st.integers(0, 9)), min_size=1, max_size=9
    )
)
def test_optimal_splits_minimize_cost(steps):
    penalties = {0: 0} | dict(
        zip(accumulate(size for size, _ in steps), (penalty for _, penalty in steps))
    )
    first, *interior, last = penalties

    def compute_cost(splits):
        return sum(
            8 - (end - start) + penalties[end] if end - start <= 8 else np.inf
            for start, end in pairwise(splits)
        )

    best_splits = find_optimal_splits(list(penalties), list(penalties.values()), 8)
    assert (best_splits[0], best_splits[-1]) == (first, last)
    assert compute_cost(best_splits) == min(
        compute_cost([first, *subset, last])
        for n in range(len(steps))
        for subset in combinations(interior, n)
    )


def test_packing_emits_each_token_once_in_order(spark, tokenizer_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_prose(doc_id, doc_id - 90)) for doc_id in range(100, 300)
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows[::-1]), "ids", "stretch", "size"
    )
    packed_df = pack_documents(
        input_df, tokenizer_path, end_id=1, sequence_length=512, stretch_bytes=60_000
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert is_sorted_by_id(chunks)

    reconstructed = []
    for chunk in chunks:
        doc_id, ids = reconstructed.pop() if chunk.start else (chunk.doc_id, ())
        assert (chunk.doc_id, chunk.start, chunk.length) == (
            doc_id,
            len(ids),
            len(unpack_token_ids(chunk)),
        )
        reconstructed.append((doc_id, ids + unpack_token_ids(chunk)))
    assert Counter(reconstructed) == Counter(
        (doc_id, (*token_ids(text), 1)) for doc_id, text in rows
    )
    assert [chunk.doc_tokens for chunk in chunks if chunk.start == 0] == [
        len(ids) for _, ids in reconstructed
    ]

    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *starts, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == starts and end <= 512
    assert sum(chunk.length for chunk in chunks) > 0.93 * 512 * len(sequences)
    non_final_chunks = [
        chunk
        for chunk in chunks
        if (chunk.doc_id or 0) >= 50 and chunk.start + chunk.length < chunk.doc_tokens
    ]
    assert {
        tokenizer().decode(unpack_token_ids(chunk)[-1:]) for chunk in non_final_chunks
    } == {".", "\n"}


def test_packing_is_independent_of_partitioning_and_handles_empty_input(
    spark, tokenizer_path
):
    docs_df = make_documents_df(
        spark, ((doc_id, generate_prose(doc_id)) for doc_id in range(60))
    )
    input_dfs = docs_df, docs_df.repartition(7), docs_df.limit(0)
    packed_dfs = [
        pack_documents(df, tokenizer_path, 1, stretch_bytes=9_000) for df in input_dfs
    ]
    assert (
        sorted(packed_dfs[0].collect()) == sorted(packed_dfs[1].collect())
        and packed_dfs[2].collect() == []
    )


@pytest.mark.parametrize(
    ("rows", "end_id"), [(make_edge_case_rows(), 0), ([(1, "few")], 70_000), ([], 0)]
)
def test_token_files_round_trip(spark, tmp_path, tokenizer_path, rows, end_id):
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "frame", "n_tokens", "_slice"
    )
    write_token_files(
        input_df, str(tmp_path), tokenizer_path, end_id, shard_bytes=2_000
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = Counter((doc_id, (*token_ids(text), end_id)) for doc_id, text in rows)
    assert Counter((row.doc_id, unpack_token_ids(row)) for row in stored) == expected
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored), initial=0)
    )[:-1]
    assert is_sorted_by_id(stored)


def test_dictionary_improves_short_document_compression_and_corruption_is_detected(
    spark, tmp_path, tokenizer_path
):
    def write_shard(name, **options):
        write_token_files(docs_df, str(tmp_path / name), tokenizer_path, 0, **options)
        (shard,) = (tmp_path / name / "shards").iterdir()
        return shard

    docs_df = make_documents_df(
        spark,
        (
            (doc_id, f"{generate_prose(doc_id % 5, 25)} {generate_prose(doc_id, 10)}")
            for doc_id in range(600)
        ),
    )
    shard = write_shard("trained")
    root = str(tmp_path / "trained")
    assert (
        shard.stat().st_size
        < 0.6 * write_shard("plain", sample_documents=0).stat().st_size
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shard("trained")

    # Simulate corruption in the last frame, then in the header.
    original_bytes = shard.read_bytes()
    shard.write_bytes(original_bytes[:-4] + bytes(4))
    assert [
        row.doc_id
        for row in read_token_files(spark, root, "doc_id IN (7, 8, 300)").collect()
    ] == [7, 8, 300]
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, root).collect()
    shard.write_bytes(MAGIC + bytes(32) + original_bytes[len(MAGIC) + 32 :])
    with pytest.raises(PythonException, match="not written with this dictionary"):
        read_token_files(spark, root, "doc_id = 7").collect()
