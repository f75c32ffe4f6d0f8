import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logkeep.llm.bpe import Vocabulary, decode_ids, encode_texts, encode_words
from tests.llm.brute_force import ranks, tiktoken_encoding, vocabulary_path
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    words=st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_encode_words_matches_tiktoken_for_any_rank_order(tokens, words):
    token_ranks = {bytes([byte]): byte for byte in range(256)} | {
        t.encode(): 256 + i for i, t in enumerate(tokens)
    }
    actual = encode_words([word.encode() for word in words], Vocabulary(token_ranks))
    assert actual.to_pylist() == list(
        map(tiktoken_encoding(token_ranks).encode_ordinary, words)
    )


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_encode_texts_matches_tiktoken_and_round_trips(spark, vocabulary, block_bytes):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "decoded"
    )
    actual = decode_ids(
        encode_texts(df, vocabulary, block_bytes=block_bytes), vocabulary
    ).collect()
    encoding = tiktoken_encoding(ranks())
    assert [(row.doc_id, row.ids, row.decoded) for row in actual] == [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    id_lists = [
        None,
        [],
        [vocabulary.ranks[b"\xff"]],
        [0, None],
        [-1],
        [vocabulary.size],
        [2**31 - 1],
    ]
    decoded = decode_ids(
        spark.createDataFrame(zip(id_lists), "ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in decoded] == [
        b"",
        b"",
        b"\xff",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
