import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logkeep.llm.block_max import BlockMaxIndex
from logkeep.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)

# Synthetic toxic terms.
INSULTS = ["grumplor", "snivvel", "dorkus", "blathersk", "nincom", "wretchet"]


def make_text(doc_id):
    rng = random.Random(doc_id)
    tokens = words(doc_id, rng.randint(30, 300))
    if doc_id % 7 == 0:
        tokens += rng.choices(INSULTS, k=2 + len(tokens) // 60)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (9_999, 1)]
    corpus_df = make_documents_df(spark, ((n, make_text(n)) for n in range(600)))
    return fit_toxicity_model(
        corpus_df, make_labels_df(spark, labels + edge_case_labels)
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 20), block_rows=st.integers(1, 40))
def test_block_max_search_matches_brute_force(seed, k, block_rows):
    rng = np.random.default_rng(seed)
    # Use multiples of 0.25 as weights to produce many exact ties.
    matrix = rng.integers(1, 5, (301, 12)) / 4 * (rng.random((301, 12)) < 0.2)
    query, matrix = matrix[0] + np.eye(12)[seed % 12], matrix[1:]
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix.nonzero()], 12, block_rows)
    row_indices, scores = index.search(query.nonzero()[0], query[query.nonzero()], k)
    expected = sorted(
        (-score, row_index) for row_index, score in enumerate(matrix @ query) if score
    )[:k]
    assert list(zip(-scores, row_indices)) == expected


def test_scores_are_accurate_and_calibrated_on_held_out_documents(spark, model):
    scored = model.score(
        make_documents_df(spark, ((n, make_text(n)) for n in range(400, 900)))
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 7 == 0) for row in scored]) >= 0.99
    )
    assert np.mean([row.score for row in scored]) == pytest.approx(1 / 7, abs=0.02)


def test_evidence_lists_nearest_labelled_documents_by_cosine_similarity(spark, model):
    def to_unit_vector(text):
        vector = np.zeros(len(model.vectorizer.idf))
        np.put(vector, *model.vectorizer.vectors([text])[0])
        return vector / np.linalg.norm(vector)

    (row,) = model.score(make_documents_df(spark, [(700, make_text(700))])).collect()
    similarities = [
        to_unit_vector(make_text(n)) @ to_unit_vector(make_text(700))
        for n in range(400)
    ]
    assert row.evidence[0].similarity == pytest.approx(max(similarities))
    for neighbor in row.evidence:
        assert (
            neighbor.similarity == pytest.approx(similarities[neighbor.doc_id])
            and neighbor.toxic_share == 1
        )


def test_edge_cases_are_non_toxic_and_insults_at_end_of_long_text_are_detected(
    spark, model
):
    long_toxic_text = " ".join(words(1, 20_000) + INSULTS * 70)
    scored = model.score(
        with_conflicting_columns(
            make_documents_df(spark, [*make_edge_case_rows(), (99, long_toxic_text)]),
            "score",
            "terms",
        )
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) + 1 and {
        row.terms for row in scored
    } == {"mine"}
    assert [row.doc_id for row in scored if not 0 <= row.score < 0.3] == [99]


@pytest.mark.parametrize(
    ("known", "score"),
    [
        ([], 0),
        ([(0, 0)], 0),
        ([(0, 1), (1, 1)], 3 / 4),
        ([(0, 0), (0, 1), (1, 0), (1, 1)], 1 / 2),
    ],
)
def test_handles_missing_single_class_and_conflicting_labels(spark, known, score):
    corpus_df = make_documents_df(spark, [(0, "some words"), (1, None)])
    scored = (
        fit_toxicity_model(corpus_df, make_labels_df(spark, known))
        .score(corpus_df)
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([score] * 2, abs=1e-3)


def test_empty_input_returns_no_scores(spark):
    assert (
        fit_toxicity_model(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        )
        .score(make_documents_df(spark, []))
        .collect()
        == []
    )
