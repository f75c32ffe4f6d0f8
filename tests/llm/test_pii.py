"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logkeep.llm.crf import Crf
from logkeep.llm.pii import fit_pii_tagger, find_pattern_spans
from logkeep.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "25",
    "256",
    "0255",
    "é",
    "٣",
]
FRAGMENTS += ["4111111111111111", "x.y", "1.2.3", "a@b.c", "+1 2345"]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        generate_synthetic_examples(
            make_documents_df(
                spark, ((doc_id, generate_prose(doc_id)) for doc_id in range(50))
            )
        )
    )


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_brute_force(text):
    (actual,) = find_pattern_spans(pa.array([text]))
    assert sorted(span[:3] for span in actual) == sorted(
        brute_force.pattern_spans(text)
    )


def test_patterns_avoid_quadratic_time_on_long_character_runs():
    start_time = time.process_time()
    assert (
        find_pattern_spans(
            pa.array(
                ["a" * 300_000 + " @", "1" * 300_000 + ".1", "9" * 9_000 + ".1.1.1"]
            )
        )
        == [[]] * 3
    )
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(4, 3)))
    lengths = rng.integers(1, 7, 8)
    features = rng.integers(0, 9, (2, lengths.sum()))
    expected = []
    for emissions in np.split(
        crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        scores = {
            path: emissions[range(len(path)), path].sum()
            + sum(crf.transitions[edge] for edge in pairwise([-1, *path]))
            for path in product(range(3), repeat=len(emissions))
        }
        expected += max(scores, key=scores.get)
    assert crf.decode(features, lengths).tolist() == expected


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(
        make_documents_df(spark, [(0, generate_prose(99, 900))]), count=600, seed=1
    ).collect()
    predicted = tagger.spans(pa.array([row.text for row in held_out]))
    expected = {
        (i, *span) for i, example in enumerate(held_out) for span in example.spans
    }
    model_spans = {
        (i, *span[:3])
        for i, spans in enumerate(predicted)
        for span in spans
        if not span.by_pattern
    }
    assert len(
        expected
        & {(i, *span[:3]) for i, spans in enumerate(predicted) for span in spans}
    ) >= 0.97 * len(expected)
    assert len(model_spans & expected) >= 0.97 * len(model_spans) > 100


def test_tagger_redacts_pii_missed_by_patterns(spark, tagger):
    expected_by_text = {
        "Ring 🙂 (030) 555-0199 today.": "Ring 🙂 <PHONE> today.",
        "The card 4111111111111112 is mistyped": "The card <CARD> is mistyped",
        "Write to jo.81@mail.example.com, or\nuse 192.0.2.7": "Write to <EMAIL>, or\nuse <IP>",
        "Her number is 000-12-3456.": "Her number is <SSN>.",
        "An overlap: root@192.0.2.7 here": "An overlap: <EMAIL> here",
    }
    non_pii_texts = [
        "Version 2.0 came out on 2024-01-15 at 10:30.",
        "It cost 1,250.00 in 1999.",
        None,
    ]
    expected_by_text |= dict(zip(non_pii_texts, non_pii_texts))
    assert [
        row.text
        for row in tagger.redact(
            make_documents_df(spark, enumerate(expected_by_text))
        ).collect()
    ] == list(expected_by_text.values())


def test_find_handles_edge_cases_and_span_at_end_of_long_line(spark, tagger):
    line = generate_prose(7, 30_000).replace("\n", " ") + " "
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (99, line + "1234567890123456")]
        ),
        "spans",
    )
    actual = [list(map(tuple, row.spans)) for row in tagger.find(df).collect()]
    assert actual == [
        *[[]] * len(make_edge_case_rows()),
        [("card", len(line), len(line) + 16, False)],
    ]
    assert (
        tagger.find(make_documents_df(spark, [(0, None)])).first().spans
        == tagger.find(make_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, ("name", None, 1)])]]
)
def test_falls_back_to_patterns_without_labeled_spans(spark, examples):
    tagger = fit_pii_tagger(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert tagger.spans(pa.array(["a@b.c 000-12-3456"])) == [[("email", 0, 5, True)]]


def test_learns_new_entity_type_from_small_training_set(spark):
    lines = [
        (
            f"{generate_prose(n, 4)} badge AB-{1000 + n} {generate_prose(-n, 3)}",
            len(generate_prose(n, 4)) + 7,
        )
        for n in range(40)
    ]
    examples_df = spark.createDataFrame(
        [(text, [("badge", start, start + 7)]) for text, start in lines],
        EXAMPLES_SCHEMA,
    )
    assert fit_pii_tagger(examples_df).spans(pa.array(["see XY-7777 now"])) == [
        [("badge", 4, 11, False)]
    ]
