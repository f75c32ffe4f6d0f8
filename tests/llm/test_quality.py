import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logkeep.llm.quality_model import fit_quality_model
from logkeep.llm.quality_rules import apply_quality_rules, fit_log_ratios
from logkeep.llm.training import bounded_sample, minimize
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    words,
)

GRADES = [1, 2, 3, 5]


def make_graded_text(doc_id):
    """Generate text in which a lower grade means a higher fraction of corrupted words."""
    rng = random.Random(-doc_id)
    noise_rate = [0.9, 0.4, 0.1, 0][doc_id % 4]
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in words(doc_id + 1_000, 200)
    )


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(list(ratings), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, ((n, make_graded_text(n)) for n in range(400))),
        make_ratings_df(spark, ratings),
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    assert model.grades.tolist() == GRADES and np.all(np.diff(model.thresholds) > 0)
    scored = model.score(
        make_documents_df(spark, ((n, make_graded_text(n)) for n in range(400, 700))),
        min_grade=3,
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in scored])
        < 0.3
    )
    assert (
        np.mean(
            [
                (row.tail_probability >= 0.5) == (GRADES[row.doc_id % 4] >= 3)
                for row in scored
            ]
        )
        >= 0.97
    )


def test_tail_probabilities_sum_to_expected_grade_on_edge_cases(spark, model):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "expected_grade", "values"
    )
    scored = [
        model.score(df, min_grade).drop("text").collect() for min_grade in range(1, 7)
    ]
    tail_probs = np.array([[row.tail_probability for row in rows] for rows in scored])
    assert (
        np.all(tail_probs[0] == 1)
        and np.all(np.diff(tail_probs, axis=0) <= 0)
        and np.all(tail_probs[-1] == 0)
    )
    assert tail_probs.sum(axis=0) == pytest.approx(
        [row.expected_grade for row in scored[0]]
    )
    assert [row["values"] for row in scored[0]] == ["mine"] * len(make_edge_case_rows())
    assert model.score(make_documents_df(spark, []), 1).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], (None, 1)), ([(0, 0)], (0, 0)), ([(0, 0), (0, 1)], (0.5, 0.5))],
)
def test_handles_missing_single_class_and_conflicting_ratings(spark, known, expected):
    corpus_df = make_documents_df(spark, [(0, None)])
    assert fit_quality_model(corpus_df, make_ratings_df(spark, known)).score(
        corpus_df, 1
    ).first()[2:] == pytest.approx(expected)


def test_minimize_converges_on_rosenbrock():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2), steps=200) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_bounded_sample_respects_limits_and_ignores_duplicates_and_order(spark):
    df = make_documents_df(
        spark,
        [(0, f"{number:010d}") for number in [*range(50), *[7] * 500]]
        + [(0, "x" * 999)],
    )
    assert bounded_sample(df, 20, 1_000).count() == 20
    sample = sorted(bounded_sample(df, 20, 105).collect())
    assert len(set(sample)) == len(sample) == 10
    assert sample == sorted(bounded_sample(df.repartition(5), 20, 105).collect())


def test_word_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "#c", "<é>", " ", " ", "\n", "\t", "\x0b", " ", "\r\n"]
    repetitive_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)
    ]
    boundary_texts = [
        " ".join(["x"] * num_repeats + [f"w{n}" for n in range(25)])
        for num_repeats in (24, 25, 26)
    ]
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            make_edge_case_rows() + list(enumerate(repetitive_texts + boundary_texts)),
        ),
        "kept",
        "n_words",
    )
    result_df = apply_quality_rules(df, [0.0])
    assert not uses_python_udf(result_df)
    for row in result_df.collect():
        expected = brute_force.word_counts(row.text)
        assert {
            name: row[name] for name in expected
        } == expected and row.kept != row.base_failed


def test_log_ratio_matches_multinomial_reference(spark):
    texts = ["a b, a b", "a a!!", "b c", "", "c"]
    tokenized_texts = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams_by_doc = [
        [*zip(tokens), *zip(tokens, tokens[1:])] for tokens in tokenized_texts
    ]
    vocabulary = sorted(set().union(*tokenized_texts))
    hashes = dict(
        zip(
            vocabulary,
            spark.range(1)
            .select(*[F.hash(F.lit(token)) for token in vocabulary])
            .first(),
        )
    )
    buckets = {(a,): hashes[a] % 7 for a in vocabulary}
    buckets |= {
        (a, b): (hashes[a] >> 13 ^ hashes[b]) % 7
        for a in vocabulary
        for b in vocabulary
    }
    raw_counts, trusted_counts = (
        Counter(buckets[ngram] for ngrams in docs for ngram in ngrams)
        for docs in (ngrams_by_doc, ngrams_by_doc[:2])
    )

    def compute_log_ratio(ngram):
        return math.log(
            (trusted_counts[buckets[ngram]] + 1)
            / (
                raw_counts[buckets[ngram]] * trusted_counts.total() / raw_counts.total()
                + 1
            )
        )

    corpus_df = make_documents_df(spark, enumerate(texts))
    result_df = apply_quality_rules(
        corpus_df,
        fit_log_ratios(
            corpus_df, corpus_df.filter("doc_id < 2"), buckets=7, smoothing=1
        ),
    )
    expected = [
        sum(map(compute_log_ratio, ngrams)) / max(len(ngrams), 1)
        for ngrams in ngrams_by_doc
    ]
    assert [row.log_ratio for row in result_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_keeps_unlabeled_prose_and_rejects_spam(spark):
    spam = [(doc_id, " $$$ ".join(words(doc_id, 120))) for doc_id in range(300, 340)]
    corpus_df = make_documents_df(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(300)] + spam
    )
    rows = apply_quality_rules(
        corpus_df, fit_log_ratios(corpus_df, corpus_df.filter("doc_id < 100"))
    ).collect()
    assert [row.doc_id for row in rows if row.kept] == list(range(300))


def test_log_ratios_are_zero_for_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_log_ratios(empty_df, empty_df, 4)
        == fit_log_ratios(make_documents_df(spark, make_edge_case_rows()), empty_df, 4)
        == [0] * 4
    )
    assert apply_quality_rules(empty_df, [0.0]).collect() == []
