"""A quality classifier: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed unigrams and bigrams gives each text a latent score, and ordered thresholds
map that score to grades: ``P(grade > k) = sigmoid(weights · features - thresholds[k])``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.llm.arrays import hash_combine, count_per_row, run_indices, run_starts
from logkeep.llm.columns import (
    make_batch_udf,
    list_array,
    text_or_empty,
    with_struct_fields,
)
from logkeep.llm.training import LabelledExamples, minimize, sigmoid
from logkeep.llm.words import WORDS_AND_SYMBOLS, Characters


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the sorted training ``grades``, the ``thresholds`` between them, and a weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame, min_grade: float) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of a grade of at least ``min_grade``.

        Each row is scored independently on its full text. Null text or text without words has no features, so
        its score depends only on the thresholds. A model trained on no ratings accepts every row, with a null
        expected grade and a probability of 1. Existing columns with these names are replaced.
        """

        def score_batch(texts: pa.Array) -> tuple[Sequence, np.ndarray]:
            if not len(self.grades):
                return [None] * len(texts), np.ones(len(texts))
            rows, buckets, values = _extract_features(
                texts.to_pylist(), len(self.weights)
            )
            scores = np.bincount(rows, values * self.weights[buckets], len(texts))
            tail_probs = sigmoid(
                scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            )
            return (
                -np.diff(tail_probs) @ self.grades,
                tail_probs[:, np.searchsorted(self.grades, min_grade)],
            )

        score_udf = make_batch_udf(
            "expected_grade double, tail_probability double", lambda: score_batch
        )
        return with_struct_fields(documents, score_udf(text_or_empty()))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    n_buckets: int = 1 << 17,
    ridge: float = 0.03,
    max_examples: int = 8_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a model on ``ratings`` (``doc_id`` and the numeric column ``grade_col``, with any number of levels).

    Training samples at most ``max_examples`` distinct rated texts and ``max_bytes`` of text, and extracts features
    on the executors. Duplicates count once, and a text with two different grades gives one example for each.
    """

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        rows, *columns = _extract_features(texts.to_pylist(), n_buckets)
        return [
            list_array(np.bincount(rows, minlength=len(texts)), column)
            for column in columns
        ]

    sample = LabelledExamples(
        documents, ratings, F.col(grade_col).cast("double")
    ).sample(max_examples, max_bytes)
    features = make_batch_udf(
        "buckets array<int>, values array<float>", lambda: featurize_batch
    )("text")
    examples = (
        with_struct_fields(sample, features).drop("text").toArrow().sort_by("doc_id")
    )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(n_buckets))

    bucket_lists, value_lists = (
        examples[name].combine_chunks() for name in ("buckets", "values")
    )
    rows = run_indices(bucket_lists.value_lengths().to_numpy())
    columns = bucket_lists.flatten().to_numpy()
    values = value_lists.flatten().to_numpy()
    return QualityModel(grades, *_fit(rows, columns, values, levels, n_buckets, ridge))


def _extract_features(
    texts: Sequence[str], n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, bucket, value) features. Values are square roots of frequencies, giving unit L2 norm."""
    characters = Characters(texts)
    tokens = characters.tokens(WORDS_AND_SYMBOLS)
    hashes = characters.hashes(tokens.starts, tokens.ends)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[run_starts(tokens.rows)] = 0
    buckets = np.column_stack(
        [hashes, hash_combine(prev_hashes, hashes)]
    ).ravel() % np.uint64(n_buckets)
    rows, columns, counts = count_per_row(
        np.repeat(tokens.rows, 2), buckets.astype(np.int32)
    )
    return (
        rows,
        columns,
        np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32),
    )


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    n_buckets: int,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-penalised likelihood. Thresholds are encoded as a first value and log gaps to stay ordered."""
    n_thresholds = levels.max()

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(parameters[1:n_thresholds], -20, 20))
        return np.cumsum([parameters[0], *gaps]), parameters[n_thresholds:]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(parameters)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(rows, values * weights[columns], len(levels))
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability far from the thresholds.
        width = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
        grad_lower = sigmoid(lower) + (1 / width - 1)
        grad_upper = -sigmoid(-upper) - (1 / width - 1)
        grad_cutpoints = np.bincount(levels, grad_lower, len(cutpoints)) + np.bincount(
            levels + 1, grad_upper, len(cutpoints)
        )
        grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        grad_weights = ridge * weights - np.bincount(
            columns, values * (grad_lower + grad_upper)[rows], n_buckets
        )
        return loss + ridge * (weights @ weights) / 2, np.concatenate(
            [grad_steps, grad_weights]
        )

    return unpack(minimize(objective, np.zeros(n_thresholds + n_buckets), steps=50))
