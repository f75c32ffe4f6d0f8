"""Shared training utilities: labelled examples, bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.llm.columns import text_or_empty
from logkeep.operators.lookup import Lookup
from logkeep.session import materialize

_LBFGS_HISTORY_SIZE = 8


class LabelledExamples:
    """The distinct (text, ``label``) pairs from joining documents to labels on ``doc_id``.

    Null ids and labels are dropped. Duplicate texts keep the lowest id, and a text with several labels yields
    one example per label. Deduplication uses a digest to avoid shuffling the texts.
    """

    def __init__(self, documents: DataFrame, labels: DataFrame, label: Column):
        text = text_or_empty()
        self._texts = documents.select(
            "doc_id", text.alias("text"), F.xxhash64(text).alias("digest")
        )
        digests = self._texts.select(
            "doc_id", "digest", F.octet_length("text").alias("size")
        )
        label_lookup = Lookup(
            labels.select("doc_id", label.alias("label")).dropna().distinct(),
            ["doc_id"],
        )
        row_counts = (
            label_lookup.join(digests, "inner")
            .groupBy("digest", "label", "size", "doc_id")
            .count()
        )
        deduplicated = row_counts.groupBy("digest", "label", "size").agg(
            F.min("doc_id"), F.min_by("count", "doc_id")
        )
        self.table = materialize(
            deduplicated.toDF("digest", "label", "size", "doc_id", "repeats")
        )

    def texts(self) -> DataFrame:
        """Return every example's ``doc_id``, ``text`` and ``label``. A duplicated row appears ``repeats`` times."""
        return (
            Lookup(self.table, ["doc_id", "digest"])
            .join(self._texts, "inner")
            .drop("digest", "size")
        )

    def sample(self, max_rows: int, max_bytes: int) -> DataFrame:
        """Sample as ``bounded_sample`` does, returning one row per sampled example."""
        hashed = self.table.select(
            "doc_id",
            "digest",
            "label",
            "size",
            F.xxhash64("digest", "label").alias("lot"),
        )
        sample_lookup = Lookup(
            _take_lowest_hashes(hashed, max_rows, max_bytes), ["doc_id", "digest"]
        )
        return (
            sample_lookup.join(self._texts, "inner")
            .select("doc_id", "text", "label")
            .distinct()
        )


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows with at most ``max_bytes`` of ``text`` in total.

    Rows are ordered by a hash of their values, so the sample does not depend on partitioning.
    Texts larger than a quarter of ``max_bytes`` are skipped rather than truncated.
    """
    hashed = df.select(
        "*", F.xxhash64(*df.columns).alias("lot"), F.octet_length("text").alias("size")
    )
    return _take_lowest_hashes(hashed, max_rows, max_bytes).distinct()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, starting at ``point``. ``objective`` returns its value and gradient."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while (expected_decrease := -gradient @ step) > 1e-10:
            new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _take_lowest_hashes(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    eligible = df.filter(F.col("size") <= max_bytes // 4)
    lowest = eligible.select("lot", "size").distinct().orderBy("lot").take(max_rows)
    n_rows = np.searchsorted(
        np.cumsum([row.size for row in lowest]), max_bytes, "right"
    )
    return (
        eligible.filter(F.col("lot") <= lowest[n_rows - 1].lot)
        if n_rows
        else df.limit(0)
    ).drop("lot", "size")


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
