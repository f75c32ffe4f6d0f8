"""Toxicity scoring by k-nearest neighbours, using the exact cosine similarity of TF-IDF vectors.

Only a few words of a toxic text are abusive, so neighbours over all words would share only its language and topic.
As is usual for kNN text classifiers (Yang and Pedersen, 1997), the vocabulary therefore comes from supervised
feature selection. Candidate terms are words and their prefixes, which also match word forms unseen in training.
One extra term counts all words, so that an isolated match weighs less in a long text than in a short one.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.llm.arrays import count_per_row, find, offsets, run_indices
from logkeep.llm.block_max import BlockMaxIndex
from logkeep.llm.columns import (
    make_batch_udf,
    list_array,
    text_or_empty,
    with_struct_fields,
)
from logkeep.llm.training import LabelledExamples, minimize, sigmoid
from logkeep.llm.words import WORDS, Characters

# The id of the term that counts all words, and the weight used in place of its IDF, which would be zero.
ANY_WORD, ANY_WORD_WEIGHT = 0, 0.2
# Prefix lengths for candidate stems, and the minimum fraction of texts containing a term that must be toxic.
STEM_LENGTHS = (4, 5, 6)
MIN_TOXIC_FRACTION = 0.75
# Added to every cosine distance, so that the inverse-distance weight of an identical example stays finite.
MIN_DISTANCE = 0.02
EVIDENCE_NEIGHBOURS = 3

_SCORES_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic_share: double>>"
_LOW_BITS = (1 << 20) - 1
_Vector = tuple[tuple[int, ...], tuple[float, ...]]


@dataclass(frozen=True)
class Vectorizer:
    """TF-IDF vectorizer holding the sorted ``hashes`` of the selected terms (ids from 1) and every term's ``idf``."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: Sequence[str]) -> list[_Vector]:
        """Return each text's term ids and their L2-normalized ``sqrt(count) * idf`` weights."""
        n_words, rows, hashes = _extract_candidate_terms(texts)
        # Prefilter on the low hash bits, which rejects nearly all candidates much faster than a search.
        prefilter = np.zeros(_LOW_BITS + 1, bool)
        prefilter[self.hashes & _LOW_BITS] = True
        candidates = np.flatnonzero(prefilter[hashes & _LOW_BITS])
        terms = find(self.hashes, hashes[candidates]) + 1
        # Every text gets ANY_WORD with a count of n_words + 1, so even an empty text has a non-zero vector.
        flat_indices = np.concatenate(
            [
                rows[candidates] * len(self.idf) + terms,
                np.arange(len(texts)) * len(self.idf),
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, terms = np.divmod(flat_indices, len(self.idf))
        counts[terms == ANY_WORD] = n_words + 1
        weights = np.sqrt(counts) * self.idf[terms]
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        bounds, terms, weights = (
            offsets(np.bincount(rows)).tolist(),
            terms.tolist(),
            weights.tolist(),
        )
        return [
            (tuple(terms[start:end]), tuple(weights[start:end]))
            for start, end in zip(bounds, bounds[1:])
        ]


class NeighbourIndex:
    """A block-max index of labelled vectors. Examples with the same vector share one entry with label counts."""

    def __init__(
        self, examples: Sequence[tuple[_Vector, int, bool]], n_terms: int, k: int
    ):
        by_vector = defaultdict(list)
        for vector, doc_id, is_toxic in examples:
            by_vector[vector].append((doc_id, is_toxic))
        # Cluster entries by their highest-weighted term, which keeps the other blocks' upper bounds low.
        self.vectors = sorted(
            by_vector, key=lambda vector: (vector[0][np.argmax(vector[1])], vector)
        )
        self.doc_ids = np.array(
            [min(by_vector[vector])[0] for vector in self.vectors], np.int64
        )
        self.sizes = np.array(
            [len(by_vector[vector]) for vector in self.vectors], np.int64
        )
        self.toxic = np.array(
            [sum(label for _, label in by_vector[vector]) for vector in self.vectors],
            np.int64,
        )
        terms, weights = (
            [value for vector in self.vectors for value in vector[part]]
            for part in (0, 1)
        )
        rows = run_indices(
            np.array([len(vector[0]) for vector in self.vectors], np.int64)
        )
        self._index = BlockMaxIndex(
            rows, np.array(terms, np.int64), np.array(weights), n_terms
        )
        self._k = k

    def vote(self, vector: _Vector) -> tuple[float, list[tuple[int, float, float]]]:
        """Return the weighted toxic fraction of the ``k`` nearest examples, and the nearest entries as evidence."""
        entries, similarities = self._index.search(*map(np.array, vector), self._k)
        sizes = self.sizes[entries]
        n_toxic = self.toxic[entries]
        evidence = zip(
            self.doc_ids[entries[:EVIDENCE_NEIGHBOURS]].tolist(),
            similarities.tolist(),
            (n_toxic / sizes).tolist(),
        )
        return self._share(similarities, sizes, n_toxic), list(evidence)

    def held_out_votes(self) -> np.ndarray:
        """Return leave-one-out votes as rows of (vote, label, example count)."""
        votes = []
        for entry, vector in enumerate(self.vectors):
            entries, similarities = self._index.search(
                *map(np.array, vector), self._k + 1
            )
            is_self = entries == entry
            for label, count in enumerate(
                [self.sizes[entry] - self.toxic[entry], self.toxic[entry]]
            ):
                if count:
                    vote = self._share(
                        similarities,
                        self.sizes[entries] - is_self,
                        self.toxic[entries] - is_self * label,
                    )
                    votes.append((vote, label, count))
        return np.array(votes, float).reshape(-1, 3)

    def _share(
        self, similarities: np.ndarray, sizes: np.ndarray, n_toxic: np.ndarray
    ) -> float:
        n_votes = np.diff(np.minimum(offsets(sizes), self._k))
        weights = n_votes / (1 - similarities + MIN_DISTANCE)
        return (
            float(weights @ (n_toxic / np.maximum(sizes, 1)) / weights.sum())
            if n_votes.any()
            else 0.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN toxicity classifier that maps the square root of the vote to a probability by Platt scaling."""

    vectorizer: Vectorizer
    neighbours: NeighbourIndex
    slope: float
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each text's toxicity probability as ``score`` and its nearest examples as ``evidence``.

        Each row is scored independently on its full text. A null or empty text scores like any text without
        selected terms, and without toxic examples every score is 0. Examples with identical vectors share their
        top-k slots; other ties are broken by the index's fixed order. Existing columns of either name are replaced.
        """

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, Sequence]:
            vectors = self.vectorizer.vectors(texts.to_pylist())
            results = {vector: self.neighbours.vote(vector) for vector in set(vectors)}
            votes, evidence = zip(*map(results.get, vectors))
            return sigmoid(self.slope * np.sqrt(votes) + self.intercept), evidence

        return with_struct_fields(
            documents,
            make_batch_udf(_SCORES_SCHEMA, lambda: score_batch)(text_or_empty()),
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    k: int = 15,
    min_log_likelihood: float = 4.0,
    max_terms: int = 50_000,
    max_examples: int = 30_000,
    max_bytes: int = 96 << 20,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id`` and the column ``label``, in which 0 or false means non-toxic).

    Feature selection uses all labelled texts and keeps at most ``max_terms`` terms that occur mostly in toxic ones,
    with a log-likelihood ratio of at least ``min_log_likelihood`` against the base rate. Document frequencies come
    from all documents. The index holds a sample of at most ``max_examples`` texts and ``max_bytes`` of text, which
    bounds the data sent to executors. Duplicate texts count once, and a text with both labels counts for both.
    """
    examples = LabelledExamples(documents, labels, F.col(label).cast("boolean"))
    hashes = _select_discriminative_terms(examples, min_log_likelihood, max_terms)
    vectorizer = Vectorizer(hashes, _compute_idf(documents, hashes))
    sample = with_struct_fields(
        examples.sample(max_examples, max_bytes),
        _make_vectorizer_udf(vectorizer)("text"),
    )
    columns = (
        sample.select("terms", "weights", "doc_id", "label")
        .toArrow()
        .to_pydict()
        .values()
    )
    labelled = [
        ((tuple(terms), tuple(weights)), *rest)
        for terms, weights, *rest in zip(*columns)
    ]
    neighbours = NeighbourIndex(labelled, len(vectorizer.idf), k)
    votes, is_toxic, counts = neighbours.held_out_votes().T
    return ToxicityModel(
        vectorizer, neighbours, *_platt_scaling(np.sqrt(votes), is_toxic, counts)
    )


def _extract_candidate_terms(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, and the row index and hash of every word and every stem of a longer word."""
    characters = Characters(texts, lower=True)
    rows, starts, ends = characters.tokens(WORDS)
    longer_words = [np.flatnonzero(ends - starts > length) for length in STEM_LENGTHS]
    stemmed = np.concatenate(longer_words)
    stem_ends = starts[stemmed] + np.repeat(STEM_LENGTHS, list(map(len, longer_words)))
    hashes = characters.hashes(
        np.append(starts, starts[stemmed]), np.append(ends, stem_ends)
    ).view(np.int64)
    # Flip a bit to distinguish a stem from a whole word with the same spelling.
    hashes[len(rows) :] ^= 1
    return (
        np.bincount(rows, minlength=len(texts)),
        np.append(rows, rows[stemmed]),
        hashes,
    )


def _make_vectorizer_udf(vectorizer: Vectorizer) -> Callable[..., Column]:
    def vectorize_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*vectorizer.vectors(texts.to_pylist())))

    return make_batch_udf(
        "terms array<int>, weights array<double>", lambda: vectorize_batch
    )


def _select_discriminative_terms(
    examples: LabelledExamples, min_log_likelihood: float, max_terms: int
) -> np.ndarray:
    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        _, rows, hashes = _extract_candidate_terms(texts.to_pylist())
        row_order = np.argsort(rows, kind="stable")
        rows, hashes, _ = count_per_row(rows[row_order], hashes[row_order])
        return [list_array(np.bincount(rows, minlength=len(texts)), hashes)]

    def llr_term(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / (F.col("texts") * expected_rate)))

    base_rate = examples.table.agg(F.avg(F.col("label").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    hashes = make_batch_udf("hashes array<long>", lambda: extract_distinct_terms)(
        "text"
    )["hashes"]
    selected_terms = (
        examples.texts()
        .select("label", "repeats", F.explode(hashes).alias("hash"))
        .groupBy("hash")
        .agg(
            F.expr("rint(sum(1 / repeats)) AS texts"),
            F.expr("rint(sum(int(label) / repeats)) AS hits"),
        )
        .withColumn(
            "ratio",
            llr_term(F.col("hits"), base_rate)
            + llr_term(F.expr("texts - hits"), 1 - base_rate),
        )
        .filter(F.col("hits") >= max(MIN_TOXIC_FRACTION, base_rate) * F.col("texts"))
        .filter(F.col("ratio") >= min_log_likelihood)
        .orderBy(F.desc("ratio"), "hash")
        .limit(max_terms)
    )
    return np.sort(np.array([row.hash for row in selected_terms.collect()], np.int64))


def _compute_idf(documents: DataFrame, hashes: np.ndarray) -> np.ndarray:
    frequencies = np.ones(len(hashes) + 1)
    terms = _make_vectorizer_udf(Vectorizer(hashes, frequencies))(text_or_empty())[
        "terms"
    ]
    for term, count in (
        documents.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        frequencies[term] += count
    idf = 1 + np.log(frequencies[ANY_WORD] / frequencies)
    idf[ANY_WORD] = ANY_WORD_WEIGHT
    return idf


def _platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept. Label smoothing keeps the slope finite on perfectly separable data."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not n_toxic:
        return 0.0, -np.inf
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * votes + params[1]
        errors = counts * (sigmoid(logits) - targets)
        return counts @ (np.logaddexp(0, logits) - targets * logits), np.array(
            [errors @ votes, errors.sum()]
        )

    slope, intercept = minimize(objective, np.zeros(2), steps=100)
    # With uninformative texts, leave-one-out votes are biased against the held-out label. Fall back to the base rate.
    return (
        (slope, intercept)
        if slope >= 0
        else _platt_scaling(np.zeros_like(votes), labels, counts)
    )
