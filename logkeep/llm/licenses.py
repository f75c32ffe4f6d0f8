"""Detect licence texts and notices by matching word bigrams against templates with the Dice coefficient.

A licence is usually a small part of its document, so spans of sentences and lines are compared at any position.
Two bigram multisets can reach a coefficient ``t`` only if the smaller is at least ``t / (2 - t)`` times the size
of the larger. This size filter prunes nearly all (span, template) pairs before any overlap is computed.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logkeep.llm.arrays import hash_combine, find, run_starts
from logkeep.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from logkeep.llm.license_templates import standard_templates
from logkeep.llm.words import SPACE, WORDS, Characters

# Equivalent spelling variants, mapped to their canonical form.
SPELLINGS = {
    "licence": "license",
    "https": "http",
    "non-infringement": "noninfringement",
}

# A passage ends at a gap of this many consecutive bigrams that occur in no template.
_MAX_GAP = 12


class _Match(NamedTuple):
    """A span of bigrams that matches a template. Matches sort from best to worst."""

    negative_merit: float
    template: int
    start: int
    end: int
    dice: float


class LicenseMatcher:
    """Matches texts against licence templates, stored as bigram counts and sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        rows, hashes, _ = _bigrams([text for _, text in templates])
        sizes = np.bincount(rows, minlength=len(templates))
        if not (len(sizes) and sizes.all() and 0 < min_dice <= 1):
            raise ValueError(
                "Templates of two words or more are needed, and a min_dice above 0 and at most 1."
            )
        self._bigrams, bigram_ids = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(self._bigrams), len(templates)), np.int16)
        np.add.at(counts, (bigram_ids, rows), 1)
        order = np.argsort(sizes, kind="stable")
        self._names = [templates[i][0] for i in order]
        self._sizes = sizes[order]
        self._counts = counts[:, order]
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - 1e-9

    def scan(self, texts: Sequence[str]) -> list[dict[str, float]]:
        """Return one dict per text, mapping each detected licence to its highest Dice coefficient."""
        rows, hashes, is_sentence_start = _bigrams(texts)
        bigram_ids = find(self._bigrams, hashes)
        results: list[dict[str, float]] = [{} for _ in texts]
        for start, end, candidates in self._passages(rows, bigram_ids):
            is_matched = np.zeros(end - start, bool)
            for match in sorted(
                self._matches(
                    bigram_ids[start:end], is_sentence_start[start:end], candidates
                )
            ):
                if not is_matched[match.start : match.end].any():
                    is_matched[match.start : match.end] = True
                    scores = results[rows[start]]
                    name = self._names[match.template]
                    scores[name] = max(scores.get(name, 0), match.dice)
        return results

    def _passages(
        self, rows: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield passages dense in template bigrams, each with the candidate templates that overlap it enough."""
        hits = np.flatnonzero(bigram_ids >= 0)
        first_hits = run_starts(
            rows[hits], np.cumsum(np.diff(hits, prepend=0) > _MAX_GAP)
        )
        last_hits = np.append(first_hits[1:], len(hits)) - 1
        overlap = np.add.reduceat(
            self._counts[bigram_ids[hits]] > 0, first_hits, dtype=np.int32
        )
        is_candidate = overlap >= self._size_ratio * self._sizes
        for passage in np.flatnonzero(is_candidate.any(axis=1)):
            yield hits[first_hits[passage]], hits[
                last_hits[passage]
            ] + 1, np.flatnonzero(is_candidate[passage])

    def _matches(
        self,
        bigram_ids: np.ndarray,
        is_sentence_start: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[_Match]:
        """Compare every span of consecutive sentences in a passage with the candidates that pass the size filter."""
        # A bigram that crosses a sentence boundary belongs only to spans that include both sentences.
        boundaries = [-1, *np.flatnonzero(is_sentence_start).tolist(), len(bigram_ids)]
        sizes = self._sizes[candidates]
        for first, boundary in enumerate(boundaries):
            for last in range(first + 1, len(boundaries)):
                span = bigram_ids[boundary + 1 : boundaries[last]]
                lo, hi = np.searchsorted(
                    sizes, [len(span) * self._size_ratio, len(span) / self._size_ratio]
                )
                if lo == len(sizes):
                    break
                if lo == hi:
                    continue
                bigrams, counts = np.unique(span[span >= 0], return_counts=True)
                overlap = np.minimum(
                    self._counts[np.ix_(bigrams, candidates[lo:hi])], counts[:, None]
                ).sum(0)
                dice = 2 * overlap / (len(span) + sizes[lo:hi])
                best = dice.argmax()
                if dice[best] >= self._min_dice:
                    # Score shared minus unshared bigrams, so a full licence text outranks a notice inside it.
                    score = 3 * overlap[best] - len(span) - sizes[lo + best]
                    yield _Match(
                        -score,
                        candidates[lo + best],
                        boundary + 1,
                        boundaries[last],
                        float(dice[best]),
                    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the sorted ``licenses`` found in each text, plus the best ``license`` and its ``dice``, without a shuffle.

    ``templates`` are (licence, text) pairs and default to the standard templates. Case, punctuation and layout are
    ignored. Only the best of any overlapping matches is kept, and ties for ``license`` are broken by name. A text
    with no licence, including a null or empty one, gets an empty list and two nulls. Each row is scanned
    independently and in full. Existing columns with these three names are replaced.
    """
    matcher = LicenseMatcher(
        standard_templates() if templates is None else templates, min_dice
    )

    def scan_batch(texts: pa.Array) -> tuple[list, list, list]:
        results = matcher.scan(texts.to_pylist())
        best_licenses = [
            max(sorted(scores), key=scores.get, default=None) for scores in results
        ]
        return (
            list(map(sorted, results)),
            best_licenses,
            list(map(dict.get, results, best_licenses)),
        )

    scan_udf = make_batch_udf(
        "licenses array<string>, license string, dice double", lambda: scan_batch
    )
    return with_struct_fields(documents, scan_udf(text_or_empty()))


def _normalise_text(text: str) -> str:
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in SPELLINGS.items():
        text = text.replace(variant, canonical)
    return text


def _bigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's row index, its hash, and whether its second word starts a sentence or line."""
    characters = Characters(list(map(_normalise_text, texts)))
    rows, starts, ends = characters.tokens(WORDS)
    hashes = characters.hashes(starts, ends)
    codes = characters.codes
    is_terminator = (codes == ord("\n")) | (
        (codes == ord(".")) & np.roll(characters.classes == SPACE, -1)
    )
    is_sentence_start = np.zeros(len(rows) + 1, bool)
    is_sentence_start[np.searchsorted(starts, np.flatnonzero(is_terminator))] = True
    same_row = rows[:-1] == rows[1:]
    return (
        rows[1:][same_row],
        hash_combine(hashes[:-1], hashes[1:])[same_row],
        is_sentence_start[1:-1][same_row],
    )
