"""Detect and redact PII, using strict regexes for high-confidence matches and a trained tagger for the rest.

The tagger is a linear-chain conditional random field (CRF) over word-shape features. It learns the PII kinds in
its training data, so it detects formats the regexes miss, such as local phone numbers and mistyped card numbers.
"""

from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.llm.arrays import offsets
from logkeep.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from logkeep.llm.crf import Crf, fit_crf
from logkeep.llm.training import bounded_sample
from logkeep.llm.word_shapes import FEATURE_BITS, ShapeFeatures, extract_shape_features

# BIO tagging: 0 is outside any span. For kind k, 2k + 1 begins a span and 2k + 2 is inside it.
_OUTSIDE_TAG = 0
_TAGGER_SLICE_BYTES = 1 << 19


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


# Maps each kind to (cheap prefilter, regex, validator). If a match fails at the start of a character run, it
# fails everywhere in that run, so (*SKIP) keeps the search linear without changing the results.
PATTERNS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": ("@", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"\.[0-9]", r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ip_address),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and the PII ``kinds`` its tags encode. Each line of text is tagged as a separate sequence."""

    kinds: list[str]
    crf: Crf

    def find(self, documents: DataFrame) -> DataFrame:
        """Add or replace a ``spans`` column with the PII in each row's full text. Null or empty text has no spans.

        Spans are sorted by start, then by kind, with the kinds in ``PATTERNS`` first. All regex matches are
        included, even where different kinds overlap. A CRF span is included unless a regex match contains it.
        """
        schema = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
        spans_udf = make_batch_udf(
            schema, lambda: lambda texts: [self.spans(texts)], _TAGGER_SLICE_BYTES
        )
        return with_struct_fields(documents, spans_udf(text_or_empty()))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace PII in ``text`` with placeholders such as ``<EMAIL>``. Null and PII-free texts are unchanged."""

        def redact_batch(texts: pa.Array) -> list[list[str | None]]:
            text_spans = zip(texts, self.spans(texts))
            return [
                [
                    "".join(_redact_spans(text.as_py(), spans)) if spans else None
                    for text, spans in text_spans
                ]
            ]

        redacted = make_batch_udf(
            "text string", lambda: redact_batch, _TAGGER_SLICE_BYTES
        )(text_or_empty())
        return documents.withColumn("text", F.coalesce(redacted["text"], "text"))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text in a batch."""
        spans_by_row = find_pattern_spans(texts)
        for row, tagged in groupby(self._tagged(texts.to_pylist()), itemgetter(0)):
            spans_by_row[row] += _uncovered_spans(
                [span for _, span in tagged], spans_by_row[row]
            )
        kinds = [*PATTERNS, *self.kinds]
        return [
            sorted(
                spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
            )
            for spans in spans_by_row
        ]

    def _tagged(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        tokens, features, line_lengths = extract_shape_features(texts)
        tags = self.crf.decode(features, line_lengths)
        is_inside = (tags != _OUTSIDE_TAG) & (tags % 2 == 0)
        last_indices = np.flatnonzero((tags != _OUTSIDE_TAG) & ~np.roll(is_inside, -1))
        for first, last in zip(np.flatnonzero(tags % 2), last_indices):
            kind = self.kinds[tags[first] // 2]
            yield tokens.rows[first], Span(
                kind, int(tokens.starts[first]), int(tokens.ends[last]), False
            )


def fit_pii_tagger(
    examples: DataFrame,
    ridge: float = 0.05,
    max_examples: int = 10_000,
    max_bytes: int = 1 << 20,
) -> PiiTagger:
    """Train a tagger on rows with ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Training uses at most ``max_examples`` distinct rows and ``max_bytes`` of text. Null and incomplete spans are
    ignored. If there are no labelled spans, the tagger returns only regex matches.
    """
    sample = bounded_sample(
        examples.select(text_or_empty().alias("text"), "spans"), max_examples, max_bytes
    )
    rows = sorted(
        (
            text,
            sorted(
                (span.start, span.end, span.kind)
                for span in spans or []
                if span and None not in tuple(span)
            ),
        )
        for text, spans in sample.collect()
    )
    kinds = sorted({kind for _, spans in rows for _, _, kind in spans})
    shapes = extract_shape_features([text for text, _ in rows])
    tags = _spans_to_tags(shapes, [spans for _, spans in rows], kinds)

    tag = np.arange(2 * len(kinds) + 1)
    prev_tag = np.arange(2 * len(kinds) + 2)[:, None]
    allowed = (
        (tag == _OUTSIDE_TAG)
        | (tag % 2 == 1)
        | (prev_tag == tag)
        | (prev_tag == tag - 1)
    )
    return PiiTagger(
        kinds,
        fit_crf(
            shapes.features,
            shapes.line_lengths,
            tags,
            1 << FEATURE_BITS,
            allowed,
            ridge,
        ),
    )


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return, for each text, the leftmost non-overlapping regex matches of each kind that pass validation."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = regex.finditer(pattern, texts[row].as_py())
            spans_by_row[row] += [
                Span(kind, *match.span(), True)
                for match in matches
                if is_valid(match[0])
            ]
    return spans_by_row


def _uncovered_spans(spans: Sequence[Span], matches: Sequence[Span]) -> list[Span]:
    """Return the spans that are not fully contained in any match."""
    matches = sorted(matches, key=attrgetter("start"))
    max_ends = list(accumulate((match.end for match in matches), max, initial=0))
    return [
        span
        for span in spans
        if max_ends[bisect(matches, span.start, key=attrgetter("start"))] < span.end
    ]


def _spans_to_tags(
    shapes: ShapeFeatures,
    spans_by_row: Sequence[Sequence[tuple[int, int, str]]],
    kinds: list[str],
) -> np.ndarray:
    """Convert spans to per-token BIO tags. Spans restart on each line, and earlier spans take precedence on overlap."""
    tokens = shapes.tokens
    tags = np.full(len(shapes.tokens.rows), _OUTSIDE_TAG)
    bounds = np.searchsorted(tokens.rows, np.arange(len(spans_by_row) + 1))
    for row_start, row_end, spans in zip(bounds, bounds[1:], spans_by_row):
        row_slice = slice(row_start, row_end)
        for start, end, kind in spans:
            in_span = (
                (tokens.starts[row_slice] < end)
                & (tokens.ends[row_slice] > start)
                & (tags[row_slice] == _OUTSIDE_TAG)
            )
            tags[row_slice][in_span] = (
                2 * kinds.index(kind) + 1 + (np.arange(in_span.sum()) > 0)
            )
    line_starts = offsets(shapes.line_lengths)[:-1]
    tags[line_starts] -= (tags[line_starts] != _OUTSIDE_TAG) & (
        tags[line_starts] % 2 == 0
    )
    return tags


def _redact_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the parts of the redacted text. Overlapping spans are merged and use the first span's placeholder."""
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            yield from (text[cursor : span.start], f"<{span.kind.upper()}>")
        cursor = max(cursor, span.end)
    yield text[cursor:]
