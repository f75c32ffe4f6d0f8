"""Quality rules built from native Spark expressions: word counts, repetition counts and a likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023): one fitted on trusted texts and one on the full raw corpus. A document
is kept if its mean log ratio per n-gram meets a fixed threshold; there is no resampling.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.llm.columns import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

# In Spark regexes, whitespace means the space and the characters from tab to carriage return.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
# For n-grams, a run of ASCII punctuation is a separate token, since such runs distinguish most low-quality text.
# Java matches an enumerated character class several times faster than one using ranges or Unicode properties.
TOKEN = f"[^{re.escape(string.punctuation)}{string.whitespace}]+|[{re.escape(string.punctuation)}]+"

_POSITION_BITS = 31


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single literal character avoids regex matching.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def fit_log_ratios(
    corpus: DataFrame, trusted: DataFrame, buckets: int = 1 << 14, smoothing: float = 10
) -> list[float]:
    """Return ``log(P(bucket | trusted) / P(bucket | corpus))`` for each of the ``buckets``.

    Both DataFrames are counted in full. Each bucket's trusted count is compared with its expected count under
    the corpus distribution, after adding ``smoothing`` to both. Rare n-grams therefore have little effect, and
    all log ratios are 0 if there is no trusted text.
    """

    def count_ngrams(documents: DataFrame) -> Counter:
        # Avoid higher-order functions so that the whole query uses codegen.
        bigrams = documents.select(_tokens(text_or_empty()).alias("tokens")).select(
            F.inline(
                F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))
            ).alias("token", "follower")
        )
        token_hash = F.hash("token")
        next_hash = F.when(F.isnotnull("follower"), F.hash("follower"))
        ngrams = bigrams.select(
            F.explode(F.array(*_ngram_buckets(token_hash, next_hash, buckets))).alias(
                "bucket"
            )
        )
        return Counter(
            {
                bucket: n
                for bucket, n in ngrams.groupBy("bucket").count().collect()
                if bucket is not None
            }
        )

    corpus_counts = count_ngrams(corpus)
    trusted_counts = count_ngrams(trusted)
    scale = trusted_counts.total() / max(corpus_counts.total(), 1)
    return [
        math.log(
            (trusted_counts[bucket] + smoothing)
            / (corpus_counts[bucket] * scale + smoothing)
        )
        for bucket in range(buckets)
    ]


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every document, without a shuffle.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and ``SYMBOL`` characters.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words in any trigram that occurs more than once.
    - ``base_failed`` flags texts with too few words or too many repeated words, including all empty texts.
    - ``log_ratio`` is the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none.
    - ``kept`` is true unless ``base_failed`` is set or the ratio is below ``min_log_ratio``.

    Each row is evaluated independently on its full text, with null treated as empty. A value equal to a threshold
    passes. Existing columns with these names are replaced.
    """
    text = text_or_empty()
    # Store these arrays as columns so they are computed once per row, and the split and sort use codegen.
    words_col = unique_column_name(documents, "words")
    windows_col = unique_column_name(documents, "windows")
    tokenized = documents.withColumn(words_col, split_words(text)).withColumn(
        windows_col, _hashed_windows(F.col(words_col))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(F.col(words_col), F.col(windows_col)),
    }
    with_counts = with_struct_fields(
        tokenized,
        F.struct(*[count.cast("long").alias(name) for name, count in counts.items()]),
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )

    def build_result(ratio: Column) -> Column:
        passed = ~failed & (ratio >= min_log_ratio)
        return F.struct(
            failed.alias("base_failed"), passed.alias("kept"), ratio.alias("log_ratio")
        )

    # Spark constant-folds this into one array, which is much faster to plan than an expression per bucket.
    ratio_lookup = F.split(
        F.lit(" ".join(f"{value:.4f}" for value in log_ratios)), " "
    ).cast("array<double>")
    return with_struct_fields(
        with_counts.drop(words_col, windows_col),
        let(_mean_log_ratio(text, ratio_lookup, len(log_ratios)), build_result),
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def _ngram_buckets(
    token_hash: Column, next_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram hash buckets. The bigram bucket is null for the last token."""
    return F.pmod(token_hash, buckets), F.pmod(
        F.shiftright(token_hash, 13).bitwiseXOR(next_hash), buckets
    )


def _mean_log_ratio(text: Column, ratio_lookup: Column, buckets: int) -> Column:
    def score_token(token_hash: Column, next_hash: Column) -> Column:
        unigram, bigram = _ngram_buckets(token_hash, next_hash, buckets)
        return F.get(ratio_lookup, unigram) + F.coalesce(
            F.get(ratio_lookup, bigram), F.lit(0.0)
        )

    def compute_mean(hashes: Column) -> Column:
        token_scores = F.zip_with(
            hashes, F.slice(hashes, 2, F.size(hashes)), score_token
        )
        total = F.aggregate(token_scores, F.lit(0.0), lambda acc, score: acc + score)
        return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))

    return let(F.transform(_tokens(text), lambda token: F.hash(token)), compute_mean)


def _hashed_windows(words: Column) -> Column:
    """Return sorted longs packing each trigram's hash (high bits) and position. Longs sort faster than strings."""

    def pack_trigram(third_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[pos], words[pos + 1], third_word), _POSITION_BITS
        ).bitwiseOR(pos)

    return F.sort_array(F.transform(F.slice(words, 3, F.size(words)), pack_trigram))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    candidates = F.transform(
        _adjacent_duplicates(
            windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
        ),
        unpack_trigram,
    )
    repeated = let(
        F.sort_array(candidates),
        lambda candidates: _adjacent_duplicates(
            candidates, lambda window: window.words
        ),
    )
    return let(F.sort_array(repeated.at), count_covered_words)


def _adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements that have the same ``key`` as an adjacent element."""

    def is_duplicate(value: Column, i: Column) -> Column:
        return (key(value) == key(F.get(sorted_values, i - 1))) | (
            key(value) == key(F.get(sorted_values, i + 1))
        )

    return F.filter(sorted_values, is_duplicate)
