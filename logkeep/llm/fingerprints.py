"""Document fingerprints as FracMinHash sketches (Irber et al., 2022), using only native Spark expressions.

A sketch is the sorted list of all shingle hashes that fall in a fixed lowest fraction of the hash range. Its size
grows with the text, and a given shingle is sampled either in every text or in none. Sketches can therefore be
merged by union and, unlike fixed-size signatures, can estimate the containment of a short text in a long one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.llm.columns import let, text_or_empty, with_struct_fields
from logkeep.llm.quality_rules import split_words
from logkeep.operators.lookup import Lookup

SHINGLE_WORDS = 5
FRACTION = 1 / 8
_GREATEST_HASH = (1 << 63) - 1


def compute_sketch(
    text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text, ignoring differences in case and whitespace.

    A text shorter than ``shingle_words`` words is a single shingle. A null text or one with no words has no shingles.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    max_hash = min(int(fraction * _GREATEST_HASH), _GREATEST_HASH)

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            next_words = [
                F.get(words, index + offset) for offset in range(1, shingle_words)
            ]
            return F.shiftrightunsigned(F.xxhash64(first_word, *next_words), 1)

        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))),
            hash_shingle,
        )

    all_hashes = let(split_words(F.lower(F.coalesce(text, F.lit("")))), hash_shingles)
    return F.sort_array(
        F.array_distinct(F.filter(all_hashes, lambda value: value <= max_hash))
    )


def with_sketches(
    documents: DataFrame, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` column, computed from each row's full text. Equal texts have equal sketches."""
    return with_struct_fields(
        documents,
        F.struct(
            compute_sketch(text_or_empty(), fraction, shingle_words).alias("sketch")
        ),
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return F.sort_array(F.array_union(left, right))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``. Returns null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    return F.concat_ws(
        "", F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    )


def merge_sketches_by_group(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches of each group. Group size is unbounded, so the result has one row per group and ``hash``."""
    return sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()


def estimate_document_containment(
    sketches: DataFrame, merged_sketch: DataFrame
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a merged sketch, such as that of an entire source.

    Rows with the same id are aggregated together. An empty document sketch yields null.
    """
    hash_lookup = Lookup(
        merged_sketch.select("hash").distinct().withColumn("found", F.lit(True)),
        ["hash"],
    )
    hashes = hash_lookup.join(
        sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    )
    return hashes.groupBy("doc_id").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    )
