import pytest
from pyspark.sql import functions as F

from logkeep.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_document_containment,
    merge_sketches,
    merge_sketches_by_group,
    estimate_jaccard,
    compute_sketch,
    with_sketches,
)
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)


def compute_similarities(spark, pairs, fraction):
    a = compute_sketch(F.col("a"), fraction)
    b = compute_sketch(F.col("b"), fraction)
    metrics = (
        estimate_jaccard(a, b),
        estimate_containment(a, b),
        F.size(merge_sketches(a, b)),
    )
    return [
        tuple(row)
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(*metrics)
        .collect()
    ]


def test_similarities_are_exact_without_sampling(spark):
    pairs = [
        (generate_prose(1), generate_prose(2)),
        (generate_prose(1), f"{generate_prose(1)} {generate_prose(2)}"),
    ]
    pairs += [("a b", "A  B"), ("a b", "a b c"), ("x " * 9, "x")]
    shingle_sets = [
        [set(brute_force.shingle_counts(text)) for text in pair] for pair in pairs
    ]
    assert compute_similarities(spark, pairs, 1) == [
        (len(a & b) / len(a | b), len(a & b) / len(a), len(a | b))
        for a, b in shingle_sets
    ]


def test_containment_detects_short_text_in_100x_longer_text(spark):
    short_text = generate_prose(1, 800)
    other_text = generate_prose(2, 800)
    long_text = f"{generate_prose(3, 80_000)} {short_text}"
    full_overlap, half_overlap, no_overlap = compute_similarities(
        spark,
        [
            (short_text, long_text),
            (f"{short_text} {other_text}", long_text),
            (other_text, long_text),
        ],
        1 / 8,
    )
    assert full_overlap[0] < 0.02 and full_overlap[1] == 1
    assert half_overlap[1] == pytest.approx(0.5, abs=0.1) and no_overlap[1] < 0.05


def test_empty_sketches_have_jaccard_one_and_null_containment(spark):
    assert compute_similarities(spark, [(None, " "), ("", "a"), ("a", None)], 1) == [
        (1, None, 0),
        (0, None, 1),
        (0, 0, 1),
    ]


def test_sketch_retains_hashes_up_to_threshold(spark):
    sketches_df = with_sketches(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "sketch"
        ),
        fraction=1 / 4,
    )
    assert not uses_python_udf(sketches_df)
    rows = sketches_df.select(
        "sketch", compute_sketch(F.col("text"), 1), sketch_to_hex(F.col("sketch"))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for sketch, all_hashes, sketch_hex in rows:
        assert sketch == sorted({value for value in all_hashes if value <= 2**61})
        assert sketch_hex == "".join(f"{value:016X}" for value in sketch)
    assert with_sketches(make_documents_df(spark, [])).collect() == []


def test_containment_against_merged_group_sketch(spark):
    sketches_df = with_sketches(
        make_documents_df(
            spark,
            [
                (0, generate_prose(1, 400)),
                (0, generate_prose(2, 400)),
                (0, generate_prose(2, 400)),
                (1, generate_prose(3)),
            ],
        )
    )
    merged_df = merge_sketches_by_group(sketches_df, ["doc_id"]).filter("doc_id = 0")
    query_df = with_sketches(
        make_documents_df(
            spark,
            [
                (1, generate_prose(1, 400)),
                (2, generate_prose(2, 400)),
                (3, generate_prose(3)),
                (None, None),
            ],
        )
    )
    assert dict(estimate_document_containment(query_df, merged_df).collect()) == {
        1: 1,
        2: 1,
        3: 0,
        None: None,
    }
