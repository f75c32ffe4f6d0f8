"""Tests for the queries and pipeline on the sample corpus, edge cases and empty tables."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from logkeep.llm import queries
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import values

QUERIES = [
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.personal_data,
    queries.token_files,
    queries.license_scan,
    queries.quality_grades,
    queries.quality_rules,
    queries.bpe_round_trip,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_empty_input_and_preserve_extra_columns(
    spark, tmp_path, rows
):
    docs_df = make_documents_df(spark, rows).selectExpr("*", "0L AS n_chars")
    docs_df = with_conflicting_columns(
        docs_df, "score", "row", "tail_probability", "node"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    invalid_labels_df = spark.createDataFrame(
        [(None, 0, 1), (1, None, None)], queries.LABELS_SCHEMA
    )
    invalid_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    expected_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns == expected_columns
            and docs_df.filter("score <> 'mine' OR row <> 'mine'").isEmpty()
        )
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert {row.doc_id for row in docs_df.collect()} == {
        min_doc_id for _, min_doc_id, _ in brute_force.near_duplicate_classes(rows)
    }
