"""Queries that run each operator with production settings, given a SparkSession and an input folder.

The folder contains ``documents.parquet`` and, for trained operators, ``labels.parquet``. Vocabulary files
are read from ``TOKENIZER_DIR``. Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkeep.llm.bpe import Vocabulary, decode_ids, encode_texts
from logkeep.llm.licenses import scan_licenses
from logkeep.llm.near_duplicates import cluster_near_duplicates
from logkeep.llm.packing import pack_documents
from logkeep.llm.pii import PATTERNS, fit_pii_tagger
from logkeep.llm.pii_examples import generate_synthetic_examples
from logkeep.llm.quality_model import fit_quality_model
from logkeep.llm.quality_rules import apply_quality_rules, fit_log_ratios
from logkeep.llm.token_files import read_token_files, write_token_files
from logkeep.llm.tokens import vocabulary_path
from logkeep.llm.toxicity import fit_toxicity_model
from logkeep.operators.lookup import Lookup
from logkeep.session import new_scratch_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A document is toxic if score >= TOXICITY_THRESHOLD, and good if P(grade >= GOOD_GRADE) >= GOOD_PROBABILITY.
TOXICITY_THRESHOLD = 0.3
GOOD_GRADE, GOOD_PROBABILITY = 1, 0.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{folder}/labels.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. Labels for a quarter of the ids are ``held_out`` to measure accuracy."""
    documents = read_documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity_model(documents, read_labels(spark, folder).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences with end-of-document id 1, and checksum every piece."""
    pieces = pack_documents(documents, vocabulary_path(TOKENIZER_FILE), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_documents(spark, folder)).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII regex matches, plus all regex and tagger ``spans``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, folder)
    tagged = fit_pii_tagger(generate_synthetic_examples(documents)).find(documents)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write compressed token files with end-of-document id 0, read them back, and return counts and checksums."""
    root = new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, folder), root, vocabulary_path(TOKENIZER_FILE), end_id=0
    )
    return read_token_files(spark, root).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id", "license", "dice", "licenses"
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its probability of being good, and the resulting ``kept`` flag."""
    documents = read_documents(spark, folder)
    scored = fit_quality_model(documents, read_labels(spark, folder)).score(
        documents, GOOD_GRADE
    )
    is_good = (F.col("tail_probability") >= GOOD_PROBABILITY).alias("kept")
    return scored.select("doc_id", "expected_grade", "tail_probability", is_good)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and flags, using the documents labelled good as the trusted set."""
    documents = read_documents(spark, folder)
    good_ids = Lookup(
        read_labels(spark, folder)
        .filter(F.col("quality") >= GOOD_GRADE)
        .select("doc_id"),
        ["doc_id"],
    )
    trusted = good_ids.join(documents, "semi")
    return apply_quality_rules(
        documents.select("doc_id", "text"), fit_log_ratios(documents, trusted)
    ).drop("text")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """BPE-encode and decode every document, and return digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.read(vocabulary_path(RANKS_FILE))
    encoded = encode_texts(read_documents(spark, folder), vocabulary).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
