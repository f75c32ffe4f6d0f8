"""Turn raw documents into packed training sequences: filter, remove near duplicates, redact PII, and pack.

Each stage takes a session, the previous stage's output, and the input table directory. Both classifiers are
trained on the labelled documents in that directory, so upstream filters do not shrink their training data.
All stages except the last preserve the input columns. Null texts are treated as empty, repeated rows count as
near duplicates, a classifier without labels filters nothing out, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkeep.llm.near_duplicates import drop_near_duplicates
from logkeep.llm.pii import fit_pii_tagger
from logkeep.llm.pii_examples import generate_synthetic_examples
from logkeep.llm.quality_model import fit_quality_model
from logkeep.llm.queries import (
    GOOD_GRADE,
    GOOD_PROBABILITY,
    TOXICITY_THRESHOLD,
    pack_with_checksums,
    read_documents,
    read_labels,
)
from logkeep.llm.toxicity import fit_toxicity_model
from logkeep.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return (
        model.score(_wrap_in_struct(docs))
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of a good rating is below ``GOOD_PROBABILITY``."""
    model = fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    return (
        model.score(_wrap_in_struct(docs), GOOD_GRADE)
        .filter(F.col("tail_probability") >= GOOD_PROBABILITY)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted_df = fit_pii_tagger(generate_synthetic_examples(docs)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the chunks with their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that model output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
