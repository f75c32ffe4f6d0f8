"""Predict, at the first probe without new data, whether the pause will become a stall."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.times import DAY, period_no, seconds_between
from logkeep.operators.lookup import Lookup
from logkeep.operators.ordered import SLICE_COLUMN, with_preceding_aggregates
from logkeep.operators.probes import filter_successful_probes
from logkeep.operators.stalls import answer_runs
from logkeep.session import materialize

# With probes a minute apart, the default policy alerts once a pause lasts this many probes.
STALL_PROBES = 13
# Prior strength: after this many pauses, a source's stall rate has the same weight as the global rate.
PRIOR_PAUSES = 8
REGULARISATION = 0.01


def build_pause_examples(probes: DataFrame) -> DataFrame:
    """Return one row per pause of at least two probes, with features as of its second probe, ``noticed_at``.

    ``stalled`` is the label, and is null for an ongoing pause.
    """
    examples = (
        answer_runs(filter_successful_probes(probes), head_size="2", min_length=2)
        .filter("length >= 2")
        .select(
            "source",
            F.col("head")[1].alias("noticed_at"),
            F.when(
                F.col("ended_at").isNotNull(), F.col("length") >= STALL_PROBES
            ).alias("stalled"),
            F.greatest(seconds_between("stuck_at", "started_at"), F.lit(0)).alias(
                "backlog_seconds"
            ),
            period_no("started_at", DAY).alias(SLICE_COLUMN),
        )
    )
    return with_preceding_aggregates(
        materialize(examples),
        ["source"],
        ["noticed_at"],
        earlier_pauses=(F.sum, F.lit(1)),
        earlier_stalls=(F.sum, F.col("stalled").cast("int")),
    ).drop(SLICE_COLUMN)


def split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the finished pauses into a training set (each source's earliest two thirds) and a test set."""
    finished = materialize(examples.dropna(subset="stalled"))
    with_counts = Lookup(finished.groupBy("source").count()).join(finished)
    is_training = F.expr("earlier_pauses < 2 * count DIV 3")
    return with_counts.filter(is_training).drop("count"), with_counts.filter(
        ~is_training
    ).drop("count")


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the source's historical stall rate and its backlog at the start of the pause."""
    n_pauses, n_stalls = training.agg(F.count("*"), F.count_if("stalled")).first()
    global_rate = (n_stalls + 1) / (n_pauses + 2)
    prior_stalls = PRIOR_PAUSES * global_rate
    featurizer = SQLTransformer(statement=f"""
            SELECT *,
                (earlier_stalls + {prior_stalls}D) / (earlier_pauses + {PRIOR_PAUSES}) AS stall_rate,
                ln(stall_rate / (1 - stall_rate)) AS stall_odds,
                ln(1 + backlog_seconds / 600) AS backlog,
                CAST(stalled AS DOUBLE) AS label
            FROM __THIS__""")
    if n_stalls in (0, n_pauses):
        return PipelineModel([featurizer])
    assembler = VectorAssembler(
        inputCols=["stall_odds", "backlog"], outputCol="features"
    )
    return Pipeline(
        stages=[featurizer, assembler, LogisticRegression(regParam=REGULARISATION)]
    ).fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict each pause's ``risk``. A model trained on one class falls back to the source's smoothed stall rate."""
    scored = model.transform(examples)
    risk = (
        vector_to_array(scored["probability"])[1]
        if "probability" in scored.columns
        else scored["stall_rate"]
    )
    return scored.select(
        "source", "noticed_at", "stalled", F.round(risk, 6).alias("risk")
    )
