"""Validate that SQL strings are deterministic row-level predicates on the log, without running a Spark job."""

import logging
import re
import threading
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

# Catalyst node names for current time and session values, subqueries, and functions whose second argument is a regex.
# An unresolved column named `user` resolves to the current user, so it matches the first pattern.
_CURRENT_TIME_EXPRESSION = re.compile(r"Current\w+|CurDate\w*|Now|LocalTimestamp")
_SUBQUERY = re.compile(r"\w*Subquery|Exists|ListQuery")
_REGEX_EXPRESSION = re.compile(r"RLike|RegExp\w+|StringSplit")
# Special datetime values that Spark resolves against the current time in a typed literal or a cast.
_RELATIVE_TIME_KEYWORD = r"\s*(now|today|tomorrow|yesterday)\s*"
_RELATIVE_TIME = re.compile(
    rf"""\b(date|timestamp\w*)\s*['"]{_RELATIVE_TIME_KEYWORD}['"]|cast\('{_RELATIVE_TIME_KEYWORD}' as (date|time)""",
    re.I,
)

_VALIDATION_THREAD_PREFIX = "rule-trial"
_MAX_CONCURRENT_VALIDATIONS = 4


def validate_predicates(
    spark: SparkSession, predicates: Sequence[str], log_schema: StructType
) -> list[str | None]:
    """Return the first validation error for each predicate, or None if it is valid."""
    for name in ("DataFrameQueryContextLogger", "SQLQueryContextLogger"):
        PySparkLogger.getLogger(name).addFilter(_is_outside_validation_thread)
    no_rows = spark.createDataFrame([], log_schema).alias("event_log")
    with ThreadPoolExecutor(
        _MAX_CONCURRENT_VALIDATIONS, _VALIDATION_THREAD_PREFIX
    ) as pool:
        return list(pool.map(partial(_validate_predicate, no_rows), predicates))


def _is_outside_validation_thread(_: logging.LogRecord) -> bool:
    """Filter out logs from validation threads, since PySpark logs a stack trace even for expected errors."""
    return not threading.current_thread().name.startswith(_VALIDATION_THREAD_PREFIX)


def _validate_predicate(no_rows: DataFrame, text: str) -> str | None:
    try:
        error_message = next(_iter_validation_errors(no_rows, text), None)
    except (PySparkException, Py4JJavaError) as error:
        error_message = str(error).strip().splitlines()[0]
    if error_message:
        logger.warning("Skipping the rule %r: %s", text, error_message)
    return error_message


def _iter_validation_errors(no_rows: DataFrame, text: str) -> Iterator[str]:
    # Parse twice: the bare form rejects unbalanced parentheses, and the parenthesized form rejects a trailing alias.
    # A filter also requires a boolean and rejects aggregates, window functions and generators.
    filtered_df = no_rows.filter(F.expr(text)).filter(f"({text}\n)")
    expressions = list(
        _iter_filter_expressions(filtered_df._jdf.queryExecution().analyzed())
    )
    if not all(expression.deterministic() for expression in expressions):
        yield "depends on chance"
    if any(
        map(
            _RELATIVE_TIME.search,
            [text, *(expression.sql() for expression in expressions)],
        )
    ):
        yield "depends on the clock or the session"
    for node in (node for expression in expressions for node in _walk_tree(expression)):
        name = node.nodeName()
        if _CURRENT_TIME_EXPRESSION.fullmatch(name):
            yield "depends on the clock or the session"
        if _SUBQUERY.fullmatch(name):
            yield "depends on other rows"
        if (
            _REGEX_EXPRESSION.fullmatch(name)
            and (pattern := node.children().apply(1)).foldable()
        ):
            no_rows.sparkSession._jvm.java.util.regex.Pattern.compile(
                str(pattern.eval(None))
            )
    # inputFiles() forces plan optimization, which fails on invalid constants such as a malformed date.
    filtered_df.inputFiles()


def _iter_filter_expressions(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the expressions of the topmost Filter and of the nodes below it, stopping at the next Filter."""
    filter_count = 0
    for node in _walk_tree(plan):
        filter_count += node.nodeName() == "Filter"
        if filter_count > 1:
            return
        if filter_count:
            yield from _iter_scala_seq(node.expressions())


def _walk_tree(tree: JavaObject) -> Iterator[JavaObject]:
    yield tree
    for child in _iter_scala_seq(tree.children()):
        yield from _walk_tree(child)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))
