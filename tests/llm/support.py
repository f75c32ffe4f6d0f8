"""Small test corpora. All text is synthetic, including any offensive language and PII."""

import random
from functools import cache

from pyspark.sql import functions as F

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "su", "te", "vé", "zö"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "one",
    "one",
    "  two  spaces ,\n\n\nand\r\n lines \n",
    "It's 12345 o'clock; they'll say 'we've won'!!!",
    "naïve İstanbul straße 漢字かな 🙂🙂 é  nbsp  em 　wide \x85next \x1c \x00nul",
    "before <|endoftext|> after",
    "a" * 3_001 + " " * 700 + "ab" * 900,
]


@cache
def vocabulary():
    rng = random.Random(0)
    words = [
        "the",
        "of",
        "and",
        *sorted({"".join(rng.choices(SYLLABLES, k=3)) for _ in range(1_500)}),
    ]
    return words, [1 / rank for rank in range(2, len(words) + 2)]


def words(seed, count):
    return random.Random(seed).choices(*vocabulary(), k=count)


def generate_prose(seed, count=120):
    """Generate random sentences of 3 to 15 words, some followed by a newline."""
    rng = random.Random(seed)
    remaining_words = words(seed, count)
    parts = []
    while remaining_words:
        sentence = [
            remaining_words.pop()
            for _ in range(min(rng.randint(3, 15), len(remaining_words)))
        ]
        parts += [" ".join(sentence).capitalize(), rng.choice([". ", ". ", ".\n"])]
    return "".join(parts).rstrip()


def make_edge_case_rows():
    """Return (doc_id, text) rows with null, empty, unusual and long texts, null and extreme IDs, and duplicates."""
    extra_rows = [
        (-(2**62), generate_prose(1)),
        (2**62, generate_prose(2)),
        (None, generate_prose(3)),
        (None, None),
        (3, "another text of id 3"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (50, generate_prose(4, 60_000)),
        *[(51, generate_prose(5))] * 2,
    ]


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in [*names, "odd.`name"]})


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
