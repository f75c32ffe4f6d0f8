"""Generate PII tagger training data for an unlabelled corpus by inserting synthetic values into its text."""

import random
import string

from pyspark.sql import DataFrame

from logkeep.llm.columns import text_or_empty
from logkeep.llm.training import bounded_sample

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Templates per PII kind. # is a digit, ^ an uppercase letter, * a word, ~ a number up to 255 and $ a hex digit.
PII_TEMPLATES = {
    "email": [
        *["*@*.*", "*.*@*.*", "*.##@*#.*.*", "*_*##@*.*"],
        *["*+*@*-*.*", "^*.^*@*.*.*", "*~@*.*.*", "^^^.##@^^#.^^^.^^"],
    ],
    "ip": [
        "~.~.~.~",
        "~.~.~.~",
        "~.~.~.~",
        "$$$$:$$$:$$$$:$$$$:$$:$$$$:$$$$:$$$$",
        "$$$$:$$$::$$$$:$$",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        *["+# (###) ###-####", "(###) ###-####", "###-###-####"],
        *["###.###.####", "+## ## #### ####", "+###########"],
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^" + "#" * 20,
        "^^## ^^^^ #### #### #### ##",
    ],
}
# Hard negatives that resemble PII: dates, times, amounts, versions, digests and URLs.
NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "(####)",
        "[##]",
        "####-####",
        "####, ####",
        "## ###",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "#.#",
        "#.##.#",
        "v#.#",
        "#,###.##",
        "+#.#%",
    ],
    *[
        "$" * 40,
        '* = "' + "$" * 40 + '"',
        "$" * 32,
        "*#",
        "^^-^^ #.#",
        "@*",
        "*.*",
        "www.*.*/*",
        "*-*",
        "* @ ##",
    ],
]
_ENDINGS = [
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ";",
    "!",
    "?",
    "!!",
    "...",
    "***",
    "###",
    "%%%",
    "&&&",
    "$$$",
]


def generate_synthetic_examples(
    documents: DataFrame, count: int = 3_000, max_texts: int = 300, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled lines from ``PII_TEMPLATES``, ``NEGATIVE_TEMPLATES`` and corpus words.

    Words come from at most ``max_texts`` documents. Those with a digit or @ are excluded as possible unlabelled PII.
    """
    sample = bounded_sample(
        documents.select(text_or_empty().alias("text")), max_texts, max_texts << 13
    )
    words = " ".join(sorted(text for (text,) in sample.collect())).split()
    words = [
        word
        for word in words
        if len(word) <= 40 and not any(c.isdigit() or c == "@" for c in word)
    ]
    rng = random.Random(seed)
    words += [
        _fill_template(rng.choice(["*", "*", "*", "*,", "^*", "*."]), rng)
        for _ in range(500)
    ]
    return documents.sparkSession.createDataFrame(
        [_generate_example(words, rng) for _ in range(count)], EXAMPLES_SCHEMA
    )


def _generate_example(
    words: list[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(6)])

    text, spans = sample_context(), []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice([*PII_TEMPLATES, None, None, None, None])
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, NEGATIVE_TEMPLATES)), rng
        )
        opening, closing = rng.choice([("", "")] * 12 + ["()", "<>", '""'])
        if kind:
            spans.append((kind, len(text + opening), len(text + opening + value)))
        text += f"{opening}{value}{closing}{rng.choice(_ENDINGS)} {sample_context()}"
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "*": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
        "~": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "$": lambda: rng.choice("0123456789abcdef"),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
