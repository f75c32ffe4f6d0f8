import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from logkeep.llm.license_templates import standard_templates
from logkeep.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(standard_templates(), 0.8)


def dice(left, right):
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / (a.total() + b.total())


def test_every_template_matches_itself_regardless_of_formatting(matcher):
    def format_as_comment(template):
        return textwrap.indent(
            textwrap.fill(template.upper().replace("LICENSE", "LICENCE"), 50), " * "
        )

    texts = [
        f"{generate_prose(1)}\n{format_as_comment(template)}\n{generate_prose(2)}"
        for _, template in standard_templates()
    ]
    assert matcher.scan(texts) == [{name: 1} for name, _ in standard_templates()]


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_size_pruning_has_no_false_negatives(min_dice):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(60)]
    templates = {f"first {size}": vocabulary[:size] for size in (4, 7, 12, 20, 35, 60)}
    texts = [
        vocabulary[rng.randrange(end - 1) : end]
        for end in rng.choices(range(2, 61), k=300)
    ]
    matcher = LicenseMatcher(
        [(name, " ".join(words)) for name, words in templates.items()], min_dice
    )
    for text, matches in zip(texts, matcher.scan([" ".join(text) for text in texts])):
        best_score = max(dice(text, template) for template in templates.values())
        assert list(matches.values()) == pytest.approx(
            [best_score] if best_score >= min_dice else []
        )


def test_matches_edited_license_but_ignores_mentions(matcher):
    edited = (
        standard_templates()[0][1]
        .replace("free of charge", "gratis")
        .replace("THE AUTHORS", "EXAMPLE LTD")
    )
    mentions = [
        "A driving license is needed under the law.",
        "I like the MIT License a lot.",
    ]
    edited_matches, *mention_matches = matcher.scan([edited, *mentions])
    assert (
        list(edited_matches) == ["MIT"]
        and 0.9 < edited_matches["MIT"] < 1
        and mention_matches == [{}, {}]
    )


def test_scan_handles_edge_cases_and_multiple_licenses_at_end_of_long_text(spark):
    notices = f"{generate_prose(3, 50_000)} Released under the MIT License. All rights reserved.\nLicensed under CC BY-NC 4.0."
    rows = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, [*make_edge_case_rows(), (99, notices)]),
            "license",
            "dice",
        )
    ).collect()
    assert [(row.licenses, row.license, row.dice) for row in rows] == [
        *[([], None, None)] * len(make_edge_case_rows()),
        (["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"], "CC-BY-NC-4.0", 1),
    ]
    assert scan_licenses(make_documents_df(spark, [(0, None)])).first().licenses == []
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
