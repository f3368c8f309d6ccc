"""Tests for the rule failure ledger, policies and ablations, using synthetic low-quality text."""

import random

import pytest

from martspark.llm import quality
from martspark.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Rule,
)
from tests.llm import corpus
from tests.support import assert_rows_equal

RNG = random.Random(1)
LINES = [
    corpus.generate_prose(RNG, 12).replace("\n", " ").rstrip(",.") for _ in range(8)
]
CLEAN_TEXT = "".join(f"{line}.\n" for line in LINES)
FAILING_TEXT_BY_RULE = {
    "repeated_phrases": f"{CLEAN_TEXT}{' '.join(LINES[:3])}.",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "word_length": CLEAN_TEXT.replace(" ", "abcdefghijkl "),
    "capitals": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "1234567 "),
    "duplicate_lines": CLEAN_TEXT.replace("\n", "\nMenu.\n"),
    "trailing_ellipses": CLEAN_TEXT.replace("\n", "..\n"),
    "bullet_list": "".join(f"- {line}.\n" for line in LINES),
    "short": f"{LINES[0]}.",
    "unfinished_lines": "\n".join(LINES),
}
RULE_BITMASKS = {rule.name: 1 << rule.bit for rule in RULES}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = [
        (RULE_BITMASKS[name], text) for name, text in FAILING_TEXT_BY_RULE.items()
    ] + [(0, CLEAN_TEXT), (None, None)]
    path = tmp_path_factory.mktemp("quality") / "ledger"
    return quality.write_ledger(corpus.create_documents_df(spark, docs), str(path))


def test_each_rule_failure_sets_its_own_bit(ledger):
    expected = [
        (RULE_BITMASKS[name], RULE_BITMASKS[name]) for name in FAILING_TEXT_BY_RULE
    ]
    empty_text_mask = RULE_BITMASKS["too_few_words"] | RULE_BITMASKS["short"]
    assert_rows_equal(
        ledger.select("doc_id", "failures"), *expected, (0, 0), (None, empty_text_mask)
    )


def test_policies_filter_on_stored_bitmask(ledger):
    pass_counts = [
        ledger.filter(quality.passes_policy(policy)).count()
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ]
    assert pass_counts == [10, 3, 1]


def test_ablations_count_documents_affected_by_toggling_one_rule(ledger):
    ablations_df = quality.compute_ablations(ledger, [STANDARD_POLICY, STRICT_POLICY])
    assert_rows_equal(
        ablations_df.filter("rule IN ('short', 'too_few_words')"),
        ("standard-1", "short", False, 2, 1, 12, RULE_BITMASKS["too_few_words"]),
        ("standard-1", "too_few_words", True, 1, 1, 0, RULE_BITMASKS["short"]),
        ("strict-1", "short", True, 2, 1, 12, RULE_BITMASKS["too_few_words"]),
        ("strict-1", "too_few_words", True, 1, 0, 0, RULE_BITMASKS["short"]),
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            corpus.create_documents_df(spark, []), [*RULES, Rule(3, "again", "true")]
        )
