"""Two-stage quality filtering: compute document metrics once, then apply a filter policy.

The *ledger* table stores each document's metrics and a bitmask of failed rules. A *policy* is a
bitmask of enforced rules, so changing the policy or running a rule ablation does not require
rescanning the text. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate over the metrics. Never reuse a bit: stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str


# Thresholds follow the Gopher, C4 and FineWeb filters and assume whitespace-delimited words.
RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule(4, "capitals", "2 * n_capitals > word_chars - n_non_letters"),
    Rule(5, "few_letters", "2 * n_non_letters > word_chars"),
    Rule(6, "duplicate_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "short", "n_words < 50"),
    Rule(10, "overlong", "n_words > 100000"),
    Rule(11, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
)


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of enforced rule names. A document that fails any of them is rejected."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of enforced rules. Raises ``KeyError`` for an unknown rule name."""
        bits_by_name = {rule.name: rule.bit for rule in rules}
        return sum({1 << bits_by_name[name] for name in self.enforced})


BASE_POLICY = FilterPolicy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = FilterPolicy(
    "standard-1",
    (
        *BASE_POLICY.enforced,
        "symbols",
        "word_length",
        "capitals",
        "few_letters",
        "duplicate_lines",
        "trailing_ellipses",
        "bullet_list",
    ),
)
STRICT_POLICY = FilterPolicy(
    "strict-1", (*STANDARD_POLICY.enforced, "short", "overlong", "unfinished_lines")
)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the ``doc_id``, full-text metrics and ``failures`` bitmask for each row.

    Null text is treated as empty, with all metrics 0. A rule that evaluates to null passes. Rows
    are processed independently, so null and duplicate ids are preserved. Other columns are ignored.
    Empty input returns no rows.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    failure_bits = [
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    failures = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), failure_bits, F.lit(0).cast("long")
    )
    return _compute_metrics(docs).withColumn("failures", failures)


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the ledger to a new Parquet directory and read it back."""
    ledger = build_ledger(docs, rules)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def passes_policy(policy: FilterPolicy, rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true for ledger rows passing every rule the policy enforces."""
    return F.col("failures").bitwiseAND(policy.mask(rules)) == 0


def compute_ablations(
    ledger: DataFrame, policies: Sequence[FilterPolicy], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute the effect of toggling each rule in each policy.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no
    other rule in the policy, and ``words_decided`` is their total word count. These documents would
    be accepted if an enforced rule were disabled, or rejected if an unenforced rule were enabled.
    ``fails_with`` is the bitmask of all other rules that fail together with it on any document.
    """
    failure_counts_df = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.enforced).alias("enforced"),
            F.lit(1 << rule.bit).cast("long").alias("own"),
            F.lit(policy.mask(rules)).cast("long").alias("mask"),
        )
        for policy in policies
        for rule in rules
    ]
    fails_rule = "failures & own != 0"
    fails_only_rule = "failures & (mask | own) = own"
    return (
        failure_counts_df.select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failed"),
            F.expr(f"sum(if({fails_only_rule}, n_docs, 0)) AS n_decided"),
            F.expr(f"sum(if({fails_only_rule}, n_words, 0)) AS words_decided"),
            F.expr(f"bit_or(if({fails_rule}, failures & ~own, 0)) AS fails_with"),
        )
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized_df = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("chars", F.concat_ws("", "words"))

    def count_chars(pattern: str) -> Column:
        return F.regexp_count("chars", F.lit(pattern))

    def count_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        "n_lines": F.size("lines"),
        "n_bullet_lines": count_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_lines(r"(?s)^.*+(?<=(?:\.\.\.|…)\s?)"),
        "n_finished_lines": count_lines(r"""(?s)^.*+(?<=[.!?"”»。！？]\s?)"""),
    }
    # Use a generator so the optimizer cannot duplicate a metric expression in every rule using it.
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return tokenized_df.select("doc_id", F.inline(F.array(metrics_struct)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    If all n-gram hashes are distinct there are no duplicates, which is the fast path for most
    texts. Otherwise the n-grams themselves are sorted so that duplicates are adjacent.
    """
    ngram_size = _REPEAT_WINDOW
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_ngrams) - 1)
        dup_indices = F.filter(
            indices,
            lambda i: sorted_ngrams[i]["words"] == sorted_ngrams[i - 1]["words"],
        )
        pairs = F.transform(
            dup_indices,
            lambda i: F.array(sorted_ngrams[i - 1]["start"], sorted_ngrams[i]["start"]),
        )
        return F.sort_array(F.flatten(pairs))

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - ngram_size, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return F.transform(F.array(value), func)[0]
