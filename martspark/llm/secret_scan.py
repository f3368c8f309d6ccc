"""Detect credentials with a high-recall regex and a random forest that filters false positives.

Features include a candidate's length, character class transitions and dictionary word coverage, the
document path, and the surrounding words. Scanning uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.llm.forest import fit_forest
from martspark.runtime import materialize

_KEY_CHAR = r"[A-Za-z0-9+/_\-]"
_CREDENTIAL_NAME = "password|passwd|pwd|secret|token|key"
_SECRET_PATTERNS = (
    # A long run of key characters, or a shorter one with a digit; also matches dotted JWT segments.
    rf"(?={_KEY_CHAR}{{16}})(?:{_KEY_CHAR}{{20,}}+|(?={_KEY_CHAR}*\d){_KEY_CHAR}++)"
    rf"(?:\.{_KEY_CHAR}{{16,}}+){{0,2}}+={{0,2}}",
    # Any value of at least eight characters assigned to a credential name.
    rf"""(?<=[:="']|[:=] )(?<=(?i:{_CREDENTIAL_NAME})["']? ?[:=] ?["']?)[^\s"']{{8,}}+""",
    # The password in a URL.
    r"(?<=:)(?<=://[^\s:/]{1,64}:)[^\s:@/]{8,}+(?=@)",
)
CANDIDATE_PATTERN = (
    rf"(?<!{_KEY_CHAR})(?=\S{{8}})(?:{'|'.join(reversed(_SECRET_PATTERNS))})"
)

# Context keywords and path components that make a candidate more or less likely to be a secret.
_CREDENTIAL_WORDS = rf"(?:{_CREDENTIAL_NAME}|credentials?|auth|authorization|bearer)"
_IDENTIFIER_WORDS = (
    r"(?:commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|id|order|serial)"
)
_PLACEHOLDER_WORDS = r"(?:example|sample|dummy|fake|placeholder|changeme|your|x{4,})"
_SAMPLE_PATH_PATTERN = (
    r"(?<![a-z])(?:test|spec|doc|example|sample|fixture|readme|lock)s?(?![a-z])"
)
_CONFIG_PATH_PATTERN = (
    r"(?<![a-z])(?:env|conf|config|settings|deploy|prod|secrets?|ya?ml|ini)(?![a-z])"
)

_CONTEXT_CHARS = 40
_SHORTEST_WORD, _LONGEST_WORD = 3, 10


@dataclass(frozen=True)
class SecretModel:
    """The dictionary used to build features, and a SQL expression for the secret probability."""

    dictionary: frozenset[str]
    probability: str


def read_dictionary(tokenizer_path: str, size: int = 5000) -> frozenset[str]:
    """Read the ``size`` most common whole words from a BPE vocabulary with ``</w>`` suffixes."""
    vocabulary = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    word_pattern = re.compile(rf"([a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}})</w>")
    matches = map(word_pattern.fullmatch, sorted(vocabulary, key=vocabulary.get))
    return frozenset([match[1] for match in matches if match][:size])


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per potential credential, for manual labeling or model scoring.

    The columns are ``doc_id``, ``text_hash``, ``path``, ``start`` (zero-based character offset),
    ``candidate``, and the context ``before`` and ``after`` it, truncated at adjacent candidates.
    """
    matched_df = docs.select(
        "doc_id",
        F.col(path).cast("string").alias("path"),
        "text",
        F.explode(
            F.array(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0))
        ).alias("candidates"),
    ).filter(F.size("candidates") > 0)

    def add_context(candidate: Column, index: Column) -> Column:
        before = F.col("gaps")[index]
        after = F.col("gaps")[index + 1]
        return F.struct(
            index.alias("place"),
            (F.length(before) + F.length(candidate)).alias("advance"),
            candidate.alias("candidate"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    split_df = matched_df.withColumns(
        {"gaps": F.split("text", CANDIDATE_PATTERN), "text_hash": F.xxhash64("text")}
    )
    candidate_cols = F.inline(F.transform("candidates", add_context))
    candidates_df = split_df.select("doc_id", "path", "text_hash", candidate_cols)
    doc_window = Window.partitionBy("doc_id", "text_hash", "path").orderBy("place")
    start = F.sum("advance").over(doc_window) - F.length("candidate")
    return candidates_df.distinct().select(
        "doc_id",
        "text_hash",
        "path",
        start.alias("start"),
        "candidate",
        "before",
        "after",
    )


def train(
    findings: DataFrame,
    dictionary: Collection[str],
    max_findings: int = 20_000,
    n_trees: int = 30,
    depth: int = 8,
) -> SecretModel:
    """Train the random forest on ``find_candidates`` rows labeled with a boolean ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Rows without a label or a candidate are
    ignored. Raises ``ValueError`` if the sample does not contain both classes.
    """
    input_cols = "candidate", "before", "after", "path"
    labeled_df = findings.filter("is_secret IS NOT NULL AND candidate != ''")
    labeled_df = labeled_df.select(
        *input_cols, F.col("is_secret").cast("double").alias("label")
    )
    sample_df = labeled_df.orderBy(F.xxhash64(*input_cols, "label")).limit(max_findings)
    features = _build_features(dictionary)
    train_df = materialize(sample_df.withColumns(features).select("label", *features))
    if train_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
        raise ValueError("training needs both secrets and false alarms")
    return SecretModel(
        frozenset(dictionary), fit_forest(train_df, list(features), n_trees, depth)
    )


def score(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``probability`` and ``is_secret`` (``probability >= threshold``) to each candidate."""
    features = (
        value.alias(name) for name, value in _build_features(model.dictionary).items()
    )
    row = F.struct("*").alias("row")
    features_df = candidates.select(row, F.inline(F.array(F.struct(*features))))
    scored_df = features_df.select(
        F.col("row").withField("probability", F.expr(model.probability))
    )
    # Use generators so the optimizer does not re-evaluate a feature or the forest per reference.
    flattened_df = scored_df.toDF("row").select(F.inline(F.array("row")))
    return flattened_df.withColumn("is_secret", F.col("probability") >= threshold)


def scan(
    docs: DataFrame, model: SecretModel, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Find and classify every candidate in the full texts, omitting the secret values themselves.

    The columns are ``doc_id``, ``start`` and ``stop`` (zero-based character offsets, stop
    exclusive), the candidate's ``sha256``, ``probability``, ``is_secret``, and a ``text_hash`` that
    distinguishes documents with the same id. ``path`` names the column holding the source path.

    Null and empty texts have no candidates, and a null path is treated as empty. Null ids are
    preserved, and rows with the same id, path and text are deduplicated. Other columns are ignored.
    Empty input returns no rows.
    """
    return score(find_candidates(docs, path), model, threshold).select(
        "doc_id",
        "start",
        (F.col("start") + F.length("candidate")).alias("stop"),
        F.sha2("candidate", 256).alias("sha256"),
        "probability",
        "is_secret",
        "text_hash",
    )


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret that ``scan`` found in the documents with ``replacement``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "stop")), asc=False).alias(
        "spans"
    )
    join_key = F.struct("doc_id", "text_hash").alias("document")
    secrets_df = findings.filter("is_secret").groupBy(join_key).agg(spans)
    hashed_df = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )

    def redact_span(text: Column, span: Column) -> Column:
        return F.overlay(
            text, F.lit(replacement), span["start"] + 1, span["stop"] - span["start"]
        )

    redacted_text = F.coalesce(
        F.aggregate("spans", F.col("row.text"), redact_span), "row.text"
    )
    joined_df = hashed_df.select("row", join_key).join(secrets_df, "document", "left")
    return joined_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _build_features(dictionary: Collection[str]) -> dict[str, Column]:
    length = F.length("candidate")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / F.greatest(
            length, F.lit(1)
        )

    def has_match(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(f"(?i){pattern}"), F.lit(False))

    placeholder_pattern = rf"(?<![a-z.@]){_PLACEHOLDER_WORDS}(?!\.?[a-z])"
    features = {
        "length": length,
        "kind_changes": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "digit_changes": match_ratio(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "case_changes": match_ratio(r"[a-z](?=[A-Z])"),
        "same_character": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio(r"\d"),
        "separators": match_ratio(r"[-_/.]"),
        "dictionary_coverage": _count_dictionary_chars(dictionary)
        / F.greatest(length, F.lit(1)),
        "sample_path": has_match("path", _SAMPLE_PATH_PATTERN),
        "config_path": has_match("path", _CONFIG_PATH_PATTERN),
        "after_credential_word": has_match(
            "before", rf"{_CREDENTIAL_WORDS}\W*(?:is\W*)?\z"
        ),
        "after_identifier_word": has_match(
            "before", rf"(?<![a-z]){_IDENTIFIER_WORDS}\W*(?:is\W*)?\z"
        ),
        "assigned": has_match("before", r"""[:=] ?["']?\z"""),
        "before_host": has_match("after", "^@"),
        "placeholder_inside": has_match("candidate", placeholder_pattern),
        "placeholder_nearby": has_match("before", placeholder_pattern)
        | has_match("after", placeholder_pattern),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _count_dictionary_chars(dictionary: Collection[str]) -> Column:
    """Count the characters of the candidate that are covered by dictionary words."""
    words_sql = (
        ", ".join(f"'{word}'" for word in sorted(dictionary) if word.isalpha())
        or "NULL"
    )
    lookahead_pattern = f"(?=([a-z]{{0,{_LONGEST_WORD}}}))."
    word_lengths_sql = f"sequence({_SHORTEST_WORD}, {_LONGEST_WORD})"
    is_word_sql = f"size -> size <= length(tail) AND left(tail, size) IN ({words_sql})"
    word_end_sql = (
        f"(tail, place) -> place + array_max(filter({word_lengths_sql}, {is_word_sql}))"
    )
    return F.expr(f"""aggregate(
            transform(regexp_extract_all(lower(candidate), '{lookahead_pattern}'), {word_end_sql}),
            named_struct('place', 0, 'reach', 0, 'covered', 0),
            (state, stop) -> named_struct(
                'place', state.place + 1,
                'reach', greatest(state.reach, stop),
                'covered', state.covered + int(greatest(state.reach, stop) > state.place)),
            state -> state.covered)""")
