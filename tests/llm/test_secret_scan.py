"""Test secret candidate detection and the random forest classifier. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from martspark.llm import secret_scan
from martspark.llm.chunks import resolve_tokenizer_path
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_multiset, get_final_plan

WORDS = "read user data main store value table report".split()


def generate_snippets(spark, seed, count):
    """Generate documents with one candidate each. Documents with an odd ID contain a secret."""
    rng, docs, paths = random.Random(seed), [], []
    for doc_id in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        name = "".join(word.title() for word in rng.choices(WORDS, k=6))
        secrets = [
            ("src/app.py", f'token = "{key}"'),
            ("notes", f"use {key} to log in"),
        ]
        non_secrets = [
            ("src/app.py", f'token = "{name}"'),
            ("notes", f"see commit {key} for more"),
            ("docs/example.md", f'token = "{key}"'),
        ]
        path, text = rng.choice(secrets if doc_id % 2 else non_secrets)
        docs.append((doc_id, text))
        paths.append(path)
    return corpus.create_documents_df(spark, docs, path=paths)


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = secret_scan.find_candidates(generate_snippets(spark, 1, 600))
    return candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 1)


@pytest.fixture(scope="module")
def model(findings):
    dictionary = secret_scan.read_dictionary(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    return secret_scan.train(findings, dictionary, max_findings=500, n_trees=15)


def test_classifier_rejects_false_positives_on_unseen_data_without_python_udfs(
    spark, model
):
    findings_df = secret_scan.scan(generate_snippets(spark, 2, 400), model)
    outcome_counts = collect_multiset(findings_df, "is_secret = (doc_id % 2 = 1)")
    assert outcome_counts.total() == 400 and outcome_counts[(True,)] >= 392
    assert not any(
        keyword in get_final_plan(findings_df)
        for keyword in ("Python", "Arrow", "Pandas", "UDF")
    )


def test_finds_each_candidate_pattern_at_correct_offset(spark):
    values = [
        "a1b2c3d4e5f6a7b8",
        "hunter2!!",
        "s3cr3t-pw",
        "QUJDREVGR0hJSktMTU5PUFFS==",
    ]
    text = "é\U0001f600 {} shortword1 password: {}\npg://me:{}@host x={}".format(
        *values
    )
    candidates_df = secret_scan.find_candidates(
        corpus.create_documents_df(spark, [(1, text)], path=[None])
    )
    assert_rows_equal(
        candidates_df.select("candidate", "start"),
        *((v, text.index(v)) for v in values),
    )


def test_dictionary_coverage_counts_characters_in_known_words(spark):
    candidates_df = corpus.create_documents_df(
        spark, [(1, "xReadUserData9"), (2, "teardrop"), (3, "zzz")]
    )
    coverage = secret_scan._count_dictionary_chars({"read", "user", "tear", "eardrop"})
    result = candidates_df.withColumnRenamed("text", "candidate").select(
        "doc_id", coverage
    )
    assert_rows_equal(result, (1, 8), (2, 8), (3, 0))


def test_scan_handles_edge_cases_and_duplicate_rows(spark, model):
    rows = [(None, text) for text in corpus.EDGE_CASE_TEXTS * 2]
    nulls = [None] * len(rows)
    docs_df = corpus.create_documents_df(
        spark, rows, path=nulls, candidate=nulls, start=nulls
    )
    assert_rows_equal(
        secret_scan.scan(docs_df, model).select("start", "stop"), (0, 800), (0, 30_000)
    )
    assert_rows_equal(secret_scan.scan(docs_df.where("doc_id = 1"), model))


def test_only_secrets_are_redacted(spark, model):
    secret = 'token = "q7Zk2Lw9Xv4Tb8Nc3Rj6Hd1Y"'
    non_secret = 'token = "ReadUserDataTableReport"'
    rows = [(1, f"é {secret}\n{non_secret}\n{secret}"), (1, non_secret), (None, None)]
    docs_df = corpus.create_documents_df(spark, rows, path=["src/app.py"] * 3)
    redacted_df = secret_scan.redact(
        docs_df, secret_scan.scan(docs_df, model), "*"
    ).drop("path")
    assert_rows_equal(
        redacted_df, (1, f'é token = "*"\n{non_secret}\ntoken = "*"'), *rows[1:]
    )


def test_training_requires_both_labels(findings):
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        secret_scan.train(findings.where("is_secret"), {"word"})
