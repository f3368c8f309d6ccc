"""Tests for Poisson sampling and the resulting data mixture."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from martspark.llm import mixing
from tests.support import assert_rows_equal, create_df


def poisson_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'unwanted' ELSE 'hot' END"
    return spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "if(id % 7 = 0, NULL, repeat('x', id % 9)) AS text",
        f"{source_expr} AS source",
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = list(product((1e-9, 0.3, 0.5, 0.999999), (0.0, 0.01, 1.0, 7.5, 2000.0)))
    quantile_col = mixing.poisson_quantile(F.col("p"), F.col("mean"))
    result_df = create_df(spark, "p double, mean double", *cases).select(
        "*", quantile_col
    )
    assert_rows_equal(result_df, *((*case, poisson_quantile(*case)) for case in cases))


def test_mixture_matches_target_shares_and_volume(docs):
    rates_df = mixing.compute_source_rates(
        docs, {"hot": 1, None: 3, "absent": 5}, volume=2
    )
    bytes_by_source = Counter()
    for row in mixing.mix(docs, rates_df).collect():
        bytes_by_source[row.source] += len(row.text or "")
    target_bytes = 2 * sum(row.n_bytes for row in rates_df.collect())
    assert bytes_by_source == pytest.approx(
        {"hot": target_bytes / 4, None: 3 * target_bytes / 4}, rel=0.03
    )


def test_temperature_flattens_shares_and_empty_source_gets_zero_share(spark):
    docs_df = create_df(
        spark, "source string, text string", ("a", "x" * 9), ("b", "x"), ("c", None)
    )
    expected = ("a", 9, 0.75, 7.5 / 9), ("b", 1, 0.25, 2.5), ("c", 0, 0.0, 0.0)
    assert_rows_equal(mixing.compute_source_rates(docs_df, temperature=2), *expected)


def test_output_order_depends_only_on_seed(docs, monkeypatch):
    def collect_order(df, seed):
        return [
            (row.doc_id, row["copy"])
            for row in mixing.mix(df, rates_df, seed).collect()
        ]

    rates_df = mixing.compute_source_rates(docs)
    baseline = collect_order(docs, 0)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert collect_order(docs.repartition(7), 0) == baseline != collect_order(docs, 1)
    assert len(set(baseline)) == len(baseline)
    assert (
        sum(
            previous[0] == current[0]
            for previous, current in zip(baseline, baseline[1:])
        )
        < 10
    )


def test_documents_with_null_ids_are_sampled_and_shuffled_independently(spark):
    docs_df = spark.range(5000).selectExpr(
        "bigint(NULL) doc_id", "string(id) text", "'web' source"
    )
    mixture = mixing.mix(docs_df, mixing.compute_source_rates(docs_df)).collect()
    assert len(mixture) == pytest.approx(5000, rel=0.05)
    assert len({row.text for row in mixture}) == pytest.approx(
        5000 * (1 - 1 / math.e), rel=0.05
    )
    assert len({row.shuffle_key for row in mixture}) == len(mixture)
