"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest

from martspark import Settings
from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import flag_unknown_keys, lookup_join
from martspark.plans.views import ExportModel
from martspark.reports.revenue import revenue_by_region, revenue_trend
from martspark.runtime import materialize, measured, get_shared_dir
from tests import shop
from tests.support import get_final_plan, collect_scan_metrics


@pytest.fixture
def no_broadcast(spark):
    """Return a session with automatic broadcast joins disabled and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture
def large_model(no_broadcast, tmp_path):
    return ExportModel(
        no_broadcast, shop.write_exports(tmp_path), Settings(shop.SECOND_LOAD)
    )


def create_skewed_df(session, hot_key):
    """Create a DataFrame in which a third of the rows have the key ``hot_key``."""
    df = session.range(90_000, numPartitions=8)
    return df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k", "sha2(string(id), 512) AS payload"
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(no_broadcast, hot):
    master_df = no_broadcast.range(50_000).selectExpr("id DIV 2 AS k")
    flagged_df = flag_unknown_keys(
        create_skewed_df(no_broadcast, hot), master_df, "k", "unknown"
    )
    assert "skew=true" in get_final_plan(
        flagged_df.groupBy("k", "unknown").agg({"payload": "max"})
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        deduplicate_by_rank(create_skewed_df(spark, "7"), ["k"], ["payload"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_key_set_with_known_size_is_broadcast_without_shuffle(spark):
    df = create_skewed_df(spark, "7")
    with measured(
        spark.range(5_000_000).filter("id % 1000000 = 7").toDF("k")
    ) as keys_df:
        plan = get_final_plan(lookup_join(df, keys_df, "k", "left_semi"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_fact_plan_has_no_forced_broadcast_or_python_udfs(large_model):
    plan = get_final_plan(large_model.fact)
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert operator not in plan
    assert re.search(r"WindowGroupLimit.*transaction_id.*Partial", plan)


def test_fact_plan_shuffles_by_transaction_id_once(large_model):
    plan = get_final_plan(large_model.fact)
    assert len(re.findall(r"Exchange hashpartitioning.*transaction_id", plan)) == 1


def test_date_and_customer_filters_prune_fact_scan(spark, warehouse):
    key_exprs = (
        "int(20260101 + id % 5) AS date_key",
        "id DIV 500 AS customer_key",
        "id AS sales_key",
    )
    fact_df = (
        warehouse["gold_fact_sales"]
        .replace(spark.range(1_000_000).selectExpr(*key_exprs))
        .read()
    )
    total_files, _ = collect_scan_metrics(fact_df.filter("sales_key = 0"))
    assert (
        collect_scan_metrics(fact_df.filter("date_key = 20260105 AND sales_key = 4"))[0]
        <= total_files / 4
    )
    assert collect_scan_metrics(fact_df.filter("customer_key = 77"))[1] <= 1_000_000 / 4


def test_report_scans_transactions_once_and_joins_each_master_table_once(large_model):
    plan = get_final_plan(revenue_trend(large_model))
    assert len(re.findall(r"FileScan parquet \[transaction_id", plan)) == 1
    assert plan.count("SortMergeJoin") == 5


def test_report_prunes_unused_columns(large_model):
    plan = get_final_plan(revenue_by_region(large_model))
    assert "sha2" not in plan and "try_cast(tax" not in plan
    assert set(re.findall(r"ReadSchema: struct<product_id(.*)", plan)) == {":string>"}


def test_materialize_uses_configured_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
