"""Test the queries and pipeline against brute-force references, on synthetic and empty corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martspark.llm import queries, sql
from martspark.llm.token_files import read_tokens
from tests.llm import brute_force, corpus
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_multiset,
    connect_duckdb,
)

DOCS = corpus.numbered(corpus.generate_texts())
BENCHMARK_ITEMS = [
    *((item_id, DOCS[item_id][1][:200].upper()) for item_id in (2, 10, 100)),
    (10, DOCS[10][1][:200]),
    (11, DOCS[10][1][50:300]),
    (12, "two-words"),
    (13, "A a a"),
    (14, " ".join(DOCS[30][1].split()[:5])),
    (15, corpus.generate_prose(random.Random(9), 40)),
    (None, "one"),
    (16, None),
    (17, "?!"),
]
REFERENCE_IMPLEMENTATIONS = {
    queries.suffix_array_dedup: brute_force.suffix_array_dedup,
    queries.quality_rules: brute_force.quality_measurements,
    queries.decontamination: lambda docs: brute_force.decontamination(
        docs, BENCHMARK_ITEMS
    ),
    queries.simhash_dedup: brute_force.simhash_dedup,
    queries.token_output: brute_force.token_output,
    queries.token_counts: brute_force.token_counts,
    queries.substring_dedup: brute_force.substring_dedup,
}

# Column names the operators use internally, added to the input to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row block words score key copy version fingerprint n_words kept rate pos".split()
)


def write_input_tables(path, docs, items):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        **dict.fromkeys(
            ("lang", "source", *CONFLICTING_COLUMN_NAMES), pa.repeat("x", len(docs))
        ),
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, path / "benchmark.parquet")
    return str(path)


def pairs(rows, first="doc_id"):
    return [tuple(row) for row in rows.select(first, "text").collect()]


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(spark, tmp_path, query):
    expected = list(REFERENCE_IMPLEMENTATIONS[query](DOCS))
    result = query(spark, write_input_tables(tmp_path, DOCS, BENCHMARK_ITEMS))
    assert_rows_equal(result.select(result.columns[: len(expected[0])]), *expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.decontamination, sql.DECONTAMINATION_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["decontamination", "substring_dedup"],
)
def test_query_matches_reference_sql_on_sample_data(
    spark, data_folder, query, statement
):
    input_dir = str(data_folder / "sf0.01")
    assert_matches_sql(query(spark, input_dir), connect_duckdb(input_dir), statement)


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.quality_rules,
        queries.token_counts,
        queries.substring_dedup,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert_rows_equal(query(spark, write_input_tables(tmp_path, [], [])))


def test_stages_handle_nulls_and_duplicates_and_preserve_extra_columns(spark, tmp_path):
    rows = [
        (1, "plain words"),
        (1, "plain words"),
        (1, "other"),
        (None, "no id"),
        (2, None),
    ]
    input_dir = write_input_tables(
        tmp_path, [*rows, (3, "one"), (None, "one")], BENCHMARK_ITEMS
    )
    docs_df = queries.read_table(spark, input_dir)
    docs_df = docs_df.unionByName(
        docs_df.select("doc_id").filter("doc_id = 2"), allowMissingColumns=True
    )
    *filter_stages, (_, encode_stage) = corpus_pipeline.STAGES
    results = {
        name: collect_multiset(stage(spark, docs_df, input_dir))
        for name, stage in filter_stages
    }
    assert all(
        set(result) <= set(collect_multiset(docs_df)) for result in results.values()
    )
    assert [results[name].total() for name, _ in filter_stages[:3]] == [6, 3, 6]
    assert encode_stage(spark, docs_df, input_dir).count() == 8


def test_each_stage_processes_previous_stage_output(spark, data_folder, tmp_path):
    input_dir = str(data_folder / "sf0.001")
    stage_dfs = [queries.read_table(spark, input_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], input_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, decontaminated, mixed = map(pairs, stage_dfs[:-1])

    assert set(identified) <= set(raw) and len(identified) >= 0.98 * len(raw)
    component_ids = {
        component for _, _, component in brute_force.simhash_dedup(identified)
    }
    assert sorted(doc_id for doc_id, _ in deduplicated) == sorted(component_ids)
    items = pairs(queries.read_table(spark, input_dir, "benchmark"), "item_id")
    clean_ids = {
        row[0]
        for row in brute_force.decontamination(deduplicated, items)
        if not row[-1]
    }
    assert sorted(doc_id for doc_id, _ in decontaminated) == sorted(clean_ids)
    assert len(decontaminated) < len(deduplicated) < len(identified)
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)

    stream = stage_dfs[-1].orderBy("start").collect()
    actual = sorted((row.doc_id, row.n_tokens, row.ids_crc32) for row in stream)
    assert actual == [
        (doc_id, *rest) for doc_id, _, *rest in brute_force.token_output(mixed)
    ]
    assert all(
        prev.start + prev.n_tokens == curr.start
        for prev, curr in zip(stream, stream[1:])
    )
    assert [row.doc_id for row in stream] != sorted(row.doc_id for row in stream)


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, folder):
        return docs.selectExpr("string(raise_error('stopped by the test')) AS text")

    input_dir = write_input_tables(tmp_path, DOCS[:40], BENCHMARK_ITEMS)
    output_dir = str(tmp_path / "output")
    mix_stage, encode_stage = corpus_pipeline.STAGES[-2:]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [mix_stage, (encode_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(mix_stage[0], failing_stage), encode_stage]
    )
    result = corpus_pipeline.run(spark, input_dir, output_dir)
    tokens_df = read_tokens(spark, f"{output_dir}/token_output/tokens")
    assert collect_multiset(result) == collect_multiset(
        tokens_df, "doc_id", "start", "n_tokens", "crc32(ids)"
    )
    mixed_df = queries.read_table(spark, f"{output_dir}/source_mixing")
    assert (
        collect_multiset(result, "doc_id") == collect_multiset(mixed_df, "doc_id") != {}
    )
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, f"{output_dir}/source_mixing", output_dir)
