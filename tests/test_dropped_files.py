"""Test landing file parsing against Python's CSV and JSON parsers. Malformed data is synthetic."""

import csv
import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from martspark.queries import landing
from martspark.sources.datasets import TRANSACTION
from tests.support import assert_rows_equal

FILES_SCHEMA = "file_path string, landed_at timestamp_ntz, content string"
MONDAY = datetime(2026, 1, 5)
TUESDAY = datetime(2026, 1, 6)

MALFORMED_CSV_LINES = ['"open,b,c', '"a"b,c,d', 'a"b,c,d']
EDGE_CASE_FILES = {
    "transactions/odd/quotes.csv": "\r\n".join(
        [
            "",
            'tax,"currency",tax',
            '"a,""b""", c ,d',
            '"",,',
            '"""",x,"\r"',
            " ",
            *MALFORMED_CSV_LINES,
        ]
    ),
    "transactions/odd/case.csv": "Tax,unheard_of,promo_note\n1,2,"
    + "long " * 9000
    + "\n1,2",
    "transactions/odd/.hidden.csv": "tax\n1",
    "erp/region/odd.json": "\n".join(
        [
            '{"region_id": "a", "region_id": "b", "Depot": "x", "area_code": 44, "state": null}',
            '{"depot": {"at":[1,true]}, "state": "", "country": "\\u00e9\\n"}',
            '{"depot": 1.50, "area_code": 1e3, "state": 12345678.90}',
            '{"country": [0.10, {"a": "}"}]}',
            '\t{ "depot" : "null" , "state":"a\\\\", "country": "\\",:{[", "territory" : false } ',
            '{"region_id":"R4"},null] junk',
            '{"region_id": "a"}}',
            "{}",
            "   ",
            '{"region_id": "cut',
            '{"region_id": "a"} tail',
            '{"region_id": "a"},{"region_id": "b"}',
            "{'region_id': 'a'}",
            '[{"region_id": "a"}]',
            "null",
        ]
    ),
}


@pytest.fixture(scope="module")
def folder(data_folder, tmp_path_factory):
    sample_files = pq.read_table(data_folder / "sf0.01" / "landing_files.parquet")
    edge_cases = [
        {"file_path": p, "landed_at": MONDAY, "content": c}
        for p, c in EDGE_CASE_FILES.items()
    ]
    path = tmp_path_factory.mktemp("dropped")
    all_files = pa.concat_tables(
        [sample_files, pa.Table.from_pylist(edge_cases, sample_files.schema)]
    )
    pq.write_table(all_files, path / "landing_files.parquet")
    return path


def iter_data_files(folder, prefix):
    for file in pq.read_table(folder / "landing_files.parquet").to_pylist():
        path = file["file_path"]
        if path.startswith(prefix) and not path.rpartition("/")[2].startswith(
            ("_", ".")
        ):
            yield path, list(
                filter(None, file["content"].replace("\r\n", "\n").split("\n"))
            )


def parse_csv_values(header, line, columns):
    try:
        names, values = csv.reader([header, line], strict=True)
    except csv.Error:
        return None
    if len(names) != len(values) or line in MALFORMED_CSV_LINES:
        return None
    return [
        values[names.index(name)] or None if name in names else None for name in columns
    ]


def parse_json_values(line, columns):
    try:
        record = json.loads(line)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    tokens, remaining = [], line.strip()[1:-1]
    while remaining := remaining.lstrip(" \t,:"):
        value, end = json.JSONDecoder().raw_decode(remaining)
        tokens.append(
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:]
    return list(map(dict(zip(tokens[::2], tokens[1::2])).get, columns))


def make_expected_row(path, line, values, columns):
    return (path, *values, None) if values else (path, *[None] * len(columns), line)


def test_csv_columns_are_matched_by_header_name(spark, folder):
    result = landing.csv_schema_drift(spark, str(folder))
    columns = result.columns[1:-1]
    expected = [
        make_expected_row(
            path, line, parse_csv_values(lines[0], line, columns), columns
        )
        for path, lines in iter_data_files(folder, "transactions/")
        for line in lines[1:]
    ]
    assert_rows_equal(result, *expected)


def test_json_lines_are_parsed_as_single_objects_or_rescued(spark, folder):
    result = landing.json_lines_scan(spark, str(folder))
    columns = result.columns[1:-1]
    expected = [
        make_expected_row(path, line, parse_json_values(line, columns), columns)
        for path, lines in iter_data_files(folder, "erp/region/")
        for line in lines
        if line.strip(" ")
    ]
    assert_rows_equal(result, *expected)


def test_infers_column_types_of_sample_files(spark, data_folder):
    types_df = landing.bronze_type_inference(spark, str(data_folder / "sf0.01"))
    transaction_types_df = types_df.filter("dataset = 'transaction'")
    actual = dict(transaction_types_df.select("column_name", "data_type").collect())
    expected = {
        "order_id": "bigint",
        "transaction_date": "date",
        "net_amount": "double",
    }
    assert (expected | {"currency": "string"}).items() <= actual.items()
