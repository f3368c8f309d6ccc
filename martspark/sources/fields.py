"""Parse records whose schema is not known in advance and map their fields to named columns.

A record is a row with the parallel arrays ``names`` and ``values``. A malformed line has null
values and its raw text in ``_rescued_data``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.text import quoted, format_sql_list, sql_text

RESCUED_DATA_COLUMN = "_rescued_data"
RESCUED_VALUES_COLUMN = "_rescued_values"
UNMAPPED_FIELDS_COLUMN = "_unplaced_fields"

# Metadata columns that the library adds alongside a record's fields.
RESERVED_COLUMNS = (
    *(
        RESCUED_DATA_COLUMN,
        RESCUED_VALUES_COLUMN,
        UNMAPPED_FIELDS_COLUMN,
        "dt",
        "_source_file",
        "_source_system",
        "_delivered_at",
    ),
    *(
        "_batch_id",
        "_batch_number",
        "_ingestion_timestamp",
        "_record_hash",
        "_content_key",
    ),
    *("_is_update", "_hash", "_key", "_line_id"),
)

# Possessive quantifiers keep the regex engine from recursing once per character of a long field.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = f'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:]++|.'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def split_csv_fields(record_col: str) -> Column:
    """Split a CSV record (quotes escaped by doubling) into fields; null if quoting is malformed."""
    fields_expr = (
        f"regexp_extract_all(concat({record_col}, ','), r'({CSV_FIELD_PATTERN}),')"
    )
    unquote_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return F.expr(
        rf"""CASE WHEN NOT contains({record_col}, '"') THEN split({record_col}, ',')
                  WHEN {record_col} RLIKE r'^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z'
                  THEN transform({fields_expr}, field -> if(startswith(field, '"'), {unquote_expr}, field))
             END"""
    )


def parse_csv_records(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with its parsed CSV ``values``. ``df`` must already have ``names``.

    Text with malformed quoting, or a field count that differs from the header's, goes to
    ``_rescued_data``.
    """
    matches_header = "(array_size(values) = array_size(names)) IS TRUE"
    return df.withColumn("values", split_csv_fields(text_col)).selectExpr(
        f"* EXCEPT ({text_col}, values)",
        f"if({matches_header}, values, NULL) AS values",
        f"if({matches_header}, NULL, {text_col}) AS {RESCUED_DATA_COLUMN}",
    )


def parse_json_records(df: DataFrame, line_col: str) -> DataFrame:
    """Replace ``line_col`` with the ``names`` and ``values`` of its JSON object; skip blank lines.

    Strings are unescaped, and other values are kept verbatim. Spark's parser would convert numbers
    to doubles and ignore text after the object, so it is only used to validate the syntax. Keys are
    listed in reverse order, so the last occurrence of a duplicate key takes precedence.
    """
    parsed_expr = f"from_json({line_col}, 'map<string,string>', {_STRICT_JSON_OPTIONS})"
    is_valid = rf"{line_col} RLIKE r'^\s*\{{' AND {parsed_expr} IS NOT NULL"
    decode_expr = """CASE WHEN startswith(part, '"') THEN from_json('[' || part || ']', 'array<string>')[0]
                   WHEN part != 'null' THEN part END"""
    parts_expr = f"if({is_valid}, reverse(transform({_json_members_expr(line_col)}, part -> {decode_expr})), NULL)"
    return (
        df.filter(f"trim({line_col}) != ''")
        .selectExpr("*", f"{parts_expr} AS _parts")
        .selectExpr(
            f"* EXCEPT ({line_col}, _parts)",
            "filter(_parts, (part, place) -> place % 2 = 1) AS names",
            "filter(_parts, (part, place) -> place % 2 = 0) AS values",
            f"if(_parts IS NULL, {line_col}, NULL) AS {RESCUED_DATA_COLUMN}",
        )
    )


def _json_members_expr(line_col: str) -> str:
    """Build SQL for an object's alternating raw keys and values; null if it has trailing text."""
    whitespace = r"' \t\r\n'"
    depth_delta = "CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END"
    is_delimiter = "seen.depth = 0 OR seen.depth = 1 AND token IN (',', ':', '}')"
    return f"""aggregate(
        regexp_extract_all(btrim({line_col}, {whitespace}), r'{_JSON_TOKEN_PATTERN}', 0),
        struct(0 AS depth, 0 AS outside, '' AS part, array('') AS parts),
        (seen, token) -> struct(
            seen.depth + {depth_delta} AS depth,
            seen.outside + int(seen.depth <= 0) AS outside,
            if({is_delimiter}, '', seen.part || token) AS part,
            if({is_delimiter}, seen.parts || array(btrim(seen.part, {whitespace})), seen.parts) AS parts),
        seen -> if(seen.outside = 1, array_remove(seen.parts, ''), NULL))"""


def filter_valid_column_names(
    names: Iterable[str], existing_columns: Iterable[str] = ()
) -> list[str]:
    """Return the ``names`` that can be added to a table with ``existing_columns``.

    A name is valid if it is non-empty and does not collide with another column. Column names are
    case-insensitive, so the first of any names that differ only in case is kept.
    """
    names_by_lowercase = dict.fromkeys(
        name.lower() for name in ("", *RESERVED_COLUMNS, *existing_columns)
    )
    for name in names:
        names_by_lowercase.setdefault(name.lower(), name)
    return [name for name in names_by_lowercase.values() if name]


def discover_new_columns(
    records_df: DataFrame, existing_columns: Sequence[str]
) -> list[str]:
    """Return the records' distinct field names that pass ``filter_valid_column_names``, sorted."""
    name_rows = records_df.selectExpr("explode(names)").distinct().collect()
    return filter_valid_column_names(
        sorted(row[0] for row in name_rows), existing_columns
    )


def add_column_positions(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the index of each of ``columns`` in ``names``, for use by ``map_fields_to_columns``.

    When many records share a header, call this on the headers before joining them to the records.
    """
    position_exprs = ", ".join(
        f"int(array_position(names, {sql_text(name)})) - 1" for name in columns
    )
    has_extra_fields = (
        f"array_size(array_except(names, array({format_sql_list(columns)}))) > 0"
    )
    return headers_df.selectExpr(
        "*", f"array({position_exprs}) AS _places", f"{has_extra_fields} AS _surplus"
    )


def map_fields_to_columns(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each field to the column with its exact name, using the first value for duplicate names.

    Requires the output of ``add_column_positions``. Fields that match no column are preserved as
    JSON in ``_unplaced_fields``.
    """
    unmapped_expr = f"filter(arrays_zip(names, values), f -> f.names NOT IN ({format_sql_list(columns)}))"
    return records_df.selectExpr(
        "* EXCEPT (names, values, _places, _surplus)",
        *(
            f"get(values, _places[{index}]) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
        f"if(_surplus, to_json({unmapped_expr}), NULL) AS {UNMAPPED_FIELDS_COLUMN}",
    )


def blanks_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null in ``columns``."""
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in columns}
    )
