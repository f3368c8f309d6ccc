"""Order lines from bronze to silver: normalize, validate, then accept or quarantine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.hashing import record_hash_from_exprs, content_key_from_exprs
from martspark.functions.parsing import decimal_number, strict_date
from martspark.functions.text import normalize_code, format_sql_list, map_code_values
from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import flag_unknown_keys
from martspark.operators.rules import Rule, RuleSet, get_invalid_rows, get_valid_rows
from martspark.operators.sieve import may_be_unknown, may_repeat
from martspark.plans.bronze import (
    EARLIEST_DELIVERY_RANK,
    IDENTITY_COLUMNS,
    METADATA_COLUMNS,
)
from martspark.plans.masters import convert_to_usd, usd_amount_columns
from martspark.runtime import run_concurrently
from martspark.settings import Settings
from martspark.sources.datasets import TRANSACTION
from martspark.sources.fields import RESCUED_DATA_COLUMN

NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "discount",
    "tax",
    "gross_amount",
    "net_amount",
)

# Maps each silver USD column to its source column in the transaction currency.
USD_AMOUNTS = {
    "net_sales_usd": "net_amount",
    "gross_amount_usd": "gross_amount",
    "discount_usd": "discount",
    "tax_usd": "tax",
}

# Maps each accepted normalized status to the value stored in silver.
STATUS_MAPPING = {"COMPLETED": "Completed", "RETURNED": "Returned"}

# Flags from the master data joins, which rules can reference alongside the line's own columns.
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"

# Normalization overwrites these columns, so their raw strings are preserved in separate columns.
_NORMALIZED_COLUMNS = (
    "transaction_date",
    *NUMERIC_COLUMNS,
    "currency",
    "transaction_status",
)
_RAW_COLUMN_NAMES = {
    name: f"_raw_{name}" if name in _NORMALIZED_COLUMNS else name
    for name in TRANSACTION.columns
}

# Deduplication keeps the earliest delivered valid line per id; raw values break ties.
LINE_RANK = (
    EARLIEST_DELIVERY_RANK,
    *(_RAW_COLUMN_NAMES[name] for name in TRANSACTION.columns[1:]),
)

# Silver stores a raw string only where it differs from the normalized value cast to string.
_RAW_VALUE_EXPRS = {
    name: (
        f"coalesce({raw_col}, string({name}))" if name in _NORMALIZED_COLUMNS else name
    )
    for name, raw_col in _RAW_COLUMN_NAMES.items()
}
SILVER_RANK = (
    EARLIEST_DELIVERY_RANK,
    *(_RAW_VALUE_EXPRS[name] for name in TRANSACTION.columns[1:]),
)


def build_line_rules(settings: Settings) -> RuleSet:
    """Build the standard and configured data quality rules, which run on normalized lines."""

    def not_null_rule(rule_id: str, column: str) -> Rule:
        return Rule(
            rule_id, "completeness", f"{column} is present", f"{column} IS NULL"
        )

    def non_negative_rule(rule_id: str, column: str) -> Rule:
        return Rule(rule_id, "validity", f"{column} is not negative", f"{column} < 0")

    def accepted_values_rule(
        rule_id: str, column: str, values: tuple[str, ...]
    ) -> Rule:
        values_sql = format_sql_list(values)
        failure_condition = f"({column} IN ({values_sql})) IS NOT TRUE"
        return Rule(
            rule_id, "domain", f"{column} is one of {values_sql}", failure_condition
        )

    def foreign_key_rule(rule_id: str, column: str, unknown_flag_col: str) -> Rule:
        description = f"{column} is in the master data"
        return Rule(
            rule_id,
            "referential_integrity",
            description,
            unknown_flag_col,
            curable=True,
        )

    is_future_dated = f"transaction_date > DATE '{settings.as_of}'"
    return RuleSet(
        [
            not_null_rule("DQ_001", "transaction_id"),
            not_null_rule("DQ_002", "customer_id"),
            not_null_rule("DQ_003", "product_id"),
            not_null_rule("DQ_004", "transaction_date"),
            not_null_rule("DQ_005", "net_amount"),
            non_negative_rule("DQ_006", "quantity"),
            non_negative_rule("DQ_007", "net_amount"),
            Rule(
                "DQ_008",
                "validity",
                "the sale is not in the future",
                is_future_dated,
                curable=True,
            ),
            accepted_values_rule("DQ_009", "currency", settings.currencies),
            accepted_values_rule("DQ_010", "transaction_status", tuple(STATUS_MAPPING)),
            foreign_key_rule("DQ_011", "product_id", UNKNOWN_PRODUCT),
            foreign_key_rule("DQ_012", "customer_id", UNKNOWN_CUSTOMER),
            *settings.extra_rules,
        ]
    )


def normalize(
    bronze_df: DataFrame, settings: Settings, also: tuple[str, ...] = ()
) -> DataFrame:
    """Parse dates and numbers and normalize codes. Unparseable values become null.

    ``also`` lists additional columns to pass through.
    """
    rescued_expr = (
        RESCUED_DATA_COLUMN
        if RESCUED_DATA_COLUMN in bronze_df.columns
        else "cast(NULL AS string)"
    )
    projected_df = bronze_df.selectExpr(
        *TRANSACTION.columns,
        "dt",
        *METADATA_COLUMNS,
        *also,
        f"{rescued_expr} AS {RESCUED_DATA_COLUMN}",
        *(f"{name} AS {_RAW_COLUMN_NAMES[name]}" for name in _NORMALIZED_COLUMNS),
    )
    status_col = "transaction_status"
    return projected_df.withColumns(
        {
            "transaction_date": strict_date("transaction_date"),
            **{name: decimal_number(name) for name in NUMERIC_COLUMNS},
            "currency": normalize_code("currency", settings.currencies),
            status_col: normalize_code(status_col, STATUS_MAPPING.values()),
        }
    ).withColumn(status_col, map_code_values(status_col, settings.status_synonyms))


def derived_columns() -> dict[str, Column]:
    """Return expressions for a silver line's derived columns: USD amounts and record hash."""
    return {
        **usd_amount_columns(USD_AMOUNTS),
        "_record_hash": record_hash_from_exprs(_RAW_VALUE_EXPRS.values()),
    }


def default_columns() -> dict[str, Column]:
    """Return the default content key, for silver lines whose bronze row had no extra values."""
    return {"_content_key": content_key_from_exprs(_RAW_VALUE_EXPRS)}


@dataclass(frozen=True)
class LineCleaner:
    """Bronze-to-silver transformations, bound to the master data and settings they depend on."""

    customers: DataFrame
    products: DataFrame
    rates: DataFrame
    settings: Settings

    def judge(self, bronze_df: DataFrame) -> DataFrame:
        """Normalize and validate every line, adding ``is_valid`` and ``error_reason``."""
        return self.check(normalize(bronze_df, self.settings))

    def check(self, lines_df: DataFrame) -> DataFrame:
        """Validate already normalized lines, adding ``is_valid`` and ``error_reason``."""
        lines_df = flag_unknown_keys(
            lines_df, self.products, "product_id", UNKNOWN_PRODUCT
        )
        lines_df = flag_unknown_keys(
            lines_df, self.customers, "customer_id", UNKNOWN_CUSTOMER
        )
        return build_line_rules(self.settings).judge(lines_df)

    def accepted(
        self, checked_df: DataFrame, unrivalled: DataFrame | None = None
    ) -> DataFrame:
        """Return silver rows: valid lines, deduplicated by id and converted to USD.

        ``unrivalled`` holds additional checked lines with unique ids, which skip deduplication.
        """
        deduplicated_df = deduplicate_by_rank(
            get_valid_rows(checked_df), [TRANSACTION.key], LINE_RANK
        )
        if unrivalled is not None:
            deduplicated_df = deduplicated_df.unionByName(get_valid_rows(unrivalled))
        return self._as_silver(deduplicated_df)

    def rejected(self, checked_df: DataFrame) -> DataFrame:
        """Return quarantine rows: distinct invalid payloads as JSON, with errors and lineage.

        ``provisional`` flags rows whose result can change with a later as-of date or master data.
        """
        deduplicated_df = deduplicate_by_rank(
            get_invalid_rows(checked_df),
            IDENTITY_COLUMNS,
            [EARLIEST_DELIVERY_RANK, "_source_file"],
        )
        record_fields = ", ".join(
            f"{raw_col} AS {name}" for name, raw_col in _RAW_COLUMN_NAMES.items()
        )
        return deduplicated_df.selectExpr(
            "transaction_id",
            "dt",
            *IDENTITY_COLUMNS,
            "error_reason",
            f"to_json(struct({record_fields}, {RESCUED_DATA_COLUMN})) AS record_data",
            "_source_system AS source_system",
            "_source_file AS source_file",
            "_batch_id AS batch_id",
            "_ingestion_timestamp AS ingestion_timestamp",
        ).withColumn(
            "provisional",
            build_line_rules(self.settings).curable().any_in("error_reason"),
        )

    def sort_out(self, bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split bronze lines into ``accepted`` and ``rejected`` rows with minimal shuffling.

        Key-only prefilters find the lines that may have a duplicate id or no master record. Only
        those are joined and ranked; the rest are validated by the same rules without a shuffle.
        """
        maybe_duplicate, maybe_unknown_product, maybe_unknown_customer = (
            run_concurrently(
                bronze_df.sparkSession,
                partial(may_repeat, bronze_df, TRANSACTION.key),
                partial(may_be_unknown, bronze_df, self.products, "product_id"),
                partial(may_be_unknown, bronze_df, self.customers, "customer_id"),
            )
        )
        needs_full_check = (
            maybe_duplicate | maybe_unknown_product | maybe_unknown_customer
        )
        full_check_df = self.judge(bronze_df.filter(needs_full_check))
        flags = dict.fromkeys((UNKNOWN_PRODUCT, UNKNOWN_CUSTOMER), F.lit(False))
        known_keys_df = normalize(
            bronze_df.filter(~needs_full_check), self.settings
        ).withColumns(flags)
        fast_path_df = build_line_rules(self.settings).judge(known_keys_df)
        return self.accepted(full_check_df, fast_path_df), self.rejected(
            full_check_df.unionByName(fast_path_df)
        )

    def _as_silver(self, deduplicated_df: DataFrame) -> DataFrame:
        lines_df = deduplicated_df.drop(UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT)
        status = map_code_values("transaction_status", STATUS_MAPPING.items())
        lines_df = convert_to_usd(lines_df, self.rates, **USD_AMOUNTS).withColumn(
            "transaction_status", status
        )
        normalized_strings = {
            _RAW_COLUMN_NAMES[name]: F.col(name).cast("string")
            for name in _NORMALIZED_COLUMNS
        }
        return lines_df.withColumns(
            {
                raw_col: F.nullif(raw_col, normalized)
                for raw_col, normalized in normalized_strings.items()
            }
        )


def restore_bronze_rows(quarantine_df: DataFrame) -> DataFrame:
    """Reconstruct the original bronze rows from quarantine rows."""
    record_expr = f"from_json(record_data, '{TRANSACTION.schema}, {RESCUED_DATA_COLUMN} string') AS record"
    return quarantine_df.selectExpr("*", record_expr).selectExpr(
        *(f"record.{name}" for name in (*TRANSACTION.columns, RESCUED_DATA_COLUMN)),
        "dt",
        *IDENTITY_COLUMNS,
        "source_system AS _source_system",
        "source_file AS _source_file",
        "batch_id AS _batch_id",
        "ingestion_timestamp AS _ingestion_timestamp",
    )
