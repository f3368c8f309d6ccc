"""Silver master data: customers, products and exchange rates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents
from martspark.functions.parsing import decimal_number, strict_date
from martspark.functions.text import title_label, trimmed, upper_label
from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import lookup_join
from martspark.sources.datasets import CURRENCY, CUSTOMER, PRODUCT, Dataset


@dataclass(frozen=True)
class MasterDataSpec:
    """Deduplication and column cleaning rules for a master dataset.

    The record with the latest ``updated_date`` is kept. Ties prefer the change feed over the master
    data, then fall back to the raw values. Records are selected as the max of a struct, which Spark
    partially aggregates before the shuffle, and only the selected records are cleaned.
    """

    dataset: Dataset
    cleaners: Mapping[str, Callable[[str], Column]]

    def latest(self, bronze_df: DataFrame) -> DataFrame:
        """Return the latest record for each key."""
        return self._winners(
            self._ranked(bronze_df, strict_date("updated_date")), self.dataset.key
        )

    def best_of_day(self, bronze_df: DataFrame) -> DataFrame:
        """Deduplicate by key and ``record_day``, a column that ``bronze_df`` must contain."""
        ranked_df = self._ranked(bronze_df, F.col("record_day"))
        return self._winners(ranked_df, self.dataset.key, "record_day")

    def before_and_after_updates(self, bronze_df: DataFrame) -> DataFrame:
        """Return each key's latest record as two structs, ``before`` and ``after``.

        ``before`` considers only the master data; ``after`` also includes the change feed.
        """
        key = self.dataset.key
        latest_df = (
            self._ranked(bronze_df, strict_date("updated_date"))
            .groupBy(key)
            .agg(
                F.expr("max(if(_is_update, NULL, ranked)) AS before"),
                F.expr("max(if(_is_update, ranked, NULL)) AS update"),
            )
            .selectExpr(key, "before", "greatest(before, update) AS after")
        )
        return latest_df.select(
            key,
            F.when(F.isnotnull("before"), F.struct(self._cleaned("before"))).alias(
                "before"
            ),
            F.struct(self._cleaned("after")).alias("after"),
        )

    def _ranked(self, bronze_df: DataFrame, record_date: Column) -> DataFrame:
        raw_struct = F.expr(f"struct({', '.join(self.dataset.columns[1:])})")
        sort_key = F.struct(
            record_date.alias("day"), "_is_update", raw_struct.alias("raw")
        )
        return bronze_df.filter(f"{self.dataset.key} IS NOT NULL").withColumn(
            "ranked", sort_key
        )

    def _winners(self, ranked_df: DataFrame, *group_cols: str) -> DataFrame:
        latest_df = ranked_df.groupBy(*group_cols).agg(F.expr("max(ranked) AS winner"))
        return latest_df.select(*group_cols, *self._cleaned("winner"))

    def _cleaned(self, struct_col: str) -> list[Column]:
        return [
            self.cleaners.get(name, F.expr)(f"{struct_col}.raw.{name}").alias(name)
            for name in self.dataset.columns[1:]
        ]


CUSTOMER_MASTER = MasterDataSpec(
    CUSTOMER,
    {
        **dict.fromkeys(("customer_name", "country", "state", "city"), trimmed),
        **dict.fromkeys(("customer_type", "customer_segment"), title_label),
        **dict.fromkeys(("created_date", "updated_date"), strict_date),
        "customer_status": upper_label,
    },
)
PRODUCT_MASTER = MasterDataSpec(
    PRODUCT,
    {
        **dict.fromkeys(
            ("product_name", "product_category", "product_subcategory"), trimmed
        ),
        **dict.fromkeys(("unit_price", "cost"), decimal_number),
        **dict.fromkeys(("effective_date", "updated_date"), strict_date),
        "brand": trimmed,
        "product_status": upper_label,
    },
)


def get_latest_delivered_records(
    deliveries_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Keep each key's record from the last modified file, for datasets with no update date."""
    keyed_df = deliveries_df.filter(f"{dataset.key} IS NOT NULL").select(
        *dataset.columns, "_delivered_at"
    )
    return deduplicate_by_rank(
        keyed_df, [dataset.key], ["_delivered_at", *dataset.columns[1:]]
    )


def parse_exchange_rates(currencies_df: DataFrame) -> DataFrame:
    """Parse exchange rates and their dates. Rates are static and apply to sales of any date."""
    return currencies_df.select(
        *CURRENCY.columns[:2],
        decimal_number("exchange_rate_to_usd", places=8).alias("exchange_rate_to_usd"),
        strict_date("effective_date").alias("effective_date"),
    )


def get_rate_corrections(export_df: DataFrame) -> DataFrame:
    """Return each currency's latest positive rate in a later export, breaking ties by max rate."""
    valid_df = parse_exchange_rates(export_df).filter(
        "currency_code IS NOT NULL AND exchange_rate_to_usd > 0"
    )
    rank_cols = ["effective_date", "exchange_rate_to_usd", "currency_name"]
    return deduplicate_by_rank(valid_df, [CURRENCY.key], rank_cols)


def apply_rate_corrections(rates_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert the corrections into the rates by currency, regardless of effective date."""
    return rates_df.join(corrections_df, CURRENCY.key, "left_anti").unionByName(
        corrections_df
    )


def get_known_rates(rates_df: DataFrame) -> DataFrame:
    """Return ``currency`` and ``fx_rate`` for the currencies with a non-null rate."""
    fx_rates_df = rates_df.selectExpr(
        "currency_code AS currency", "exchange_rate_to_usd AS fx_rate"
    )
    return fx_rates_df.filter("fx_rate IS NOT NULL")


def convert_to_usd(
    rows: DataFrame, rates_df: DataFrame, **amount_cols: str
) -> DataFrame:
    """Add ``fx_rate`` and the USD amounts. The rate defaults to 1 if ``currency`` has none.

    ``amount_cols`` maps each new USD column to the source column to convert.
    """
    with_rate_df = lookup_join(rows, get_known_rates(rates_df), "currency", "left")
    with_rate_df = with_rate_df.withColumn("fx_rate", F.expr("coalesce(fx_rate, 1BD)"))
    return with_rate_df.withColumns(usd_amount_columns(amount_cols))


def usd_amount_columns(amount_cols: Mapping[str, str]) -> dict[str, Column]:
    """Return expressions that convert ``amount_cols`` to USD. Requires an ``fx_rate`` column."""
    return {
        usd_col: round_to_cents(f"{source_col} * fx_rate")
        for usd_col, source_col in amount_cols.items()
    }
