"""The full sales model as lazy query plans over a folder of Parquet exports."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.operators.joins import EFFECTIVE_START_COL, flag_unknown_keys
from martspark.operators.sieve import may_be_unknown, may_repeat
from martspark.plans import dimensions, marts
from martspark.plans.bronze import (
    fingerprints,
    deduplicate_payloads,
    new_batch_id,
    add_ingestion_metadata,
)
from martspark.plans.fact import (
    select_fact_columns,
    get_matched_lines,
    may_miss_customer,
    with_confirmed_customer,
    with_customer,
    with_unit_cost,
)
from martspark.plans.masters import parse_exchange_rates
from martspark.plans.orders import get_latest_headers
from martspark.plans.transactions import (
    UNKNOWN_PRODUCT,
    LineCleaner,
    build_line_rules,
    normalize,
)
from martspark.runtime import run_concurrently, materialize
from martspark.settings import Settings
from martspark.sources import datasets
from martspark.sources.datasets import Dataset
from martspark.sources.exports import read_export


@dataclass(frozen=True)
class ExportModel:
    """A ``SalesModel`` that persists no tables, for ad hoc queries and warehouse validation.

    Each table matches the warehouse state after two loads: an initial load of the master data,
    then a load that includes the change feeds. Spark sees the full plan from export to result, so
    it can prune unused columns and steps. Line keys are scanned up front to find the few candidate
    lines that may be duplicates or lack a master record. Only those are ranked and joined to the
    customers; all other lines are shuffled at most once, for the unit cost join.

    Attributes:
        first_load_only: Exclude the change feeds and all deliveries after the as-of date.
    """

    spark: SparkSession
    folder: str
    settings: Settings
    first_load_only: bool = False
    batch_id: str = field(default_factory=new_batch_id)

    def at_first_load(self, as_of: date) -> ExportModel:
        """Return the model for an initial load on ``as_of``, without any change feeds."""
        return replace(
            self, settings=replace(self.settings, as_of=as_of), first_load_only=True
        )

    def received(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows of a dataset, including duplicates."""
        df = read_export(self.spark, self.folder, dataset)
        if self.first_load_only and dataset.is_update:
            return df.filter("false")
        if self.first_load_only and dataset.daily:
            return df.filter(f"dt <= DATE '{self.settings.as_of}'")
        return df

    def records(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows of a master dataset or change feed, with an ``_is_update`` flag."""
        return self.received(dataset).selectExpr(
            "*", f"{dataset.is_update} AS _is_update"
        )

    def stamped(self, dataset: Dataset) -> DataFrame:
        """Return bronze rows with duplicates kept, for steps that deduplicate by key anyway."""
        return add_ingestion_metadata(self.received(dataset), dataset, self.batch_id)

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Return the deduplicated rows of a dataset with ingestion metadata."""
        return add_ingestion_metadata(
            deduplicate_payloads(self.received(dataset)), dataset, self.batch_id
        )

    @cached_property
    def bronze_lines(self) -> DataFrame:
        return self.bronze(datasets.TRANSACTION)

    @cached_property
    def customer_feeds(self) -> DataFrame:
        return self.records(datasets.CUSTOMER).union(
            self.records(datasets.CUSTOMER_UPDATE)
        )

    @cached_property
    def product_feeds(self) -> DataFrame:
        return self.records(datasets.PRODUCT).union(
            self.records(datasets.PRODUCT_UPDATE)
        )

    @cached_property
    def rates(self) -> DataFrame:
        return parse_exchange_rates(self.received(datasets.CURRENCY))

    @cached_property
    def orders(self) -> DataFrame:
        return get_latest_headers(self.bronze(datasets.ORDER), self.rates)

    @cached_property
    def cleaner(self) -> LineCleaner:
        return LineCleaner(
            self.customer_feeds, self.product_feeds, self.rates, self.settings
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.lines_with_customer.drop("customer_key", "no_customer_version")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.cleaner.rejected(self._judged)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.CUSTOMER_DIMENSION.from_feeds(
            self.customer_feeds, self.settings.as_of
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.PRODUCT_DIMENSION.from_feeds(
            self.product_feeds, self.settings.as_of
        )

    @cached_property
    def dim_region(self) -> DataFrame:
        return dimensions.dim_region(self.received(datasets.REGION))

    @cached_property
    def dim_sales_rep(self) -> DataFrame:
        return dimensions.dim_sales_rep(self.received(datasets.SALES_REP))

    @cached_property
    def lines_with_customer(self) -> DataFrame:
        return self._cleaned(self._doubtful)

    @cached_property
    def sales(self) -> DataFrame:
        return get_matched_lines(self.lines_with_customer, self)

    @cached_property
    def fact(self) -> DataFrame:
        # Materialize the candidate lines so a fact query scans and joins each export only once.
        lines = get_matched_lines(self._cleaned(materialize(self._doubtful)), self)
        return select_fact_columns(with_unit_cost(lines, self.dim_product))

    @cached_property
    def customer_months(self) -> DataFrame:
        return marts.customer_months(self.sales, "transaction_date", "net_sales")

    @cached_property
    def customer_totals(self) -> DataFrame:
        return marts.lifetime_revenue(self.sales, self.settings)

    @cached_property
    def _customer_starts(self) -> DataFrame:
        # Lines need only these columns. Using the full dimension would shuffle whole records
        # on every use.
        return materialize(
            self.dim_customer.select("customer_id", "customer_key", EFFECTIVE_START_COL)
        )

    @cached_property
    def _in_doubt(self) -> Column:
        lines = normalize(self.stamped(datasets.TRANSACTION), self.settings)
        maybe_duplicate, maybe_unknown_product, maybe_unmatched_customer = (
            run_concurrently(
                self.spark,
                partial(may_repeat, lines, datasets.TRANSACTION.key),
                partial(may_be_unknown, lines, self.product_feeds, "product_id"),
                partial(may_miss_customer, lines, self._customer_starts),
            )
        )
        return maybe_duplicate | maybe_unknown_product | maybe_unmatched_customer

    @cached_property
    def _doubtful(self) -> DataFrame:
        lines = self.received(datasets.TRANSACTION).filter(self._in_doubt)
        return flag_unknown_keys(
            lines, self.product_feeds, "product_id", UNKNOWN_PRODUCT
        )

    @cached_property
    def _judged(self) -> DataFrame:
        return self.cleaner.judge(self.stamped(datasets.TRANSACTION))

    def _cleaned(self, candidates: DataFrame) -> DataFrame:
        """Return the clean lines with customer keys, from both ``candidates`` and all other lines.

        A dimension contains every ID in its master data, so the customer key lookup also serves
        as the referential integrity check.
        """
        hash_columns = fingerprints(
            candidates.drop(UNKNOWN_PRODUCT), datasets.TRANSACTION.columns
        )
        with_metadata = add_ingestion_metadata(
            candidates, datasets.TRANSACTION, self.batch_id
        ).withColumns(hash_columns)
        candidate_lines = normalize(
            with_metadata, self.settings, also=(UNKNOWN_PRODUCT,)
        )
        unique_lines = normalize(
            self.stamped(datasets.TRANSACTION).filter(~self._in_doubt), self.settings
        )
        # The explode blocks predicate pushdown. Without it, each rule would re-parse its field.
        unique_lines = unique_lines.withColumn(
            UNKNOWN_PRODUCT, F.explode(F.array(F.lit(False)))
        )
        apply_rules = build_line_rules(self.settings).judge
        return self.cleaner.accepted(
            apply_rules(with_customer(candidate_lines, self._customer_starts)),
            unrivalled=apply_rules(with_confirmed_customer(unique_lines)),
        )
