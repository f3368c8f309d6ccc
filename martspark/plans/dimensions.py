"""Gold dimensions: date, region, sales rep, and SCD Type 2 customer and product."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.dates import date_key, fiscal_calendar_columns, year_month
from martspark.functions.parsing import strict_date, parse_surrogate_key
from martspark.operators import scd2
from martspark.plans.masters import CUSTOMER_MASTER, PRODUCT_MASTER, MasterDataSpec
from martspark.settings import Settings
from martspark.sources.datasets import REGION, SALES_REP


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD Type 2 dimension. All versions of an entity share one surrogate key."""

    name: str
    id_prefix: str
    master: MasterDataSpec
    created: str

    @property
    def tracking(self) -> scd2.Scd2Config:
        """SCD2 config that tracks every column except the business key and the two dates."""
        key, *non_key_cols = self.master.dataset.columns
        date_cols = (self.created, "updated_date")
        return scd2.Scd2Config(
            key,
            tuple(name for name in non_key_cols if name not in date_cols),
            *date_cols,
        )

    @property
    def surrogate(self) -> Column:
        """Expression that derives the surrogate key from the business key on insert."""
        return parse_surrogate_key(self.tracking.key, self.id_prefix)

    def load(
        self, existing_df: DataFrame | None, snapshot_df: DataFrame, as_of: date
    ) -> DataFrame:
        """Merge ``snapshot_df`` into ``existing_df``, which is None on the initial load."""
        if existing_df is None:
            return self._keyed(scd2.build_initial_versions(snapshot_df, self.tracking))
        return self._keyed(
            scd2.apply_snapshot(existing_df, snapshot_df, self.tracking, as_of)
        )

    def from_feeds(self, bronze: DataFrame, as_of: date) -> DataFrame:
        """Build the dimension from the master data and its change feed in a single shuffle.

        Equivalent to a ``load`` of the master data followed by one with the change feed applied.
        """
        before_after_df = self.master.before_and_after_updates(bronze)
        return self._keyed(
            scd2.build_versions_from_pairs(before_after_df, self.tracking, as_of)
        )

    def pending_changes(self, bronze: DataFrame) -> DataFrame:
        """Return the inserts and updates that the change feed makes to the master data."""
        return scd2.detect_changes(
            self.master.before_and_after_updates(bronze), self.tracking
        )

    def _keyed(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.select(self.surrogate.alias(f"{self.name}_key"), "*")


CUSTOMER_DIMENSION = VersionedDimension(
    "customer", "C", CUSTOMER_MASTER, "created_date"
)
PRODUCT_DIMENSION = VersionedDimension("product", "P", PRODUCT_MASTER, "effective_date")


def get_current_versions(versions_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the current versions. Keys are unique, so joins cannot fan out."""
    return versions_df.filter("is_current").selectExpr(*columns)


def customer_history(bronze: DataFrame) -> DataFrame:
    """Rebuild the full customer history from dated records, including versions between loads."""
    record_date = F.coalesce(strict_date("updated_date"), strict_date("created_date"))
    dated_df = bronze.withColumn("record_day", record_date).filter(
        "record_day IS NOT NULL"
    )
    return scd2.replay_history(
        CUSTOMER_MASTER.best_of_day(dated_df), CUSTOMER_DIMENSION.tracking
    )


def dim_region(regions_df: DataFrame) -> DataFrame:
    """Build the region dimension with its surrogate key."""
    return regions_df.select(
        parse_surrogate_key("region_id", "R").alias("region_key"), *REGION.columns
    )


def dim_sales_rep(sales_reps_df: DataFrame) -> DataFrame:
    """Build the sales rep dimension with its surrogate key and a parsed hire date."""
    surrogate_key = parse_surrogate_key("sales_rep_id", "SR").alias("sales_rep_key")
    return sales_reps_df.select(surrogate_key, *SALES_REP.columns).withColumn(
        "hire_date", strict_date("hire_date")
    )


def build_dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension: one row per day, with ISO week, ISO weekday and fiscal columns."""
    num_days = (settings.calendar_end - settings.calendar_start).days + 1
    date_col = "calendar_date"
    dates_df = spark.range(num_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{settings.calendar_start}', int(id)) AS {date_col}"
    )
    return dates_df.select(date_key(date_col).alias("date_key"), date_col).withColumns(
        {
            "day": F.dayofmonth(date_col),
            "day_name": F.date_format(date_col, "EEEE"),
            "day_of_week": F.weekday(date_col) + 1,
            "week": F.weekofyear(date_col),
            "month": F.month(date_col),
            "month_name": F.date_format(date_col, "MMMM"),
            "quarter": F.quarter(date_col),
            "year": F.year(date_col),
            "year_month": year_month(date_col),
            "is_weekend": F.weekday(date_col) >= 5,
            **fiscal_calendar_columns(date_col, settings.fiscal_start_month),
        }
    )
