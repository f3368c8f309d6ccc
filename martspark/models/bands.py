"""Customer value bands fitted to the revenue distribution with one-dimensional k-means."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martspark.plans.marts import build_customer_segmentation
from martspark.plans.model import SalesModel
from martspark.runtime import materialize


def value_band_refit(model: SalesModel, max_steps: int = 30) -> DataFrame:
    """Reassign each customer to the band with the nearest mean log revenue until convergence.

    The configured bands are the initial clusters, and an empty band stays empty. Each iteration
    runs one aggregation over the customers and collects only the three band sizes and centroids.
    """
    customers = materialize(
        build_customer_segmentation(model.sales, model).selectExpr(
            "customer_id",
            "lifetime_revenue",
            "customer_segment_value AS initial_band",
            "log1p(greatest(lifetime_revenue, 0)) AS score",
        )
    )
    assignment = F.col("initial_band")
    bands = _compute_band_stats(customers, assignment)
    for _ in range(max_steps if len(bands) > 1 else 0):
        assignment, previous_bands = _assign_nearest_band(bands), bands
        bands = _compute_band_stats(customers, assignment)
        # Bands are contiguous score ranges, so unchanged sizes imply unchanged membership.
        if [(b.name, b.size) for b in bands] == [
            (b.name, b.size) for b in previous_bands
        ]:
            break
    centroid = F.lit(None).cast("double")
    for band in bands:
        centroid = F.when(F.col("fitted_band") == band.name, band.centre).otherwise(
            centroid
        )
    fitted_df = customers.withColumn("fitted_band", assignment)
    return fitted_df.withColumn("band_centre", centroid).drop("score")


def _compute_band_stats(customers: DataFrame, assignment: Column) -> list[Row]:
    band_stats = customers.groupBy(assignment.alias("name")).agg(
        F.expr("count(*) AS size"), F.expr("avg(score) AS centre")
    )
    return sorted(band_stats.collect(), key=lambda band: band.centre)


def _assign_nearest_band(bands: list[Row]) -> Column:
    """Return an expression for the band with the nearest centroid. Ties go to the lower band."""
    nearest_expr = f"'{bands[-1].name}'"
    for lower, upper in reversed(list(pairwise(bands))):
        is_nearer = f"abs(score - {lower.centre!r}D) <= abs(score - {upper.centre!r}D)"
        nearest_expr = f"if({is_nearer}, '{lower.name}', {nearest_expr})"
    return F.expr(nearest_expr)
