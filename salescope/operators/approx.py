"""Approximate statistics for fast overviews.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary;
both are mergeable partial aggregates, so a county or store holding a large
share of the lines is summarised in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.reports import known

# Relative standard deviation for HyperLogLog++; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the group's lines.
QUANTILE_ACCURACY = 10_000


def approx_market_summary(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact line count and estimated distinct stores, items, vendors, categories and counties."""
    def est(col: str):
        return F.approx_count_distinct(col, rsd).cast("double")

    return sales.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        est("store_number").alias("unique_stores"),
        est("item_number").alias("unique_items"),
        est("vendor_name").alias("unique_vendors"),
        est("category_name").alias("unique_categories"),
        est("county").alias("unique_counties"),
    )


def approx_sale_quantiles(
    sales: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per known county: approximate sale quantiles (values of the data) and exact line count."""
    q = F.percentile_approx(F.col("sale_dollars").cast("double"), list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (
        sales.where(known("county") & F.col("sale_dollars").isNotNull())
        .groupBy("county")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("lines"))
        .select("county", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "lines")
    )


def heavy_items(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of all lines, with their share.

    Counting per item is a partial aggregate whose output is bounded by the number
    of items; the total line count is the sum of those counts, taken by a scalar
    subquery over the same aggregate (its shuffle is reused, not recomputed).
    """
    per_item = sales.groupBy("item_number").agg(F.count(F.lit(1)).alias("_n"))
    total = per_item.select(F.sum("_n")).scalar()
    return per_item.select("item_number", (F.col("_n") / total).alias("est_share")).where(
        F.col("est_share") >= min_share
    )
