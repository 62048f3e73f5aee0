"""Anomaly detection for windowed product revenue.

A promotion scales all traffic, so comparing a window with the product's typical revenue would flag
every product. The model instead learns each product's share of sales and line total distribution, and
scores each window conditional on its topic's sales count in that same window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from topictables.operators.revenue import PRODUCT_WINDOW_KEY, is_sale
from topictables.plans.joins import Lookup, join_lookup
from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics

_PARAMETER_COLUMNS = ["share", "usual_price", "price_variation"]

# Pseudo-count of sales per product, which shrinks rare and new products toward the global estimates.
_PRIOR_SALES = 2

_IQR_PER_STDDEV = 1.349


def fit(orders: DataFrame) -> DataFrame:
    """Estimate each product's `share`, `usual_price` and relative `price_variation`.

    The row with a null product ID is the fallback for unseen products. Price statistics use
    quartiles, so they are robust to outliers without dropping any sales.
    """
    grouped = orders.filter(is_sale()).rollup("product_id")
    quartiles = grouped.agg(
        count("*").alias("n"),
        percentile_approx("price", [0.25, 0.5, 0.75], 1000).alias("q"),
    )
    price = greatest(expr("q[0] / 4 + q[1] / 2 + q[2] / 4"), expr("q[0]"))
    variation = expr("q[2] - q[0]") / _IQR_PER_STDDEV / price
    is_total = isnull("product_id")
    products, global_stats = checkpoint_with_metrics(
        quartiles.select(
            "product_id",
            when(is_total, 0).otherwise(col("n")).alias("n"),
            log(price).alias("log_price"),
            variation.alias("variation"),
        ),
        weight=F.sum(col("n") + _PRIOR_SALES),
        **{
            name: F.max(when(is_total, col(name)))
            for name in ("log_price", "variation")
        },
    )
    weight = col("n") + _PRIOR_SALES

    def shrink_to_prior(name: str) -> Column:
        return (col("n") * col(name) + lit(global_stats[name]) * _PRIOR_SALES) / weight

    parameters = (
        weight / lit(global_stats["weight"]),
        exp(shrink_to_prior("log_price")),
        shrink_to_prior("variation"),
    )
    return products.select("product_id", *parameters).toDF(
        "product_id", *_PARAMETER_COLUMNS
    )


def score(model: DataFrame, totals: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each window in `totals` with its `expected_revenue`, z-score (`score`) and `is_anomaly` flag.

    With no training history, `expected_revenue` and `score` are null and no window is flagged.
    """
    window_key = ["topic", "window_start"]
    totals = checkpoint_dataframe(
        totals.select(*PRODUCT_WINDOW_KEY, "n_records", "revenue")
    )
    traffic = totals.groupBy(*window_key).agg(F.sum("n_records").alias("traffic"))
    products = Lookup(
        model,
        **{
            name: F.max(when(isnull("product_id"), col(name)))
            for name in _PARAMETER_COLUMNS
        },
    )
    share, price, variation = (
        coalesce(name, lit(products.measured[name])) for name in _PARAMETER_COLUMNS
    )

    # A window implies at least one sale; each other sale in the topic is this product's with probability `share`.
    other_sales = (col("traffic") - 1) * share
    expected = (1 + other_sales) * price
    stddev = sqrt((1 + other_sales) * variation * variation + other_sales * (1 - share))
    z_score = (try_divide("revenue", price) - (1 + other_sales)) / greatest(
        stddev, lit(0.01)
    )
    return products.join(
        join_lookup(totals, traffic, window_key), ["product_id"], "left"
    ).select(
        *totals.columns,
        expected.alias("expected_revenue"),
        z_score.alias("score"),
        coalesce(F.abs(z_score) >= threshold, lit(False)).alias("is_anomaly"),
    )
