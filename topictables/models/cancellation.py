"""Cancellation risk of newly placed orders, using logistic regression on product, price, quantity and time of day."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topictables.functions.money import is_valid_price
from topictables.functions.times import utc_hour
from topictables.operators.orders import EVENT_ORDER, TABLE_ORDER_KEY
from topictables.plans.scans import running_sum, scan_sorted
from topictables.plans.workspace import checkpoint_with_metrics

_FEATURE_COLUMNS = ["product_group", "daypart", "price_step", "lacks_price", "units"]
_PRODUCT_HASH_BUCKETS = 1024

# Regularization strength as an equivalent number of orders, so it only matters for small training sets.
_REGULARIZATION_IN_ORDERS = 100

# Distributed floating-point sums vary in their low bits between runs; round risks to remove that noise.
_RISK_DECIMALS = 6


def label_placed_orders(events: DataFrame) -> DataFrame:
    """Return each order's first PLACED event, with `was_cancelled` set if the order was ever cancelled."""
    is_placed = expr("status = 'PLACED' AND event_time IS NOT NULL")
    first_placed = F.min(
        when(is_placed, struct(*EVENT_ORDER, "product_id", "quantity", "price"))
    )
    return (
        events.filter("order_id != '' AND status IN ('PLACED', 'CANCELLED')")
        .groupBy(*TABLE_ORDER_KEY)
        .agg(
            first_placed.alias("placing"),
            expr("bool_or(status = 'CANCELLED') AS was_cancelled"),
        )
        .filter("placing IS NOT NULL")
        .selectExpr(
            *TABLE_ORDER_KEY,
            "placing.event_time AS placed_at",
            "was_cancelled",
            "placing.product_id",
            "placing.quantity",
            "placing.price",
        )
    )


def fit(orders: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of `label_placed_orders`.

    All features have low cardinality, so orders are pre-aggregated by feature combination and label.
    The optimizer then iterates over a table whose size is bounded regardless of the number of orders.
    """
    counts = (
        orders.withColumns(_feature_expressions())
        .groupBy(*_FEATURE_COLUMNS, col("was_cancelled").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("n_orders"))
    )
    # A pseudo-count of 0.5 per class keeps the fit well-defined with no history or no cancellations.
    prior = orders.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS n_orders"
    )
    counts, metrics = checkpoint_with_metrics(
        counts.unionByName(prior, allowMissingColumns=True), n=F.sum("n_orders")
    )
    estimator = LogisticRegression(
        weightCol="n_orders",
        regParam=_REGULARIZATION_IN_ORDERS / metrics["n"],
        tol=1e-4,
    )
    return estimator.fit(_hash_features(counts))


def score(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Add each order's cancellation probability as `risk`, using only its PLACED event."""
    scored = model.transform(_hash_features(orders.withColumns(_feature_expressions())))
    return scored.select(
        *orders.columns,
        F.round(vector_to_array("probability")[1], _RISK_DECIMALS).alias("risk"),
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a cancelled order outscores a non-cancelled one, with ties counting half."""
    counts_by_risk = scored.groupBy("risk").agg(
        expr("double(count_if(was_cancelled)) AS cancelled"),
        expr("double(count_if(NOT was_cancelled)) AS kept"),
    )
    ranked = scan_sorted(counts_by_risk, [], ["risk"], kept_so_far=running_sum("kept"))
    auc_expr = "try_divide(sum(cancelled * (kept_so_far - kept / 2)), sum(cancelled) * sum(kept))"
    return ranked.selectExpr(auc_expr).first()[0]


def _feature_expressions() -> dict[str, Column]:
    log_price_bucket = when(
        is_valid_price(), least(floor(log2(col("price") + 1) * 2), lit(32))
    )
    return {
        "product_group": pmod(xxhash64("product_id"), _PRODUCT_HASH_BUCKETS).cast(
            "string"
        ),
        "daypart": floor(utc_hour("placed_at") / 6).cast("string"),
        "price_step": zeroifnull(log_price_bucket),
        "lacks_price": log_price_bucket.isNull().cast("int"),
        "units": least(greatest("quantity", lit(0)), lit(8)),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=4 * _PRODUCT_HASH_BUCKETS,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    ).transform(df)
