"""Hourly revenue forecast per table: the expected sales count times the typical line total.

Expected sales blend the table's own mean for that hour with its daily mean scaled by the global
hourly seasonality. High-volume tables follow their own seasonality, while noisy low-volume tables
shrink toward the global one. All history is used, with weights that decay but never reach zero. Line
totals are averaged in log space, which limits the effect of outlier prices without trimming them.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    exp,
    expr,
    least,
    lit,
    log,
    percentile,
    pmod,
    posexplode,
    unix_seconds,
    when,
)

from topictables.functions.money import is_valid_price
from topictables.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, add_seconds
from topictables.operators.windows import aggregate_tumbling_windows
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_with_metrics

# Age at which a day's weight has decayed to a quarter.
_DECAY_DAYS = 14
# Sales count at which a table's own seasonality and the global seasonality have equal weight.
_SEASONALITY_PRIOR_SALES = 2400
# A day with this fraction of mean daily sales gets half weight, as it may contain only misdated records.
_TRADING_DAY_SHARE = 0.1
# Largest integer argument for which exp() does not overflow a double.
_MAX_EXP_ARGUMENT = 709.0


def aggregate_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by table and event-time hour, with the price statistics that `fit` needs."""
    aggregates = [
        F.sum("price").alias("revenue"),
        count("*").alias("n_sales"),
        F.sum(log("price")).alias("logs"),
    ]
    return aggregate_tumbling_windows(
        orders.filter(is_valid_price()),
        "event_time",
        SECONDS_PER_HOUR,
        ["table_name"],
        aggregates,
    )


def fit(hourly: DataFrame, day: datetime) -> DataFrame:
    """Estimate `expected_revenue` for each of the 24 hours starting at `day`, for every table with earlier revenue."""
    hours_back = (
        lit(int(day.timestamp())) - unix_seconds("window_start")
    ) / SECONDS_PER_HOUR
    history = hourly.filter(col("window_start") < day).withColumns(
        {"days_back": ceil(hours_back / 24), "hour": pmod(-hours_back, 24).cast("int")}
    )
    weighted = join_lookup(
        history, _compute_day_weights(history), ["days_back"]
    ).withColumn("sales", expr("n_sales * weight"))
    table_stats, global_stats = checkpoint_with_metrics(
        weighted.groupBy("table_name").agg(
            array(
                *(F.sum(expr(f"if(hour = {hour}, sales, 0)")) for hour in range(24))
            ).alias("by_hour"),
            expr("sum(sales) AS sales"),
            expr("sum(n_sales) AS n_sales"),
            expr("max(weight_since) AS days_open"),
            expr("sum(logs * weight) / sum(sales) AS log_price"),
            expr("log(sum(revenue) / sum(n_sales)) - sum(logs) / sum(n_sales) AS skew"),
        ),
        shares=array(
            *(
                expr(f"try_divide(sum(by_hour[{hour}]), sum(sales))")
                for hour in range(24)
            )
        ),
    )
    # Log-transform bias correction: the sales-weighted median across tables of log(mean price) - mean(log price).
    bias_correction = table_stats.agg(
        percentile(F.round("skew", 2), 0.5, col("n_sales"))
    ).first()[0]
    table_weight = col("n_sales") / (col("n_sales") + _SEASONALITY_PRIOR_SALES)
    prior_sales = (
        col("sales") * lit(global_stats["shares"]).cast("array<double>")[col("hour")]
    )
    sales = (table_weight * col("own") + (1 - table_weight) * prior_sales) / col(
        "days_open"
    )
    log_revenue = least(
        log(sales) + col("log_price") + lit(bias_correction), lit(_MAX_EXP_ARGUMENT)
    )
    expected = (
        when(sales > 0, exp(log_revenue)).otherwise(0.0).alias("expected_revenue")
    )
    return table_stats.select("*", posexplode("by_hour").alias("hour", "own")).select(
        "table_name", "hour", expected
    )


def forecast(model: DataFrame, hourly: DataFrame, day: datetime) -> DataFrame:
    """Return the forecast, actual and previous-day revenue for each table and hour of `day`."""
    is_forecast_day = col("window_start") >= day
    start = col("window_start")
    observed = (
        hourly.filter(
            (start >= day - timedelta(days=1)) & (start < day + timedelta(days=1))
        )
        .groupBy(
            "table_name",
            when(is_forecast_day, start)
            .otherwise(add_seconds(start, SECONDS_PER_DAY))
            .alias("hour_start"),
        )
        .agg(
            F.sum(when(is_forecast_day, col("revenue"))).alias("actual_revenue"),
            F.sum(when(~is_forecast_day, col("revenue"))).alias("previous_day_revenue"),
        )
    )
    expected = model.select(
        "table_name",
        add_seconds(lit(day), col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        col("expected_revenue").alias("forecast_revenue"),
    )
    return expected.join(observed, ["table_name", "hour_start"], "left").fillna(0.0)


def sum_squared_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors for the forecast and for a naive previous-day baseline."""
    errors = forecasts.selectExpr(
        "sum(pow(forecast_revenue - actual_revenue, 2)) AS squared_error",
        "sum(pow(previous_day_revenue - actual_revenue, 2)) AS previous_day_squared_error",
    )
    return errors.first().asDict()


def _compute_day_weights(history: DataFrame) -> DataFrame:
    """Return one row per day with sales: its `weight` and the cumulative weight of that day and all later days."""
    daily_sales = history.groupBy("days_back").agg(F.sum("n_sales").alias("n_sales"))
    volume_weight = col("n_sales") / (
        col("n_sales") + _TRADING_DAY_SHARE * avg("n_sales").over(Window.partitionBy())
    )
    weighted = daily_sales.select(
        "days_back",
        (volume_weight / F.pow(1 + col("days_back") / _DECAY_DAYS, 2)).alias("weight"),
    )
    return weighted.withColumn(
        "weight_since", F.sum("weight").over(Window.orderBy("days_back"))
    )
