"""Jobs that fit and save a model, then score with the saved version."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topictables.models import anomaly, cancellation, forecast
from topictables.models.flush_time import FlushTimeModel
from topictables.models.versions import ModelVersion
from topictables.operators.decoding import decode_orders
from topictables.operators.metrics import filter_timed_flushes
from topictables.operators.replays import deduplicate_replays
from topictables.operators.revenue import extract_sales, aggregate_revenue_by_window
from topictables.plans.workspace import checkpoint_dataframe, resolve_output_dir
from topictables.sources.datasets import read_records, read_table
from topictables.tables.table import save


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    day: datetime = datetime(2025, 3, 9, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Forecast each table's hourly revenue for `day` from earlier events, and return it with the actuals.

    The report saved with the model compares its error against a previous-day baseline.
    """
    version = ModelVersion(spark, resolve_output_dir(spark, output))
    hourly_df = checkpoint_dataframe(
        forecast.aggregate_hourly_revenue(
            deduplicate_replays(read_table(spark, data_dir, "order_rows"))
        )
    )
    forecasts = forecast.forecast(
        save(forecast.fit(hourly_df, day), version.model_path), hourly_df, day
    )
    version.report(**forecast.sum_squared_errors(forecasts))
    return forecasts.select(
        "table_name", "hour_start", "actual_revenue", "forecast_revenue"
    )


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 9, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Score orders placed at or after `since` with a cancellation model trained on earlier orders.

    The report saved with the model gives the area under the ROC curve for the scored orders.
    """
    version = ModelVersion(spark, resolve_output_dir(spark, output))
    orders = checkpoint_dataframe(
        cancellation.label_placed_orders(
            deduplicate_replays(read_table(spark, data_dir, "order_rows"))
        )
    )
    is_holdout = col("placed_at") >= since
    cancellation.fit(orders.filter(~is_holdout)).save(version.model_path)
    scored_df = cancellation.score(
        LogisticRegressionModel.load(version.model_path), orders.filter(is_holdout)
    )
    version.report(area_under_roc=cancellation.area_under_roc(scored_df))
    return scored_df.select(
        "table_name", "order_id", "placed_at", "was_cancelled", "risk"
    )


def flush_time_model(
    spark: SparkSession, data_dir: str, slow_factor: float = 3.0
) -> DataFrame:
    """Model flush duration as a function of batch size, and flag flushes that were slow for their size."""
    snapshots = read_table(spark, data_dir, "table_snapshots")
    flushes = filter_timed_flushes(snapshots).select(
        "snapshot_id", "added_records", "flush_seconds"
    )
    return FlushTimeModel.fit(flushes).score(flushes, slow_factor)


def revenue_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Score the topics' one-minute revenue windows against per-product baselines fitted on stored orders."""
    version = ModelVersion(spark, resolve_output_dir(spark, output))
    model = save(
        anomaly.fit(deduplicate_replays(read_table(spark, data_dir, "order_rows"))),
        version.model_path,
    )
    totals = aggregate_revenue_by_window(
        extract_sales(decode_orders(read_records(spark, data_dir)))
    )
    return anomaly.score(model, totals, threshold)
