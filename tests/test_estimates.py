"""Test that sketches stay within their error bounds and models outperform baselines on held-out data."""

import json
import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_order_json,
    record,
    collect_rows,
    run_sql,
    stored_rows,
    collect_sorted_values,
    write_dataset,
)
from topictables.jobs import models, monitoring
from topictables.jobs.sql import with_shared_views
from topictables.models import anomaly

CUTOFF_SQL = "TIMESTAMPTZ '2025-03-09 00:00:00+00'"
CUTOFF_TIME = timestamp_at(-36 * 3600)


def read_report(folder):
    [report_path] = folder.glob("*/report.json")
    return json.loads(report_path.read_text())


def test_approx_distinct_customers_is_within_tolerance(spark, data_dir):
    query = """SELECT table_name, event_time::DATE AS event_date, count(*) AS n_rows, count(DISTINCT customer_id) AS n
               FROM order_rows WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
               GROUP BY table_name, ROLLUP (event_date)"""
    exact_counts = {
        (row["table_name"], row["event_date"]): row
        for row in run_sql(data_dir, query).to_pylist()
    }
    estimates = collect_rows(monitoring.approx_distinct_customers(spark, data_dir))

    assert len(estimates) == len(exact_counts)
    for estimate in estimates:
        expected = exact_counts[estimate["table_name"], estimate["event_date"]]
        assert estimate["n_rows"] == expected["n_rows"]
        assert estimate["approx_customers"] == pytest.approx(
            expected["n"], rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """SELECT topic, list_sort(list(epoch_us(record_ts) - epoch_us(event_time))) AS delays
               FROM decoded_records WHERE reason IS NULL AND event_time IS NOT NULL GROUP BY topic"""
    exact_delays = {
        row["topic"]: row["delays"]
        for row in run_sql(data_dir, with_shared_views(query)).to_pylist()
    }
    estimates = monitoring.approx_send_delay_quantiles(spark, data_dir).collect()

    assert len(estimates) == 3 * len(exact_delays)
    for topic, percentile, n_records, delay in estimates:
        lower_rank = bisect_left(exact_delays[topic], delay)
        upper_rank = bisect_right(exact_delays[topic], delay)
        assert n_records == len(exact_delays[topic])
        assert lower_rank < upper_rank
        assert lower_rank * 100 <= (percentile + 0.5) * n_records
        assert upper_rank * 100 >= (percentile - 0.5) * n_records


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir, tmp_path):
    hourly_sql = f"""WITH hours AS (SELECT table_name, date_trunc('hour', event_time) AS hour_start, sum(price) AS revenue
                                FROM first_copies WHERE isfinite(price) AND price > 0 GROUP BY ALL)
                 SELECT table_name, hour_start, coalesce(hours.revenue, 0) AS actual_revenue,
                        coalesce(earlier.revenue, 0) AS day_before
                 FROM (SELECT table_name, unnest(range({CUTOFF_SQL}, {CUTOFF_SQL} + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
                       FROM (SELECT DISTINCT table_name FROM hours WHERE hour_start < {CUTOFF_SQL}))
                 LEFT JOIN hours USING (table_name, hour_start)
                 LEFT JOIN (SELECT * REPLACE (hour_start + INTERVAL 1 DAY AS hour_start) FROM hours) earlier
                 USING (table_name, hour_start)"""
    forecast_df = models.revenue_forecast(spark, sample_dir, output=str(tmp_path))
    actuals_sql = with_shared_views(
        f"SELECT * EXCLUDE (day_before) FROM ({hourly_sql})"
    )
    assert_matches_sql(forecast_df.drop("forecast_revenue"), sample_dir, actuals_sql)

    forecast_error = sum(
        (row["forecast_revenue"] - row["actual_revenue"]) ** 2
        for row in collect_rows(forecast_df)
    )
    hourly_rows = run_sql(sample_dir, with_shared_views(hourly_sql)).to_pylist()
    baseline_error = sum(
        (row["day_before"] - row["actual_revenue"]) ** 2 for row in hourly_rows
    )
    assert forecast_error < baseline_error
    assert read_report(tmp_path) == pytest.approx(
        {"squared_error": forecast_error, "previous_day_squared_error": baseline_error}
    )


def test_forecasts_are_finite_and_ignore_future_events(spark, awkward_dir, tmp_path):
    past_rows = [
        row
        for row in stored_rows(awkward_dir, "order_rows")
        if row["event_time"] and row["event_time"] < CUTOFF_TIME
    ]
    future_rows = [
        past_rows[0]
        | {"kafka_partition": 99, "event_time": CUTOFF_TIME, "price": 1e300}
    ]

    def run_forecast(dataset_name, rows):
        forecast_df = models.revenue_forecast(
            spark, write_dataset(tmp_path / dataset_name, order_rows=rows)
        )
        return {
            (row["table_name"], row["hour_start"]): row["forecast_revenue"]
            for row in collect_rows(forecast_df)
        }

    baseline = run_forecast("past", past_rows)
    assert all(0 <= revenue < math.inf for revenue in baseline.values())
    assert run_forecast("all", past_rows + future_rows) == pytest.approx(baseline)


def test_forecast_handles_stale_history_and_price_outliers(spark, tmp_path):
    base_row = {
        "snapshot_id": 1,
        "order_id": "o",
        "quantity": 1,
        "kafka_partition": 0,
        "price": 10.0,
    }
    age_days_by_table = {"dormant": 40, "busy": 1, "typo": 1}
    rows = [
        base_row
        | {
            "table_name": name,
            "kafka_offset": n,
            "event_time": CUTOFF_TIME - timedelta(days=age, minutes=-n),
        }
        for name, age in age_days_by_table.items()
        for n in range(1200)
    ]
    rows[-1]["price"] = 1e30
    forecast_df = models.revenue_forecast(
        spark, write_dataset(tmp_path, order_rows=rows)
    )
    totals = dict(forecast_df.groupBy("table_name").sum("forecast_revenue").collect())
    assert 0 < totals["dormant"] < totals["busy"] == pytest.approx(12_000)
    assert totals["busy"] < totals["typo"] < 13_000


def test_anomaly_model_fits_on_all_sales(spark):
    prices = [("yacht", 2e9)] * 98 + [("pen", 2.0)] * 97 + [("pen", 1e300)]
    model = {
        row.product_id: row
        for row in anomaly.fit(
            spark.createDataFrame(prices, ["product_id", "price"])
        ).collect()
    }
    assert model["yacht"].share == model["pen"].share == 100 / 202
    assert model["yacht"].usual_price > 1e9 and model["pen"].usual_price < 4


def test_duplicates_across_files_do_not_change_distinct_estimates(spark, tmp_path):
    orders_df = spark.range(30_000).selectExpr(
        "'t' AS table_name", "string(id) AS customer_id", "timestamp(0) AS event_time"
    )
    estimates = []
    for _ in range(2):
        orders_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/order_rows.parquet"
        )
        estimates.append(
            collect_sorted_values(
                monitoring.approx_distinct_customers(spark, str(tmp_path)),
                "approx_customers",
            )
        )
    assert estimates[0] == estimates[1]


def test_cancellation_risk_auc_exceeds_chance_on_held_out_orders(
    spark, sample_dir, tmp_path
):
    orders_sql = f"""SELECT table_name, order_id, min(event_time) FILTER (status = 'PLACED') AS placed_at,
                        bool_or(status IS NOT DISTINCT FROM 'CANCELLED') AS was_cancelled
                 FROM first_copies WHERE order_id != '' GROUP BY ALL HAVING placed_at >= {CUTOFF_SQL}"""
    scored_df = models.cancellation_risk(spark, sample_dir, output=str(tmp_path))
    assert_matches_sql(
        scored_df.drop("risk"), sample_dir, with_shared_views(orders_sql)
    )

    predictions = collect_rows(scored_df)
    negatives, positives = (
        sorted(row["risk"] for row in predictions if row["was_cancelled"] == label)
        for label in (False, True)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    auc = u_statistic / (len(negatives) * len(positives))
    assert auc >= 0.6
    assert read_report(tmp_path) == pytest.approx({"area_under_roc": auc})


def test_cancellation_risk_is_valid_probability_without_training_data(
    spark, awkward_dir
):
    risks = [
        row["risk"]
        for row in collect_rows(
            models.cancellation_risk(spark, awkward_dir, since=timestamp_at(-1e10))
        )
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_anomaly_model_flags_product_spike_but_not_uniform_high_volume(spark, tmp_path):
    base_row = {
        "table_name": "orders",
        "snapshot_id": 1,
        "order_id": "o",
        "quantity": 1,
        "kafka_partition": 0,
    }
    history = [
        base_row | {"kafka_offset": n, "product_id": f"p{n % 10}", "price": 9 + n % 3}
        for n in range(600)
    ]
    uniform_records = [
        record(n, make_order_json(product_id=f"p{n % 10}")) for n in range(500)
    ]
    spike_records = [
        record(500 + n, make_order_json(product_id=f"p{n if n < 10 else 3}"), 60)
        for n in range(30)
    ]
    data_dir = write_dataset(
        tmp_path, order_rows=history, topic_records=uniform_records + spike_records
    )

    anomalies = collect_rows(
        models.revenue_anomaly_model(spark, data_dir).filter("is_anomaly")
    )
    assert [(row["product_id"], row["window_start"]) for row in anomalies] == [
        ("p3", timestamp_at(60))
    ]
