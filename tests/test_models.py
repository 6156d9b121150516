"""Test the models against brute-force implementations and holdout data. The rows built here are synthetic."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from orderlake import schemas
from orderlake.functions.dates import time_literal
from orderlake.models.cancellation import fit_cancellation_model
from orderlake.models.file_anomalies import detect_file_anomalies
from orderlake.models.forecast import daily_forecast
from orderlake.models.price_limits import compute_price_limits, find_price_outliers
from orderlake.models.segments import RFM_COLUMNS, customer_segments
from orderlake.queries import estimates
from orderlake.queries.common import ORDER_DATE_SQL
from tests.builders import (
    MONDAY,
    collect_column,
    make_df,
    record,
    make_records_df,
    make_silver_row,
    make_silver_df,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

FIRST_DAY = date(2031, 3, 10)
TRAINING_SQL = f"FROM silver_orders WHERE order_date < DATE '{estimates.HOLDOUT_START}'"


def brute_force_clipped_limits(category_prices: list[tuple]) -> list[tuple]:
    prices_by_category = defaultdict(list)
    for category, price in category_prices:
        if 0 < price < math.inf:
            prices_by_category[category].append(price)
    limits = []
    for category, prices in prices_by_category.items():
        inliers, previous_inliers = prices, None
        while inliers != previous_inliers:
            log_prices = [math.log(price) for price in inliers]
            mean, threshold = (
                statistics.fmean(log_prices),
                3 * statistics.pstdev(log_prices) + 1e-9,
            )
            inliers, previous_inliers = [
                price
                for price, log_price in zip(inliers, log_prices)
                if abs(log_price - mean) <= threshold
            ], inliers
        limits.append(
            (
                category,
                len(inliers),
                len(prices) - len(inliers),
                min(inliers),
                max(inliers),
                math.exp(mean),
            )
        )
    return limits


def test_sigma_clipping_iterates_until_masked_outliers_are_removed(spark):
    rng = random.Random(3)
    prices = {
        "layered": [round(rng.lognormvariate(3, 0.2), 2) for _ in range(200)]
        + [10.0**2**n for n in range(1, 9)],
        None: [0.1] * 30 + [10.0],
        "single": [7.0],
        "unusable": [0.0, -1.0, math.nan, math.inf],
    }
    category_prices = [
        (category, price) for category, values in prices.items() for price in values
    ]
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row(product_category=category, unit_price=price)
            for category, price in category_prices
        ],
    )
    assert_same_rows(
        compute_price_limits(silver_df), brute_force_clipped_limits(category_prices)
    )


def test_price_limits_match_brute_force_on_large_table(spark, large_snapshot):
    category_prices = collect_rows(
        run_sql(
            "SELECT product_category, unit_price FROM silver_orders", large_snapshot
        )
    )
    assert_same_rows(
        estimates.price_outlier_limits(spark, large_snapshot),
        brute_force_clipped_limits(category_prices),
    )


def test_decimal_point_errors_are_distinguished_from_other_outliers(spark):
    prices = [*[18.0, 20.0, 22.0] * 30, 2000.0, 2000.0, 0.19, 50.0, 0.0, math.nan]
    silver_df = make_silver_df(
        spark,
        [make_silver_row(product_category=None, unit_price=price) for price in prices],
    )
    outliers_df = find_price_outliers(
        silver_df, compute_price_limits(silver_df)
    ).select("unit_price", "likely_price", "overstated_sales")
    assert_same_rows(
        outliers_df,
        [*[(2000.0, 20.0, 3960.0)] * 2, (0.19, 19.0, -37.62), (50.0, None, None)],
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def typical_order_count(day: date) -> int:
        return 6 if day.weekday() >= 5 else 2

    history_days = [FIRST_DAY - timedelta(days_ago) for days_ago in range(1, 36)]
    rows = [
        make_silver_row(order_date=day, region=None)
        for day in history_days
        for _ in range(typical_order_count(day))
    ]
    rows += [
        make_silver_row(order_date=history_days[3], region=None, unit_price=price)
        for price in (1e9, math.nan, math.inf)
    ]
    rows += [
        make_silver_row(order_date=FIRST_DAY, region=region)
        for region in [None] * 50 + ["Opened later"]
    ]
    rows += [make_silver_row(order_date=date(2000, 1, 1), region="Closed")]

    forecast_days = [FIRST_DAY + timedelta(days_ahead) for days_ahead in range(14)]
    expected = [
        (
            None,
            day,
            *((50, 1000.0) if day == FIRST_DAY else (0, 0.0)),
            float(order_count),
            20.0 * order_count,
        )
        for day, order_count in zip(
            forecast_days, map(typical_order_count, forecast_days)
        )
    ]
    expected += [("Closed", day, 0, 0.0, 0.0, 0.0) for day in forecast_days]
    assert_same_rows(daily_forecast(make_silver_df(spark, rows), FIRST_DAY), expected)


def test_forecast_uses_oldest_days_and_handles_stale_history(spark):
    def forecast_order_count(
        oldest_daily_count: int, first_day: date = FIRST_DAY
    ) -> float:
        daily_count_by_week = [4, 6] * 4 + [oldest_daily_count] * 2
        days = [
            FIRST_DAY - timedelta(1 + offset)
            for offset in range(70)
            for _ in range(daily_count_by_week[offset // 7])
        ]
        forecast_df = daily_forecast(
            make_silver_df(spark, [make_silver_row(order_date=day) for day in days]),
            first_day,
            days=1,
        )
        return forecast_df.first().forecast_orders

    assert (
        4
        < forecast_order_count(4)
        < forecast_order_count(6)
        == pytest.approx(forecast_order_count(6, FIRST_DAY + timedelta(200)))
    )


def test_forecast_outperforms_four_week_mean_on_holdout(spark, large_snapshot):
    baseline_sql = f"""
        SELECT region, count(*) / 28 AS mean_orders, sum(total_amount) / 28 AS mean_sales {TRAINING_SQL}
        AND order_date >= DATE '{estimates.HOLDOUT_START}' - 28 AND isfinite(total_amount) GROUP BY region
    """
    forecast_pdf = estimates.daily_sales_forecast(spark, large_snapshot).toPandas()
    forecast_pdf = forecast_pdf.merge(
        run_sql(baseline_sql, large_snapshot).to_pandas(), how="left"
    )
    for metric in ("orders", "sales"):
        actual, forecast, mean = (
            forecast_pdf[f"{prefix}_{metric}"]
            for prefix in ("actual", "forecast", "mean")
        )
        assert (forecast - actual).abs().sum(skipna=False) < (
            mean.fillna(0) - actual
        ).abs().sum()


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_cancellation_risk_holdout_auc_is_no_worse_than_category_baseline(
    spark, data_dir, size
):
    snapshot = str(data_dir / size)
    train_pdf = run_sql(
        f"{TRAINING_SQL} AND order_status IN ('Shipped', 'Cancelled')", snapshot
    ).to_pandas()
    train_labels = train_pdf.order_status == "Cancelled"
    category_rates = train_labels.groupby(
        train_pdf.product_category, dropna=False
    ).mean()

    scored_pdf = (
        estimates.cancellation_risk(spark, snapshot)
        .where("order_status IN ('Shipped', 'Cancelled')")
        .toPandas()
    )
    baseline = scored_pdf.product_category.map(category_rates).fillna(
        train_labels.mean()
    )
    holdout_labels = scored_pdf.order_status == "Cancelled"
    assert (
        area_under_curve(scored_pdf.cancel_risk, holdout_labels)
        >= area_under_curve(baseline, holdout_labels) - 0.01
    )
    assert scored_pdf.cancel_risk.mean() == pytest.approx(baseline.mean(), abs=0.05)


def test_cancellation_model_trains_on_closed_orders_and_scores_any_order(spark):
    outcomes = {
        "Risky": ["Cancelled"] * 60 + ["Shipped"] * 40,
        None: ["Cancelled"] * 5 + ["Shipped"] * 95,
    }
    closed_orders = [
        make_silver_row(product_category=category, order_status=status)
        for category in outcomes
        for status in outcomes[category]
    ]
    pending_orders = [
        make_silver_row(product_category="Risky", order_status="Pending")
    ] * 99
    model = fit_cancellation_model(
        make_silver_df(spark, closed_orders + pending_orders)
    )

    orders = [
        make_silver_row(product_category=category)
        for category in ("Risky", None, "Unseen")
    ]
    orders += [
        make_silver_row(region=None, quantity=2**31 - 1, unit_price=price)
        for price in (math.nan, -math.inf, 0.0)
    ]
    high_risk, low_risk, unseen_risk, *edge_case_risks = collect_column(
        model.score(make_silver_df(spark, orders)), "cancel_risk"
    )
    assert (high_risk, low_risk) == pytest.approx((0.6, 0.05), abs=0.02)
    assert low_risk < unseen_risk < high_risk and all(
        0 <= risk <= 1 for risk in edge_case_risks
    )


@pytest.mark.parametrize("statuses", [[], ["Shipped"], ["Cancelled"]])
def test_cancellation_risk_is_a_probability_with_empty_or_single_class_training_data(
    spark, statuses
):
    model = fit_cancellation_model(
        make_silver_df(
            spark, [make_silver_row(order_status=status) for status in statuses]
        )
    )
    [risk] = collect_column(
        model.score(make_silver_df(spark, [make_silver_row()])), "cancel_risk"
    )
    assert 0 < risk < 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data_dir, size
):
    customers_pdf = estimates.customer_segments(spark, str(data_dir / size)).toPandas()
    log_rfm = np.log1p(customers_pdf[list(RFM_COLUMNS)])
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.5 * (features.to_numpy() ** 2).sum()
    )


def test_rfm_metrics_exclude_invalid_amounts(spark, awkward_snapshot):
    rfm_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_id), sum(total_amount)
        FROM silver_orders WHERE isfinite(total_amount) AND total_amount >= 0 GROUP BY customer_id
    """
    segments_df = estimates.customer_segments(spark, awkward_snapshot)
    assert_same_rows(
        segments_df.drop("segment"), collect_rows(run_sql(rfm_sql, awkward_snapshot))
    )


def test_identical_customers_share_one_segment(spark):
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row(customer_id=customer_id, unit_price=0.1)
            for customer_id in "abc"
        ],
    )
    assert collect_column(customer_segments(silver_df), "segment") == [0, 0, 0]


def compute_alerts(spark, history: list[dict], uploads: list[dict]):
    empty_quarantine_df = make_df(spark, schemas.QUARANTINE, [])
    records_df = make_records_df(spark, uploads).withColumn(
        "uploaded_at", time_literal(MONDAY)
    )
    return detect_file_anomalies(
        make_silver_df(spark, history), empty_quarantine_df, records_df
    )


def test_each_anomaly_type_triggers_its_own_alert(spark):
    rng = random.Random(5)

    def sample_prices(count: int) -> list[float]:
        return [rng.uniform(8, 12) for _ in range(count)]

    def make_upload(name: str, num_rows: int = 100, **overrides: object) -> list[dict]:
        path = f"/in/{name}"
        return [
            record(source_file_path=path, order_id=str(price), unit_price=price)
            | overrides
            for price in sample_prices(num_rows)
        ]

    def make_historical_file(days_ago: int) -> list[dict]:
        loaded_at = MONDAY - timedelta(days_ago)
        time_fields = {
            "etl_processed_at": loaded_at,
            "order_date": loaded_at.date() - timedelta(rng.randint(4, 5)),
        }
        return [
            make_silver_row(source_file=str(days_ago), unit_price=price, **time_fields)
            for price in sample_prices(rng.randint(80, 120))
        ]

    history = [row for days_ago in range(90) for row in make_historical_file(days_ago)]
    uploads = [
        *make_upload("normal", 99)
        + make_upload(
            "normal", 1, quantity=None, unit_price=math.nan, product_category=None
        ),
        *make_upload("huge", 3000),
        *make_upload("in_cents", unit_price=1000.0),
        *make_upload("no_quantities", quantity=0),
        *make_upload("misdated", order_date="2000-01-01"),
        *make_upload(
            "half_a_year_back", order_date=str(date(2031, 3, 5) - timedelta(180))
        ),
        *make_upload("weeks_ahead", order_date="2031-03-26"),
        *make_upload("looped", 20) * 5,
    ]
    alerts_df = compute_alerts(spark, history, uploads)
    assert_same_rows(
        alerts_df.select("file_name", "alert", "unusual"),
        [
            ("normal", False, ""),
            ("huge", True, "size high"),
            ("in_cents", True, "extreme_price_share high; price_level high"),
            ("no_quantities", True, "bad_quantity_share high; rejected_share high"),
            ("misdated", True, "delay high"),
            ("half_a_year_back", True, "delay high"),
            ("weeks_ahead", True, "delay low"),
            ("looped", True, "repeats high"),
        ],
    )


def test_severely_anomalous_uploads_are_flagged_and_alert_rate_stays_low(
    spark, large_snapshot
):
    severe_anomalies_sql = f"""
        SELECT upload_id FROM '{large_snapshot}/incoming_orders.parquet' GROUP BY upload_id
        HAVING count(*) > 5 * count(DISTINCT order_id) OR abs(max(uploaded_at)::DATE - mode({ORDER_DATE_SQL})) > 20
    """
    alerts = dict(
        collect_rows(
            estimates.incoming_upload_alerts(spark, large_snapshot).select(
                "upload_id", "alert"
            )
        )
    )
    anomaly_alerts = [
        alerts[upload_id]
        for (upload_id,) in collect_rows(run_sql(severe_anomalies_sql, large_snapshot))
    ]
    assert (
        anomaly_alerts
        and all(anomaly_alerts)
        and sum(alerts.values()) < len(alerts) / 5
    )


def test_uploads_are_not_flagged_without_history(spark):
    alerts_df = compute_alerts(spark, [], [record()])
    assert collect_rows(alerts_df.select("anomaly_score", "alert")) == [(0.0, False)]


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (estimates.price_outlier_limits, "typical_price"),
        (estimates.daily_sales_forecast, "forecast_sales"),
        (estimates.cancellation_risk, "cancel_risk"),
        (estimates.customer_segments, "segment"),
        (estimates.unusual_file_alerts, "anomaly_score"),
    ],
)
def test_estimates_are_valid_on_edge_case_and_empty_tables(
    spark, query, estimate, awkward_snapshot, empty_snapshot
):
    values = collect_column(query(spark, awkward_snapshot), estimate)
    assert values and all(0 <= value < math.inf for value in values)
    assert query(spark, empty_snapshot).isEmpty()
