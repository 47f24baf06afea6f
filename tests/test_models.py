"""Tests for model accuracy on holdout data, data leakage and edge cases."""

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.rows import make_fact_df, sale_row
from tillhouse.models import (
    anomalies,
    clusters,
    forecast,
    product_names,
    queries,
    returns,
)
from tillhouse.reports.base import priced_sales
from tillhouse.sources.tables import read_fact
from tillhouse.statements import load_statement

SALES_SUBQUERY = f"({load_statement('priced_sales')})"
CUTOFF = date(2024, 1, 1)


@pytest.fixture
def fact(spark, sample_data):
    return read_fact(spark, str(sample_data / "sf0.01"))


def override_from_date(fact_df, start_date, column, value_expr):
    return fact_df.withColumn(
        column, F.expr(f"if(txn_date >= '{start_date}', {value_expr}, {column})")
    )


def test_forecast_covers_holdout_months(spark, data_dir):
    result_df = queries.revenue_forecast(spark, data_dir)
    assert all(math.isfinite(row.forecast_revenue) for row in result_df.collect())
    expected_sql = f"""
        WITH sales AS (
            SELECT *, max(month_start) OVER () AS latest
            FROM {SALES_SUBQUERY} WHERE product_category IS NOT NULL
        ), months AS (
            SELECT DISTINCT product_category,
                   (latest - to_months(unnest([0, 1, 2])))::DATE AS month_start
            FROM sales WHERE month_start < latest - to_months(2)
        )
        SELECT product_category, month_start,
               coalesce(sum(net_revenue), 0)::DOUBLE AS actual_revenue
        FROM months LEFT JOIN sales USING (product_category, month_start) GROUP BY ALL"""
    assert_matches_sql(result_df.drop("forecast_revenue"), expected_sql, data_dir)


def test_forecast_beats_prior_year_mean_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = queries.revenue_forecast(spark, data_dir).collect()
    holdout_start = min(row.month_start for row in rows)
    months_before = f"date_diff('month', month_start, DATE '{holdout_start}')"
    _, means = run_sql(
        f"SELECT product_category, sum(net_revenue) / 12 FROM {SALES_SUBQUERY}"
        f" WHERE {months_before} BETWEEN 1 AND 12 GROUP BY ALL",
        data_dir,
    )
    baseline = dict(means)
    baseline_error = sum(
        abs(row.actual_revenue - baseline.get(row.product_category, 0)) for row in rows
    )
    assert (
        sum(abs(row.actual_revenue - row.forecast_revenue) for row in rows)
        < baseline_error / 2
    )


def test_forecast_beats_mean_baseline_on_every_bootstrap_sample(spark, sample_data):
    sales_df = priced_sales(read_fact(spark, str(sample_data / "sf0.1")))
    prior_year_filter = "txn_date BETWEEN '2023-10-01' AND '2024-09-30'"
    for seed in range(8):
        sample_df = sales_df.sample(withReplacement=True, fraction=1.0, seed=seed)
        totals_df = (
            sample_df.where(prior_year_filter)
            .groupBy("product_category")
            .sum("net_revenue")
        )
        means = {
            category: float(total or 0) / 12 for category, total in totals_df.collect()
        }
        rows = forecast.backtest_revenue(sample_df).collect()
        baseline_error = sum(
            abs(row.actual_revenue - means.get(row.product_category, 0)) for row in rows
        )
        assert (
            sum(abs(row.actual_revenue - row.forecast_revenue) for row in rows)
            < baseline_error
        )


def test_outlier_does_not_inflate_sparse_category_forecast(spark):
    days = [f"{year}-{month:02}-01" for year in (2023, 2024) for month in range(1, 13)]
    sparse_sales = {"2023-01-01": 1, "2023-11-01": 900, "2024-01-01": 900}
    rows = [sale_row(day, net_revenue=100_000) for day in days]
    rows += [
        sale_row(day, product_category="Thin", net_revenue=amount)
        for day, amount in sparse_sales.items()
    ]
    result_df = forecast.backtest_revenue(make_fact_df(spark, rows)).where(
        "product_category = 'Thin'"
    )
    assert all(80 < row.forecast_revenue < 130 for row in result_df.collect())


def test_forecast_ignores_far_future_sale(spark, fact):
    misdated_df = make_fact_df(
        spark, [sale_row("2042-03-05", source_file="2024_03_b1_sales.csv")]
    )
    forecast_rows = forecast.forecast_revenue(fact).collect()
    assert min(row.month_start for row in forecast_rows) == date(2025, 1, 1)
    assert_same_rows(
        forecast.forecast_revenue(fact.union(misdated_df)).collect(), forecast_rows
    )


def test_forecast_captures_trend_and_seasonality(spark):
    rows = [
        sale_row(
            f"{year}-{month:02}-01",
            net_revenue=base_revenue * (3 if month == 11 else 1),
        )
        for year, base_revenue in [(2023, 100), (2024, 200)]
        for month in range(1, 13)
    ]
    result = (
        forecast.backtest_revenue(make_fact_df(spark, rows))
        .orderBy("month_start")
        .collect()
    )
    assert [row.forecast_revenue for row in result] == pytest.approx([200, 600, 200])


def test_holdout_revenue_does_not_leak_into_forecast(fact):
    altered_df = override_from_date(fact, "2024-10-01", "net_revenue", "NULL")
    results = [forecast.backtest_revenue(df) for df in [fact, altered_df]]
    assert_same_rows(*(df.drop("actual_revenue").collect() for df in results))


def test_forecast_matches_backtest_at_same_cutoff(fact):
    forecast_df = forecast.forecast_revenue(fact, as_of=date(2024, 9, 30))
    backtest_rows = forecast.backtest_revenue(fact).drop("actual_revenue").collect()
    assert backtest_rows
    assert_same_rows(forecast_df.collect(), backtest_rows)


def test_forecast_equals_mean_for_short_history_with_nulls(spark):
    rows = [
        sale_row("2024-10-31", net_revenue=90),
        sale_row("2024-12-01", net_revenue=None),
        sale_row("2025-06-01", product_category=None),
        sale_row("2025-06-01", unit_price=None),
    ]
    forecast_df = forecast.forecast_revenue(make_fact_df(spark, rows), horizon=2)
    expected = [("Garden", date(2025, month, 1), 30.0) for month in (1, 2)]
    assert_same_rows(forecast_df.collect(), expected)


def test_return_risk_scores_every_holdout_sale(spark, data_dir):
    result_df = queries.return_risk(spark, data_dir)
    assert all(0 <= row.return_probability <= 1 for row in result_df.collect())
    expected_sql = (
        f"SELECT transaction_id, source_file, txn_date, return_flag FROM {SALES_SUBQUERY}"
        f" WHERE return_flag IS NOT NULL AND txn_date >= '{CUTOFF}'"
    )
    assert_matches_sql(result_df.drop("return_probability"), expected_sql, data_dir)


@pytest.mark.parametrize("data_dir", ["sf0.01", "sf0.1"], indirect=True)
def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    scored_pdf = pd.DataFrame(
        row.asDict() for row in queries.return_risk(spark, data_dir).collect()
    )
    num_positive = scored_pdf.return_flag.sum()
    num_negative = (~scored_pdf.return_flag).sum()
    rank_sum = scored_pdf.return_probability.rank()[scored_pdf.return_flag].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) > 0.7
    training_rate_sql = f"SELECT avg(return_flag::INT) FROM {SALES_SUBQUERY} WHERE txn_date < '{CUTOFF}'"
    _, [(training_rate,)] = run_sql(training_rate_sql, data_dir)
    assert scored_pdf.return_probability.mean() == pytest.approx(training_rate, rel=0.1)


def test_holdout_labels_do_not_leak_into_return_risk(fact):
    altered_df = override_from_date(fact, CUTOFF, "return_flag", "NOT return_flag")
    results = [returns.predict_return_risk(df, CUTOFF) for df in [fact, altered_df]]
    assert_same_rows(*(df.drop("return_flag").collect() for df in results))


def test_return_risk_distinguishes_high_and_null_discounts(spark):
    return_counts = {0.0: 5, 40.0: 20, 90.0: 60, None: 40}
    rows = [
        sale_row("2023-01-01", discount_pct=discount, return_flag=i < count)
        for discount, count in return_counts.items()
        for i in range(100)
    ]
    rows += [
        sale_row(transaction_id=str(count), discount_pct=discount)
        for discount, count in return_counts.items()
    ]
    for row in returns.predict_return_risk(make_fact_df(spark, rows), CUTOFF).collect():
        assert row.return_probability == pytest.approx(
            int(row.transaction_id) / 100, abs=0.05
        )


def test_return_risk_is_zero_without_returns_in_training_data(spark):
    scored_df = returns.predict_return_risk(
        make_fact_df(spark, [sale_row("2023-01-01"), sale_row("2024-01-01")]), CUTOFF
    )
    assert [row.return_probability for row in scored_df.collect()] == [0]


def test_suggested_names_come_from_same_category(spark, data_dir):
    result_df = queries.product_name_recovery(spark, data_dir)
    is_training = "is_named AND txn_date < '2024-12-01'"
    _, names_by_category = run_sql(
        f"SELECT product_category, list(DISTINCT product_name)"
        f" FROM {SALES_SUBQUERY} WHERE {is_training} GROUP BY ALL",
        data_dir,
    )
    for row in result_df.collect():
        assert row.suggested_name in dict(names_by_category).get(
            row.product_category, [None]
        )
    expected_sql = (
        f"SELECT transaction_id, source_file, txn_date, product_category,"
        f" if(is_named, product_name, NULL) AS known_name"
        f" FROM {SALES_SUBQUERY} WHERE product_category IS NOT NULL AND NOT ({is_training})"
    )
    assert_matches_sql(result_df.drop("suggested_name"), expected_sql, data_dir)


@pytest.mark.parametrize("data_dir", ["sf0.01", "sf0.1"], indirect=True)
def test_holdout_names_are_recovered(spark, data_dir):
    suggestions_df = queries.product_name_recovery(spark, data_dir)
    holdout_rows = suggestions_df.where("known_name IS NOT NULL").collect()
    assert np.mean([row.known_name == row.suggested_name for row in holdout_rows]) > 0.9


def test_holdout_names_do_not_leak_into_suggestions(fact):
    altered_df = override_from_date(fact, CUTOFF, "product_name", "'Decoy'")
    results = [product_names.suggest_names(df, CUTOFF) for df in [fact, altered_df]]
    assert_same_rows(*(df.drop("known_name").collect() for df in results))


def test_every_customer_is_assigned_a_cluster(spark, data_dir):
    result_df = queries.customer_clusters(spark, data_dir)
    assert all(row.cluster_id in range(5) for row in result_df.collect())
    expected_sql = (
        f"SELECT customer_id, recency_days, sale_rows, amount::DOUBLE AS revenue"
        f" FROM ({load_statement('customer_activity')})"
    )
    assert_matches_sql(result_df.drop("cluster_id"), expected_sql, data_dir)


@pytest.mark.parametrize("data_dir", ["sf0.001", "sf0.01", "sf0.1"], indirect=True)
def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = np.array(
        queries.customer_clusters(spark, data_dir).drop("customer_id").collect()
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.45 * (points**2).sum()
    )


def test_two_dense_groups_of_distinct_customers_use_all_clusters(spark):
    amounts = [base + offset for base in (10**5, 10**8) for offset in range(100)]
    rows = [
        sale_row(customer_id=f"C{amount}", net_revenue=amount) for amount in amounts
    ]
    result = clusters.cluster_customers(make_fact_df(spark, rows)).collect()
    assert {row.cluster_id for row in result} == set(range(5))


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kinds):
    rows = [
        sale_row(customer_id=f"C{n}", net_revenue=10 ** (n % kinds)) for n in range(9)
    ]
    customers_df = clusters.cluster_customers(make_fact_df(spark, rows))
    result_df = customers_df.select("revenue", "cluster_id").distinct()
    assert dict(result_df.collect()) == {
        10.0**cluster_id: cluster_id for cluster_id in range(kinds)
    }


def test_every_sale_is_ranked_by_anomaly_score(spark, data_dir):
    rows = (
        queries.transaction_anomalies(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    _, [(count,)] = run_sql(f"SELECT count(*) FROM {SALES_SUBQUERY}", data_dir)
    scores = [row.anomaly_score for row in rows]
    ranks = pd.Series(scores, dtype=float).rank(method="min", ascending=False)
    assert len(rows) == count and [row.anomaly_rank for row in rows] == list(ranks)
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_injected_anomalies_rank_first(spark):
    rng = Random(11)

    def make_sale(index, **overrides):
        price = rng.uniform(48, 52)
        discount = rng.choice([0.0, 5.0, 10.0])
        price_fields = {"unit_price": price, "discount_pct": discount}
        customer_fields = {
            "customer_id": f"C{index % 20}",
            "units_sold": 1 if index % 2 else 40,
        }
        return sale_row(
            **{
                "transaction_id": f"T{index}",
                **price_fields,
                **customer_fields,
                **overrides,
            }
        )

    injected = {
        "price_for_product": {"unit_price": 500.0},
        "discount_for_salesperson": {"discount_pct": 95.0},
        "units_for_customer": {"units_sold": 40},
        "units_for_segment": {"units_sold": 90_000, "customer_id": "first time"},
    }
    rows = [make_sale(n) for n in range(400)]
    rows += [
        make_sale(1, transaction_id=reason, **overrides)
        for reason, overrides in injected.items()
    ]
    top_df = anomalies.rank_anomalies(make_fact_df(spark, rows)).where(
        f"anomaly_rank <= {len(injected)}"
    )
    reasons = dict(top_df.select("transaction_id", "main_reason").collect())
    assert reasons == {reason: reason for reason in injected}
