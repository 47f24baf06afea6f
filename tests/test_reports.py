"""Tests comparing reports and checks with hand-calculated results on small synthetic datasets."""

from datetime import date, datetime

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    run_log_row,
    make_fact_df,
    make_df,
    with_row_ids,
    raw_row,
    sale_row,
)
from tillhouse.cleaning.chain import clean
from tillhouse.ingest import backlog
from tillhouse.monitoring import loads
from tillhouse.reports import branches, products, revenue
from tillhouse.sources.tables import read_fact
from tillhouse.warehouse import views
from tillhouse.warehouse.corrections import SalesMerge


def branch_sale_row(branch, txn_date, **overrides):
    return sale_row(
        txn_date,
        source_file=f"{txn_date[:4]}_{txn_date[5:7]}_{branch}_sales.csv",
        **overrides,
    )


def test_rolling_average_does_not_fill_missing_months(spark):
    amounts = {1: 10, 2: 20, 5: 60, 6: 100}
    rows = [
        sale_row(f"2024-{month:02}-01", net_revenue=amount)
        for month, amount in amounts.items()
    ]
    result = revenue.rolling_revenue(make_fact_df(spark, rows)).collect()
    assert [row.rolling_3m_avg for row in result] == [10, 15, 30, 60]


def test_seconds_since_last_run_counts_second_boundaries(spark):
    timestamps = ["01 23:59:59.9", "02 00:00:00.1", "02 00:00:00.9", "04 00:00:01"]
    log_rows = [
        run_log_row(9 - n, f"2024-01-{timestamp}")
        for n, timestamp in enumerate(timestamps)
    ]
    details_df = views.run_log_details(make_df(spark, "run_log", log_rows)).orderBy(
        "run_timestamp"
    )
    assert [row.seconds_since_last_run for row in details_df.collect()] == [
        None,
        1,
        0,
        172_801,
    ]


def test_new_branch_counts_in_total_growth_but_not_like_for_like(spark):
    rows = [
        branch_sale_row("old", "2023-03-01", net_revenue=100),
        branch_sale_row("closed", "2023-03-01", net_revenue=100),
        branch_sale_row("old", "2024-03-01", net_revenue=110),
        branch_sale_row("new", "2024-03-01", net_revenue=290),
        sale_row("2024-03-01", source_file="by hand.csv"),
    ]
    growth_df = branches.like_for_like_growth(make_fact_df(spark, rows))
    assert_same_rows(
        growth_df.collect(), [(date(2024, 3, 1), 2, 1, 400.0, 200.0, 100.0, 10.0)]
    )


def test_like_for_like_excludes_branch_with_missing_file_despite_late_sale(spark):
    rows = [
        branch_sale_row("steady", "2023-03-01", net_revenue=100),
        branch_sale_row("steady", "2024-03-01", net_revenue=110),
        branch_sale_row("gap", "2023-03-01", net_revenue=100),
        sale_row("2024-03-31", net_revenue=2, source_file="2024_04_gap_sales.csv"),
    ]
    growth_df = branches.like_for_like_growth(make_fact_df(spark, rows))
    assert_same_rows(
        growth_df.collect(), [(date(2024, 3, 1), 1, 1, 112.0, 200.0, -44.0, 10.0)]
    )


def test_like_for_like_growth_in_sample_months_with_missing_files(spark, sample_data):
    growth_rows = branches.like_for_like_growth(
        read_fact(spark, str(sample_data / "sf0.1"))
    ).collect()
    growth_by_month = {
        f"{row.month_start:%Y-%m}": row.like_for_like_pct for row in growth_rows
    }
    expected = {"2023-02": -12.5, "2023-05": 4.3, "2024-03": 34.4, "2024-06": 4.2}
    assert {month: growth_by_month[month] for month in expected} == expected


def test_regional_rank_handles_ties_and_zero_headcount(spark):
    rows = [
        sale_row(region="alp", net_revenue="50.01", profit_margin_pct="10.00"),
        sale_row(
            region="ALP", net_revenue=50, profit_margin_pct="10.01", salesperson_id="S2"
        ),
        sale_row(region="Bay", net_revenue="100.01"),
        sale_row(region=None, net_revenue=7, salesperson_id=None),
    ]
    assert revenue.regional_rank(make_fact_df(spark, rows)).collect() == [
        ("Alp", 2024, 100.01, 60.0, 10.01, 2, 50.01, 1),
        ("Bay", 2024, 100.01, 30.0, 33.33, 1, 100.01, 1),
        (None, 2024, 7.0, 30.0, 33.33, 0, None, 3),
    ]


def test_discount_impact_excludes_returns_and_rounds_half_up(spark):
    rows = [
        sale_row(gross_revenue=200, discount_amount="20.01"),
        sale_row(net_revenue=-90, return_flag=True),
        sale_row(return_flag=None),
        sale_row(discount_pct=None, gross_revenue=0, discount_amount=1),
    ]
    assert revenue.discount_impact(make_fact_df(spark, rows)).collect() == [
        (10.0, 1, 90.0, 20.01, 33.33, 10.01),
        (None, 1, 90.0, 1.0, 33.33, None),
    ]


def test_yoy_growth_skips_missing_years_and_is_null_for_zero_prior_revenue(spark):
    rows = [
        sale_row("2022-01-01", net_revenue=2000),
        sale_row("2024-01-01", net_revenue=1999),
        sale_row("2023-01-01", product_category=None, net_revenue=0),
        sale_row("2024-01-01", product_category=None, net_revenue=5),
    ]
    assert products.category_yoy(make_fact_df(spark, rows)).drop(
        "profit", "avg_margin"
    ).collect() == [
        ("Garden", 2022, 2000.0, None, None),
        ("Garden", 2024, 1999.0, 2000.0, -0.1),
        (None, 2023, 0.0, None, None),
        (None, 2024, 5.0, 0.0, None),
    ]


def test_segment_trend_divides_revenue_by_distinct_transactions(spark):
    rows = [
        sale_row(net_revenue=10),
        sale_row(net_revenue=10),
        sale_row(net_revenue="0.01", transaction_id="T2", customer_id="C2"),
        sale_row(customer_segment=None, transaction_id=None, customer_id=None),
    ]
    assert revenue.segment_trend(make_fact_df(spark, rows)).drop(
        "year", "month"
    ).collect() == [
        ("2024-03", "B2C", 20.01, 33.33, 2, 10.01),
        ("2024-03", None, 90.0, 33.33, 0, None),
    ]


def test_return_rate_counts_null_flags_as_sales_only(spark):
    rows = [
        sale_row(net_revenue=-90, return_flag=True),
        sale_row(return_flag=None),
        *[sale_row()] * 30,
    ]
    rows += [
        sale_row(product_category=None),
        sale_row(product_category="Unpriced", unit_price=0.0),
    ]
    assert revenue.return_rate(make_fact_df(spark, rows)).drop("region").collect() == [
        ("Garden", 32, 1, 3.13, 90.0),
        (None, 1, 0, 0.0, 0.0),
    ]


def test_salesperson_performance_compares_revenue_net_of_returns_with_mean_target(
    spark,
):
    rows = [
        sale_row(net_revenue="170.10", monthly_target=100),
        sale_row(
            net_revenue=-10, monthly_target=300, return_flag=True, transaction_id="T2"
        ),
        sale_row(salesperson_id=None, monthly_target=0),
    ]
    assert_same_rows(
        [
            row[4:]
            for row in views.salesperson_performance(
                make_fact_df(spark, rows)
            ).collect()
        ],
        [
            (
                "S1",
                "Ada Quill",
                160.1,
                200.0,
                80.1,
                60.0,
                33.33,
                2,
                1,
                1,
                "Near Target",
            ),
            (None, "Ada Quill", 90.0, 0.0, None, 30.0, 33.33, 1, 1, 0, "Below Target"),
        ],
    )


def test_salesperson_history_starts_period_only_when_primary_region_changes(spark):
    regions = {1: ["Bay"], 2: [" BAY", "bay", "Alp"], 4: ["Alp"], 5: [None], 7: ["Bay"]}
    rows = [
        sale_row(f"2024-{month:02}-09", region=region)
        for month in regions
        for region in regions[month]
    ]
    assert_same_rows(
        branches.salesperson_history(make_fact_df(spark, rows)).collect(),
        [
            ("S1", "Bay", date(2024, 1, 1), date(2024, 3, 31)),
            ("S1", "Alp", date(2024, 4, 1), date(2024, 6, 30)),
            ("S1", "Bay", date(2024, 7, 1), None),
        ],
    )


def test_volume_check_flags_truncated_file_but_not_peak_month(spark):
    row_counts = {
        (f"b{b}", m): 20 * b * (3 if m == 6 else 1)
        for b in range(1, 6)
        for m in range(1, 7)
    }
    row_counts["b4", 2] = 10
    rows = [
        branch_sale_row(branch, f"2024-{month:02}-01")
        for (branch, month), count in row_counts.items()
        for _ in range(count)
    ]
    rows += [branch_sale_row("b1", "2024-01-01", loaded_at=datetime(2024, 2, 1))] * 200
    flagged_rows = (
        loads.check_file_volumes(make_fact_df(spark, rows))
        .filter("verdict != 'usual'")
        .collect()
    )
    assert [(row.source_file, row.verdict) for row in flagged_rows] == [
        ("2024_02_b4_sales.csv", "low")
    ]


def test_branch_scorecard_uses_first_load_time_and_latest_row_counts(spark):
    january_file = "2024_01_b1_sales.csv"
    february_file = "2024_02_b1_sales.csv"
    log_rows = [
        run_log_row(1, "2024-02-01", "FAILED", source_file=january_file),
        run_log_row(2, "2024-02-03", source_file=january_file, rows_rejected=50),
        run_log_row(3, "2024-02-20", source_file=january_file, rows_rejected=5),
        run_log_row(4, "2024-03-01", "LOAD_FAILED", source_file=february_file),
    ]
    scorecard_df = loads.branch_scorecard(make_df(spark, "run_log", log_rows))
    assert_same_rows(scorecard_df.collect(), [("b1", 2, 1, 2, 5.0, 3.0, 3)])


def test_only_files_modified_after_latest_load_count_as_resent(spark):
    loaded_at = sale_row()["loaded_at"]
    mtimes = {
        "same.csv": loaded_at,
        "resent.csv": datetime.max,
        "new.csv": datetime.max,
    }
    listing = [
        {"file_name": name, "size_bytes": 1, "modified_at": mtime}
        for name, mtime in mtimes.items()
    ]
    fact_df = make_fact_df(
        spark, [sale_row(source_file="same.csv"), sale_row(source_file="resent.csv")]
    )
    resent_df = backlog.find_resent_files(
        make_df(spark, "drop_files", listing), fact_df
    )
    assert [row.file_name for row in resent_df.select("file_name").collect()] == [
        "resent.csv"
    ]


def test_date_correction_restates_old_and_new_months(spark):
    fact_df = make_fact_df(
        spark,
        [
            sale_row("2024-01-31"),
            sale_row("2024-01-31"),
            sale_row(transaction_id="other"),
        ],
    )
    correction = raw_row(date="01-02-2024", net_revenue="70")
    merge = SalesMerge(
        fact_df, clean(make_df(spark, "drop_rows", with_row_ids([correction])))
    )
    assert_same_rows(
        merge.restatement(fact_df).collect(),
        [(date(2024, 1, 1), 2, 0, -180.0), (date(2024, 2, 1), 0, 1, 70.0)],
    )
