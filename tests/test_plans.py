"""Tests for predicate pushdown, pruning, shuffles and code generation in physical plans."""

import re

import pytest

from tests.support.rows import make_fact_df, sale_row
from tillhouse.cleaning import queries as cleaning
from tillhouse.ingest import queries as ingest
from tillhouse.monitoring import queries as monitoring
from tillhouse.reports import queries as reports
from tillhouse.session import changed_settings
from tillhouse.warehouse import queries as warehouse
from tillhouse.warehouse.views import publish_views

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, sample_data, capsys):
    def get_plan(query, *columns, mode="formatted"):
        with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            query(spark, str(sample_data / "sf0.001")).select(*columns or "*").explain(
                mode
            )
        return capsys.readouterr().out

    return get_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        warehouse.monthly_summary,
        warehouse.salesperson_performance,
        reports.regional_rank,
        reports.discount_impact,
        reports.category_yoy,
        reports.segment_trend,
        reports.return_rate,
        reports.rolling_3m_revenue,
        reports.executive_kpis,
        reports.revenue_trend,
    ],
)
def test_reports_push_down_filters_and_prune_columns(explain, query):
    plan = explain(query)
    filters = re.findall(r"PushedFilters: .*", plan)
    assert filters and all("GreaterThan(unit_price,0.0)" in line for line in filters)
    assert not re.search(
        r"ReadSchema: .*(product_name|source_file|payment_method)", plan
    )
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_view_prunes_unused_distinct_counts(explain):
    plan = explain(warehouse.monthly_summary, "yearmonth", "total_revenue")
    assert count_operators(plan, "Scan") == count_operators(plan, "Exchange") == 1
    assert "customer_id" not in plan


def test_published_view_pushes_filter_down_to_every_scan(site, capsys):
    publish_views(site.warehouse)
    site.warehouse.sql("SELECT * FROM monthly_summary WHERE year = 2024").explain(
        "formatted"
    )
    filters = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert filters and all("EqualTo(year,2024)" in line for line in filters)


def test_cleaning_uses_one_scan_and_one_shuffle(explain):
    plan = explain(cleaning.clean_rows)
    assert count_operators(plan, "Scan") == count_operators(plan, "Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_rows,
        cleaning.quality_report,
        cleaning.cast_failures,
        ingest.staged_load_errors,
        monitoring.amount_audit,
    ],
)
def test_wide_row_checks_stay_within_jit_method_size_limit(explain, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(query, mode="codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_month_filter_prunes_partitions(site, capsys):
    late_row = sale_row("2024-01-30", source_file="2024_03_b1_sales.csv")
    site.warehouse.append_facts(
        make_fact_df(
            site.spark, [sale_row("2024-01-01"), sale_row("2024-02-01"), late_row]
        )
    )
    january_df = site.warehouse.fact_of_months(["2024-01"])
    january_df.explain("formatted")
    (filters,) = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
    assert sorted(re.findall(r"2024_\d\d", filters)) == ["2024_01", "2024_03"]
    assert january_df.count() == 2
