"""End-to-end CLI tests, from warehouse setup to reporting."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.rows import make_fact_df, sale_row, write_lines
from tillhouse.cli import main


@pytest.fixture
def run(site, capsys):
    def run_job(job, *args, status=0):
        path_options = (
            {}
            if job in {"transform", "headers"}
            else {"--warehouse": site.warehouse.root}
        )
        if job in {"ingest", "flow", "watch", "transform"}:
            path_options |= {"--drop": site.drop.path, "--output": site.output_dir}
        path_args = [arg for option in path_options.items() for arg in option]
        assert main([job, *map(str, args), *path_args]) == status
        return capsys.readouterr().out

    return run_job


def test_previews_and_merges_corrections(site, run, tmp_path):
    site.warehouse.append_facts(make_fact_df(site.spark, [sale_row()]))
    site.deliver("fix.csv", "T1", net_revenue="12.50")
    write_lines(tmp_path / "stage" / "s.csv", ["header", "too,short"])
    assert "fix.csv" in run("headers", "--drop", site.drop.path)
    run("snapshot", "--drop", site.drop.path, "--stage", tmp_path / "stage")
    assert "fix.csv" in run("report", "pending_files")
    assert "malformed" in run("report", "staged_load_errors")
    assert "-77.5" in run("report", "merge_restatement")
    assert "updated" in run("merge")
    assert [row.net_revenue for row in site.warehouse.fact().collect()] == [12.5]


def test_loads_diffs_and_publishes_transform_output(site, run):
    site.deliver("a.csv", "a")
    run("transform")
    assert json.loads(run("load", "--output", site.output_dir))["rows_loaded"] == 1
    site.deliver("a.csv", "a", product_name="Hoe")
    assert "product_name" in run("diff", "--drop", site.drop.path)
    assert json.loads(run("ingest", "--resent"))["processed"] == 1
    run("rebucket", "--buckets", 2)
    run("star")
    assert "Hoe" in run(
        "sql", "SELECT * FROM star_sales JOIN dim_product USING (product_key)"
    )
    assert "drop_month=" in run("obsolete")


def test_ad_hoc_sql_runs_against_views(site, run, tmp_path):
    site.warehouse.append_facts(
        make_fact_df(site.spark, [sale_row(region='FAR, "north"')])
    )
    query = "SELECT region, sum(net_revenue) AS revenue FROM clean_transactions_view GROUP BY 1"
    run("sql", query, "--save", tmp_path / "result", "--format", "csv")
    (part_file,) = (tmp_path / "result").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "region,revenue",
        '"Far, ""north""",90.00',
    ]
    assert site.spark.catalog.currentDatabase() == "default"


def test_failed_file_returns_nonzero_exit_code(site, run):
    write_lines(site.drop_dir / "empty.csv", [])
    assert json.loads(run("ingest", status=1))["failed"] == 1
    assert "empty.csv" in run("headers", "--drop", site.drop.path, status=1)


def test_missing_input_returns_distinct_exit_code(run, tmp_path, caplog):
    run("headers", "--drop", tmp_path / "nowhere", status=2)
    assert "nowhere" in caplog.text


def test_large_amounts_print_without_scientific_notation(run):
    assert "|12,345,678.9|" in run("sql", "SELECT 12345678.9D AS amount, 1 AS amount")
