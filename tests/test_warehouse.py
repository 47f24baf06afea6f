"""Tests for warehouse tables, published views and the jobs that update them."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.jobs import track_shuffles
from tests.support.rows import (
    run_log_row,
    csv_line,
    make_fact_df,
    make_df,
    with_row_ids,
    raw_row,
    sale_row,
    write_lines,
)
from tests.support.site import sorted_transaction_ids
from tillhouse.cleaning.chain import clean
from tillhouse.ingest.bulk_load import load_staged
from tillhouse.operators import joins
from tillhouse.plans.dashboard_flow import DATASETS, run_flow
from tillhouse.sources.tables import read_fact, read_table, table_path
from tillhouse.sources.text_folder import TextFolder
from tillhouse.statements import load_statement
from tillhouse.warehouse import analytics, corrections, queries, store, views
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import DEFAULT_BUCKETS, Warehouse

LATER = datetime(2024, 9, 1)


def test_views_reflect_appends_without_refresh(site):
    def get_row_counts():
        return {
            row.row_count for row in views.get_object_sizes(site.warehouse).collect()
        }

    views.publish_views(site.warehouse)
    assert get_row_counts() == {0}
    for count, day in enumerate(["2024-01-01", "2024-02-01"], 1):
        site.warehouse.append_facts(
            make_fact_df(site.spark, [sale_row(day, source_file="a.csv")])
        )
        site.warehouse.append_log(
            make_df(site.spark, "run_log", [run_log_row(count, day)])
        )
        assert get_row_counts() == {count}


def test_published_views_match_reference_sql(site, awkward_dir):
    site.warehouse.append_facts(read_fact(site.spark, awkward_dir))
    site.warehouse.append_log(read_table(site.spark, awkward_dir, "run_log"))
    views.publish_views(site.warehouse)
    for name in views.VIEWS:
        assert_matches_sql(
            site.warehouse.table(name), load_statement(name), awkward_dir
        )


def test_warehouses_cannot_share_database_name(site, tmp_path):
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(site.spark, str(tmp_path / "elsewhere"), site.warehouse.database)


def test_reopening_warehouse_cannot_change_bucket_count(site):
    with pytest.raises(ValueError, match="buckets"):
        Warehouse(site.spark, site.warehouse.root, buckets=8)
    assert Warehouse(site.spark, site.warehouse.root).buckets == DEFAULT_BUCKETS


def test_rewrite_rejects_rows_outside_target_partitions(site):
    site.warehouse.append_facts(make_fact_df(site.spark, [sale_row("2024-01-01")]))
    with pytest.raises(ValueError, match="outside"):
        site.warehouse.rewrite(
            make_fact_df(site.spark, [sale_row()]), lambda _: site.warehouse.fact()
        )
    assert site.stored_ids() == ["T1"]


def test_rebuild_replaces_entire_table(spark, tmp_path):
    table = analytics.get_analytics_table(spark, str(tmp_path))
    for day in ["2024-01-01", "2024-02-01"]:
        analytics.rebuild_table(table, make_fact_df(spark, [sale_row(day)]))
    assert [row.yearmonth for row in table.read().collect()] == ["2024-02"]
    assert [location.rpartition("/")[2] for location in table.obsolete()] == [
        "1",
        "period=2024-01",
    ]


def test_incremental_update_matches_full_rebuild_for_each_change_type(site, tmp_path):
    warehouse = site.warehouse

    def update_and_verify():
        months = analytics.update_analytics(Warehouse(site.spark, warehouse.root))
        rebuilt_df = analytics.monthly_analytics(warehouse.fact())
        assert_same_rows(
            warehouse.table("monthly_analytics").collect(), rebuilt_df.collect()
        )
        return months

    duplicate_loads = [
        sale_row("2023-05-01", source_file="x"),
        sale_row(source_file="x", loaded_at=LATER),
    ]
    other_rows = [
        sale_row("2022-01-01", transaction_id="quiet"),
        sale_row("2024-01-31", source_file="a.csv"),
    ]
    warehouse.append_facts(make_fact_df(site.spark, duplicate_loads + other_rows))
    update_and_verify()
    unchanged_partition = analytics.open_analytics(warehouse).state().folders["2022-01"]

    corrections.remove_double_loads(warehouse)
    assert update_and_verify() == ["2023-05"]
    site.deliver("a.csv", "moved", date="01-02-2024")
    site.ingest(force=True)
    assert update_and_verify() == ["2024-01", "2024-02"]
    correction_rows = with_row_ids([raw_row(transaction_id="moved", date="01-06-2024")])
    corrections.merge_sales(
        warehouse, clean(make_df(site.spark, "drop_rows", correction_rows))
    )
    assert update_and_verify() == ["2024-02", "2024-06"]
    staged_rows = [sale_row(loaded_at=datetime(2001, 1, 1)), sale_row(yearmonth=None)]
    write_lines(
        tmp_path / "stage" / "s.csv",
        ["header", *(csv_line(row.values()) for row in staged_rows)],
    )
    load_staged(TextFolder(site.spark, str(tmp_path / "stage")), warehouse)
    assert update_and_verify() == ["2024-03", "other"]
    assert update_and_verify() == []
    assert (
        analytics.open_analytics(warehouse).state().folders["2022-01"]
        == unchanged_partition
    )


def test_failed_rewrite_leaves_existing_rows_readable(site):
    site.warehouse.append_facts(
        make_fact_df(site.spark, [sale_row("2024-01-01"), sale_row("2024-02-01")])
    )
    failing_expr = F.expr("if(month = 2, raise_error('disk full'), 'new')")
    with pytest.raises(Exception, match="disk full"):
        fact_df = site.warehouse.fact()
        site.warehouse.rewrite(
            fact_df, lambda df: df.withColumn("transaction_id", failing_expr)
        )
    assert (
        site.stored_ids()
        == sorted_transaction_ids(read_fact(site.spark, site.warehouse.root))
        == ["T1", "T1"]
    )


def test_concurrent_write_is_rejected(site):
    stale_state = site.warehouse.store.state()
    site.warehouse.append_facts(make_fact_df(site.spark, [sale_row()]))
    with pytest.raises(FileExistsError, match="Another job"):
        site.warehouse.store.switch(stale_state, {}, stale_state.notes)
    assert site.stored_ids() == ["T1"]


def test_surrogate_keys_are_stable_and_date_dimension_has_no_gaps(spark, tmp_path):
    initial_rows = [
        sale_row("2024-02-27", customer_id="m"),
        sale_row("2024-02-27", customer_id=None),
    ]
    star = StarSchema(spark, str(tmp_path))
    star.publish(make_fact_df(spark, initial_rows))
    initial_customers = set(star.dimension("customer").collect())
    star.publish(
        make_fact_df(spark, [*initial_rows, sale_row("2024-03-01", customer_id="a")])
    )
    customers = star.dimension("customer").collect()
    assert initial_customers < set(customers) and sorted(
        row.customer_key for row in customers
    ) == [1, 2, 3]
    date_keys = sorted(row.date_key for row in star.dimension("date").collect())
    assert date_keys == [20240227, 20240228, 20240229, 20240301]


def test_customer_dimension_uses_shuffled_hash_join(spark, tmp_path, as_if_large):
    star = StarSchema(spark, str(tmp_path))
    star.publish(make_fact_df(spark, [sale_row(), sale_row(customer_segment=None)]))
    joined_df = star.joined()
    assert len({row.customer_key for row in joined_df.collect()}) == 2
    plan = joined_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 1 and "SortMergeJoin" not in plan


def test_star_schema_reconstructs_clean_transactions(spark, data_dir):
    star_df = queries.sales_star_schema(spark, data_dir)
    value_columns = [name for name in star_df.columns if not name.endswith("_key")]
    expected_sql = (
        f"SELECT {', '.join(value_columns)}, strftime(txn_date, '%Y%m%d')::INT AS date_key"
        f" FROM ({load_statement('clean_transactions_view')})"
    )
    assert_matches_sql(
        star_df.select(*value_columns, "date_key"), expected_sql, data_dir
    )


def test_merge_is_idempotent_for_non_null_ids(site):
    existing_rows = [
        sale_row(transaction_id=txn_id)
        for txn_id in ["fixed", "fixed", "refused", None]
    ]
    existing_rows.append(sale_row("2020-01-01", transaction_id="fixed"))
    site.warehouse.append_facts(make_fact_df(site.spark, existing_rows))
    incoming_rows = [
        raw_row(transaction_id="fixed", units_sold="7"),
        raw_row(transaction_id="fixed", units_sold="8"),
        raw_row(transaction_id="refused", date="never"),
        raw_row(transaction_id="new"),
    ]
    sales_df = clean(make_df(site.spark, "drop_rows", with_row_ids(incoming_rows)))
    expected_existing = [
        ("refused", 2, "kept"),
        (None, 2, "kept"),
        ("fixed", 8, "updated"),
    ]
    for action in ["inserted", "updated"]:
        merged_df = corrections.merge_sales(site.warehouse, sales_df)
        rows = merged_df.select(
            "transaction_id", "units_sold", "merge_action"
        ).collect()
        assert_same_rows(rows, [*expected_existing, ("new", 2, action)])


def test_remove_duplicate_loads_is_idempotent(site):
    rows = [
        sale_row(transaction_id="old"),
        *[sale_row(loaded_at=LATER)] * 2,
        sale_row(source_file="2024_03_x"),
    ]
    site.warehouse.append_facts(make_fact_df(site.spark, rows))
    for rows_before in [4, 3]:
        file_stats = corrections.remove_double_loads(site.warehouse).collect()
        assert sum(stats.rows_before for stats in file_stats) == rows_before
        assert site.stored_ids() == ["T1"] * 3


def test_remove_duplicate_loads_does_not_shuffle_retained_rows(site, monkeypatch):
    rows = [
        sale_row(transaction_id="old"),
        sale_row(loaded_at=LATER),
        sale_row(source_file=None),
    ]
    site.warehouse.append_facts(
        make_fact_df(site.spark, [*rows, sale_row(loaded_at=None)])
    )
    table, shuffle_flags = site.warehouse.store, []
    tracked_write = track_shuffles(site.spark, table.write_aside, shuffle_flags)
    monkeypatch.setattr(table, "write_aside", tracked_write)
    corrections.remove_double_loads(site.warehouse)
    assert shuffle_flags == [False]
    assert site.stored_ids() == ["T1"] * 3


def test_append_shuffles_only_to_avoid_small_files(site, monkeypatch):
    table, shuffle_flags = site.warehouse.store, []
    monkeypatch.setattr(
        table, "append", track_shuffles(site.spark, table.append, shuffle_flags)
    )
    for count in [8_000, 8]:
        range_df = site.spark.range(0, count, numPartitions=4)
        site.warehouse.append_facts(
            range_df.crossJoin(F.broadcast(make_fact_df(site.spark, [sale_row()])))
        )
    assert shuffle_flags == [False, True]
    assert (site.warehouse.fact().count(), len(table.read().inputFiles())) == (8_008, 5)


def test_rewrite_compacts_fragmented_partition(site, monkeypatch):
    monkeypatch.setattr(store, "_MOST_FILES_PER_PARTITION", 3)
    for row in [sale_row(transaction_id="old"), *[sale_row(loaded_at=LATER)] * 3]:
        site.warehouse.append_facts(make_fact_df(site.spark, [row]))
    corrections.remove_double_loads(site.warehouse)
    assert site.stored_ids() == ["T1"] * 3
    assert len(site.warehouse.store.read().inputFiles()) == 1


def test_merge_is_exact_despite_prefilter_hash_collisions(
    site, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 128)
    existing_ids = [*(f"T{n}" for n in range(200)), None]
    site.warehouse.append_facts(
        make_fact_df(
            site.spark, [sale_row(transaction_id=txn_id) for txn_id in existing_ids]
        )
    )
    upserts = [
        *((f"T{n}", 7) for n in range(150, 250)),
        *((f"T{n}", 8) for n in range(180, 220)),
    ]
    null_id_rows = [(None, 5), (None, 6)]
    raw_rows = [
        raw_row(transaction_id=txn_id, units_sold=str(units))
        for txn_id, units in upserts + null_id_rows
    ]
    corrections.merge_sales(
        site.warehouse, clean(make_df(site.spark, "drop_rows", with_row_ids(raw_rows)))
    )
    expected = [
        *(dict.fromkeys(existing_ids, 2) | dict(upserts)).items(),
        *null_id_rows,
    ]
    actual_df = site.warehouse.fact().select("transaction_id", "units_sold")
    assert_same_rows(actual_df.collect(), expected)


def test_write_corrected_does_not_overwrite_source(site):
    site.warehouse.append_facts(make_fact_df(site.spark, [sale_row()]))
    fact_df = site.warehouse.fact()
    with pytest.raises(AnalysisException, match="already exists"):
        corrections.write_corrected(
            fact_df, corrections.DuplicateLoadRepair(fact_df), site.warehouse.root
        )
    assert site.stored_ids() == ["T1"]


def test_in_place_corrections_match_reference_sql(spark, tmp_path, awkward_dir):
    def make_warehouse(name):
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.append_facts(read_fact(spark, awkward_dir))
        return warehouse

    repair_report_df = corrections.remove_double_loads(make_warehouse("repaired"))
    assert_matches_sql(
        repair_report_df, load_statement("remove_double_loads"), awkward_dir
    )
    sales_df = clean(read_table(spark, awkward_dir, "drop_rows"))
    merged_df = corrections.merge_sales(make_warehouse("merged"), sales_df)
    columns, expected = run_sql(load_statement("merge_corrections"), awkward_dir)
    assert_same_rows(merged_df.select(*dict(columns)).collect(), expected)


def test_flow_publishes_all_dashboard_datasets(site):
    site.warehouse.append_facts(make_fact_df(site.spark, [sale_row()]))
    site.deliver("2025_01_b1_sales.csv", "T1", "late")
    run_flow(site.drop, site.output_dir, site.warehouse, figures=list(DATASETS))

    def read_first_row(name):
        return site.spark.read.parquet(table_path(site.warehouse.root, name)).first()

    assert site.warehouse.table("monthly_summary").first().total_orders == 2
    assert site.warehouse.table("monthly_analytics").first().total_net_revenue == 270
    assert read_first_row("executive_kpis").total_revenue == 270
    assert read_first_row("run_health_kpis").rows_loaded == 2
    assert all(
        Path(table_path(str(site.warehouse_dir), name)).exists() for name in DATASETS
    )
