"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    arrow_table,
    run_log_row,
    make_fact_df,
    make_df,
    sale_row,
    write_lines,
)
from tillhouse.cleaning.quality import quality_report
from tillhouse.streaming import quality, runs, sales
from tillhouse.streaming.base import read_parquet_stream
from tillhouse.streaming.drops import watch_drop_folder


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a pre-commit crash and force a replay."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ]:
        path.unlink(missing_ok=True)


def run_stream_with_replays(spark, folder, source, batches, open_table, start_query):
    """Process each batch twice and return the output table's rows after each replay."""
    table = open_table(spark, str(folder))
    checkpoint = folder / "checkpoint"
    (folder / "feed").mkdir()

    def run_stream():
        stream = read_parquet_stream(spark, str(folder / "feed"), source)
        start_query(stream, table, str(checkpoint)).awaitTermination()

    results = []
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            arrow_table(source, rows), folder / "feed" / f"{batch_index}.parquet"
        )
        run_stream()
        remove_last_commit(checkpoint)
        run_stream()
        results.append(table.read().drop(*sales.PROGRESS_STATE_COLUMNS).collect())
    return results


def test_quality_counts_detect_duplicates_across_batches(spark, tmp_path):
    rows = generate_edge_case_tables()["drop_rows"]
    batches = [rows[600:], rows[:600], rows[:50]]
    job = (quality.quality_table, quality.track_quality)
    *_, actual = run_stream_with_replays(spark, tmp_path, "drop_rows", batches, *job)
    assert_same_rows(
        actual, quality_report(make_df(spark, "drop_rows", rows + rows[:50])).collect()
    )


def test_late_sale_updates_revenue_for_its_event_date(spark, tmp_path):
    batches = [
        [
            sale_row("2020-01-01", region=None),
            sale_row("2020-01-02", net_revenue=None),
            sale_row("2024-05-05"),
        ],
        [sale_row(unit_price=None)],
        [sale_row("2020-01-01", region=None, net_revenue=-40, return_flag=True)],
    ]
    job = (sales.daily_revenue_table, sales.track_daily_revenue)
    *_, actual = run_stream_with_replays(spark, tmp_path, "fact_txns", batches, *job)
    assert_same_rows(
        actual,
        [
            (date(2020, 1, 1), None, 2, 1, 50.0, 60.0),
            (date(2020, 1, 2), "North Bay", 1, 0, None, 30.0),
            (date(2024, 5, 5), "North Bay", 1, 0, 90.0, 30.0),
        ],
    )


def test_late_sales_update_target_reached_date(spark, tmp_path):
    batches = [
        [
            sale_row("2024-03-10"),
            sale_row("2024-03-20", net_revenue=10),
            sale_row("2024-03-25", net_revenue=-50),
        ],
        [sale_row("2024-03-10", net_revenue=10, monthly_target=None)],
        [sale_row("2024-03-01", net_revenue=None, monthly_target=500)],
    ]
    job = (sales.target_progress_table, sales.track_target_progress)
    results = run_stream_with_replays(spark, tmp_path, "fact_txns", batches, *job)
    assert [tuple(row)[2:] for (row,) in results] == [
        (50.0, 100.0, date(2024, 3, 20)),
        (60.0, 100.0, date(2024, 3, 10)),
        (60.0, 200.0, None),
    ]


def test_new_checkpoint_does_not_double_count_sales(spark, tmp_path):
    job = (sales.target_progress_table, sales.track_target_progress)
    run_stream_with_replays(
        spark,
        tmp_path,
        "fact_txns",
        [[sale_row()], [sale_row(unit_price=None)], [sale_row()]],
        *job,
    )
    table = sales.target_progress_table(spark, str(tmp_path))
    stream = read_parquet_stream(spark, str(tmp_path / "feed"), "fact_txns")
    sales.track_target_progress(
        stream, table, str(tmp_path / "anew")
    ).awaitTermination()
    assert [row.revenue for row in table.read().collect()] == [180]


def test_each_run_counts_in_seven_windows_regardless_of_arrival_order(spark, tmp_path):
    batches = [
        [run_log_row(1, "2024-01-07 00:00:00")],
        [run_log_row(2, "2024-01-01 23:59:59", "FAILED")],
    ]
    job = (runs.run_health_table, runs.track_run_health)
    *_, actual = run_stream_with_replays(spark, tmp_path, "run_log", batches, *job)
    assert len(actual) == 13 and sum(row.runs for row in actual) == 14
    assert [tuple(row) for row in actual if row.runs == 2] == [
        (date(2024, 1, 1), 2, 1, 50.0, 198, 2)
    ]


def test_drop_files_are_loaded_and_logged_exactly_once(site, tmp_path):
    checkpoint = tmp_path / "checkpoint"

    def run_and_replay():
        for is_replay in [False, True]:
            if is_replay:
                remove_last_commit(checkpoint)
            query = watch_drop_folder(
                site.drop, site.output_dir, site.warehouse, str(checkpoint)
            )
            query.awaitTermination()

    site.warehouse.append_facts(
        make_fact_df(site.spark, [sale_row(source_file="loaded.csv")])
    )
    site.deliver("loaded.csv", "again")
    site.deliver("first (1).csv", "a")
    site.deliver("no rows.csv")
    site.deliver("other.txt", "ignored")
    site.deliver("archive/old.csv", "ignored")
    write_lines(site.drop_dir / "bad.csv", ["not,a,header"])
    run_and_replay()

    site.deliver("old.csv", "b")
    os.utime(site.drop_dir / "old.csv", (86400, 86400))
    run_and_replay()
    write_lines(site.drop_dir / "empty.csv", [])
    run_and_replay()

    assert site.stored_ids() == ["T1", "a", "b"]
    assert site.logged() == {
        ("first (1).csv", "SUCCESS"): 1,
        ("no rows.csv", "SUCCESS"): 1,
        ("old.csv", "SUCCESS"): 1,
        ("bad.csv", "FAILED"): 1,
        ("empty.csv", "FAILED"): 1,
    }


def test_failed_load_is_retried_after_restart_without_duplicates(
    site, tmp_path, monkeypatch
):
    def run_stream():
        checkpoint = str(tmp_path / "checkpoint")
        watch_drop_folder(
            site.drop, site.output_dir, site.warehouse, checkpoint
        ).awaitTermination()

    def fail_append(_df):
        raise OSError("a passing fault")

    site.deliver("a.csv", "a")
    with monkeypatch.context() as patch:
        patch.setattr(site.warehouse, "append_facts", fail_append)
        run_stream()
    site.deliver("_late.csv", "late")
    remove_last_commit(tmp_path / "checkpoint")
    run_stream()
    run_stream()
    assert site.stored_ids() == ["a", "late"]
    expected_entries = [
        ("a.csv", "LOAD_FAILED"),
        ("a.csv", "SUCCESS"),
        ("_late.csv", "SUCCESS"),
    ]
    assert site.logged() == dict.fromkeys(expected_entries, 1)
