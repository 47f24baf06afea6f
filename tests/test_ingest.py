"""Tests for ingest reruns, forced reloads, failures and crash recovery, using synthetic bad files."""

import logging
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.compare import assert_same_rows
from tests.support.jobs import track_shuffles
from tests.support.rows import (
    run_log_row,
    drop_lines,
    make_fact_df,
    make_df,
    raw_row,
    sale_row,
    write_lines,
)
from tests.support.site import SimulatedCrash, sorted_transaction_ids, stop
from tillhouse.ingest.isolation import isolate_failures
from tillhouse.ingest.output_load import load_output
from tillhouse.ingest.reload_diff import reload_diff
from tillhouse.ingest.transform import transform_folder
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.clean_csv import read_clean_csv
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.warehouse.store import Warehouse

JANUARY_FILE = "2025_01_b1_sales.csv"
FEBRUARY_FILE = "2025_02_b1_sales.csv"
OTHER_BRANCH_FILE = "2025_01_b2_sales.csv"


def counters(run):
    return run.processed, run.skipped, run.failed


def test_empty_drop_folder_is_noop(site):
    assert set(site.ingest().summary().values()) == {0}


def test_ingest_loads_and_logs_new_files(site, caplog):
    existing_row = sale_row(transaction_id="old", source_file=JANUARY_FILE)
    site.warehouse.append_facts(make_fact_df(site.spark, [existing_row]))
    site.warehouse.append_log(
        make_df(site.spark, "run_log", [run_log_row(41, "2030-01-01")])
    )
    site.deliver(JANUARY_FILE, "resent")
    rows = [raw_row(), raw_row(), raw_row(date="x"), raw_row(transaction_id="x" * 31)]
    write_lines(site.drop_dir / FEBRUARY_FILE, drop_lines(rows, (*RAW_COLUMNS, "till")))
    write_lines(site.drop_dir / "short.csv", drop_lines(rows, RAW_COLUMNS[2:]))
    site.deliver("no rows.csv")

    with caplog.at_level(logging.WARNING):
        run = site.ingest()
    assert_same_rows(
        run.files().collect(),
        [
            (JANUARY_FILE, "SKIPPED", 0, 0, 0, 0, 0, 1, 90.0, 0),
            (FEBRUARY_FILE, "SUCCESS", 4, 2, 2, 1, 1, 1, 90.0, 1),
            ("no rows.csv", "SUCCESS", 0, 0, 0, 0, 0, 0, None, 1),
            ("short.csv", "FAILED", 0, 0, 0, 0, 0, 0, None, 1),
        ],
    )
    assert_same_rows(
        run.log_rows().select("log_id", "source_file", "error_message").collect(),
        [
            (42, FEBRUARY_FILE, ""),
            (43, "no rows.csv", ""),
            (44, "short.csv", "The header lacks these columns: date, transaction_id"),
        ],
    )
    assert sorted_transaction_ids(read_clean_csv(site.spark, site.output_dir)) == [
        "T1",
        "x" * 31,
    ]
    assert f"extra columns of {FEBRUARY_FILE}: till" in caplog.text
    assert f"Skipped 1 rows of {FEBRUARY_FILE}" in caplog.text and run.rows_skipped == 1

    assert counters(site.ingest()) == (1, 2, 1)
    assert site.stored_ids() == ["T1", "old"]


def test_batching_does_not_change_result(site):
    for i in range(3):
        site.deliver(f"{i}.csv", f"T{i}")
    run = site.ingest(files_per_batch=2)
    assert site.stored_ids() == ["T0", "T1", "T2"]
    assert sorted(row.log_id for row in run.log_rows().collect()) == [1, 2, 3]
    assert all(row.reloaded for row in run.stored_months().collect())


def test_force_reloads_valid_files_even_if_empty(site):
    for name, transaction_id in [
        (JANUARY_FILE, "a"),
        (OTHER_BRANCH_FILE, "b"),
        (FEBRUARY_FILE, "c"),
    ]:
        site.deliver(name, transaction_id)
    site.ingest()
    site.warehouse.append_facts(
        make_fact_df(site.spark, [sale_row(transaction_id="untouched")])
    )
    untouched_paths = [
        path
        for path in site.warehouse.store.state().folders.values()
        if "2024_03" in path
    ]

    site.deliver(JANUARY_FILE, "a2", "a3")
    site.deliver(FEBRUARY_FILE)
    write_lines(site.drop_dir / OTHER_BRANCH_FILE, ["not,a,header"])
    for _ in range(2):
        assert counters(site.ingest(force=True)) == (2, 0, 1)
        assert site.stored_ids() == ["a2", "a3", "b", "untouched"]
    reopened = Warehouse(site.spark, site.warehouse.root, "reopened")
    assert sorted_transaction_ids(reopened.fact()) == site.stored_ids()
    assert sorted_transaction_ids(read_clean_csv(site.spark, site.output_dir)) == [
        "a2",
        "a3",
        "b",
    ]
    assert (
        untouched_paths
        and untouched_paths[0] in site.warehouse.store.state().folders.values()
    )


def test_forced_reload_respects_file_pattern(site):
    site.deliver(JANUARY_FILE, "a")
    site.deliver(FEBRUARY_FILE, "b")
    site.ingest()
    site.deliver(JANUARY_FILE, "a2")
    site.deliver(FEBRUARY_FILE, "b2")
    assert counters(site.ingest(force=True, only="2025_01_*")) == (1, 0, 0)
    assert site.stored_ids() == ["a2", "b"]


def test_reload_rewrites_only_affected_buckets_once(site):
    for branch in range(8):
        site.deliver(f"2025_01_b{branch}_sales.csv", f"T{branch}")
    site.ingest()
    store = site.warehouse.store
    initial_folders = store.state().folders
    site.deliver("2025_01_b7_sales.csv", "corrected")
    site.ingest(force=True, only="*_b7_*")
    assert (
        len(initial_folders) > 4
        and len(store.state().folders.items() - initial_folders.items()) == 1
    )

    site.warehouse.rebucket(2)
    assert counters(site.ingest()) == (0, 8, 0)
    existing_paths = set(
        site.warehouse_dir.glob("fact_txns.parquet/_versions/*/drop_month=*")
    )
    assert counters(site.ingest(force=True, files_per_batch=2)) == (8, 0, 0)
    new_paths = (
        set(site.warehouse_dir.glob("fact_txns.parquet/_versions/*/drop_month=*"))
        - existing_paths
    )
    assert sorted(path.name[-1] for path in new_paths) == ["0", "1"]
    assert site.stored_ids() == [*(f"T{branch}" for branch in range(7)), "corrected"]


def test_noop_run_job_count_does_not_scale_with_file_count(site):
    def count_jobs(pattern):
        sc = site.spark.sparkContext
        job_group = f"{site.output_dir}{pattern}"
        sc.setJobGroup(job_group, "an idle run")
        assert site.ingest(only=pattern, files_per_batch=2).processed == 0
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    for i in range(30):
        site.deliver(f"2025_01_{i:02}.csv", f"T{i}")
    site.ingest()
    assert count_jobs("*") <= count_jobs("*_0[01].csv") + 1


def test_reload_does_not_shuffle_rows_from_other_files(site, monkeypatch):
    site.warehouse.rebucket(1)
    stored_rows = [
        sale_row(transaction_id="old", source_file="a.csv"),
        sale_row(source_file="b.csv"),
    ]
    site.warehouse.append_facts(make_fact_df(site.spark, stored_rows))
    store, shuffle_flags = site.warehouse.store, []
    tracked_write = track_shuffles(site.spark, store.write_aside, shuffle_flags)
    monkeypatch.setattr(store, "write_aside", tracked_write)
    replacement_df = make_fact_df(
        site.spark, [sale_row(transaction_id="new", source_file="a.csv")] * 2_000
    )
    site.warehouse.replace_files(["a.csv"], replacement_df.coalesce(1))
    assert shuffle_flags == [False]
    assert site.stored_ids() == ["T1", *["new"] * 2_000]


def test_resent_mode_reloads_only_files_modified_since_load(site):
    for name in (JANUARY_FILE, FEBRUARY_FILE):
        site.deliver(name, "old")
    site.ingest()
    for name in (JANUARY_FILE, FEBRUARY_FILE, OTHER_BRANCH_FILE):
        site.deliver(name, "new")
    os.utime(site.drop_dir / FEBRUARY_FILE, (0, 0))
    assert counters(site.ingest(resent=True)) == (1, 2, 0)
    assert counters(site.ingest(resent=True)) == (0, 3, 0)
    assert site.stored_ids() == ["new", "old"]


def test_loads_hidden_files_and_names_with_special_characters(site):
    names = ["_late.csv", ".dot.csv", "export 09:30.csv", "plain.csv"]
    for name in names:
        site.deliver(name, name)
    assert counters(site.ingest()) == (4, 0, 0)
    assert site.stored_ids() == sorted(names)


def test_consecutive_unreadable_files_do_not_block_valid_files(site, monkeypatch):
    for i in range(64):
        site.deliver(f"2025_01_{i:02}.csv", f"T{i}")
    listing = site.drop.listing()
    monkeypatch.setattr(DropFolder, "listing", lambda *_: listing)
    for i in range(34):
        (site.drop_dir / f"2025_01_{i:02}.csv").unlink()
    assert counters(site.ingest()) == (30, 0, 34)
    assert site.stored_ids() == [f"T{i}" for i in range(34, 64)]


@pytest.mark.parametrize("stops", [False, True])
def test_load_output_is_idempotent(site, monkeypatch, stops):
    names = ["x" * 101, 'a, "b"']
    rows = [
        raw_row(customer_id="NULL"),
        *(raw_row(product_name=name) for name in names),
    ]
    write_lines(site.drop_dir / "_a 09:30.csv", drop_lines(rows))
    write_lines(site.drop_dir / "bad.csv", ["not,a,header"])
    transform_folder(site.drop, site.output_dir)
    if stops:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(site.warehouse, "append_log", stop)
            load_output(site.output_dir, site.warehouse)
    else:
        run = load_output(site.output_dir, site.warehouse)
        assert (*counters(run), run.rows_loaded, run.rows_skipped) == (1, 0, 1, 2, 1)

    transform_folder(site.drop, site.output_dir)
    assert counters(load_output(site.output_dir, site.warehouse)) == (0, 1, 1)
    stored_rows = site.warehouse.fact().select("product_name", "customer_id").collect()
    assert_same_rows(stored_rows, [("Rake", None), ('a, "b"', "C1")])
    assert site.logged()["_a 09:30.csv", "SUCCESS"] == 1


def test_reload_diff_reports_added_removed_and_changed_transactions(site):
    stored_ids = ["same", "gone", "amended", "doubled", "doubled", None]
    stored_rows = [
        sale_row(transaction_id=txn_id, source_file=JANUARY_FILE)
        for txn_id in stored_ids
    ]
    incoming_rows = [
        raw_row(transaction_id=txn_id) for txn_id in ["same", "new", "doubled", None]
    ]
    incoming_rows.append(
        raw_row(transaction_id="amended", units_sold="3", net_revenue=None)
    )
    write_lines(site.drop_dir / JANUARY_FILE, drop_lines(incoming_rows))
    site.deliver(FEBRUARY_FILE, "never loaded")
    assert_same_rows(
        reload_diff(site.drop, make_fact_df(site.spark, stored_rows))
        .drop("source_file")
        .collect(),
        [
            ("gone", "removed", 1, 0, 90.0, None, None),
            ("new", "added", 0, 1, None, 90.0, None),
            ("amended", "changed", 1, 1, 90.0, None, "units_sold|net_revenue"),
            ("doubled", "changed", 2, 1, 180.0, 90.0, ""),
        ],
    )


def test_read_failure_is_isolated_to_one_file(site):
    for name in "abc":
        site.deliver(f"{name}.csv", name)
    # A checksum mismatch makes Hadoop fail when reading b.csv.
    (site.drop_dir / ".b.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    run = site.ingest()
    assert counters(run) == (2, 0, 1)
    assert site.stored_ids() == ["a", "c"]
    failure = run.log_rows().filter("status = 'FAILED'").first()
    assert failure.source_file == "b.csv" and 0 < len(failure.error_message) <= 500


def test_write_failure_is_rolled_back_and_logged_per_file(site, monkeypatch):
    site.deliver(JANUARY_FILE, "a1", "a2")
    site.deliver(FEBRUARY_FILE, "b1", "b2")
    original_append = site.warehouse.append_facts

    def fail_midway_for_february(df):
        if "b1" not in sorted_transaction_ids(df):
            return original_append(df)
        original_append(df.filter("endswith(transaction_id, '1')"))
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(site.warehouse, "append_facts", fail_midway_for_february)
        log_rows = site.ingest().log_rows().drop("log_id", "run_timestamp").collect()
    assert_same_rows(
        log_rows,
        [
            (JANUARY_FILE, 2, 2, 0, "SUCCESS", ""),
            (FEBRUARY_FILE, 0, 0, 0, "LOAD_FAILED", "disk full"),
        ],
    )
    assert site.stored_ids() == ["a1", "a2"]
    assert counters(site.ingest()) == (1, 1, 0)


@pytest.mark.parametrize(
    "stored_before_stop", ["false", "transaction_id != 'b2'", "true"]
)
def test_next_run_recovers_from_crash(site, monkeypatch, stored_before_stop):
    site.deliver(JANUARY_FILE, "a1", "a2")
    site.deliver(FEBRUARY_FILE, "b1", "b2")
    write_lines(site.drop_dir / "empty.csv", [])
    original_append = site.warehouse.append_facts

    def crash_during_append(df):
        original_append(df.filter(stored_before_stop))
        raise SimulatedCrash

    monkeypatch.setattr(site.warehouse, "append_facts", crash_during_append)
    with pytest.raises(SimulatedCrash):
        site.ingest()
    assert not site.logged()

    site.warehouse = Warehouse(site.spark, site.warehouse.root)
    assert site.ingest().log_rows().count() == 3
    assert site.stored_ids() == ["a1", "a2", "b1", "b2"]
    outcomes = [
        (JANUARY_FILE, "SUCCESS"),
        (FEBRUARY_FILE, "SUCCESS"),
        ("empty.csv", "FAILED"),
    ]
    assert site.logged() == dict.fromkeys(outcomes, 1)


def test_isolate_failures_splits_batches_down_to_failing_files():
    def process_batch(names):
        if min(names) < 200 or 277 in names:
            raise ValueError

    outcomes = list(isolate_failures(range(300), process_batch, lambda: None))
    assert [name for batch, _ in outcomes for name in batch] == list(range(300))
    assert [[*batch] for batch, outcome in outcomes if outcome] == [
        [n] for n in [*range(200), 277]
    ]


def test_outage_aborts_run_and_leaves_files_pending(site):
    site.deliver(JANUARY_FILE, "a")
    site.deliver(FEBRUARY_FILE, "b")
    Path(site.output_dir).write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        site.ingest()
    assert not site.logged()
    Path(site.output_dir).unlink()
    assert counters(site.ingest()) == (2, 0, 0)
