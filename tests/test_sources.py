"""Tests for reading drop and stage folders and writing clean CSV. Malformed files are synthetic."""

import gzip
import os
import re
from calendar import monthrange
from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    csv_line,
    drop_lines,
    make_fact_df,
    make_df,
    raw_row,
    sale_row,
    write_lines,
)
from tests.support.site import SimulatedCrash, sorted_transaction_ids, stop
from tillhouse.ingest.bulk_load import load_staged, preview_load
from tillhouse.ingest.snapshot import snapshot_drop_folder
from tillhouse.schemas import FACT_COLUMNS, RAW_COLUMNS
from tillhouse.session import changed_settings
from tillhouse.sources import text_folder
from tillhouse.sources.clean_csv import read_clean_csv, write_clean_csv
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.sources.tables import read_table
from tillhouse.sources.text_folder import TextFolder

HEADER = csv_line(RAW_COLUMNS)


def test_headers_are_validated_by_column_name(site):
    files = {
        "plain.csv": [HEADER],
        "marked.csv": ["\ufeff" + HEADER],
        "extra.csv": [f'z,,"a, b",z,{HEADER}'],
        "misspelt.csv": [HEADER.replace("region", "Region").replace(",date", ", date")],
        "broken.csv": [HEADER + ',"'],
        "empty.csv": [],
        "other.CSV": [HEADER],
        "_late.csv": [HEADER],
        "year=2020/archived.csv": [HEADER],
    }
    for name, lines in files.items():
        write_lines(site.drop_dir / name, lines)
    all_columns = "|".join(sorted(RAW_COLUMNS))
    assert_same_rows(
        site.drop.check_headers().collect(),
        [
            ("plain.csv", True, "", ""),
            ("marked.csv", True, "", ""),
            ("_late.csv", True, "", ""),
            ("extra.csv", True, "", "a, b|z"),
            ("misspelt.csv", False, "date|region", " date|Region"),
            ("broken.csv", False, all_columns, ""),
            ("empty.csv", False, all_columns, ""),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_split_files_resolve_columns_by_name(
    site, as_if_large, line_end, monkeypatch
):
    monkeypatch.setattr(text_folder, "_SPLIT_BYTES", len(HEADER) + 1)
    rows = [
        raw_row(transaction_id=f"T{n}", product_name='14",\r"x" \\') for n in range(200)
    ]
    rows[150] = rows[0] = {name: name for name in RAW_COLUMNS}
    headers = {
        "a [1] é+%41.csv": RAW_COLUMNS,
        "_b.csv": ("note", *reversed(RAW_COLUMNS)),
    }
    for name, header in headers.items():
        write_lines(site.drop_dir / name, drop_lines(rows, header), line_end)
    write_lines(site.drop_dir / "archive" / "b.csv", drop_lines(rows))
    expected = [(name, *row.values()) for name in headers for row in rows]
    assert_same_rows(site.drop.read().collect(), expected)


def test_header_read_avoids_scan_sort_and_shuffle(site, capsys):
    write_lines(site.drop_dir / "a.csv", ["x" * 300_000, "second"])
    first_lines_df = site.drop.listing().first_lines(["a.csv"])
    assert first_lines_df.collect() == [("a.csv", "x" * 300_000, None)]
    first_lines_df.explain()
    assert not re.search("FileScan|Sort|Exchange", capsys.readouterr().out)


def test_read_falls_back_to_spark_without_direct_access(site, as_if_large, monkeypatch):
    ids = sorted(f"T{n}" for n in range(100))
    site.deliver("a.csv", *ids)
    site.deliver("archive.csv/b.csv", "passed over")
    monkeypatch.setattr(text_folder.DirectFolder, "reach", lambda _: None)
    assert (
        site.drop.listing().names() == ["a.csv"]
        and sorted_transaction_ids(site.drop.read()) == ids
    )


def test_read_returns_one_row_per_non_blank_line(site):
    lines = [HEADER, "", "  ", "\t", 'short,""', "long" + "," * 30_000, 'broken,"quote']
    write_lines(site.drop_dir / "a.csv", lines)
    assert sorted_transaction_ids(site.drop.read()) == ["\t", "broken", "long", "short"]


def test_escaped_names_are_decoded(site):
    site.deliver("%5F09%3A30 %2541+.csv", "T1")
    drop = DropFolder(site.spark, site.drop.path, escaped_names=True)
    assert (
        drop.listing().names()
        == [drop.read().first().source_file]
        == ["_09:30 %41+.csv"]
    )


def test_snapshot_preserves_all_files_lines_and_row_order(site, tmp_path, as_if_large):
    rows = [raw_row(transaction_id=f"T{n}") for n in range(150)]
    files = {
        "z é.csv": [*drop_lines(rows[:100]), ""],
        "empty.csv": [],
        "invalid.csv": drop_lines(rows, RAW_COLUMNS[1:]),
        "a.csv": drop_lines(rows[100:], RAW_COLUMNS[::-1]),
    }
    for hour, (name, lines) in enumerate(files.items(), 1):
        write_lines(site.drop_dir / name, lines)
        os.utime(site.drop_dir / name, (3600 * hour, 3600 * hour))
    with changed_settings(site.spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        snapshot_drop_folder(site.drop, str(tmp_path))

    listing, lines, raw_rows = (
        read_table(site.spark, str(tmp_path), name).collect()
        for name in ["drop_files", "drop_lines", "drop_rows"]
    )
    sizes = [(name, (site.drop_dir / name).stat().st_size) for name in files]
    assert_same_rows(
        listing, [(*entry, datetime(1970, 1, 1, n)) for n, entry in enumerate(sizes, 1)]
    )
    assert_same_rows(
        lines, [(name, *entry) for name in files for entry in enumerate(files[name], 1)]
    )
    assert [row[2:] for row in sorted(raw_rows)] == [
        tuple(row.values()) for row in rows
    ]
    assert len({row.row_id for row in raw_rows}) == len(rows)


def test_clean_csv_round_trips_exactly(spark, tmp_path):
    texts = [None, " a ", " ", 'a,"b"', '"', ' "a"', "NULL", "#a", "\\", '\\"']
    texts += ["a\rb", "a\r", "\0a\0", "é😀\t", "\ufeffa", "x" * 9000]
    rows = [
        sale_row(
            "0900-01-02",
            transaction_id=text,
            payment_method=text,
            unit_price=1.2345678901234567e-9,
            net_revenue="-9999999999999999.99",
            source_file=f"a=b:{n} %41.csv",
            loaded_at=datetime(2024, 3, 31, 2, 30, 0, 1),
        )
        for n, text in enumerate(texts)
    ]
    write_clean_csv(
        make_fact_df(spark, rows),
        str(tmp_path),
        {row["source_file"]: 1 for row in rows},
    )
    assert set(read_clean_csv(spark, str(tmp_path)).collect()) == set(
        make_fact_df(spark, rows).collect()
    )


def test_clean_csv_overwrites_only_specified_files(spark, tmp_path):
    old_rows = [
        sale_row(transaction_id=f"old {name}", source_file=name) for name in "abc"
    ]
    write_clean_csv(
        make_fact_df(spark, old_rows), str(tmp_path), dict.fromkeys("abc", 1)
    )
    new_rows = [sale_row(transaction_id="new a", source_file="a")]
    write_clean_csv(make_fact_df(spark, new_rows), str(tmp_path), {"a": 1, "b": 0})
    assert sorted_transaction_ids(read_clean_csv(spark, str(tmp_path))) == [
        "new a",
        "old c",
    ]
    (header_only_file,) = tmp_path.glob("file=b/*.csv")
    assert header_only_file.read_text() == csv_line(FACT_COLUMNS) + "\n"


def test_initial_direct_write_matches_overwrite_output(spark, tmp_path):
    texts = ['a, "b"', "", None, " padded ", "back\\slash", "lone\rreturn", "#1", "é漢"]
    rows = [
        sale_row(transaction_id=text, product_name=text, source_file=f"{n} (copy).csv")
        for n, text in enumerate(texts)
    ]

    def write_and_read_parts():
        write_clean_csv(
            make_fact_df(spark, rows),
            str(tmp_path),
            {row["source_file"]: 1 for row in rows},
        )
        parts = sorted(tmp_path.glob("file=*/*"))
        return {part.name for part in parts}, [
            (part.parent, part.read_bytes()) for part in parts
        ]

    (first_names, first), (second_names, second) = (
        write_and_read_parts(),
        write_and_read_parts(),
    )
    assert first_names == {"part-00000.csv"} and first_names.isdisjoint(second_names)
    assert first == second and len(first) == len(texts)


def test_only_large_files_are_split_into_multiple_parts(spark, tmp_path):
    row_counts = {"small": 50, "large": 700}
    rows = [
        sale_row(transaction_id=f"T{n}", source_file=name)
        for name, row_count in row_counts.items()
        for n in range(row_count)
    ]
    write_clean_csv(
        make_fact_df(spark, rows), str(tmp_path), row_counts, rows_per_part=50
    )
    small_parts, large_parts = (
        len(list(tmp_path.glob(f"file={name}/*.csv"))) for name in row_counts
    )
    assert small_parts == 1 and 1 < large_parts <= 16
    assert sorted_transaction_ids(
        read_clean_csv(spark, str(tmp_path))
    ) == sorted_transaction_ids(make_fact_df(spark, rows))


def test_bulk_load_skips_invalid_rows_and_numbers_lines_across_splits(
    site, tmp_path, as_if_large
):
    lines = [csv_line(FACT_COLUMNS), *[csv_line(sale_row().values())] * 300]
    lines[40] = ""
    lines[120] = csv_line(sale_row(region="x" * 21, units_sold="two").values())
    lines[210] = csv_line(sale_row(units_sold="two").values())
    lines[300] = 'T1,"open'
    stage_dir = tmp_path / "stage"
    write_lines(stage_dir / "a.csv", lines)
    (stage_dir / "b.csv.gz").write_bytes(gzip.compress("\n".join(lines[:3]).encode()))

    result = load_staged(TextFolder(site.spark, str(stage_dir)), site.warehouse)
    assert_same_rows(
        result.counts.collect(),
        [
            ("a.csv", "PARTIALLY_LOADED", 299, 296, 3, 121),
            ("b.csv.gz", "LOADED", 2, 2, 0, None),
        ],
    )
    assert_same_rows(
        result.errors.collect(),
        [
            ("a.csv", 121, "too_long", "region", "x" * 21, lines[120]),
            ("a.csv", 211, "bad_value", "units_sold", "two", lines[210]),
            ("a.csv", 301, "malformed", None, None, lines[300]),
        ],
    )
    assert_same_rows(site.warehouse.fact().collect(), [sale_row().values()] * 298)
    assert sorted(path.name for path in stage_dir.iterdir()) == ["a.csv", "b.csv.gz"]


def test_bulk_load_retries_only_files_with_no_loaded_rows(site, tmp_path):
    stage = TextFolder(site.spark, str(tmp_path / "stage"))
    write_lines(
        tmp_path / "stage" / "good.csv", ["header", csv_line(sale_row().values())]
    )
    write_lines(tmp_path / "stage" / "bad.csv", ["header", "too,short"])
    assert load_staged(stage, site.warehouse).errors.count() == 1

    corrected_line = csv_line(sale_row(transaction_id="T2").values())
    write_lines(tmp_path / "stage" / "bad.csv", ["header", corrected_line])
    retry_result = load_staged(stage, site.warehouse)
    assert_same_rows(
        retry_result.counts.collect(), [("bad.csv", "LOADED", 1, 1, 0, None)]
    )
    assert retry_result.errors.isEmpty() and site.stored_ids() == ["T1", "T2"]
    assert site.warehouse.table("staged_loads").count() == 3


def test_preview_rejects_values_just_out_of_range(spark):
    days = [(month, day) for month in range(1, 13) for day in (28, 29, 30, 31)]
    cases = [
        *(
            ({"txn_date": f"2023-{m:02}-{d}"}, d <= monthrange(2023, m)[1])
            for m, d in days
        ),
        *(
            ({"region": char * size}, size <= 20)
            for char in 'x",😀'
            for size in (20, 21)
        ),
        *(
            ({"units_sold": units}, units < 2**31)
            for units in (10**9 - 1, 2**31 - 1, 2**31)
        ),
        *(({"net_revenue": "9" * size + ".995"}, size < 16) for size in (15, 16)),
    ]
    texts = [
        "header",
        *(csv_line((sale_row() | overrides).values()) for overrides, _ in cases),
    ]
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts)
    ]
    errors = preview_load(make_df(spark, "stage_lines", lines)).errors.collect()
    invalid_line_nos = [
        line_no for line_no, (_, is_valid) in enumerate(cases, 1) if not is_valid
    ]
    assert sorted(error.line_no for error in errors) == invalid_line_nos


@pytest.mark.parametrize("step", ["hold_facts", "release_facts", "append_log"])
def test_interrupted_bulk_load_resumes_without_duplicates(
    site, tmp_path, monkeypatch, step
):
    stage = TextFolder(site.spark, str(tmp_path / "stage"))
    write_lines(tmp_path / "stage" / "a.csv", ["header", csv_line(sale_row().values())])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(site.warehouse, step, stop)
        load_staged(stage, site.warehouse)
    for _ in range(2):
        load_staged(stage, site.warehouse)
    assert site.stored_ids() == ["T1"] and site.logged() == {("a.csv", "SUCCESS"): 1}
