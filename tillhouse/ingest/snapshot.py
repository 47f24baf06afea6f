"""Snapshot incoming files as tables so that they can be inspected before loading.

The previews and cleaning reports read these tables, and merges use `drop_rows` as their source.
"""

from pyspark.sql import DataFrame

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns, hash_prefixed_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.drop_folder import (
    DropFolder,
    parse_fields,
    get_valid_layouts,
    with_header_names,
)
from tillhouse.sources.tables import save_table
from tillhouse.sources.text_folder import Listing, TextFolder, with_line_numbers


def snapshot_drop_folder(drop_folder: DropFolder, data_dir: str) -> None:
    """Overwrite the `drop_files`, `drop_lines` and `drop_rows` tables in `data_dir`."""
    listing = drop_folder.listing()
    files = save_table(listing.files(), data_dir, "drop_files")
    lines = save_table(_read_numbered_lines(listing), data_dir, "drop_lines")
    save_table(parse_raw_rows(files, lines), data_dir, "drop_rows")


def snapshot_stage(stage: TextFolder, data_dir: str) -> None:
    """Overwrite the `stage_lines` table in `data_dir`."""
    save_table(_read_numbered_lines(stage.listing()), data_dir, "stage_lines")


def parse_raw_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the listed files that have a valid header. `row_id` increases in arrival order."""
    headers = lines.groupBy(*hash_prefixed_key("file_name")).agg(
        *aliased_columns(
            line="min_by(line, line_no)",
            header_no="min(line_no)",
            last_no="max(line_no)",
        )
    )
    layouts = with_running_totals(
        get_valid_layouts(with_header_names(headers)).join(files, "file_name"),
        order_by=["modified_at", "file_name"],
        totals={"last_id": "last_no - header_no"},
    ).select("file_name", "places", "header_no", "last_no", "last_id")
    data_lines = join_lookup(lines, layouts, ["file_name"], weight="last_no").filter(
        "line_no > header_no"
    )
    return parse_fields(
        data_lines.select("*", *aliased_columns(row_id="last_id - last_no + line_no")),
        "row_id",
    )


def _read_numbered_lines(listing: Listing) -> DataFrame:
    return with_line_numbers(scratch.materialize(listing.lines())).select(*LINE_COLUMNS)
