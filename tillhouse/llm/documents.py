"""Shared helpers for document tables, which have `doc_id` and `text` columns.

Ids are normally unique. When they are not, rows are identified by the combination of id and text.
Null ids sort last.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookup

IDENTITY_COLUMNS = ["id_key", "text_hash"]

# Word separators for use in a regex character class. `bytes.split` uses the same set.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_WHITESPACE_RE = re.compile(f"[{WHITESPACE_CHARS}]".encode())
_MAX_ID = (1 << 63) - 1
_STRETCH_BYTES = 1 << 18


def identity_columns() -> list[Column]:
    """Return the two non-null column expressions for `IDENTITY_COLUMNS`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to `text`."""
    return text_or_empty().cast("binary").alias("text")


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield `text` in chunks split at whitespace, to limit memory use on long documents."""
    start = 0
    while len(text) - start > _STRETCH_BYTES:
        if not (separator := _WHITESPACE_RE.search(text, start + _STRETCH_BYTES)):
            break
        yield text[start : separator.end()]
        start = separator.end()
    yield text[start:]


def filter_and_deduplicate(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept`, retaining only the first of any duplicates.

    `filter_results` has one row per `IDENTITY_COLUMNS` key, with its row `count`. Only rejected or
    duplicated keys are looked up, so as long as they fit in a broadcast, no other text is shuffled.
    """
    flagged_keys = Lookup(
        filter_results.filter("count > 1 OR kept IS NOT TRUE"),
        IDENTITY_COLUMNS,
        weight="count",
    )
    keyed_docs = docs.select(*identity_columns(), F.struct("*").alias("row"))
    result = flagged_keys.join(keyed_docs, "anti")
    if not (duplicate_keys := flagged_keys.table.filter("kept")).isEmpty():
        tiebreaker = F.to_json(F.col("row").withField("text", F.lit(0)))
        row_num = F.row_number().over(
            Window.partitionBy(*IDENTITY_COLUMNS).orderBy(tiebreaker)
        )
        duplicates = join_lookup(
            keyed_docs, duplicate_keys, IDENTITY_COLUMNS, "semi", weight="count"
        )
        result = result.union(
            duplicates.withColumn("copy", row_num).filter("copy = 1").drop("copy")
        )
    return result.select("row.*")
