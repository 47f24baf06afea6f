"""Test exact deduplication against a dict, including hash collisions and bucket overflow."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, prose, has_python_operator
from tests.support.compare import assert_matches_sql, assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.extendible import hash_key
from tillhouse.statements import load_statement

ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "ab c"),
    (5, "a bc"),
    (6, "abc"),
    (7, "ab\u00a0c"),
    (8, "ABC"),
    (9, "\U0001f600 x"),
    (10, "\U0001f600  x"),
    (11, "twice"),
    (11, "twice"),
    (11, "other"),
    (None, "no id"),
    (12, "no id"),
    (None, "only without id"),
    (13, prose(1, 40_000)),
    (14, prose(1, 40_000) + "\n"),
    (15, prose(1, 40_000) + "."),
    *((100 + i, prose(i, 12)) for i in range(400)),
    *((1000 + i, prose(2, 30) + " " * (i % 3)) for i in range(300)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(content).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest, text


def three_keys(column):
    return hash_key(F.crc32(column) % 3)


@pytest.mark.parametrize("key", [hash_key, three_keys])
def test_duplicate_groups_are_unaffected_by_hash_collisions(spark, as_if_large, key):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), bucket_bytes=2000, key=key
    )
    assert_same_rows(
        [row[:5] for row in result_df.collect()], [row[:5] for row in brute_force(ROWS)]
    )
    assert not has_python_operator(result_df)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (i, text, "extra")
        for i, _, _, is_canonical, _, text in brute_force(ROWS)
        if is_canonical
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "key").collect(), expected)


def test_dropping_few_duplicates_avoids_extra_shuffle(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "string(id % 50) AS text")
    deduped_df = drop_exact_duplicates(docs)
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(50))


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, folder), load_statement("exact_copies"), folder
    )
