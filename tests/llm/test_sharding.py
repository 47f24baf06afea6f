"""Test the extendible hash directory against recursive bucket splitting, and verify shard files."""

import gzip
import json
import random
from collections import Counter

from tests.llm.corpus import make_documents_df, prose, read_stored_rows, table
from tests.support.compare import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.extendible import Directory
from tillhouse.llm.sharding import read_shards, write_shards


def split(entries, capacity, bucket=1):
    keys = {key for key, _ in entries}
    if sum(size for _, size in entries) <= capacity or len(keys) == 1:
        return dict.fromkeys(keys, bucket)
    bucket_by_key = {}
    for child in (2 * bucket, 2 * bucket + 1):
        child_entries = [
            entry for entry in entries if entry[0] >> 63 - child.bit_length() == child
        ]
        bucket_by_key |= split(child_entries, capacity, child)
    return bucket_by_key


def shard_files(folder):
    paths = list(folder.glob("shard=*/part-*"))
    files = {
        int(path.parent.name[6:]): gzip.decompress(path.read_bytes()) for path in paths
    }
    assert len(files) == len(paths)
    return files


def test_splits_only_overflowing_buckets_at_any_depth(spark, as_if_large):
    rng = random.Random(0)
    entries = [(1 << 62 | rng.getrandbits(62), rng.randint(1, 40)) for _ in range(2000)]
    base_key = entries[0][0]
    entries += [(base_key ^ 1 << 42, 90), (base_key, 90), (entries[1][0], 500)]
    entries_df = table(spark, entries, "key bigint, bytes bigint")
    bucketed_rows = Directory(entries_df, 100).with_bucket(entries_df).collect()
    assert len(bucketed_rows) == len(entries)
    assert {row.key: row.bucket for row in bucketed_rows} == split(entries, 100)


def test_shards_preserve_all_rows_and_respect_size_limit(spark, tmp_path):
    rows = [(i, prose(i, 20)) for i in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, 'a\n"b"\r\u2028'),
        (7, "same id"),
        (8, prose(8, 20)),
    ]
    rows += [(None, prose(i, 5)) for i in range(40)] + [(999, prose(0, 30_000))]
    docs = make_documents_df(spark, rows)
    write_shards(docs, str(tmp_path / "out"), max_bytes=12_000)

    files = shard_files(tmp_path / "out")
    oversized = [content for content in files.values() if len(content) > 12_000]
    assert [json.loads(content)["doc_id"] for content in oversized] == [999]
    shard_rows = read_shards(spark, str(tmp_path / "out"), docs.schema).collect()
    assert_same_rows([row.document for row in shard_rows], docs.collect())
    sizes = Counter()
    for row in shard_rows:
        assert row.depth == row.shard.bit_length() - 1
        sizes[row.shard] += row.bytes
    assert sizes == {shard: len(content) for shard, content in files.items()}


def test_shards_respect_size_limit_with_hot_key_and_duplicate_rows(spark, tmp_path):
    rows = [(i, prose(i, 5)) for i in range(2000)] + [
        (5, prose(i, 5)) for i in range(2000)
    ]
    rows += [(6, "again")] * 5000 + [(None, "again")] * 2000
    docs = table(spark, rows, "doc_id bigint, text string")
    write_shards(docs, str(tmp_path / "out"), max_bytes=30_000)
    assert max(map(len, shard_files(tmp_path / "out").values())) <= 30_000
    shard_rows = read_shards(spark, str(tmp_path / "out"), docs.schema).collect()
    assert Counter(tuple(row.document) for row in shard_rows) == Counter(rows)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark, tmp_path):
    assignments = []
    for count in (200, 320):
        docs = make_documents_df(spark, [(i, prose(i, 20)) for i in range(count)])
        write_shards(docs, str(tmp_path / str(count)), max_bytes=12_000)
        files = shard_files(tmp_path / str(count)).items()
        lines = [(shard, line) for shard, text in files for line in text.splitlines()]
        assignments.append({json.loads(line)["doc_id"]: shard for shard, line in lines})
    before, after = assignments
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert len(set(after.values())) > len(set(before.values()))


def test_handles_empty_input(spark, tmp_path):
    write_shards(make_documents_df(spark, []), str(tmp_path / "out"))
    assert read_shards(spark, str(tmp_path / "out"), "doc_id bigint").isEmpty()


def test_query_assigns_each_document_exactly_once(spark, sample_data):
    folder = sample_data / "sf0.01"
    shard_rows = queries.shard_contents(spark, str(folder)).select("doc_id").collect()
    assert_same_rows(shard_rows, read_stored_rows(folder, "documents", "doc_id"))
