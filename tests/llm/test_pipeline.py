"""Test the pipeline end to end on a synthetic corpus with injected duplicates and edge cases."""

from collections import Counter
from functools import partial

import corpus_pipeline
from tests.llm.corpus import prose, table, with_extra_columns
from tillhouse import scratch

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

text = partial(prose, letters="aeiknst")


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(i, text(i, 60), "xx", f"source {i % 4}") for i in range(60)]
    clean_rows += [
        (60, text(60, 20_000), "xx", "source 0"),
        (None, text(61, 60), None, None),
    ]
    no_language_rows = [
        (100, None, "xx", "source 0"),
        (101, "", None, None),
        (102, "1 2 3", "xx", ""),
    ]
    exact_duplicates = [(200, text(0, 60), "xx", "source 1"), clean_rows[1]]
    near_duplicates = [
        (300, text(60, 20_000) + " end", "xx", None),
        (301, text(2, 60).replace("a", "A"), None, ""),
    ]
    docs = with_extra_columns(
        table(
            spark,
            clean_rows + no_language_rows + exact_duplicates + near_duplicates,
            DOCUMENT_SCHEMA,
        )
    )

    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.materialize(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in docs.select("doc_id").collect()
        )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert ids_by_stage["language_id"] == count_ids(
        clean_rows + exact_duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == count_ids(clean_rows + near_duplicates)
    assert ids_by_stage["simhash_near_dedup"] == count_ids(clean_rows)
    assert ids_by_stage["source_mixing"].keys() <= count_ids(clean_rows).keys()
    assert max(ids_by_stage["source_mixing"].values()) == 2
    assert (
        count_ids(docs.filter("start = 0").collect()) == ids_by_stage["source_mixing"]
    )


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
