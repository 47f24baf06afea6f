"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema. Null texts are treated as empty, repeated rows count as
duplicates, and empty input produces empty output. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.llm import exact_dedup, language, mixing, packing, queries, simhash
from tillhouse.llm.tokens import read_tokenizer_json


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `docs`."""
    profiles = language.fit_profiles(docs.filter(~queries.is_held_out()))
    return language.filter_by_language(docs, profiles)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ID in each connected component."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight. Repeated rows keep their `doc_id`."""
    return mixing.mix_sources(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence and offset."""
    tokenizer_json = read_tokenizer_json(queries.TOKENIZER)
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_json, queries.END_ID, queries.WINDOW
    )
    return packing.piece_layout(pieces_df, queries.WINDOW)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
