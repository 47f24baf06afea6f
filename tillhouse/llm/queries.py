"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    mixing,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    url_filter,
)
from tillhouse.llm.projections import SearchConfig
from tillhouse.llm.tokens import read_tokenizer_json
from tillhouse.sources.tables import table_path

URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}
MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_rate=2.0
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
SHARD_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language profile training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate 200-byte substrings."""
    return suffix_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in `URL_RULES` and whether the page is allowed."""
    rule_map = F.map_from_arrays(
        F.lit(list(URL_RULES)), F.lit(list(URL_RULES.values()))
    )
    rules = spark.range(1, numPartitions=1).select(
        F.explode(rule_map).alias("rule", "verdict")
    )
    return url_filter.classify_urls(
        spark.read.parquet(table_path(data_dir, "pages")), rules
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's own, source, target and sampled word counts under `MIX_CONFIG`."""
    return mixing.plan_mix(read_documents(spark, data_dir), MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and which member is kept."""
    duplicates = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    docs = read_documents(spark, data_dir)
    components = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at cosine similarity >= 0.93 and its component."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_dedup.find_near_duplicate_vectors(
        embeddings, SearchConfig(threshold=0.93)
    )


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards and read back each document's shard, shard depth and byte size."""
    folder = f"{scratch.create_scratch_folder(spark)}/shards"
    sharding.write_shards(read_documents(spark, data_dir), folder, SHARD_BYTES)
    shards = sharding.read_shards(spark, folder, "doc_id bigint")
    return shards.select("document.doc_id", "shard", "depth", "bytes")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    docs = read_documents(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, read_tokenizer_json(TOKENIZER), END_ID, WINDOW
    )
    return packing.piece_layout(pieces, WINDOW)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    profiles = language.fit_profiles(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
