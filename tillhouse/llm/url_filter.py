"""Filter URLs against an allow/block list of any size, using only DataFrame functions.

Each URL is expanded into the few candidate keys that could match a rule. A blocked Bloom filter,
capped in size regardless of the rule count, discards nearly all candidates before the shuffle. The
rest go through an exact hash join with the rules, so false positives cost time but never change a
verdict.
"""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OPTIONAL_SCHEME = r"^([^/?#]*://)?"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 64
_KEYS_PER_BLOCK = 32


class BlockedBloomFilter:
    """A blocked Bloom filter on column `key`, sized for `count` rows and capped at `max_bytes`.

    Below the cap it uses 16 bits per key and has a false positive rate of about 0.1%.
    """

    def __init__(self, keys: DataFrame, key: str, count: int, max_bytes: int):
        self._key = key
        self._size = max(
            1, min(-(-count // _KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES)
        )
        words = [F.bit_or(mask) for mask in self._bits()]
        self._blocks = keys.groupBy(self._block().alias("_block")).agg(
            F.array(*words).alias("_words")
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter, plus false positives, without shuffling `df`."""
        bit_checks = [
            F.col("_words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(self._bits())
        ]
        is_hit = reduce(and_, bit_checks, self._block() == F.col("_block"))
        return df.join(F.broadcast(self._blocks), is_hit, "semi")

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._size))

    def _bits(self) -> list[Column]:
        key_hash = f"xxhash64(1, `{self._key}`)"
        return [
            F.expr(f"shiftleft(1L, int({key_hash} >> {6 * i} & 63))")
            for i in range(_WORDS_PER_BLOCK)
        ]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path, dropping the scheme, query and fragment.

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, i), F.lit("")) for i in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each row of `pages`.

    `pages` has the columns `page_id` and `url`. `rules` has the columns `rule` (a host and path
    such as `example.org/ads/`) and `verdict`. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest matching rule takes precedence, and block rules
    win ties. If no rule matches, as for a null or malformed URL, `rule` is null and the verdict is
    `default`.

    Rules that are null or have no host are ignored, and any verdict other than `allow` blocks.
    Duplicate pages and pages with a null id are preserved.
    """
    rule_lookup = Lookup(_normalize_rules(rules), ["rule"], hint="shuffle_hash")
    # The longest rule bounds the number of (label count, path length) shapes collected here.
    shapes = rule_lookup.table.groupBy("labels", "path_length").count().collect()
    bloom = BlockedBloomFilter(
        rule_lookup.table, "rule", sum(n for *_, n in shapes), filter_bytes
    )

    urls = pages.select("page_id", *parse_host_and_path(F.col("url")))
    urls = urls.withColumn("page", F.struct("page_id", "host", "path"))
    candidates = urls.select(
        "page", F.explode(_build_candidate_keys(shapes)).alias("rule")
    )
    matches = rule_lookup.join(bloom.possible_hits(candidates))
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("page").agg(F.max(precedence).alias("winner"))
    return urls.join(best_matches, "page", "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    parsed = rules.select(
        *parse_host_and_path(F.regexp_replace("rule", _OPTIONAL_SCHEME, "://")),
        F.col("verdict").eqNullSafe(ALLOW).alias("allows"),
    )
    return (
        parsed.filter("host != ''")
        .groupBy(
            F.concat("host", "path").alias("rule"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
        .agg(F.when(F.bool_and("allows"), ALLOW).otherwise(BLOCK).alias("verdict"))
    )


def _build_candidate_keys(shapes: list[tuple[int, int, int]]) -> Column:
    """Build join keys by truncating the URL to each rule shape's label count and path length."""
    label_counts, path_lengths = (
        F.lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.when(
            F.length("path") >= path_length,
            F.concat(domain, F.left("path", path_length)),
        )

    return F.array_distinct(
        F.array_compact(F.zip_with(label_counts, path_lengths, build_key))
    )
