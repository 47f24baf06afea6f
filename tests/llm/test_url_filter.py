"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import has_python_operator, table, with_extra_columns
from tests.support.compare import assert_matches_sql, assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.url_filter import BlockedBloomFilter, classify_urls
from tillhouse.statements import load_statement


def apply_url_rules(spark, pages, rules, **options):
    pages = with_extra_columns(table(spark, pages, "page_id bigint, url string"))
    return classify_urls(
        pages, table(spark, rules, "rule string, verdict string"), **options
    )


def test_parses_and_classifies_example_urls(spark):
    cases = [
        (
            1,
            "https://Shop.EXAMPLE.net/en/1?q#f",
            "shop.example.net",
            "/en/1",
            "example.net/en/",
        ),
        (2, "http://example.net/EN/1", "example.net", "/EN/1", "net/"),
        (3, "http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        (4, "http://example.net", "example.net", "", None),
        (5, "http://example.net?to=/en/", "example.net", "", None),
        (6, "http://example.com:80/de/", "example.com:80", "/de/", None),
        (7, "ftp://ÉCOLE.org/fr/#http://a.net/", "École.org", "/fr/", "org/fr/"),
        (8, "example.com/de/", "", "", None),
        (9, None, "", "", None),
        (10, "x://net/a\nb", "net", "/a\nb", "net/"),
        (10, "x://net/a\nb", "net", "/a\nb", "net/"),
        (10, "x://internet/", "internet", "/", None),
        (None, "://example.com/de/x", "example.com", "/de/x", "example.com/de/"),
        (11, f"http://a.net/{'x' * 200_000}", "a.net", f"/{'x' * 200_000}", "net/"),
    ]
    result = apply_url_rules(
        spark, [case[:2] for case in cases], queries.URL_RULES.items()
    )
    verdicts = queries.URL_RULES | {None: "allow"}
    assert_same_rows(result.collect(), [(c[0], *c[2:], verdicts[c[4]]) for c in cases])
    assert not has_python_operator(result)


def test_rules_are_normalized_and_block_wins_ties(spark):
    rules = [
        ("HTTPS://A.org/x?y", "allow"),
        ("a.org/x", None),
        ("b.b.org/", "allow"),
        ("b.org/cd", "block"),
        ("c.org", "allow"),
        (None, "allow"),
        ("", "allow"),
    ]
    pages = [
        (1, "h://a.org/xyz"),
        (2, "h://b.b.org/cd"),
        (3, "h://c.org"),
        (4, "nothing"),
    ]
    result = apply_url_rules(spark, pages, rules, default="block").select(
        "page_id", "rule", "verdict"
    )
    assert sorted(result.collect()) == [
        (1, "a.org/x", "block"),
        (2, "b.org/cd", "block"),
        (3, "c.org", "allow"),
        (4, None, "block"),
    ]


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_large_rule_set_is_exact_regardless_of_bloom_filter_size(
    spark, as_if_large, filter_bytes
):
    rng = random.Random(0)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_path_chars)))

    rules = {
        random_host_and_path(3, 4): rng.choice(["allow", "block"]) for _ in range(600)
    }
    urls = [random_host_and_path(4, 6) for _ in range(400)] + [next(iter(rules))] * 200
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matches = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for (domain, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matches, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    rule_rows = [("".join(rule), verdict) for rule, verdict in rules.items()]
    assert_same_rows(
        apply_url_rules(spark, pages, rule_rows, filter_bytes=filter_bytes).collect(),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(F.col("id").cast("string").alias("url"), "id")
    bloom = BlockedBloomFilter(
        keys_df.filter("id < 20000"), "url", 20_000, max_bytes=1 << 20
    )
    true_positives, false_positives = (
        bloom.possible_hits(keys_df)
        .selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
        .first()
    )
    assert true_positives == 20_000 and 0 < false_positives < 0.003 * 180_000


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(spark, [], queries.URL_RULES.items()).isEmpty()
    assert apply_url_rules(spark, [(1, "h://a/b")], []).collect() == [
        (1, "a", "/b", None, "allow")
    ]


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), load_statement("url_verdicts"), data_dir
    )
