"""All URLs in these tests are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ledgerspark.llm import queries
from ledgerspark.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, score_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sorted_rows,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import get_query_plan

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, label string"


def windows(url, order):
    padded = "\x02" * order + url.lower() + "\x03"
    return [padded[start : start + order + 1] for start in range(len(padded) - order)]


def fit_markov_model(urls, order):
    transition_counts = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in windows(url, order)):
        for context_size in range(order + 1):
            transition_counts[ngram[order - context_size : order]][ngram[-1]] += 1

    def probability(ngram, context_size=order):
        backoff = probability(ngram, context_size - 1) if context_size else 1 / 256
        counts = transition_counts[ngram[order - context_size : order]]
        return (
            (counts[ngram[-1]] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    return lambda url: sum(
        math.log(probability(ngram)) for ngram in windows(url, order)
    ) / (len(url) + 1)


def labelled_urls(count):
    allowed = [
        (f"https://library{n % 7}.example/articles/{n}", ALLOW) for n in range(count)
    ]
    return allowed + [
        (f"http://lucky-casino{n % 5}.example/bonus?win={n}😀", BLOCK)
        for n in range(count // 2)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (
            "https://WWW.Example.COM/en/1?x=/a#b",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        (f"http://example.com{long_path}", "example.com", long_path, "example.com/en/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("x://net/fr/://y", "net", "/fr/://y", "net/fr/"),
        ("http://example.com?q=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("http://ÄB.org/a\nb", "Äb.org", "/a\nb", None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, url) for url, *_ in cases])
    ).withColumn("host", lit(0))
    results = classify_urls(pages_df, queries.URL_RULES).collect()
    assert sorted_rows(
        (row.url, row.host, row.path, row.rule) for row in results
    ) == sorted_rows(cases)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, BLOCK if row.p_block > 0.5 else ALLOW)
        for row in results
    )
    assert_conflicting_columns_preserved(results)


def test_log_ratios_match_reference_witten_bell_models(spark):
    urls_df = table(
        spark,
        LABELLED_URLS_SCHEMA,
        [*labelled_urls(60), ("HTTP://Other.example/ü", None), ("", None)],
    )
    train_rows = urls_df.where("pmod(xxhash64(url), 5) != 0").collect()
    allow_lm, block_lm = (
        fit_markov_model([url for url, y in train_rows if y == label], 3)
        for label in (ALLOW, BLOCK)
    )
    results = score_urls(urls_df, order=3).collect()
    assert len(results) == 92
    assert [row.log_ratio for row in results] == pytest.approx(
        [block_lm(row.url) - allow_lm(row.url) for row in results]
    )


def test_rare_ngrams_are_retained_in_large_models(spark):
    rng = random.Random(0)
    slugs = (
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=100))
        for _ in range(1_500)
    )
    rows = [
        (f"http://a.example/{slug}", (ALLOW, BLOCK, None)[n % 3])
        for n, slug in enumerate(slugs)
    ]
    assert len({ngram for url, _ in rows for ngram in windows(url, 4)}) > 140_000
    urls_df = table(spark, LABELLED_URLS_SCHEMA, rows)
    train_rows = urls_df.where("pmod(xxhash64(url), 5) != 0").collect()
    allow_lm, block_lm = (
        fit_markov_model([url for url, y in train_rows if y == label], 4)
        for label in (ALLOW, BLOCK)
    )
    log_ratios = dict(score_urls(urls_df).select("url", "log_ratio").collect())
    assert log_ratios == pytest.approx(
        {url: block_lm(url) - allow_lm(url) for url, _ in rows}, abs=1e-9
    )
    assert (
        dict(
            score_urls(urls_df, broadcast_grams=3).select("url", "log_ratio").collect()
        )
        == log_ratios
    )


@pytest.mark.parametrize("broadcast_grams", [100_000, 400])
def test_classifier_generalizes_to_unseen_sites(spark, broadcast_grams):
    rules = [
        UrlRule(ALLOW, "example", "/articles/"),
        UrlRule(BLOCK, "example", "/bonus"),
    ]
    unseen = {
        "http://casino-lucky.test/bonus?win=x": BLOCK,
        "https://city-library.test/articles/new": ALLOW,
    }
    pages_df = table(
        spark, PAGES_SCHEMA, enumerate([*dict(labelled_urls(200)), *unseen])
    )
    unmatched_df = classify_urls(
        pages_df, rules, broadcast_grams=broadcast_grams
    ).where("rule IS NULL")
    assert dict(unmatched_df.select("url", "verdict").collect()) == unseen


def test_defaults_to_allow_without_rules(spark):
    (row,) = classify_urls(
        table(spark, PAGES_SCHEMA, [(1, "http://a.example/")]), []
    ).collect()
    assert (row.rule, row.p_block, row.verdict) == (None, 0.5, ALLOW)


def test_url_verdicts_classifies_all_pages_without_python_udfs(spark, small_data):
    classified_df = queries.url_verdicts(spark, small_data)
    assert classified_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(classified_df))
    assert classified_df.where(col("verdict").isin(ALLOW, BLOCK)).count() == len(
        sample(small_data, "pages")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(table(spark, PAGES_SCHEMA, []), queries.URL_RULES).collect() == []
    )
