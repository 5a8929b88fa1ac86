"""Tests for URL filtering. All URLs here are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import NormalDist, fmean

import pytest

from gridpanel.llm.queries import URL_RULES, url_filter
from gridpanel.llm.url_filter import UrlRule, classify_urls
from tests.support import assert_rows, make_df


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id long, url string", rows).coalesce(2)
    return df.selectExpr("*", "1 AS host", "1 AS rule", "1 AS verdict")


def mean_log_probability(url: str, training_urls: list[str]) -> float:
    """Return the URL's mean log probability under a character n-gram model.

    Uses Witten-Bell smoothing over orders 0 to 4, skipping contexts seen fewer than three times.
    """

    def extract_ngrams(text):
        padded = f"\x02\x02\x02\x02{text}\x03"
        return [padded[i : i + 5] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(5):
            counts_by_context[ngram[start:4]][ngram[4]] += 1

    def estimate_probability(ngram):
        probability = 1 / 256
        for counts in (counts_by_context[ngram[start:4]] for start in range(4, -1, -1)):
            if counts.total() >= 3:
                probability = (counts[ngram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return probability

    return fmean(math.log(estimate_probability(ngram)) for ngram in extract_ngrams(url))


def test_sample_classification_and_calibration_match_python_reference(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").fillna("")
    splits_df = pages_df.selectExpr(
        "page_id", "url", "pmod(xxhash64(url), 5) = 0 AS held_out"
    )
    rows = url_filter(spark, data_dir).join(splits_df, "page_id").collect()
    holdout_scores = defaultdict(dict)
    for row in rows:
        host, path = [*re.findall("://([^/?#]*)([^?#]*)", row.url), ("", "")][0]
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        model_fallback = (0, None, "block" if row.block_chance > 0.5 else "allow")
        assert row[1:5] == (
            host.lower(),
            path,
            *max(matching_rules, default=model_fallback)[1:],
        )
        if matching_rules and row.held_out:
            holdout_scores[row.verdict][row.url] = row.log_ratio

    allow_scores, block_scores = (
        list(holdout_scores[verdict].values()) for verdict in ("allow", "block")
    )
    pooled_std = math.sqrt(
        fmean(
            (x - fmean(scores)) ** 2
            for scores in (allow_scores, block_scores)
            for x in scores
        )
    )
    for row in rows:
        allow_weight, block_weight = (
            len(scores) * NormalDist(fmean(scores), pooled_std).pdf(row.log_ratio)
            for scores in (allow_scores, block_scores)
        )
        assert row.block_chance == pytest.approx(
            block_weight / (allow_weight + block_weight)
        )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "😀a" * 30_000
    cases = {
        "http://A.Example.ORG/es/X?q#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://noexample.org/es/": ("noexample.org", "/es/", "org/", "allow"),
        "x://com/de/#a://b": ("com", "/de/", "com/de/", "block"),
        f"http://É.org{long_path}": ("É.org", long_path, "org/", "allow"),
        "https://example.org?x=/": ("example.org", "", None),
        "https://shop.com/DE/": ("shop.com", "/DE/", None),
        "https://shop.com:80/de/": ("shop.com:80", "/de/", None),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None)),
    }
    rows = [*enumerate(cases), (None, ""), (3, "x://com/de/#a://b")]
    classified_rows = classify_urls(make_pages_df(spark, rows), URL_RULES).collect()
    assert {row.verdict for row in classified_rows} == {"allow", "block"}
    actual = [row[: 5 if row.rule else 4] for row in classified_rows]
    assert_rows(actual, [(page_id, *cases[url]) for page_id, url in rows])


def test_block_takes_precedence_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/ab")]
    for ordered_rules in (rules, rules[::-1]):
        classified_df = classify_urls(
            make_pages_df(spark, [(1, "http://a.test/abc")]), ordered_rules
        )
        assert_rows(classified_df.select("rule", "verdict"), [("test/ab", "block")])


def test_unmatched_urls_are_classified_by_similarity_to_rule_matched_urls(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    topics = {
        "allow": ["library", "recipes", "garden"],
        "block": ["jackpot", "bonus777", "win-big"],
    }
    hosts = {"allow": ["good.test", "other.test"], "block": ["bad.test", "other.test"]}
    labels_by_url = {
        f"http://{rng.choice(hosts[label])}/{'/'.join(rng.choices(words, k=3))}/{i}": label
        for label, words in topics.items()
        for i in range(80)
    }
    pages_df = make_pages_df(spark, enumerate(labels_by_url))
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    classified_rows = sorted(classify_urls(pages_df, rules).collect())
    assert [row.verdict for row in classified_rows] == list(labels_by_url.values())

    training_urls = [
        row.url for row in pages_df.filter("pmod(xxhash64(url), 5) != 0").collect()
    ]
    allowed_urls, blocked_urls = (
        [url for url in training_urls if host in url]
        for host in ("good.test", "bad.test")
    )
    log_ratios = [
        mean_log_probability(url, blocked_urls)
        - mean_log_probability(url, allowed_urls)
        for url in list(labels_by_url)[::20]
    ]
    assert_rows([(row.log_ratio,) for row in classified_rows[::20]], zip(log_ratios))
