"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from watchgrain.llm.boosting import BoostingConfig, fit_trees
from watchgrain.llm.queries import URL_RULES
from watchgrain.llm.url_filter import (
    entropy,
    fit_url_model,
    classify_pages,
    lexical_features,
)

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=4, depth=3, learning_rate=0.8)


def test_longest_matching_rule_takes_precedence(spark, like_a_cluster):
    expected_by_url = {
        "https://WWW.Example.ORG/es/5?x=/y": (
            "www.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#/es/": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://com/de/http://org/": ("com", "/de/http://org/", "com/de/", "block"),
        "http://É.com/fr/a\nb": ("É.com", "/fr/a\nb", "com/fr/", "allow"),
        "http://a.org/"
        + "x1" * 50_000: ("a.org", "/" + "x1" * 50_000, "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/": ("example.org:80", "/", None, "allow"),
        "http://cyborg/": ("cyborg", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected_by_url), (None, ""), (None, "")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    classified_df = classify_pages(pages_df, URL_RULES, BoostingConfig(trees=0))
    assert_rows_equal(
        classified_df.drop("score"),
        [(page_id, *expected_by_url[url]) for page_id, url in rows],
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_extracts_lexical_features_from_url(spark):
    url = "http://a-1.example.org/x/22/?p=1&q=2#top"
    features = lexical_features(F.lit(url))
    actual = spark.range(1).withColumns(features).first()
    raw_counts = {
        "length": 40,
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "query_length": 7,
    }
    assert {name: actual[name] for name in raw_counts} == {
        name: math.floor(16 * math.log1p(count)) for name, count in raw_counts.items()
    }
    assert actual.digit_ratio == 64 * 5 // 40


def test_entropy_matches_shannon_formula(spark):
    def shannon_entropy(text: str) -> float:
        return -math.fsum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    texts = ["", "a", "aaaa", "abab", "😀é😀x", generate_text(300, 1)]
    df = spark.createDataFrame([(text,) for text in texts], ["text"])
    assert_rows_equal(
        df.select("text", entropy(F.col("text"))),
        [(text, shannon_entropy(text)) for text in texts],
    )


def test_single_tree_takes_newton_step_at_best_split(spark):
    rows = [(x, x % 2, x >= 3) for x in range(6)] * 4 + [(0, 0, None)]
    train_df = spark.createDataFrame(rows, "n int, noise int, label boolean")
    model = fit_trees(
        train_df, ["noise", "n"], "label", BoostingConfig(trees=1, learning_rate=1)
    )
    (tree,) = model.trees
    assert (model.prior, tree.splits, tree.values) == (
        0,
        {1: ("n", 2)},
        {2: -1.5, 3: 1.5},
    )


def test_classifies_held_out_urls_accurately(spark):
    rng = random.Random(0)

    def generate_labeled_url(seed: int) -> tuple[str, bool]:
        domain, page = generate_text(2, seed).split()
        spam_urls = [
            f"http://{rng.getrandbits(48):012}.test/{page}",
            f"http://{domain}.test/{page}?"
            + "&".join(generate_text(rng.randint(5, 9), seed).split()),
            f"http://{domain}.test/{page}.exe",
            f"http://{domain}.invalid/{page}",
        ]
        benign_urls = [
            f"http://{domain}.{tld}/{page}{suffix}"
            for tld in ("test", "example")
            for suffix in ("", ".htm", "?p=2")
        ]
        return (
            (rng.choice(spam_urls), True)
            if seed % 2
            else (rng.choice(benign_urls), False)
        )

    train_df, test_df = (
        spark.createDataFrame(
            list(map(generate_labeled_url, seeds)), "url string, blocked boolean"
        )
        for seeds in (range(1500), range(1500, 2000))
    )
    scored_df = fit_url_model(train_df, SMALL_BOOSTING_CONFIG).with_score(
        with_conflicting_columns(test_df)
    )
    assert scored_df.columns == with_conflicting_columns(test_df).columns
    assert scored_df.filter((F.col("score") > 0.5) == F.col("blocked")).count() >= 490


@pytest.mark.parametrize(("path", "verdict"), [("/de/", "block"), ("/it/", "allow")])
def test_unmatched_pages_use_model_trained_on_rule_matches(spark, path, verdict):
    rows = [(page_id, f"http://a.com{path}{page_id}") for page_id in range(9)] + [
        (9, "http://a.net/")
    ]
    classified_df = classify_pages(
        spark.createDataFrame(rows, ["page_id", "url"]),
        URL_RULES,
        SMALL_BOOSTING_CONFIG,
    )
    assert classified_df.filter("page_id = 9").first().verdict == verdict
