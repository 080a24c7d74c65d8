"""Test URL rules and the fallback classifier. All URLs are synthetic."""

import pytest

from starloom.llm.queries import URL_RULES
from starloom.llm.url_examples import generate_seed_urls
from starloom.llm.url_filter import UrlModel, UrlRule, fit_url_model, judge_urls
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import with_conflicting_columns

ZERO_WEIGHT_MODEL = UrlModel([0.0] * 9)


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in urls], "page_id long, url string")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/es/\nx://y", "net", "/es/\nx://y", "net/es/", "block"),
        ("ftp://É.example.net/fr", "É.example.net", "/fr", None, "allow"),
        (
            "http://example.net/fr/" + "é" * 200_000,
            "example.net",
            "/fr/" + "é" * 200_000,
            "net/fr/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")),
    ]
    verdicts_df = judge_urls(
        pages(spark, [case[0] for case in cases]), ZERO_WEIGHT_MODEL, URL_RULES
    )
    assert_rows_equal(verdicts_df, [(None, *case[1:], 0.5) for case in cases])
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_first_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("block", "example.org"), UrlRule("allow", "example.org")]
    assert (
        judge_urls(pages(spark, ["http://example.org/"]), ZERO_WEIGHT_MODEL, rules)
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "example.org")


def test_model_generalizes_to_unseen_hosts(spark):
    spam_hosts = [
        "pokerjackpot",
        "best-casino",
        "viagra-cheap",
        "xxx-escorts",
        "torrentwarez",
        "lottery-prizes",
    ]
    benign_hosts = [
        "citylibrary",
        "gardening",
        "old-maps",
        "physics",
        "riverside-school",
        "bakery",
        "mountain-travel",
    ]
    labelled_df = generate_seed_urls(spark).union(
        spark.createDataFrame([(None, True), ("x", None)], "url string, b boolean")
    )
    urls = [
        f"https://www.{name}.example.org/en/41" for name in spam_hosts + benign_hosts
    ]
    verdicts = judge_urls(
        pages(spark, urls), fit_url_model(with_conflicting_columns(labelled_df))
    ).collect()
    assert {
        row.host.split(".")[1] for row in verdicts if row.verdict == "block"
    } == set(spam_hosts)


def test_empty_training_set_yields_zero_weights(spark):
    assert not any(
        fit_url_model(generate_seed_urls(spark).limit(0), buckets=16, steps=2).weights
    )
