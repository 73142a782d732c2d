"""Tests for URL rules and weighted vocabulary matching. All URLs are synthetic."""

import re

import pyarrow.parquet as pq

from barmill.llm.queries import URL_RULES, url_verdicts
from barmill.llm.urls import UrlVocabulary, classify_urls
from tests.llm.corpus import table
from tests.support import get_query_plan, rows


def evaluate_urls(spark, urls, *columns, **options):
    pages = table(spark, list(enumerate(urls)), "page_id long, url string")
    return [
        row[1:]
        for row in rows(classify_urls(pages, **options).select("page_id", *columns))
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/", "block"),
        "http://É.example.net#/a": ("É.example.net", "", None, "allow"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
    }
    result = evaluate_urls(
        spark, cases, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert result == list(cases.values())


def test_terms_count_once_and_match_on_word_boundaries(spark):
    cases = {
        "http://essex.example/specialist/alphabets": ("allow", []),
        "http://example.net/CASINO777": ("block", ["casino"]),
        "http://example.net/%63asino": ("block", ["casino"]),
        "http://poker.example/poker/poker": ("allow", ["poker"]),
        "http://free.example/cheap-farm": ("allow", ["cheap", "farm", "free"]),
        "http://free.example/?q=poker": ("block", ["free", "poker"]),
        f"http://example.net/{'a' * 300_000}/pills_buy": ("block", ["buy", "pills"]),
    }
    assert evaluate_urls(spark, cases, "verdict", "terms") == list(cases.values())
    assert set(
        evaluate_urls(spark, cases, "verdict", vocabulary=UrlVocabulary((), {}))
    ) == {("allow",)}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages = table(spark, [(None, "xxx"), (None, "xxx")], "page_id long, url string")
    assert (
        rows(classify_urls(pages).select("page_id", "verdict")) == [(None, "block")] * 2
    )
    assert rows(classify_urls(table(spark, [], "page_id long, url string"))) == []


def test_sample_page_terms_match_reference_word_search(spark, sample_dir):
    pages = rows(
        pq.read_table(f"{sample_dir}/pages.parquet", columns=["page_id", "url"])
    )
    result = url_verdicts(spark, sample_dir)
    vocabulary_terms = {*UrlVocabulary().strict, *UrlVocabulary().soft}
    assert rows(result.select("page_id", "terms")) == [
        (page_id, sorted(vocabulary_terms & set(re.findall("[a-z]+", url.lower()))))
        for page_id, url in pages
    ]
    assert "Exchange" not in get_query_plan(result) and "html" not in get_query_plan(
        result
    )
