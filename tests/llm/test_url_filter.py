"""Tests for the URL filter. All URLs and pages are synthetic."""

from pyspark.sql import functions as F

from holdings_spark.llm import queries
from holdings_spark.llm.url_filter import classify_pages, create_rule_table
from tests.llm.texts import run_corpus_sql
from tests.support import assert_same_rows, make_df


def run_url_filter(spark, rows, rules=queries.URL_RULES, redirects=None):
    conflicting_cols = dict.fromkeys(
        ["host", "path", "rule", "verdict", "node", "targets"], F.lit(0)
    )
    pages = make_df(spark, "page_id long, url string, html string", rows).withColumns(
        conflicting_cols
    )
    return classify_pages(pages, create_rule_table(spark, rules), redirects)


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="stylesheet" href="/a.css"><LINK href="{target}" REL=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5000 + "net"
    cases = [
        (
            "http://B.EXAMPLE.com/en/1?x=/",
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=://a.net/es/", "example.com", "", None, "allow"),
        ("https://É.net:81/es/", "É.net:81", "/es/", None, "allow"),
        (f"ftp://{long_host}/fr/\n", long_host, "/fr/\n", "net/fr/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    result = run_url_filter(
        spark, [(page_id, case[0], None) for page_id, case in cases]
    )
    assert_same_rows(
        result.drop("alias_rule"), [(page_id, *case[1:]) for page_id, case in cases]
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark, at_scale):
    block_rule = "bad.test/x/"
    allow_rule = "good.test/"
    meta_refresh = "<meta content='0; URL=//first.test/' http-equiv='Refresh'>"
    ignored_links = f"<!-- {make_canonical_link_html('//bad.test/x/')} --><script>{make_canonical_link_html('//bad.test/x/')}</script>"
    cases = [
        (
            "http://first.test/",
            "<p>" * 200_000 + make_canonical_link_html("https://BAD.test/x/1"),
            "block",
            block_rule,
        ),
        ("http://second.test/", meta_refresh, "block", block_rule),
        ("http://www.second.test:80/index.html?utm_source=a", "", "block", block_rule),
        ("http://second.test/?page=2", "", "allow", None),
        ("http://hop.test/0", None, "block", block_rule),
        (
            "http://bad.test/y/z",
            make_canonical_link_html("../x/./2"),
            "block",
            block_rule,
        ),
        (
            "http://bad.test/z",
            make_canonical_link_html("/x/3?a=1&amp;b=2"),
            "block",
            block_rule,
        ),
        (
            "http://quiet.test/",
            ignored_links + make_canonical_link_html("mailto:a@bad.test/x/"),
            "allow",
            None,
        ),
        (
            "http://good.test/",
            make_canonical_link_html("http://bad.test/x/4"),
            "allow",
            None,
        ),
        ("http://bad.test/x/4", "", "block", None),
        (
            "http://both.test/",
            make_canonical_link_html("http://bad.test/x/4"),
            "allow",
            allow_rule,
        ),
        *(
            (
                f"http://fan{n}.test/",
                make_canonical_link_html("//hop.test/3"),
                "block",
                block_rule,
            )
            for n in range(20)
        ),
    ]
    redirect_rows = [(f"http://hop.test/{n}", str(n + 1)) for n in range(6)]
    redirect_rows += [
        ("http://hop.test/6", "//bad.test/x/5"),
        ("http://hop.test/4", "/0"),
        (None, "/"),
    ]
    redirects = make_df(spark, "source string, target string", redirect_rows)
    rows = [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
    result = run_url_filter(
        spark,
        rows,
        [("block", block_rule), ("allow", allow_rule), ("block", allow_rule)],
        redirects,
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(result.select("page_id", "verdict", "alias_rule"), expected)


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, [], rules=[]).isEmpty()


def test_query_rules_match_reference_sql(spark, sample_dir):
    direct_verdict_expr = "IF(rule IS NULL, NULL, verdict)"
    result = queries.url_verdicts(spark, sample_dir)
    rule_matches = result.selectExpr(
        "page_id", "host", "path", "rule", direct_verdict_expr
    )
    assert_same_rows(rule_matches, run_corpus_sql(sample_dir, "deciding_url_rules"))
