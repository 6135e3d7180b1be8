"""Test URL rules and trust propagation over the link graph. All hosts and pages here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskflow.llm import jobs
from riskflow.llm.jobs_sql import URL_VERDICTS_SQL
from riskflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)
from riskflow.sources.tables import create_local_df
from tests.llm.corpora import fetch_corpus_sql_rows, read_parquet_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "url string, html string"
EDGE_CASE_URLS = {
    None: ("", "", None),
    "example.net/en/": ("", "", None),
    "http://a.net": ("a.net", "", None),
    "http://a.net?next=/x": ("a.net", "", None),
    "HTTP://WWW.Example.NET/en/A#b/": ("www.example.net", "/en/A", "example.net/en/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None),
    "x://É.org/fr/\n?u=http://b.net/": ("É.org", "/fr/\n", "org/fr/"),
}


def page(host, *targets):
    return f"https://{host}/p", "".join(
        f'<a class="x" href="https://{target}/q">link</a>' for target in targets
    )


def test_job_applies_longest_matching_rule_without_python_udfs(
    spark, medium_dir, corpus
):
    pages = read_parquet_rows(medium_dir, "pages", "page_id", "url", "html") + list(
        enumerate(EDGE_CASE_URLS, start=-len(EDGE_CASE_URLS))
    )
    data_dir = corpus(pages=pages)
    result_df = jobs.url_verdicts(spark, data_dir)
    rows = sorted(result_df.collect())
    assert [row[1:4] for row in rows[: len(EDGE_CASE_URLS)]] == list(
        EDGE_CASE_URLS.values()
    )
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_same_rows(
        rule_verdicts, fetch_corpus_sql_rows(data_dir, "pages", URL_VERDICTS_SQL)
    )
    for row in rows:
        assert row.rule or row.verdict == (BLOCK if row.distrust > row.trust else ALLOW)
    assert "Python" not in get_physical_plan(result_df)


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A HREF=//B.test><a href='http://c.test?x'><a href="/local"><a href="https://a.test/self">
              <a data-href="http://no.test/"><link href="http://no.test/">
              <a href="mailto:x@no.test"><a href=//b.test>"""
    pages_df = create_local_df(
        spark,
        [("http://a.test/", html), (None, html), ("http://d.test/", None)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(extract_host_links(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(1)
    links = {(rng.choice([0, rng.randrange(20)]), rng.randrange(20)) for _ in range(70)}
    matrix = np.zeros((20, 20))
    matrix[tuple(zip(*links))] = 1

    def solve_pagerank(adjacency, seed_nodes):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(
            np.eye(20) - 0.4 * transition_matrix.T, np.isin(range(20), seed_nodes)
        )

    seeds_df = create_local_df(
        spark,
        [("0", ALLOW), ("1", ALLOW), ("1", ALLOW), ("2", BLOCK)],
        "host string, verdict string",
    )
    links_df = create_local_df(
        spark, [tuple(map(str, link)) for link in links], "source string, target string"
    )
    actual = np.zeros((2, 20))
    for host, *scores in compute_host_scores(links_df, seeds_df, damping=0.4).collect():
        actual[:, int(host)] = scores
    assert actual == pytest.approx(
        np.array([solve_pagerank(matrix, [0, 1]), solve_pagerank(matrix.T, [2])]),
        abs=2e-3,
    )


def test_host_linking_to_spam_is_blocked_unless_trust_outweighs_distrust(
    spark, any_size
):
    pages = [
        page("spam.test", "victim.test"),
        page("library.test", "reviewer.test"),
        page("reviewer.test", "spam.test"),
        page("feeder.test", "farm.test"),
        page("victim.test"),
        page("promoter.test", "listed.test"),
        page("best-poker.test"),
        *[page("farm.test", "spam.test")] * 5,
    ]
    extra_columns = {name: lit(name) for name in ("row", "ruling", "host", "verdict")}
    classified_rows = classify_urls(
        create_local_df(spark, pages, PAGES_SCHEMA).withColumns(extra_columns),
        [
            UrlRule(ALLOW, "spam.test", "/"),
            UrlRule(BLOCK, "spam.test", "/"),
            UrlRule(ALLOW, "library.test", "/"),
        ],
        spam_words=["poker"],
        seeds=create_local_df(
            spark, [("Listed.test", BLOCK), (None, None)], "host string, verdict string"
        ),
    ).collect()
    blocked_hosts = {row.host for row in classified_rows if row.verdict == BLOCK}
    assert blocked_hosts == {
        "spam.test",
        "farm.test",
        "feeder.test",
        "promoter.test",
        "best-poker.test",
    }
    assert [(row.row, row.ruling) for row in classified_rows] == [
        ("row", "ruling")
    ] * len(pages)


@pytest.mark.parametrize("n_unrelated", [0, 1_000])
def test_unrelated_seeds_do_not_affect_scores_or_verdicts(spark, n_unrelated):
    pages_df = create_local_df(
        spark, [page("b.test", "a.test"), page("a.test", "spam0.test")], PAGES_SCHEMA
    )
    blocklist = [(f"spam{n}.test", BLOCK) for n in range(n_unrelated + 1)]
    seeds_df = create_local_df(spark, blocklist, "host string, verdict string")
    actual = {
        row.host: (row.verdict, row.distrust)
        for row in classify_urls(pages_df, [], seeds=seeds_df).collect()
    }
    assert actual == {
        "a.test": (BLOCK, pytest.approx(0.85)),
        "b.test": (BLOCK, pytest.approx(0.85**2)),
    }


def test_distrust_propagates_enough_hops_for_a_low_threshold(spark):
    hosts = ["poker.test", *(f"h{n}.test" for n in range(1, 7))]
    pages_df = create_local_df(
        spark, list(map(page, hosts[1:], hosts)) + [page(hosts[0])], PAGES_SCHEMA
    )
    classified_rows = classify_urls(
        pages_df, [], spam_words=["poker"], damping=0.1, min_distrust=5e-6
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == ALLOW} == {"h6.test"}
