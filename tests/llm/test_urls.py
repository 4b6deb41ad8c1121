from __future__ import annotations

from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import sort_rows
from wattledger.llm import urls
from wattledger.llm.queries import URL_RULES, url_verdicts
from wattledger.llm.urls import filter_urls
from wattledger.operators.components import connected_components


@pytest.fixture
def judge(spark):
    def run_filter(pages, redirects=None, rules=URL_RULES):
        df = spark.createDataFrame(pages, "page_id long, url string, html string")
        df = df.withColumns(
            {
                name: lit("clash")
                for name in ("host", "path", "rule", "verdict", "targets")
            }
        )
        rules = spark.createDataFrame(rules, "action string, host string, path string")
        return filter_urls(
            df,
            rules,
            redirects
            and spark.createDataFrame(redirects, "source string, target string"),
        )

    return run_filter


def make_canonical_link(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(judge):
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (5, "http://example.org?to=http://x.com/de/", "example.org", "", None, "allow"),
        (6, "http://É.com/de/\n1", "É.com", "/de/\n1", "com/de/", "block"),
        (7, "http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        (11, "https://example.org:443/es/x", "example.org:443", "/es/x", None, "block"),
        (
            12,
            "https://example.org:8443/es/x",
            "example.org:8443",
            "/es/x",
            None,
            "allow",
        ),
        (8, "example.org/es/", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (None, "://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (
            10,
            f"http://{'a.' * 5_000}com/de/",
            "a." * 5_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
    ]
    result = judge([(page_id, url, None) for page_id, url, *_ in cases]).drop(
        "alias_of"
    )
    assert sort_rows(result.collect()) == sort_rows(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(judge):
    blocked = "http://shop.com/de/1"
    pages = [
        (1, "http://a.net/1", "<p>" * 50_000 + make_canonical_link(blocked)),
        (2, "http://a.net/dir/2", "<meta http-equiv='Refresh' content='0; URL=../1'>"),
        (3, "https://A.net:443/1/?utm_source=feed#top", ""),
        (4, "http://good.org/4", make_canonical_link(blocked)),
        (5, "http://b.net/5", make_canonical_link("//good.org/4")),
        (6, "http://c.net/0", None),
        (
            7,
            "http://a.net/1?page=2",
            f"<!-- {make_canonical_link(blocked)} --><script>'{make_canonical_link(blocked)}'</script>",
        ),
        (
            8,
            "http://d.net/8",
            make_canonical_link("http://d.net/9")
            + make_canonical_link("http://[broken"),
        ),
        (
            9,
            "http://d.net/9",
            make_canonical_link("8") + f'<link rel="alternate" href="{blocked}">',
        ),
        (10, None, make_canonical_link(blocked)),
    ]
    redirect_chain = [
        (f"http://c.net/{hop}", f"http://c.net/{hop + 1}") for hop in range(300)
    ]
    result = judge(
        pages, [*redirect_chain, ("http://c.net/300", blocked), (None, blocked)]
    ).collect()
    aliases = {row.page_id: row.alias_of for row in result if row.verdict == "block"}
    assert aliases == dict.fromkeys([1, 2, 3, 5, 6], blocked) and len(result) == len(
        pages
    )


def test_verdicts_match_union_find_on_random_link_graph(spark, tmp_path, monkeypatch):
    rng = Random(1)
    actions = {
        "http://a.net/": None,
        "http://b.com/de/": "block",
        "http://c.org/": "allow",
    }
    sites = rng.choices(list(actions), [30, 1, 3], k=500)
    links = [rng.randrange(500) if rng.random() < 0.7 else page for page in range(400)]
    parents = list(range(500))

    def find(node: int) -> int:
        return node if parents[node] == node else find(parents[node])

    for page, target in enumerate(links):
        parents[find(page)] = find(target)
    blocked = {
        find(node) for node, site in enumerate(sites) if actions[site] == "block"
    }
    expected = {
        page: actions[sites[page]] or ("block" if find(page) in blocked else "allow")
        for page in range(400)
    }

    pages = [
        (page, f"{sites[page]}{page}", make_canonical_link(f"{sites[dst]}{dst}"))
        for page, dst in enumerate(links)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    monkeypatch.setattr(
        urls, "connected_components", partial(connected_components, edges_per_task=80)
    )
    assert (
        dict(url_verdicts(spark, str(tmp_path)).select("page_id", "verdict").collect())
        == expected
    )


def test_prefers_allow_on_tie_and_handles_empty_inputs(judge):
    pages = [(1, "http://a.net/x", None)]
    assert (
        judge(pages, rules=[("block", "a.net", "/"), ("allow", "a.net", "/")])
        .first()
        .verdict
        == "allow"
    )
    assert judge(pages, rules=[]).first().verdict == "allow"
    assert judge([]).isEmpty()
