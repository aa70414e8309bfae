import random

import pytest

from sluiceway.errors import ConfigurationError
from sluiceway.llm import jobs
from sluiceway.llm.components import connected_components
from sluiceway.llm.url_filter import (
    normalize_url,
    classify_urls,
    resolve_link,
    build_rule_table,
)
from tests.llm.support import least_reachable, with_conflicting_columns
from tests.support import make_df, collect_tuples


def pages(spark, rows):
    padded = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, "page_id BIGINT, url STRING, html STRING", padded)
    )


def edges(spark, rows, node_type="STRING"):
    return make_df(spark, f"src {node_type}, dst {node_type}", rows)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1200), 200)
    graph = [
        *zip(path, path[1:], strict=False),
        *((5000, leaf) for leaf in range(4000, 6000)),
    ]
    graph += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    expected_roots = least_reachable({node for edge in graph for node in edge}, graph)
    components_df = connected_components(
        edges(spark, [*graph, *graph[:5], (None, 1), (9999, 9999)], "BIGINT")
    )
    assert collect_tuples(components_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/a://b.org/\n": ("É.com", "/de/a://b.org/\n", "com/de/", "block"),
        "https://"
        + "a." * 5000
        + "com/de/": ("a." * 5000 + "com", "/de/", "com/de/", "block"),
        "https://tie.net/a": ("tie.net", "/a", "tie.net/a", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = build_rule_table(
        spark, [*jobs.ALLOWED_URLS, "tie.net/a"], [*jobs.BLOCKED_URLS, "TIE.net/a"]
    )
    classified_df = classify_urls(pages(spark, enumerate(expected)), rules_df)
    assert [
        row[1:]
        for row in collect_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(expected.values())


def test_block_verdict_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    page_rows = [
        (1, "http://short.net/x?utm_source=feed#top"),
        (
            2,
            "https://mirror.net/a/copy",
            "<LINK href='../../nowhere' rel=icon><link href=orig rel='canonical'>",
        ),
        (
            3,
            "https://mirror.net/a/orig/",
            '<meta content="0; URL=//bad.com/page" http-equiv="refresh">',
        ),
        (
            4,
            "https://bad.com/stolen",
            '<link rel="canonical" href="https://good.org/story">',
        ),
        (5, "https://good.org/story"),
        (
            6,
            "https://amp.net/story",
            '<link rel="canonical" href="https://good.org/story">',
        ),
        (7, "https://loop.net/1"),
        (7, "https://loop.net/1"),
        (None, None, '<link rel="canonical" href="https://bad.com/page">'),
    ]
    hops = [f"https://hop.net/{i}" for i in range(12)]
    chain = ["https://short.net/x", *hops, "https://bad.com/never-crawled"]
    loop = [
        ("https://loop.net/1", "https://loop.net/2"),
        ("https://loop.net/2", "https://loop.net/1"),
    ]
    redirects_df = edges(
        spark,
        [*zip(chain, chain[1:], strict=False), *loop, ("https://loop.net/1", None)],
    )
    classified_df = classify_urls(
        pages(spark, page_rows),
        build_rule_table(spark, ["good.org/"], ["bad.com/"]),
        redirects_df,
    )
    assert collect_tuples(classified_df, "page_id", "verdict", "reason") == [
        (None, "allow", "default"),
        (1, "block", "alias"),
        (2, "block", "alias"),
        (3, "block", "alias"),
        (4, "block", "rule"),
        (5, "allow", "rule"),
        (6, "allow", "alias"),
        (7, "allow", "default"),
        (7, "allow", "default"),
    ]


def test_resolves_relative_links_against_page_url(spark):
    links = [
        ("https://a.net/x/y?q=1/2", "z", "https://a.net/x/z"),
        ("https://a.net/x/y?q=1", "?q=2", "https://a.net/x/y?q=2"),
        ("https://a.net/x/y", "/z", "https://a.net/z"),
        ("https://a.net/x/y", "//b.net/z", "https://b.net/z"),
        ("https://a.net", "./z", "https://a.net/z"),
        ("https://a.net", "http://c.net", "http://c.net"),
        ("https://a.net", "", None),
    ]
    links_df = make_df(spark, "base STRING, link STRING, expected STRING", links)
    assert (
        collect_tuples(
            links_df.where(
                ~resolve_link("base", "link").eqNullSafe(links_df["expected"])
            )
        )
        == []
    )


def test_equivalent_urls_normalize_to_same_address(spark):
    # The username and password are dummy test credentials.
    expected = {
        "HTTP://A.net:80/x/./y/../z/": "a.net/x/z",
        "https://me:secret@a.net.:443/../../x/z?utm_source=feed#top": "a.net/x/z",
        "https://a.net:8080/x/..": "a.net:8080",
        "https://a.net/.well-known//x/...?up=/../": "a.net/.well-known//x/...?up=/../",
        "https://a.net" + "/x/.." * 5000: "a.net",
        "https://@/x": None,
        None: None,
    }
    normalized_df = make_df(spark, "url STRING", zip(expected)).select(
        "url", normalize_url("url").alias("address")
    )
    assert dict(collect_tuples(normalized_df)) == expected


def test_link_extraction_respects_base_tag_and_ignores_comments_and_scripts(spark):
    canonical_tag = '<link rel="canonical" href="{}">'.format
    blocked_tag = canonical_tag("https://a.net/bad/page")
    verdicts = {
        canonical_tag("../../bad/page"): "block",
        '<base href="/bad/">' + canonical_tag("page"): "block",
        f"<!-- {canonical_tag('/fine')}\n --><script>let x = 1</script>{blocked_tag}": "block",
        f"<!--\n{blocked_tag} -->": "allow",
        f"<SCRIPT type=module>write('{blocked_tag}')</SCRIPT>": "allow",
        "<!-- never closed " * 20_000 + blocked_tag: "allow",
    }
    page_rows = [
        (page_id, f"https://a.net/fine/{page_id}/page", html)
        for page_id, html in enumerate(verdicts)
    ]
    page_rows.append((len(page_rows), "https://a.net/bad/page"))
    classified_df = classify_urls(
        pages(spark, page_rows), build_rule_table(spark, block=["a.net/bad/"])
    )
    assert collect_tuples(classified_df, "page_id", "verdict") == list(
        enumerate([*verdicts.values(), "block"])
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    single_page_df = pages(spark, [(1, "https://a.net/")])
    assert (
        classify_urls(pages(spark, []), build_rule_table(spark, ["org/"])).count() == 0
    )
    assert collect_tuples(
        classify_urls(single_page_df, build_rule_table(spark), edges(spark, [])),
        "verdict",
    ) == [("allow",)]
    with pytest.raises(ConfigurationError):
        classify_urls(
            single_page_df,
            make_df(
                spark,
                "host STRING, path STRING, verdict STRING",
                [("net", None, "maybe")],
            ),
        )
