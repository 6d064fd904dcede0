"""Tests for URL rule matching, link extraction and verdict propagation across URL aliases."""

from itertools import product
from random import Random
from urllib.parse import urljoin

import pytest

from lakeward.llm.queries import URL_RULES
from lakeward.llm.url_filter import classify_urls, extract_page_links
from lakeward.scratch import local_table
from tests.builders import row_multiset
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, urls, links=(), rules=URL_RULES):
    pages = table(spark, [(n, url, None) for n, url in enumerate(urls)], PAGES_SCHEMA)
    rules = local_table(spark, rules, "verdict string, host string, path string")
    links = table(spark, links, "source string, target string")
    return classify_urls(pages, rules, links).orderBy("page_id").collect()


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    cases = {
        "https://a.example.com/en/1?x=/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "HTTP://M.WWW.Example.COM/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://a.org/to/http://b.net/es/": (
            "a.org",
            "/to/http://b.net/es/",
            None,
            "allow",
        ),
        f"http://{'a.' * 100_000}net/fr/": (
            f"{'a.' * 100_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in run_url_filter(spark, [*cases, *cases])] == [
        *cases.values()
    ] * 2


def test_allow_takes_precedence_on_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "A.org", None),
        ("allow", "a.org", ""),
        ("block", None, "/"),
        ("maybe", "a.org", "/x"),
    ] * 2
    assert [
        row[3:5] for row in run_url_filter(spark, ["http://a.org/x"], rules=rules)
    ] == [("a.org", "allow")]


def test_aliases_inherit_block_unless_connected_component_has_an_allowed_url(spark):
    random = Random(1)
    direct_verdicts = dict.fromkeys(f"https://short.org/{n}" for n in range(330))
    direct_verdicts |= {f"https://a.net/es/{n}": "block" for n in range(40)} | {
        f"https://a.com/{n}": "allow" for n in range(15)
    }
    urls = list(direct_verdicts)
    links = [tuple(random.sample(urls[40:], 2)) for _ in range(170)] + [
        (urls[n], urls[n + 1]) for n in range(39)
    ]
    links.append((urls[0], "https://uncrawled.net/fr/"))
    direct_verdicts[links[-1][1]] = "block"

    components = {url: {url} for url in direct_verdicts}
    for a, b in links:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        direct_verdicts[url]
        or min(filter(None, map(direct_verdicts.get, components[url])), default="allow")
        for url in urls
    ]

    unnormalised_links = [
        (a.replace("https://short", "http://SHORT"), f"{b}#part") for a, b in links
    ]
    rows = run_url_filter(
        spark,
        [*urls, None],
        [
            *unnormalised_links,
            *unnormalised_links,
            (None, urls[330]),
            ("no host", urls[330]),
            (urls[1],) * 2,
        ],
    )
    assert [row.verdict for row in rows] == [*expected, "allow"]
    assert (
        rows[39].alias_rule == "net/fr/" and rows[39].alias_class == rows[0].alias_class
    )


@pytest.mark.parametrize(
    "tag",
    [
        '<link rel="canonical" href="{}">',
        "<LINK data-href=no href={} REL=canonical>",
        """<meta content="0; URL='{}'" http-equiv="Refresh">""",
    ],
)
def test_resolves_canonical_and_meta_refresh_links_against_page_url(spark, tag):
    base_url = "https://a.org/b/c/d?q"
    hrefs = [
        "http://x.org/y",
        "//x.org/y",
        "/y?a=1&b=2",
        "y",
        "./y/",
        "../y",
        "../../../y",
        "..",
        "?page=2",
    ]
    pages = [
        (n, base_url, tag.format(href.replace("&", "&amp;")))
        for n, href in enumerate(hrefs)
    ]
    ignored_html = [
        None,
        "",
        f"<!-- {tag} -->",
        f"<script>'{tag}'</script>",
        '<link rel="icon" href="y">',
        "<!--" * 50_000,
    ]
    pages += [(None, base_url, html) for html in ignored_html]
    assert row_multiset(
        extract_page_links(table(spark, pages, PAGES_SCHEMA))
    ) == row_multiset((base_url, urljoin(base_url, href)) for href in hrefs)


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["http://a.net/es/"], rules=[])[0].verdict == "allow"


def test_dot_segment_resolution_matches_urljoin(spark):
    base_url = "http://site.org/one/two/page"
    paths = [
        "/".join(segments) for segments in product(["a", "b.c", ".", ".."], repeat=4)
    ]
    pages = [
        (f"{base_url}?{n}", f'<link rel=canonical href="{path}">')
        for n, path in enumerate(paths)
    ]
    expected = [
        (url, urljoin(base_url, path))
        for (url, _), path in zip(pages, paths, strict=True)
    ]
    assert row_multiset(
        extract_page_links(table(spark, pages, "url string, html string"))
    ) == row_multiset(expected)


def test_handles_very_deep_path_and_very_long_tag(spark):
    # Synthetic adversarial markup.
    hrefs = ['"' + "a/../b/" * 20_000 + '"', " " * 500_000]
    pages = [
        ("http://site.org/", f"<link rel=canonical href={href}>") for href in hrefs
    ]
    links = extract_page_links(table(spark, pages, "url string, html string"))
    assert row_multiset(links) == row_multiset(
        [("http://site.org/", "http://site.org/" + "b/" * 20_000)]
    )
