"""Rule-based URL filtering that propagates allow and block verdicts to URL aliases.

A blocked site is often reachable through other URLs, such as a short link that redirects to it or a mirror
that declares it canonical. These links group URLs into alias classes (connected components). A URL that
matches no rule is blocked if a rule blocks a member of its class and no rule explicitly allows one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from lakeward.llm.corpus import let, staged
from lakeward.operators.components import connected_components
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COMMENTS_AND_SCRIPTS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL = r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*?(?<![\w-])href\s*=\s*+["']?\s*([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` for each page's canonical link and meta refresh, ignoring comments and scripts."""
    markup = regexp_replace("html", _COMMENTS_AND_SCRIPTS, "")
    refs = let(
        markup,
        lambda html: array(
            *[regexp_extract(html, pattern, 1) for pattern in (_CANONICAL, _REFRESH)]
        ),
    )
    non_empty_refs = F.filter(refs, lambda ref: ref != "")
    # Resolve URLs before the explode so the optimizer cannot duplicate the work in downstream filters.
    targets = transform(
        non_empty_refs,
        lambda ref: _resolve_url(col("url"), regexp_replace(ref, "&amp;", "&")),
    )
    return pages.select(col("url").alias("source"), explode(targets).alias("target"))


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, alias_class, alias_rule)`` for every row of ``pages``.

    ``rules`` are ``(verdict, host, path)``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path; a null path is treated as empty. The longest rule wins, and allow wins ties.
    Rules without a host or a known verdict are ignored.

    ``links`` are ``(source, target)`` URLs, e.g. from ``extract_page_links`` or a crawler's HTTP redirects;
    they need not appear in ``pages``. URLs that differ only in scheme, fragment or host case are equivalent.
    ``alias_class`` identifies a linked URL's class, and ``alias_rule`` is the rule it inherited from another
    member. A URL without a host, including null, has no aliases and is allowed.
    """
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _normalize_url("url"),
    )
    urls_with_rules = urls.join(
        _resolve_rules(urls.select("address"), rules, links), "address", "left"
    )
    verdict = coalesce("own.verdict", "inherited.verdict", lit(ALLOW)).alias("verdict")
    alias_rule = when(isnull("own"), col("inherited.rule")).alias("alias_rule")
    return urls_with_rules.select(
        "page_id", "host", "path", "own.rule", verdict, "alias_class", alias_rule
    )


@staged
def _resolve_rules(
    addresses: DataFrame, rules: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(address, own, alias_class, inherited)`` for addresses that match a rule or appear in a link."""
    edges = materialize(
        links.select(
            _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
        ).where("a != b")
    )
    members = connected_components(edges).toDF("address", "alias_class")
    alias_classes = members.union(
        members.select("alias_class", "alias_class").distinct()
    )
    matches = materialize(
        _match_rules(addresses.union(alias_classes.select("address")).distinct(), rules)
    )

    # "allow" sorts before "block", so min() gives allow rules precedence.
    inherited = (
        alias_classes.join(matches, "address")
        .groupBy("alias_class")
        .agg(F.min("own").alias("inherited"))
    )
    return matches.join(
        lookup_join(alias_classes, inherited, "alias_class", "left"), "address", "full"
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each URL's best rule as ``(address, own)``, using equi-joins on parent domains and path prefixes."""
    path_prefix = coalesce("path", lit("")).alias("prefix")
    valid_rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    valid_rules = valid_rules.select(
        "verdict",
        translate("host", _UPPER, _UPPER.lower()).alias("domain"),
        path_prefix,
    ).distinct()
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    url = concat(lit("://"), "address")
    url_parts = addresses.select(
        "address", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    max_labels = valid_rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    levels = explode(
        sequence(lit(1), least(_count_host_labels("host"), lit(max_labels)))
    ).alias("labels")
    domain = call_function(
        "substring_index", col("host"), lit("."), -col("labels")
    ).alias("domain")
    candidates = lookup_join(
        url_parts.select("*", levels).select("address", "path", domain),
        prefix_lengths,
        "domain",
    )
    candidates = candidates.withColumn("length", explode("lengths")).withColumn(
        "prefix", left("path", "length")
    )

    rule = concat("domain", "prefix").alias("rule")
    best_match = F.min(struct(-length(rule), struct("verdict", rule).alias("own")))[
        "own"
    ].alias("own")
    return (
        lookup_join(candidates, valid_rules, ["domain", "prefix"])
        .groupBy("address")
        .agg(best_match)
    )


def _count_host_labels(host: str) -> Column:
    return size(split(host, r"\."))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL, group)


def _normalize_url(url: str) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    return when(
        _extract_url_part(url, 1) != "",
        concat(extract_host(url), extract_path(url), _extract_url_part(url, 3)),
    ).alias("address")


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL."""
    scheme = regexp_extract(base, r"^[^:]*:", 0)
    ref_path, query_and_fragment = regexp_extract(
        reference, r"^[^?#]*", 0
    ), regexp_extract(reference, r"[?#].*", 0)
    path = (
        when(ref_path == "", extract_path(base))
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(
            concat(regexp_extract(extract_path(base), r"^(.*)/", 1), lit("/"), ref_path)
        )
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Remove dot segments in a single right-to-left pass, where each ``..`` drops the nearest remaining parent."""

    def make_state(resolved: Column, skip_count: Column) -> Column:
        return struct(resolved.alias("kept"), skip_count.alias("pending"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        resolved, skip_count = acc["kept"], acc["pending"]
        return (
            when(segment == "/..", make_state(resolved, skip_count + 1))
            .when(skip_count > 0, make_state(resolved, skip_count - 1))
            .otherwise(make_state(concat(segment, resolved), skip_count))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)$", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(
        reverse(array_remove(segments, "/.")),
        make_state(lit(""), lit(0)),
        merge_segment,
    )["kept"]
