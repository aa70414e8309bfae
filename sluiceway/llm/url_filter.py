"""Apply allow and block rules to URLs and their aliases, using only DataFrame operations.

URLs connected by redirects or canonical links, directly or transitively, are aliases of each other. A URL's
verdict comes from the first of these that applies:

1. its own longest matching rule;
2. an explicit allow on any alias, which overrides an inherited block;
3. a block on any alias;
4. the default, which is allow.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    substring_index,
    translate,
    when,
)

from sluiceway.errors import ConfigurationError
from sluiceway.functions.columns import ColumnOrName, column, first_match, with_computed
from sluiceway.llm.components import connected_components
from sluiceway.llm.frames import broadcast_if_small, stored
from sluiceway.operators.keyed import join_per_key

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*(&|$)"

# The two tags that declare an alias URL for a page. Attributes may appear in any order.
CANONICAL_LINK = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?([^"'\s<>]+)"""
META_REFRESH = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*\burl\s*=\s*["']?([^"'\s<>]+)"""
# The tag that overrides the base URL for a page's relative links.
BASE_LINK = r"""(?i)<base(?=\s)[^<>]*\shref\s*=\s*["']?([^"'\s<>]+)"""
# Comments and scripts, where tags are plain text. If unclosed, they extend to the end of the page.
INERT_HTML = r"(?is)<(?:!--.*?(?:-->|\z)|script[\s>].*?(?:</script|\z))"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_or_empty(url: ColumnOrName, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing A-Z; empty if there is none."""
    return _ascii_lower(_extract_or_empty(url, "://([^/?#]*)"))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL is null or has no `://`."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL so that equivalent forms compare equal; null if there is no host.

    Strips the scheme, user info, default port, fragment, tracking parameters, the host's trailing dot and
    the path's trailing slash, and resolves `.` and `..` segments.
    """
    host = regexp_replace(extract_host(url), r"^.*@|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(_remove_dot_segments(extract_path(url)), "/$", "")
    query = regexp_replace(
        _extract_or_empty(url, "://[^?#]*([^#]*)"), TRACKING_PARAMETER, ""
    )
    return concat(nullif(host, lit("")), path, regexp_replace(query, "[?&]$", ""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        cases = [
            (segment == "..", regexp_replace(acc, r"/[^/]*+\z", "")),
            (segment == ".", acc),
        ]
        return first_match(cases, concat(acc, lit("/"), segment))

    segments = regexp_extract_all(path, lit("/([^/]*)"), 1)
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def resolve_link(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve `link` against the `base` URL; null for an empty link. `..` segments are left to `normalize_url`."""
    link = column(link)
    base_patterns = {
        "^//": "^([^/]*:)//",
        "^/": "^(.*?://[^/?#]*)",
        "^[?]": "^([^?#]*)",
        "^#": "^([^#]*)",
    }
    base_dir = concat(
        _extract_or_empty(base, "^(.*?://[^/?#]*(/[^?#]*(?=/))?)"), lit("/")
    )
    cases = [
        (link.rlike(link_re), _extract_or_empty(base, base_re))
        for link_re, base_re in base_patterns.items()
    ]
    prefix = first_match(
        [(link == "", None), (link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), ""), *cases],
        base_dir,
    )
    return concat(prefix, regexp_replace(link, r"^\./", ""))


def extract_alias_edges(pages: DataFrame) -> DataFrame:
    """Return (`src`, `dst`) edges from each page's `url` to the canonical link and meta refresh target in its `html`.

    Tags in comments and scripts are ignored. Relative links resolve against the page's `<base>`, if present.
    """
    cleaned = with_computed(
        pages.select("url", "html"), markup=regexp_replace("html", INERT_HTML, "")
    )
    targets = array(
        *[
            regexp_extract("markup", pattern, 1)
            for pattern in (CANONICAL_LINK, META_REFRESH)
        ]
    )
    parsed = with_computed(
        cleaned.select("url", "markup"),
        links=targets,
        base=regexp_extract("markup", BASE_LINK, 1),
    )
    links = parsed.select("url", "base", explode("links").alias("link")).where(
        "link != ''"
    )
    links_with_base = links.withColumn(
        "base", coalesce(resolve_link("url", "base"), "url")
    )
    link = replace("link", lit("&amp;"), lit("&"))
    return links_with_base.select(
        col("url").alias("src"), resolve_link("base", link).alias("dst")
    )


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame of `host`, `path` and `verdict` from rules of the form `example.org/some/path`."""
    rule_lists = array(
        *[lit(list(rules)).cast("array<string>") for rules in (allow, block)]
    )
    rules_by_verdict = map_from_arrays(lit(["allow", "block"]), rule_lists)
    raw_rules = spark.sql("VALUES 1").select(
        explode(rules_by_verdict).alias("verdict", "rules")
    )
    return raw_rules.select("verdict", explode("rules").alias("rule")).select(
        _extract_or_empty("rule", "^([^/]*)").alias("host"),
        _extract_or_empty("rule", "(/.*)").alias("path"),
        "verdict",
    )


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `host`, `path`, `rule` and `ruling` for the `url` values that match a rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest rule wins,
    with ties resolved in favor of allow. Rules are looked up with an equi-join on host suffixes.
    """
    rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rule_count, max_depth, invalid_count = rules.selectExpr(
        "count(*)",
        "zeroifnull(max(size(split(domain, '[.]'))))",
        "count_if(verdict NOT IN ('allow', 'block'))",
    ).first()
    if invalid_count:
        raise ConfigurationError("the verdict of a rule must be allow or block")

    parsed = urls.select(
        extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    suffixes = array_distinct(
        array(*[substring_index("host", ".", -depth) for depth in range(max_depth + 1)])
    )
    candidates = parsed.withColumn("domain", explode(suffixes)).join(
        broadcast_if_small(rules, rule_count), "domain"
    )
    matches = candidates.where(startswith("path", "prefix")).withColumn(
        "rule", concat("domain", "prefix")
    )
    precedence = expr("struct(length(rule), verdict = 'allow', rule, verdict)")
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.selectExpr(
        "host", "path", "best.rule", "best.verdict AS ruling"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with `page_id`, `host`, `path`, `rule`, `verdict`, `reason` and `alias_group`.

    Aliases come from the pages' `html` and from `redirects`, a table of `src` and `dst` URLs. An alias propagates
    its verdict even if it is not in `pages`. `rule` is the page's own matching rule, if any. `reason` is `rule`,
    `alias` or `default`, and `alias_group` is the smallest normalized URL among the aliases.

    A null URL, or one without `://`, has an empty host and path, no rule and no alias, and is allowed. Null
    html, edges with a null endpoint, and rules without a host or verdict are ignored. Redirect loops are safe.
    Every row is classified, including duplicates and rows without an id. Any input may be empty.
    """
    edges = extract_alias_edges(pages)
    edges = stored(
        edges if redirects is None else edges.union(redirects.select("src", "dst")),
        "aliases",
    )
    components = connected_components(
        edges.select(
            normalize_url("src").alias("src"), normalize_url("dst").alias("dst")
        )
    )

    endpoints = edges.select(explode(array("src", "dst")).alias("url")).distinct()
    urls = pages.select("page_id", "url", lit(True).alias("is_page")).unionByName(
        endpoints, allowMissingColumns=True
    )
    parsed = urls.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "node": normalize_url("url"),
        }
    ).drop("url")
    annotated = join_per_key(
        parsed, match_longest_rules(urls, rules), ["host", "path"]
    ).join(components, "node", "left")
    annotated = stored(
        annotated.withColumn("alias_group", coalesce("component", "node")).drop(
            "component", "node"
        ),
        "urls",
    )

    # "allow" sorts before "block", so taking the minimum per group gives allow precedence.
    group_verdicts = (
        annotated.where("ruling IS NOT NULL")
        .groupBy("alias_group")
        .agg(F.min("ruling").alias("inherited"))
    )
    return join_per_key(
        annotated.where("is_page"), group_verdicts, ["alias_group"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(ruling, inherited, 'allow') AS verdict",
        "CASE WHEN ruling IS NOT NULL THEN 'rule' WHEN inherited IS NOT NULL THEN 'alias' ELSE 'default' END AS reason",
        "alias_group",
    )
