"""Rule-based URL filtering that propagates blocks to other URLs of the same page.

Rules are matched against each URL individually. Redirects and canonical links then group URLs into
connected components, and a URL with no matching rule is blocked if its component has a blocked URL.
An explicit allow takes precedence: that URL stays allowed and does not propagate blocks, so a
blocked page cannot get a legitimate site's aliases blocked by redirecting to it.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.batches import ship_package
from studyloom.llm.documents import deduplicate_by_key
from studyloom.operators.graph import find_connected_components
from studyloom.runtime.joins import Measured, lookup, measure
from studyloom.runtime.lineage import pin_as_table

ALLOW, BLOCK = "allow", "block"

# Subdomains that by convention serve the pages of their parent domain.
MIRROR_SUBDOMAINS = ("www", "m")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid)=|^$"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"

# HTML is untrusted, so these use possessive quantifiers to avoid backtracking and take linear time.
_ATTR_ASSIGNMENT_PATTERN = r"""\s*+=\s*+["']?+"""
_ATTR_VALUE_PATTERN = rf"""{_ATTR_ASSIGNMENT_PATTERN}\s*+([^"'\s>]++)"""
_CANONICAL_LINK_PATTERN = rf"(?i)<link(?=[^<>]*?\srel{_ATTR_ASSIGNMENT_PATTERN}canonical\b)[^<>]*?\shref{_ATTR_VALUE_PATTERN}"
_META_REFRESH_PATTERN = rf"(?i)<meta(?=[^<>]*?\shttp-equiv{_ATTR_ASSIGNMENT_PATTERN}refresh\b)[^<>]*?(?<!\w)url{_ATTR_VALUE_PATTERN}"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """`action`, `host` and `path` from pairs such as `("block", "example.org/es/")`."""
    parts = ((action, *rule.partition("/")) for action, rule in rules)
    rows = [(action, host, slash + rest) for action, host, slash, rest in parts]
    return spark.createDataFrame(rows, "action string, host string, path string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = MIRROR_SUBDOMAINS,
) -> DataFrame:
    """Evaluate `pages` (`page_id`, `url`, `html`) against `rules` (`action`, `host`, `path`).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, and allow wins ties. Aliases come from each page's canonical link and meta
    refresh tag, from crawled `redirects` (`url`, `location`), and from treating URLs as equivalent
    if they differ only by a subdomain in `mirrors`, a trailing slash or an index page.
    Schemes, fragments and tracking parameters are ignored when comparing URLs.

    Returns one row per page with `page_id`, `host`, `path`, `rule` (null if none matches),
    `verdict` and `blocked_alias`: for a page blocked through its aliases, the first blocked alias.

    A URL that is null or lacks `://` has an empty host and path, and is allowed. Null HTML has no
    links. Rules without a host or a known action are ignored, and a null path is treated as empty.
    Duplicate rules, duplicate links and link cycles have no effect. Processing time is linear in
    page size, even for malicious HTML. Pages without an id and extra columns are ignored, pages are
    deduplicated by id, keeping the greatest URL, and empty input gives empty output.
    """
    pages = deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id", "url")
    cleaned_pages = pages.withColumn(
        "html", F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "")
    )
    references = F.array(
        *(
            F.regexp_extract("html", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    pages = pin_as_table(
        cleaned_pages.select(
            "page_id",
            "url",
            _normalize_url(F.col("url")).alias("node"),
            F.array_remove(references, "").alias("references"),
        )
    )
    links = pages.select("url", F.explode("references").alias("location"))
    links = links.withColumn(
        "location", F.replace("location", F.lit("&amp;"), F.lit("&"))
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "location"))
    edges = pin_as_table(_build_alias_edges(pages.select("node"), links, mirrors))
    nodes = edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    rule_matches = measure(_match_longest_rules(nodes, rules), pin_as_table)
    verdicts = rule_matches.frame.unionByName(
        _propagate_blocks_to_aliases(edges, rule_matches), allowMissingColumns=True
    )
    return lookup(pages, verdicts, ["node"], spread_by=["page_id"], how="left").select(
        "page_id",
        _extract_host(F.col("url")).alias("host"),
        _extract_url_part(F.col("url"), 2).alias("path"),
        "rule",
        F.coalesce("action", F.lit(ALLOW)).alias("verdict"),
        "blocked_alias",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to `://host/path?query`, or null if it has no host."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(query_params, "&"), F.lit(""))
    path_and_query = F.concat_ws("?", _extract_url_part(url, 2), query)
    return F.concat(
        F.lit("://"), F.nullif(_extract_host(url), F.lit("")), path_and_query
    )


def _remove_dot_segments(paths: pa.Array) -> pa.Array:
    """Resolve `.` and `..` segments. A SQL fold would copy the whole path for each segment."""

    def normalize_path(path: str) -> str:
        segments: list[str] = []
        for segment in path.split("/"):
            if segment == "..":
                del segments[max(1, len(segments) - 1) :]
            elif segment != ".":
                segments.append(segment)
        return "/".join(segments)

    return pa.array(
        [path and normalize_path(path) for path in paths.to_pylist()], pa.string()
    )


def _resolve(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL; return null if it does not point to a page."""
    origin = F.concat(F.lit("://"), _extract_host(base))
    path = _extract_url_part(base, 2)
    base_dir = F.regexp_extract(path, "(?s)^(.*)/", 1)
    merged_path = F.concat(
        base_dir, F.lit("/"), F.regexp_extract(reference, "^[^?#]*", 0)
    )
    terminated_path = F.make_valid_utf8(
        F.regexp_replace(merged_path, r"/\.\.?\z", "$0/")
    )
    normalized_path = F.arrow_udf(_remove_dot_segments, "string")(
        F.when(merged_path.contains("/."), terminated_path)
    )
    query_and_fragment = F.regexp_extract(reference, "(?s)[?#].*", 0)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|$)"), F.lit(None))
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .otherwise(
            F.concat(
                origin, F.coalesce(normalized_path, merged_path), query_and_fragment
            )
        )
    )


def _build_alias_edges(
    nodes: DataFrame, links: DataFrame, mirrors: Sequence[str]
) -> DataFrame:
    """Build alias edges (`node`, `other`). Every URL has at least one, possibly a self-loop."""
    ship_package(links.sparkSession)
    resolved = links.select(
        "url", _resolve(F.col("url"), F.col("location")).alias("target")
    )
    link_edges = resolved.select(
        _normalize_url(F.col("url")).alias("node"),
        _normalize_url(F.col("target")).alias("other"),
    )
    link_edges = pin_as_table(link_edges).dropna()
    nodes = nodes.dropna().union(link_edges.select(F.explode(F.array("node", "other"))))
    mirror_pattern = "|".join(rf"\Q{mirror}\E" for mirror in mirrors)
    without_mirror = F.regexp_replace(
        "node", rf"^://(?:{mirror_pattern})\.(?=[^/?.]+\.)", "://"
    )
    canonical_url = F.regexp_replace(
        without_mirror, r"^(://[^?]*)/(?:index\.html?)?(?=\?|\z)", "$1"
    )
    return link_edges.unionByName(nodes.withColumn("other", canonical_url))


def _match_longest_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `node`, `rule` and `action` for each matched URL, using its longest matching rule.

    Each URL is looked up once per parent domain and distinct path length in that domain's rules,
    which avoids a Cartesian product for domains with many rules and pages.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    ).where((F.col("domain") != "") & F.col("action").isin(ALLOW, BLOCK))
    rules = measure(
        rules.distinct(), pin_as_table, depth=F.max(F.size(F.split("domain", r"\.")))
    )
    prefix_lengths = rules.frame.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    node = F.col("node")
    depths = F.sequence(F.lit(1), F.lit(rules.metrics["depth"] or 1))
    domains = F.transform(
        depths, lambda n: F.call_function("substring_index", "host", F.lit("."), -n)
    )
    candidates = nodes.select(
        node,
        _extract_host(node).alias("host"),
        _extract_url_part(node, 2).alias("path"),
    )
    candidates = candidates.select(
        node, "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    candidates = lookup(candidates, prefix_lengths, ["domain"], spread_by=["node"])
    prefixes = F.array_distinct(F.transform("lengths", lambda n: F.left("path", n)))
    candidates = candidates.select(node, "domain", F.explode(prefixes).alias("prefix"))
    matches = lookup(candidates, rules, ["domain", "prefix"], spread_by=["node"])
    rule = F.concat("domain", "prefix").alias("rule")
    best = F.max(F.struct(F.length(rule), F.col("action") == ALLOW, rule, "action"))
    return (
        matches.groupBy(node)
        .agg(best.alias("best"))
        .select(node, "best.rule", "best.action")
    )


def _propagate_blocks_to_aliases(edges: DataFrame, rule_matches: Measured) -> DataFrame:
    """Return `node`, `action` and `blocked_alias` for URLs blocked only through an alias."""
    allowed = rule_matches.where(F.col("action") == ALLOW)
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        allowed_nodes = allowed.select(F.col("node").alias(endpoint))
        edges = lookup(
            edges, allowed_nodes, [endpoint], spread_by=[opposite], how="left_anti"
        )
    members = pin_as_table(
        find_connected_components(edges).frame.join(rule_matches.frame, "node", "left")
    )
    blocked = members.where(F.col("action") == BLOCK)
    blocked_components = blocked.groupBy("component").agg(
        F.substr(F.min("node"), F.lit(4)).alias("blocked_alias")
    )
    blocked_by_alias = lookup(
        members.where("rule IS NULL"),
        blocked_components,
        ["component"],
        spread_by=["node"],
    )
    return blocked_by_alias.select(
        "node", F.lit(BLOCK).alias("action"), "blocked_alias"
    )
