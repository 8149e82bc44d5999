"""URL allowlist/blocklist filtering that also catches blocked pages served under an alias URL.

Redirects and canonical links group URLs into connected components of aliases. The implementation
uses only built-in Spark functions, so no Python code runs on executors.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.relational.components import connected_components
from holdings_spark.relational.joins import join_lookup, union_all
from holdings_spark.sources.scratch import Stager, stage, staging

ALLOW, BLOCK = "allow", "block"

# Captures the host (1), path (2) and query (3) of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"
# Captures <link> and <meta> tags. Comments and scripts match first to skip any tags inside them.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_TARGET_URL_PATTERN = r"""(?i)(?:\shref|[\s;,]url)\s*=\s*["']?\s*([^"'\s]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of rules from pairs such as ``("block", "example.com/en/")``."""
    rules = [list(rule) for rule in rules]
    if any(action not in (ALLOW, BLOCK) for action, _ in rules):
        raise ValueError(f"a rule's action must be {ALLOW} or {BLOCK}")
    pairs_df = spark.tvf.explode(F.lit(rules).cast("array<array<string>>"))
    return pairs_df.selectExpr("col[0] AS action", "col[1] AS rule")


def classify_pages(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule wins, with ties going to allow. A page with no matching rule is blocked if
    any of its aliases is blocked and none is allowed by a rule: an explicit allow takes precedence.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null or empty HTML yields no links, and long HTML is not truncated. Every row is classified,
    including duplicates and rows with a null ID. Other columns are ignored. Empty input produces
    empty output.

    Args:
        rules_df: one ``action`` and ``rule`` (host and path) per row. Rows with nulls are ignored.
        redirects_df: the ``source`` and ``target`` URL of each redirect that the crawler followed.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule`` if any, the ``verdict``,
    and the ``alias_rule`` if the verdict was inherited from an alias.
    """
    with staging(pages_df.sparkSession) as stage_temp:
        url = F.col("url")
        parsed_df = pages_df.select(
            "page_id",
            "url",
            _normalize_url(url).alias("node"),
            _extract_declared_targets().alias("targets"),
        )
        parsed_df = stage_temp(parsed_df)
        edges_df = stage_temp(_build_alias_edges(parsed_df, redirects_df))
        components_df = stage_temp(connected_components(edges_df))

        nodes_df = union_all([parsed_df.select("node").dropna(), components_df])
        nodes_df = stage_temp(
            nodes_df.groupBy("node").agg(F.max("component").alias("component"))
        )
        node_rules_df = stage_temp(
            nodes_df.join(_match_best_rules(nodes_df, rules_df), "node", "left")
        )
        verdicts_df = stage_temp(_resolve_verdicts(node_rules_df, stage_temp))
        return stage(
            join_lookup(parsed_df.drop("targets"), verdicts_df, ["node"]).select(
                "page_id",
                _extract_host(url).alias("host"),
                _extract_url_part(url, 2).alias("path"),
                "rule",
                F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
                "alias_rule",
            )
        )


def _build_alias_edges(
    parsed_df: DataFrame, redirects_df: DataFrame | None
) -> DataFrame:
    """Build alias graph edges from redirects, canonical links and each URL's canonical form."""
    links_df = parsed_df.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    if redirects_df is not None:
        links_df = links_df.union(redirects_df.select("source", "target"))
    target = _resolve_url(F.col("target"), F.col("source"))
    edges_df = links_df.select(
        _normalize_url(F.col("source")).alias("a"), _normalize_url(target).alias("b")
    )
    nodes_df = edges_df.select(F.explode(F.array("a", "b")).alias("a")).union(
        parsed_df.select("node")
    )
    return edges_df.union(nodes_df.select("a", _canonicalize_url(F.col("a")))).filter(
        "a <> b"
    )


def _match_best_rules(nodes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority ``action`` and ``rule`` for each URL that matches a rule."""
    rule_host = _ascii_lower(F.substring_index("rule", "/", 1)).alias("domain")
    rule_path = F.regexp_extract("rule", "(?s)/.*", 0).alias("prefix")
    valid_rules_df = rules_df.select("action", "rule", rule_host, rule_path).dropna()
    valid_rules_df = valid_rules_df.filter(F.col("action").isin(ALLOW, BLOCK))
    max_labels = (
        valid_rules_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    domains = F.expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    url_parts_df = nodes_df.select(
        "node",
        _extract_url_part("node", 1).alias("host"),
        _extract_url_part("node", 2).alias("path"),
    )
    candidates_df = url_parts_df.withColumn(
        "domain", F.explode(F.array_distinct(domains))
    )
    matched_df = join_lookup(candidates_df, valid_rules_df, ["domain"], "inner").filter(
        "startswith(path, prefix)"
    )
    best_rule = F.min(F.struct(-F.length("rule"), "action", "rule")).alias("best")
    return (
        matched_df.groupBy("node")
        .agg(best_rule)
        .select("node", "best.action", "best.rule")
    )


def _resolve_verdicts(node_rules_df: DataFrame, stage_temp: Stager) -> DataFrame:
    """Resolve each URL's verdict from its own rule, falling back to its component's rule."""
    # "allow" sorts before "block", which gives it precedence.
    component_rule = F.min(
        F.when(F.col("rule").isNotNull(), F.struct("action", "rule"))
    ).alias("ruling")
    by_component = node_rules_df.dropna(subset="component").groupBy("component")
    component_rules_df = stage_temp(
        by_component.agg(component_rule, F.count("*").alias("size")).dropna()
    )
    unmatched_df = node_rules_df.filter("rule IS NULL AND component IS NOT NULL")
    inherited_df = join_lookup(
        unmatched_df, component_rules_df, ["component"], "inner", row_counts="size"
    )
    return union_all(
        [
            node_rules_df.dropna(subset="rule").selectExpr(
                "node", "rule", "action AS verdict"
            ),
            inherited_df.selectExpr(
                "node", "ruling.action AS verdict", "ruling.rule AS alias_rule"
            ),
        ]
    )


def _extract_declared_targets() -> Column:
    """Extract the unresolved target URLs from a page's canonical link and meta refresh tags."""
    tags = F.regexp_extract_all("html", F.lit(_TAG_PATTERN), 1)
    alias_tags = F.filter(
        tags,
        lambda tag: tag.rlike(_CANONICAL_LINK_PATTERN)
        | tag.rlike(_META_REFRESH_PATTERN),
    )
    targets = F.transform(
        alias_tags, lambda tag: F.regexp_extract(tag, _TARGET_URL_PATTERN, 1)
    )
    return F.transform(targets, lambda target: F.regexp_replace(target, "&amp;", "&"))


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve a link target to an absolute URL without a scheme, or null if it is not a web URL."""
    root = F.concat(F.lit("://"), _extract_url_part(base_url, 1))
    base_dir = F.regexp_replace(_extract_url_part(base_url, 2), r"/?[^/]*\z", "")
    absolute_url = (
        F.when(target.rlike(r"^\w+://"), target)
        .when(target.rlike(r"^([\w+.-]+:|#|\z)"), None)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), F.concat(root, target))
        .when(
            target.startswith("?"),
            F.concat(root, _extract_url_part(base_url, 2), target),
        )
        .otherwise(F.concat(root, base_dir, F.lit("/"), target))
    )
    segments = F.aggregate(
        F.split(
            F.regexp_replace(
                F.regexp_extract(absolute_url, _URL_PARTS_PATTERN, 2),
                r"/\.\.?\z",
                "$0/",
            ),
            "/",
        ),
        F.lit([]).cast("array<string>"),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1))))
        .otherwise(F.array_append(acc, segment)),
    )
    path = F.array_join(segments, "/")
    return F.concat(
        F.lit("://"),
        _extract_url_part(absolute_url, 1),
        path,
        _extract_url_part(absolute_url, 3),
    )


def _normalize_url(url: Column) -> Column:
    """Build a page key by dropping the URL's scheme and fragment. Null if there is no host."""
    host = F.nullif(_extract_host(url), F.lit(""))
    return F.concat(
        F.lit("://"), host, _extract_url_part(url, 2), _extract_url_part(url, 3)
    )


def _canonicalize_url(url: Column) -> Column:
    """Convert a URL to its conventional canonical form.

    Strips ``www.`` or ``m.``, default ports, index pages, trailing slashes and tracking parameters.
    """
    host = F.regexp_replace(
        _extract_url_part(url, 1), r"^(www|m)\.(?=.+\.)|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(_extract_url_part(url, 2), r"/(index\.(html?|php))?\z", "")
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.concat(
        F.lit("://"), host, F.coalesce(F.nullif(path, F.lit("")), F.lit("/")), query
    )


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
