"""URL filtering with manual rules, falling back to a tree of path templates learned from labels.

Each host's paths form a tree of segments. Variable segments become wildcards, and sibling branches with similar label
distributions are merged. Each leaf is a template, which is blocked if its rate of good URLs is far below the overall
rate. URLs are pre-aggregated by path shape, and all tree levels are then processed in the same aggregation, so the
number of stages does not depend on host size or path depth.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
)

from launchlens.llm.repetition import apply_repetition_rules
from launchlens.operators.scaling import salt_hot_keys
from launchlens.sources.workspace import ScratchFolder, checkpoint

ALLOW = "allow"
BLOCK = "block"
WILDCARD = "*"
# Maximum tree depth. The rest of a deeper path stays in the last segment, which keeps the cost linear in path length.
MAX_DEPTH = 32

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# HTML elements that are boilerplate or not rendered, and elements that start a new line.
_BOILERPLATE_ELEMENTS = "title|script|style|noscript|template|nav|header|footer|aside"
_LINE_BREAK_ELEMENTS = "br|p|div|li|tr|h[1-6]|article|section|blockquote|pre"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


PAGE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring the template tree.

    Attributes:
        least_support: Minimum number of a host's URLs that must have a segment at a given depth. Rarer segments
            become wildcards.
        most_z: Maximum z-score for merging. A branch is merged with the sibling that has the most labels unless
            their rates of good URLs differ by more than this many standard errors.
        prior_weight: Pseudo-count used to smooth a template's purity towards the overall rate of good URLs.
        least_lift: Minimum ratio of a template's purity to the overall rate. Templates below it are blocked.
    """

    least_support: int = 3
    most_z: float = 2.58
    prior_weight: float = 5.0
    least_lift: float = 0.5


def parse_url_parts(url: Column) -> list[Column]:
    """Parse a URL into ``host``, ``path`` and ``shape`` columns, all empty if it is null or has no ``://``.

    ASCII letters in the host are lowercased. The shape is the path with every segment that contains a digit replaced
    by a wildcard, preserving any file extension.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )

    def generalise_segment(segment: Column) -> Column:
        extension = regexp_extract(segment, r"\.[A-Za-z]{1,5}\z", 0)
        return when(segment.rlike("[0-9]"), concat(lit(WILDCARD), extension)).otherwise(
            segment
        )

    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        array_join(transform(split(path, "/"), generalise_segment), "/").alias("shape"),
    ]


def _explode_path_segments(path_col: str) -> Column:
    """Explode a path into one row per ``segment``, with its ``depth``."""
    return posexplode(split(path_col, "/", MAX_DEPTH + 1)).alias("depth", "segment")


def _build_templates(segments: DataFrame, shapes: DataFrame) -> DataFrame:
    """Build each shape's ``template`` by concatenating its segments. A non-null ``name`` overrides the segment."""
    sorted_segments = sort_array(
        collect_list(struct("depth", coalesce("name", "segment").alias("name")))
    )
    templates = segments.groupBy("shape_id").agg(
        array_join(sorted_segments["name"], "/").alias("template")
    )
    return shapes.drop("template").join(templates, "shape_id")


def _generalise_rare_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace segments that are below the minimum support for their host and depth with a wildcard."""
    node_key = ["host", "depth", "segment"]
    segments = shapes.select(
        "shape_id", "host", "urls", _explode_path_segments("shape")
    )
    rare_segments = (
        segments.filter(col("depth") > 0)
        .groupBy(*node_key)
        .agg(F.sum("urls").alias("support"))
        .filter(col("support") < settings.least_support)
        .withColumn("name", lit(WILDCARD))
    )
    segments, rare_segments = salt_hot_keys(segments, rare_segments, node_key)
    return _build_templates(
        segments.join(rare_segments, [*node_key, "salt"], "left"), shapes
    )


def _merge_branches(
    shapes: DataFrame, settings: TreeSettings, scratch: ScratchFolder
) -> DataFrame:
    """Merge each labelled branch with its most labelled sibling unless a two-proportion z-test finds a difference."""
    # Hash the parent path to avoid shuffling the full prefix once per segment.
    parent_path = call_function(
        "substring_index", col("template"), lit("/"), col("depth")
    )
    parent = when(col("depth") > 0, unhex(md5(concat("host", parent_path)))).alias(
        "parent"
    )
    segments = shapes.select("*", _explode_path_segments("template")).select(
        "shape_id", "depth", parent, "segment", "labelled", "good"
    )
    branches = scratch.save(
        segments.filter((col("depth") > 0) & (col("labelled") > 0))
        .groupBy("parent", "segment")
        .agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    )
    top_branches = branches.groupBy("parent").agg(
        F.max(struct("labelled", "segment", "good")).alias("leader")
    )
    branches, top_branches = salt_hot_keys(branches, top_branches, ["parent"])

    branch_count = col("labelled")
    top_count = col("leader.labelled")
    pooled_rate = (col("good") + col("leader.good")) / (branch_count + top_count)
    rate_diff = F.abs(col("good") / branch_count - col("leader.good") / top_count)
    is_similar = rate_diff <= settings.most_z * sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / branch_count + 1 / top_count)
    )
    merged = (
        branches.join(top_branches, ["parent", "salt"])
        .filter(is_similar & (col("segment") != col("leader.segment")))
        .select(
            "parent",
            explode(array("segment", "leader.segment")).alias("segment"),
            format_string("{%s,...}", "leader.segment").alias("name"),
        )
        .distinct()
    )
    segments, merged = salt_hot_keys(segments, merged, ["parent", "segment"])
    return _build_templates(
        segments.join(merged, ["parent", "segment", "salt"], "left"), shapes
    )


def learn_templates(
    urls: DataFrame, label: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template``, smoothed ``purity`` and ``lift`` for each ``host`` and path ``shape``.

    ``label`` is true for a good ``url``, false for a bad one and null if unknown. If there are no labels, every purity
    is 1. Lift is the purity divided by the overall rate of good URLs, or 1 if no URL is good. In a template such as
    ``/{news,...}/*.html``, the braces denote the branch ``news`` and the siblings merged into it.
    """
    with ScratchFolder(urls.sparkSession, "url-templates") as scratch:
        shapes = scratch.save(
            urls.select(
                *parse_url_parts(col("url").cast("string")),
                label.cast("boolean").alias("is_good"),
            )
            .groupBy("host", "shape")
            .agg(
                count("*").alias("urls"),
                count("is_good").alias("labelled"),
                count_if("is_good").alias("good"),
            )
            .withColumn("shape_id", unhex(md5(concat("host", "shape"))))
        )
        prior = shapes.agg(
            coalesce(try_divide(F.sum("good"), F.sum("labelled")), lit(1.0))
        ).first()[0]
        shapes = scratch.save(_generalise_rare_segments(shapes, settings))
        shapes = scratch.save(_merge_branches(shapes, settings, scratch))

        weight = settings.prior_weight
        smoothed_purity = try_divide(
            F.sum("good") + weight * prior, F.sum("labelled") + weight
        )
        leaves = shapes.groupBy("host", "template").agg(
            coalesce(smoothed_purity, lit(prior)).alias("purity")
        )
        shapes, leaves = salt_hot_keys(shapes, leaves, ["host", "template"])
        scored_shapes = shapes.join(leaves, ["host", "template", "salt"])
        lift = col("purity") / prior if prior else lit(1.0)
        return checkpoint(
            scored_shapes.select(
                "host", "shape", "template", "purity", lift.alias("lift")
            )
        )


def filter_urls(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    label: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each ``url`` using the longest matching rule, falling back to the purity of its template.

    Block rules win ties between rules of equal length. URLs that are null or have no ``://`` get an empty host and
    path and share one template. Duplicate rows are counted separately. See ``learn_templates`` for ``label``.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``template``, ``purity`` and ``lift``.
    """
    added_columns = ["host", "path", "rule", "verdict", "template", "purity", "lift"]
    rows = urls.select(
        struct("*").dropFields(*added_columns).alias("row"),
        *parse_url_parts(col("url").cast("string")),
    )
    rows, templates = salt_hot_keys(
        rows, learn_templates(urls, label, settings), ["host", "shape"]
    )

    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    template_verdict = when(col("lift") < settings.least_lift, BLOCK).otherwise(ALLOW)
    decision = coalesce(
        *rule_matches,
        struct(
            lit(None).cast("string").alias("rule"), template_verdict.alias("verdict")
        ),
    )
    return (
        rows.join(templates, ["host", "shape", "salt"])
        .withColumns({"rule": decision["rule"], "verdict": decision["verdict"]})
        .select("row.*", *added_columns)
    )


def extract_main_text(html: Column) -> Column:
    """Extract a page's main text as lines, stripping tags, comments and boilerplate elements.

    An unclosed comment or boilerplate element extends to the end of the page.
    """
    boilerplate_pattern = (
        rf"(?is)<!--.*?(?:-->|\z)|<({_BOILERPLATE_ELEMENTS})[\s>].*?(?:</\1\s*>|\z)"
    )
    lines = regexp_replace(
        regexp_replace(html, boilerplate_pattern, " "),
        rf"(?i)</?(?:{_LINE_BREAK_ELEMENTS})\b[^<>]*>",
        "\n",
    )
    return regexp_replace(lines, "<[^<>]*>", "")


def label_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``is_good`` label, which is true if it passes the quality rules.

    The rules reject thin and repetitive content. A page with null ``html`` has not been fetched and gets a null label,
    while an empty page is labelled bad.
    """
    scored_pages = apply_repetition_rules(
        pages.select(
            "page_id", "url", extract_main_text(col("html")).alias("text"), "html"
        )
    )
    return scored_pages.select(
        "page_id", "url", when(col("html").isNotNull(), col("kept")).alias("is_good")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL in ``folder`` using ``PAGE_RULES``, falling back to the learned templates."""
    labelled_pages = checkpoint(
        label_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    )
    verdicts = filter_urls(labelled_pages, PAGE_RULES, col("is_good"))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity", "lift"
    )
