"""Filter URLs using allow/block rules and path templates learned from labelled pages.

Each host's paths form a trie of segments. Templates are derived by replacing variable segments with
wildcards and merging sibling branches with statistically similar block rates. A template is blocked
if its purity (smoothed block rate) reaches a threshold. The trie is never held on a single machine:
each step is a distributed aggregation over its nodes, so a host may have any number of pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.llm.corpus import deduplicate_by_key, workbench
from hearthledger.operators.skew import lookup
from hearthledger.sources.tables import require_columns
from hearthledger.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F-]{16,}$"
_LABELS = ("labelled", "blocked")
_RATE_BANDS = 10
_RULE_SCHEMA = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for building and classifying path templates.

    Attributes:
        min_pages: Segments seen on fewer pages for a given host and depth become wildcards.
        max_z: Branches can merge if the two-proportion z-score of their block rates is below this.
        smoothing: Pseudocount of pages added to every template, half of them counted as blocked.
        purity: Smoothed block rate at or above which a template is blocked.
    """

    min_pages: int = 3
    max_z: float = 1.96
    smoothing: float = 2.0
    purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    is_bad: Column | None = None,
    config: TemplateConfig = TemplateConfig(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per ``page_id``.

    The longest matching rule wins, with ties going to the longer host and then to a block rule.
    Unmatched pages get their template's verdict. Pages are labelled by their rule, falling back to
    ``is_bad``, a boolean expression over ``pages`` that is null when the label is unknown. A
    template without labels is allowed.

    ``rules`` may be a DataFrame of any size with the fields of :class:`UrlRule`. Its hosts are
    lower-cased, a null path defaults to ``/``, a rule without a host matches nothing, and a verdict
    other than allow or block raises ``ValueError``.

    The output host is lower-cased (ASCII only) and keeps any port. A null ``url``, or one without
    ``://``, yields an empty host and path. Rows with a null ``page_id`` are dropped, and the rest
    are deduplicated by ``page_id``, keeping the greatest URL.
    """
    is_bad = F.lit(None) if is_bad is None else is_bad
    pages = pages.select("page_id", "url", is_bad.cast("boolean").alias("is_bad"))
    url = F.coalesce("url", F.lit(""))
    parsed = deduplicate_by_key(pages, "page_id", "url").select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        "is_bad",
    )
    with workbench(pages.sparkSession, "url-verdicts") as persist_result:
        urls = _with_longest_match(parsed, _build_rule_table(pages.sparkSession, rules))
        urls = materialise(
            urls.withColumn("shape", _normalise_path(F.col("path"))), "urls"
        )
        label = F.coalesce(F.col("rule.verdict") == BLOCK, "is_bad")
        shapes = urls.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count(label).alias("labelled"),
            F.count_if(label).alias("blocked"),
        )
        shapes = materialise(_with_wildcards(shapes, config), "generalised")
        shapes = materialise(_with_merged_branches(shapes, config), "templates")
        template_verdict = F.when(F.col("purity") >= config.purity, BLOCK).otherwise(
            ALLOW
        )
        return persist_result(
            lookup(urls, _with_purity(shapes, config), ["host", "shape"]).select(
                "page_id",
                "host",
                "path",
                F.col("rule.name").alias("rule"),
                F.coalesce("rule.verdict", template_verdict).alias("verdict"),
                "template",
                "purity",
            )
        )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_table(
    spark: SparkSession, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Validate the rules and normalise them to ``verdict``, ``domain`` and path ``prefix``."""
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, rules)), _RULE_SCHEMA)
        )
    require_columns(rules, _RULE_SCHEMA.names, "the table of rules")
    if invalid := rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    ).first():
        raise ValueError(
            f"the rule for {invalid['host']} is neither to {ALLOW} nor to {BLOCK}"
        )
    domain = _lower_ascii(F.col("host"))
    prefix = F.coalesce("path", F.lit("/"))
    return rules.select("verdict", domain.alias("domain"), prefix.alias("prefix"))


def _with_longest_match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's longest matching ``rule``, or null if none matches.

    URLs are joined on their host and parent domains, then on their path truncated to each prefix
    length used by that domain's rules. This avoids comparing a URL with every rule of a domain.
    """
    (levels,) = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()
    domains = F.array(
        *(F.substring_index("host", ".", -1 - n) for n in range(max(levels or 1, 1)))
    )
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    probes = urls.select(
        "page_id", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    probes = lookup(probes, lengths, ["domain"], "inner")
    probes = probes.select("page_id", "domain", F.explode(prefixes).alias("prefix"))
    name = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(name), F.length("domain"), "verdict", name.alias("name")
    )
    matches = lookup(probes, rules, ["domain", "prefix"], "inner").groupBy("page_id")
    return urls.join(matches.agg(F.max(precedence).alias("rule")), "page_id", "left")


def _normalise_path(path: Column) -> Column:
    """Split a path into segments, replacing identifiers and numbers with placeholders."""

    def normalise_segment(segment: Column) -> Column:
        without_numbers = F.regexp_replace(segment, "[0-9]+", "{n}")
        return F.when(segment.rlike(_IDENTIFIER_PATTERN), "{id}").otherwise(
            without_numbers
        )

    return F.transform(F.split(path, "/"), normalise_segment)


def _with_wildcards(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Add ``segments``: the normalised path with its host's rare segments replaced by wildcards."""
    nodes = shapes.select(
        F.xxhash64("host", "shape").alias("shape_id"),
        "host",
        "pages",
        F.posexplode("shape").alias("depth", "segment"),
    )
    keys = ["host", "depth", "segment"]
    support = (
        nodes.filter(F.col("segment") != "")
        .groupBy(*keys)
        .agg(F.sum("pages").alias("seen"))
    )
    rare = support.filter(F.col("seen") < config.min_pages).withColumn(
        "new", F.lit("*")
    )
    shapes = shapes.withColumn("segments", F.col("shape"))
    return _replace_segments(shapes, lookup(nodes, rare.hint("merge"), keys, "inner"))


def _with_merged_branches(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Merge sibling branches with similar block rates under one name in ``segments``.

    Siblings are bucketed into bands by block rate, which caps each parent at about a dozen rows
    regardless of fan-out. Adjacent bands are merged unless they differ significantly.
    """
    path_nodes = F.transform(
        "segments",
        lambda segment, depth: F.struct(
            F.xxhash64("host", F.slice("segments", 1, depth)).alias("parent"),
            depth.alias("depth"),
            segment.alias("segment"),
        ),
    )
    nodes = shapes.select(
        F.xxhash64("host", "shape").alias("shape_id"), *_LABELS, F.inline(path_nodes)
    )
    totals = [F.sum(name).alias(name) for name in _LABELS]
    labelled, blocked = map(F.col, _LABELS)
    branches = nodes.groupBy("parent", "segment").agg(*totals).filter(labelled > 0)
    branches = branches.withColumn(
        "band", F.round(_RATE_BANDS * blocked / labelled).cast("int")
    )
    bands = branches.groupBy("parent", "band").agg(
        *totals, F.count("*").alias("members"), F.min("segment").alias("first")
    )

    band_window = Window.partitionBy("parent").orderBy("band")
    prev_labelled, prev_blocked = (F.lag(name).over(band_window) for name in _LABELS)
    pooled_rate = (blocked + prev_blocked) / (labelled + prev_labelled)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / prev_labelled)
    )
    insignificant = (
        blocked / labelled - prev_blocked / prev_labelled < config.max_z * std_error
    )
    should_merge = insignificant & (
        F.col("band") - F.lag("band").over(band_window) == 1
    )
    cluster_window = Window.partitionBy("parent", "cluster")
    names = (
        bands.withColumn("begins", ~F.coalesce(should_merge, F.lit(False)))
        .withColumn("cluster", F.count_if("begins").over(band_window))
        .withColumn("others", F.sum("members").over(cluster_window) - 1)
        .withColumn(
            "new",
            F.format_string("{%s+%d}", F.min("first").over(cluster_window), "others"),
        )
        .filter(F.col("others") > 0)
        .select("parent", "band", "new")
    )
    merged = lookup(
        branches.drop(*_LABELS), names.hint("merge"), ["parent", "band"], "inner"
    )
    return _replace_segments(
        shapes, lookup(nodes, merged.hint("merge"), ["parent", "segment"], "inner")
    )


def _replace_segments(shapes: DataFrame, changes: DataFrame) -> DataFrame:
    """Update each shape's ``segments`` with the ``new`` value at each ``depth`` in ``changes``."""
    by_depth = F.map_from_entries(F.collect_set(F.struct("depth", "new")))
    changes = changes.groupBy("shape_id").agg(by_depth.alias("changes"))
    segments = F.transform(
        "segments", lambda old, depth: F.coalesce(F.col("changes")[depth], old)
    )
    return (
        shapes.withColumn("shape_id", F.xxhash64("host", "shape"))
        .join(changes, "shape_id", "left")
        .withColumn("segments", segments)
        .drop("shape_id", "changes")
    )


def _with_purity(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    shapes = shapes.withColumn("template", F.array_join("segments", "/"))
    smoothed_blocked = F.sum("blocked") + config.smoothing / 2
    purity = F.try_divide(smoothed_blocked, F.sum("labelled") + config.smoothing)
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return lookup(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )
