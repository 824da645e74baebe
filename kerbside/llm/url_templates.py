"""Classify URLs by explicit rules, falling back to path templates learnt per host.

A host's paths form a prefix tree with one level per segment. Variable segments become wildcards, siblings
with similar label distributions are merged, and each path from the root is then a template such as
`/tag/*/page{n}`. A template is blocked if, after smoothing, nearly all of its labelled URLs are bad.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    translate,
    when,
)

from kerbside.llm.batches import map_rows
from kerbside.operators.columns import union_by_name
from kerbside.operators.skew import SkewAwareLookup, split_skewed_groups
from kerbside.workspace import materialize_as_files

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NODE_KEYS = ["host", "template"]
_WILDCARD = "*"
_MERGED_SEGMENT_FORMAT = "{%s and %d alike}"


class UrlCounts(NamedTuple):
    """Counts of all URLs, labelled URLs and URLs labelled as bad."""

    n_urls: int
    n_labelled: int
    n_bad: int


_COUNT_COLUMNS = UrlCounts._fields


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and blocking templates."""

    # A segment that occurs in fewer URLs under its parent is treated as a variable.
    min_urls: int = 5
    # A branch with fewer labels cannot be compared with its siblings and is left unmerged.
    min_labels: int = 5
    # A branch differs significantly from its siblings if the z-score of their bad-URL rates exceeds this.
    z_score: float = 2.58
    # Significantly different branches are merged if their bad-URL rates round to the same multiple of this.
    share_step: float = 0.2
    # Pseudocounts of good and bad URLs, added to each template for smoothing.
    prior_good: float = 1.5
    prior_bad: float = 0.5
    reject_purity: float = 0.8

    def kind(self, segment: str, branch: UrlCounts, parent: UrlCounts) -> str | None:
        """Return the key on which a branch merges with its siblings, or None to merge it into the wildcard."""
        n_branch = branch.n_labelled
        n_others = parent.n_labelled - branch.n_labelled
        if branch.n_urls < self.min_urls:
            return None
        if min(n_branch, n_others) < max(1, self.min_labels):
            return segment
        bad_rate = branch.n_bad / n_branch
        pooled_rate = parent.n_bad / parent.n_labelled
        rate_diff = bad_rate - (parent.n_bad - branch.n_bad) / n_others
        significant = rate_diff**2 > self.z_score**2 * pooled_rate * (
            1 - pooled_rate
        ) * (1 / n_branch + 1 / n_others)
        # Segments never contain a slash, so a rate bucket key cannot collide with one.
        return f"/{int(bad_rate / self.share_step + 0.5)}" if significant else None


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and template `purity`.

    The longest matching rule applies, with ties broken by rule order. Unmatched URLs get their
    template's verdict. Templates are learnt from `is_bad`, an expression over `pages` that is null for
    unlabelled rows. Where it is null, the matching rule's verdict is used as the label.

    Every input row is counted and yields one output row, including duplicates and rows without an id.
    A null URL, or one without `://`, has an empty host and path. A template without labels has the
    prior's purity.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        lit(is_bad).cast("boolean").alias("is_bad"),
    )
    urls = urls.withColumn("ruling", _match_rule(rules)).withColumns(
        {
            "shape": normalize_path(col("path")),
            "is_bad": coalesce("is_bad", col("ruling.verdict") == BLOCK),
        }
    )
    templates = learn_templates(urls, settings).select(
        "host", "shape", "template", "purity"
    )
    template_verdict = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("ruling.verdict", template_verdict).alias("verdict")
    joined = SkewAwareLookup(templates, ["host", "shape"]).join(urls)
    return joined.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def normalize_path(path: Column) -> Column:
    """Replace hashes and UUIDs in a path with `{id}`, and other numbers with `{n}`."""
    return regexp_replace(
        regexp_replace(path, "[0-9a-fA-F-]{20,}", "{id}"), "[0-9]+", "{n}"
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template`, its counts and its `purity` for each host and shape (normalised path).

    Expects `host`, `shape` and `is_bad`. URLs are pre-aggregated by shape, and the tree is built from
    those counts. Skewed nodes, which have too many shapes for one task, are split into their branches by
    distributed aggregation until none remain. All other subtrees are then built to full depth in a
    single pass, each within one task.
    """
    count_exprs = [count("*"), count("is_bad"), count_if("is_bad")]
    shapes = (
        urls.groupBy("host", "shape")
        .agg(*count_exprs)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    # `rest` is the suffix of a shape, starting at a slash, that its template does not cover yet.
    pending = shapes.withColumns({"template": lit(""), "rest": col("shape")})
    unskewed = []
    completed = []
    while pending is not None:
        pending = materialize_as_files(pending)
        nodes = split_skewed_groups(pending.where(col("rest") != ""), _NODE_KEYS)
        completed.append(pending.where(col("rest") == "").drop("rest"))
        unskewed.append(nodes.ordinary)
        pending = (
            None if nodes.crowded is None else _grow_level(nodes.crowded, settings)
        )

    subtrees = (
        union_by_name(unskewed)
        .repartition(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS)
    )
    expanded = map_rows(
        subtrees, partial(_grow_subtrees, settings), completed[0].schema.simpleString()
    )
    shapes = materialize_as_files(union_by_name([*completed, expanded]))
    prior_total = settings.prior_good + settings.prior_bad
    purity = (col("n_bad") + settings.prior_bad) / (col("n_labelled") + prior_total)
    templates = materialize_as_files(
        _sum_counts(shapes, _NODE_KEYS).withColumn("purity", purity)
    )
    return materialize_as_files(
        SkewAwareLookup(templates, _NODE_KEYS).join(shapes.drop(*_COUNT_COLUMNS))
    )


def _grow_subtrees(settings: TreeSettings, shapes: Iterator[dict]) -> Iterator[dict]:
    """Yield each shape with its completed template. The input must be sorted by the node keys."""
    for (_, root), group in groupby(shapes, itemgetter(*_NODE_KEYS)):
        stack = [
            (
                root,
                1,
                [shape | {"segments": shape["rest"].split("/")} for shape in group],
            )
        ]
        while stack:
            template, depth, node_shapes = stack.pop()
            branches = defaultdict(list)
            for shape in node_shapes:
                if depth < len(shape["segments"]):
                    branches[shape["segments"][depth]].append(shape)
                else:
                    yield shape | {"template": template}
            for name, child_shapes in _merge_branches(branches, settings).items():
                stack.append((f"{template}/{name}", depth + 1, child_shapes))


def _merge_branches(
    branches: dict[str, list[dict]], settings: TreeSettings
) -> dict[str, list[dict]]:
    """Merge similar branches of a node, regrouping their shapes by child name instead of by segment."""

    def sum_url_counts(shapes: Iterable[dict]) -> UrlCounts:
        counts = [itemgetter(*_COUNT_COLUMNS)(shape) for shape in shapes]
        return UrlCounts(*map(sum, zip((0, 0, 0), *counts)))

    parent_counts = sum_url_counts(
        shape for shapes in branches.values() for shape in shapes
    )
    segments_by_kind = defaultdict(list)
    children = defaultdict(list)
    for segment in sorted(branches):
        segments_by_kind[
            settings.kind(segment, sum_url_counts(branches[segment]), parent_counts)
        ].append(segment)
    for kind, (first, *others) in segments_by_kind.items():
        name = (
            _WILDCARD
            if kind is None
            else _MERGED_SEGMENT_FORMAT % (first, len(others)) if others else first
        )
        children[name] += [
            shape for segment in (first, *others) for shape in branches[segment]
        ]
    return children


def _grow_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend the templates of skewed nodes by one segment: the distributed equivalent of `_merge_branches`."""

    def assign_kinds(branches: Iterator[dict]) -> Iterator[dict]:
        for branch in branches:
            kind = settings.kind(
                branch["segment"],
                UrlCounts(**branch["own"]),
                UrlCounts(**branch["parent"]),
            )
            if kind is not None:
                yield branch | {"kind": kind}

    level = shapes.withColumn("segment", regexp_extract("rest", "^/([^/]*)", 1))
    branches = materialize_as_files(_sum_counts(level, [*_NODE_KEYS, "segment"]))
    totals = _sum_counts(branches, _NODE_KEYS).select(
        *_NODE_KEYS, struct(*_COUNT_COLUMNS).alias("parent")
    )
    parent_lookup = SkewAwareLookup(materialize_as_files(totals), _NODE_KEYS)
    frequent = branches.where(col("n_urls") >= settings.min_urls).withColumn(
        "own", struct(*_COUNT_COLUMNS)
    )
    schema = "host string, template string, segment string, kind string"
    segment_kinds = materialize_as_files(
        map_rows(parent_lookup.join(frequent), assign_kinds, schema)
    )

    merged_name = format_string(
        _MERGED_SEGMENT_FORMAT, F.min("segment"), count("*") - 1
    )
    name = when(count("*") > 1, merged_name).otherwise(F.min("segment")).alias("name")
    kind_names = materialize_as_files(
        segment_kinds.groupBy(*_NODE_KEYS, "kind").agg(name)
    )
    names = materialize_as_files(
        SkewAwareLookup(kind_names, [*_NODE_KEYS, "kind"]).join(segment_kinds)
    )
    cols = {
        "template": concat_ws("/", "template", coalesce("name", lit(_WILDCARD))),
        "rest": substr("rest", length("segment") + 2),
    }
    return (
        SkewAwareLookup(names, [*_NODE_KEYS, "segment"])
        .join(level, "left")
        .withColumns(cols)
        .select(shapes.columns)
    )


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
