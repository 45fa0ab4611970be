"""Classify pages by URL using explicit rules, falling back to the labels of pages with similar paths.

Each host's paths form a tree, which is generalized into *templates* one fork at a time. Numbers, long
ids and rare segments become the wildcard ``*``, and sibling branches whose labels do not differ
significantly are merged to pool sparse labels. A template is blocked if, after smoothing, nearly all
its labelled pages are bad. All steps are aggregations, so a host may have any number of pages.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.llm.tasks import prepare_workers
from laurelink.operators.groups import union_all
from laurelink.operators.lookup import lookup
from laurelink.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_VARIABLE_PART_PATTERN = r"[0-9a-fA-F-]{16,}|[0-9]+"
# Siblings are bucketed into this many grades by bad-label rate, which bounds the input size of each merge.
_GRADES = 20
_WILDCARD_GRADE = -1
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_LEVEL_KEY = ("node", "level")


class UrlRule(NamedTuple):
    """A rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for building and classifying URL templates.

    A segment with fewer than ``min_pages`` pages becomes a wildcard. Branches merge if both have at least
    ``min_labels`` labels and their chi-square statistic is below ``significance`` (p = 0.01). A template's
    ``bad_share`` is smoothed with the pseudocounts ``prior_bad`` and ``prior_good``; the template is
    blocked if that share is at least ``purity``.
    """

    min_pages: int = 5
    min_labels: int = 5
    significance: float = 6.63
    prior_bad: float = 1.0
    prior_good: float = 2.0
    purity: float = 0.75


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def classify_urls(
    pages_df: DataFrame,
    good: Column,
    rules: Sequence[UrlRule],
    templates: TemplateConfig = TemplateConfig(),
) -> DataFrame:
    """Classify every row (``page_id``, ``url``), learning from those whose ``good`` label is not null.

    The output has ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the
    ``verdict``, and the page's ``template`` with its ``bad_share``. Ties in rule length go to the rule
    listed first. There is no limit on path depth. Pages without a host are grouped under
    the empty host, and templates without labels are allowed. Every row is counted, including
    those with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    parsed_df = pages_df.select(
        "page_id",
        *parse_host_and_path(F.col("url").cast("string")),
        good.cast("boolean").alias("good"),
    )
    normalized_path = F.regexp_replace(
        F.btrim(F.regexp_replace("path", "/+", "/"), F.lit("/")),
        _VARIABLE_PART_PATTERN,
        WILDCARD,
    )
    parsed_df = stage(parsed_df.withColumn("shape", normalized_path))
    shapes_df = parsed_df.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("good").alias("labelled"),
        F.count_if(~F.col("good")).alias("bad"),
    )
    shapes_df = _assign_templates(shapes_df, templates)
    bad_share = (F.sum("bad") + templates.prior_bad) / (
        F.sum("labelled") + templates.prior_bad + templates.prior_good
    )
    bad_shares_df = shapes_df.groupBy("host", "template").agg(
        bad_share.alias("bad_share")
    )
    shapes_df = lookup(
        shapes_df.select("host", "shape", "template"),
        {("host", "template"): bad_shares_df},
        ["shape"],
    )

    scored_df = lookup(
        parsed_df, {("host", "shape"): shapes_df}, ["page_id", "path"]
    ).withColumn("fit", _longest_matching_rule(rules))
    learned_verdict = F.when(F.col("bad_share") >= templates.purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", learned_verdict)
    template = F.coalesce(F.nullif("template", F.lit("")), F.lit("/"))
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        template.alias("template"),
        "bad_share",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
    return matched_rule


def _assign_templates(shapes_df: DataFrame, templates: TemplateConfig) -> DataFrame:
    """Traverse all path trees in parallel, extending each path's ``template`` until no segments remain in ``rest``."""
    initial_columns = {
        "template": F.lit(""),
        "rest": F.array_remove(F.split("shape", "/"), ""),
    }
    iteration_dfs = [
        stage(
            shapes_df.withColumns(initial_columns).withColumn(
                "path_no", F.monotonically_increasing_id()
            )
        )
    ]
    while not (pending_df := iteration_dfs[-1].where("size(rest) > 0")).isEmpty():
        iteration_dfs.append(stage(_past_next_fork(pending_df, templates)))
    return union_all(iteration_dfs).where("size(rest) = 0")


def _past_next_fork(paths: DataFrame, templates: TemplateConfig) -> DataFrame:
    """Advance each path through any non-branching levels and into its branch at the next fork.

    All levels below a node are evaluated at once, assuming no fork above them. This is valid up to the first fork.
    """
    node = F.unhex(F.sha2(F.concat("host", "template"), 256)).alias("node")
    steps = paths.select("path_no", *_COUNT_COLUMNS, node, "rest").select(
        "*", F.posexplode("rest").alias("level", "segment")
    )
    branches_df = stage(_assign_branches(steps, templates))
    levels_df = branches_df.groupBy(*_LEVEL_KEY).agg(
        (F.min("branch") < F.max("branch")).alias("forks")
    )
    forks_df = (
        levels_df.where("forks").groupBy("node").agg(F.min("level").alias("fork"))
    )
    traversed_df = (
        lookup(
            steps.drop("rest"),
            {(*_LEVEL_KEY, "segment"): branches_df, "node": forks_df},
            ["path_no"],
        )
        .where("fork IS NULL OR level <= fork")
        .groupBy("path_no")
        .agg(F.expr("sort_array(collect_list(struct(level, branch))).branch AS walked"))
    )
    template = F.concat_ws("/", "template", "walked")
    remaining_segments = F.slice("rest", F.size("walked") + 1, F.size("rest"))
    return (
        paths.join(traversed_df, "path_no")
        .withColumns({"template": template, "rest": remaining_segments})
        .drop("walked")
    )


def _assign_branches(steps: DataFrame, templates: TemplateConfig) -> DataFrame:
    """Assign a ``branch`` to each ``segment`` at each level below a node."""
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    is_variable = (F.col("pages") < templates.min_pages) | (
        F.col("segment") == WILDCARD
    )
    grade = F.when(is_variable, _WILDCARD_GRADE).when(
        F.col("labelled") >= templates.min_labels,
        F.round(_GRADES * F.try_divide("bad", "labelled")).cast("int"),
    )
    children_df = stage(
        steps.groupBy(*_LEVEL_KEY, "segment").agg(*sum_exprs).withColumn("grade", grade)
    )
    grades_df = children_df.where("grade IS NOT NULL").groupBy(*_LEVEL_KEY, "grade")
    grades_df = grades_df.agg(
        *sum_exprs, F.min("segment").alias("first"), F.count("*").alias("segments")
    )
    pool_struct = F.struct(
        F.array("grade").alias("grades"), "labelled", "bad", "first", "segments"
    )
    nodes_df = grades_df.groupBy(*_LEVEL_KEY).agg(
        F.collect_list(pool_struct).alias("pools")
    )
    prepare_workers(steps.sparkSession)

    @F.arrow_udf("map<int, string>")
    def merge_siblings(siblings: pa.Array) -> pa.Array:
        merged = (
            _merge_similar_pools([_Pool(**pool) for pool in pools], templates)
            for pools in siblings.to_pylist()
        )
        branch_names = [
            [(grade, pool.name) for pool in pools for grade in pool.grades]
            for pools in merged
        ]
        return pa.array(branch_names, pa.map_(pa.int32(), pa.string()))

    branch_names_df = nodes_df.select(
        *_LEVEL_KEY, F.explode(merge_siblings("pools")).alias("grade", "merged")
    )
    joined_df = lookup(
        children_df, {(*_LEVEL_KEY, "grade"): branch_names_df}, ["segment"]
    )
    return joined_df.select(
        *_LEVEL_KEY, "segment", F.coalesce("merged", "segment").alias("branch")
    )


class _Pool(NamedTuple):
    """A group of sibling segments treated as a single branch."""

    grades: list[int]
    labelled: int
    bad: int
    first: str
    segments: int

    @property
    def name(self) -> str:
        if _WILDCARD_GRADE in self.grades:
            return WILDCARD
        return (
            self.first
            if self.segments == 1
            else f"{{{self.first},+{self.segments - 1}}}"
        )

    def merged(self, other: "_Pool") -> "_Pool":
        combined = _Pool(
            *(left + right for left, right in zip(self, other, strict=True))
        )
        return combined._replace(first=min(self.first, other.first))

    def chi_square(self, other: "_Pool") -> float:
        labelled = self.labelled + other.labelled
        bad = self.bad + other.bad
        denominator = self.labelled * other.labelled * bad * (labelled - bad)
        return (
            labelled
            * (self.bad * other.labelled - other.bad * self.labelled) ** 2
            / denominator
            if denominator
            else 0.0
        )


def _merge_similar_pools(pools: list[_Pool], templates: TemplateConfig) -> list[_Pool]:
    """Apply ChiMerge (Kerber, AAAI 1992): sort pools by bad-label rate and merge the most similar adjacent pair first."""
    min_labels = max(templates.min_labels, 1)
    ranked = [pool for pool in pools if pool.labelled >= min_labels]
    ranked.sort(key=lambda pool: (pool.bad / pool.labelled, pool.grades))
    while len(ranked) > 1:
        statistic, index = min(
            (ranked[i].chi_square(ranked[i + 1]), i) for i in range(len(ranked) - 1)
        )
        if statistic >= templates.significance:
            break
        ranked[index : index + 2] = [ranked[index].merged(ranked[index + 1])]
    return ranked + [pool for pool in pools if pool.labelled < min_labels]
