"""Filter URLs by explicit rules and a learned tree of path templates, using only built-in Spark functions.

Each host has a tree with one level per path segment, built top-down:

1. Numbers and opaque ids become `{n}` and `{id}`, and a segment with low support within its node becomes `*`.
2. A branch whose labels do not differ significantly from those of its siblings is also merged into `*`.
3. Each leaf is a *template*. Its bad-label rate is smoothed towards the host's, which is smoothed towards a prior.

All counts are aggregated before the shuffle and joined back with skew-safe joins, so a single host can account
for any fraction of the URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.steps import (
    WorkingTables,
    settle,
    unique_column_name,
    with_struct_fields,
)
from tillstream.operators.keyed import skew_safe_join, with_group_aggregates

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Keywords for gambling, pharmacy, loan and adult spam.
SPAM_TERMS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "jackpot",
    "pills",
    "viagra",
    "payday",
    "porn",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring a template tree.

    To keep its own branch, a segment needs `min_support` URLs and a bad-label rate `min_z` standard errors away
    from its siblings'. The last of `max_depth` levels holds the remainder of the path. `prior` is the bad-label
    rate assumed for an unknown host, and `smoothing` is the weight of a prior as a pseudocount. A template is
    blocked if its `purity` (smoothed bad-label rate) exceeds `max_purity`.
    """

    min_support: int = 5
    min_z: float = 2.58
    max_depth: int = 6
    prior: float = 0.1
    smoothing: float = 4.0
    max_purity: float = 0.5


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, ASCII-lowercased. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1),
        _UPPER,
        _UPPER.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path that follows the host, up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def mentions_spam(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Return whether `html` contains a word in `terms`, as a weak label for unreviewed pages. Null for null input."""
    return html.rlike(
        r"(?i)\b(?:" + "|".join(rf"\Q{term}\E" for term in terms) + r")\b"
    )


def _normalize_path(path: Column) -> Column:
    """Collapse repeated slashes, trim outer ones, and replace numbers and opaque ids with placeholders."""
    trimmed = F.btrim(F.regexp_replace(path, "/{2,}", "/"), F.lit("/"))
    opaque_id_pattern = (
        r"(?<![^/])(?=[a-fA-F-]*+[0-9])(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{16,}+(?![^/.])"
    )
    return F.regexp_replace(
        F.regexp_replace(trimmed, opaque_id_pattern, "{id}"), "[0-9]+", "{n}"
    )


def _sum_label_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("urls", "labelled", "bad")]


def _grow_level(paths: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Append either the segment at `depth` or a `*` wildcard to each path's `template`."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    paths = paths.withColumn("segment", F.get("segments", depth))
    branches = with_group_aggregates(
        paths.filter("segment IS NOT NULL")
        .groupBy(*branch_keys)
        .agg(*_sum_label_counts()),
        node_keys,
        *_sum_label_counts("all_"),
    )
    # Two-proportion z-test of a branch against its siblings, squared and cross-multiplied.
    deviation = "double(bad) * all_labelled - double(all_bad) * labelled"
    variance = "double(labelled) * (all_labelled - labelled) * all_bad * (all_labelled - all_bad)"
    is_significant = (
        f"pow({deviation}, 2) * all_labelled > {settings.min_z**2}D * {variance}"
    )
    retained_branches = branches.filter(
        f"urls >= {settings.min_support} AND (urls = all_urls OR {is_significant})"
    )
    template_expr = (
        "if(segment IS NULL, template, concat(template, '/', if(own, segment, '*')))"
    )
    flagged_paths = skew_safe_join(
        paths,
        retained_branches.select(*branch_keys, F.lit(True).alias("own")),
        branch_keys,
    )
    return flagged_paths.withColumn("template", F.expr(template_expr)).drop(
        "segment", "own"
    )


def learn_templates(
    pages: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Return the `template` and `purity` for each `host` and normalized path (`shape`) in `pages`.

    `is_bad` is a boolean label, null for unlabelled pages. All URLs contribute to the tree structure.
    """
    url = F.col(url_col)
    labelled = pages.select(
        url_host(url).alias("host"),
        _normalize_path(url_path(url)).alias("shape"),
        is_bad.alias("bad"),
    )
    with WorkingTables(pages) as tables:
        paths = tables.write(
            labelled.groupBy("host", "shape")
            .agg(
                F.count("*").alias("urls"),
                F.count("bad").alias("labelled"),
                F.count_if("bad").alias("bad"),
            )
            .withColumns(
                {
                    "segments": F.split("shape", "/", settings.max_depth),
                    "template": F.lit(""),
                }
            )
        )
        for depth in range(paths.agg(F.max(F.size("segments"))).first()[0] or 0):
            paths = tables.write(_grow_level(paths, depth, settings))

        prior_weight = f"{settings.smoothing}D"
        host_bad_rate = f"(host_bad + {prior_weight} * {settings.prior}D) / (host_labelled + {prior_weight})"
        templates = with_group_aggregates(
            paths.groupBy("host", "template").agg(*_sum_label_counts()),
            ["host"],
            *_sum_label_counts("host_"),
        ).selectExpr(
            "host",
            "template",
            f"(bad + {prior_weight} * {host_bad_rate}) / (labelled + {prior_weight}) AS purity",
        )
        return settle(
            skew_safe_join(
                paths.select("host", "shape", "template"),
                templates,
                ["host", "template"],
            )
        )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules take precedence on ties."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
    return best_match


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` columns to `pages`.

    The longest match in `rules` determines the verdict. If none matches, it falls back to the page's template,
    learned from all pages and their `is_bad` labels, so unlabelled pages are classified like similar labelled ones.

    A URL that is null or has no `://` has an empty host and path. All rows are returned and counted, including
    duplicates. Without labels, only rules block pages. Existing columns with the same names are replaced.
    """
    url = F.col(url_col)
    join_key_col = unique_column_name(pages, "_place")
    template_col = unique_column_name(pages, "_learned")
    host, path = url_host(url), url_path(url)
    templates = learn_templates(pages, is_bad, settings, url_col).select(
        F.struct("host", "shape").alias(join_key_col),
        F.struct("template", "purity").alias(template_col),
    )
    keyed_pages = pages.withColumn(
        join_key_col, F.struct(host.alias("host"), _normalize_path(path).alias("shape"))
    )
    keyed_pages = skew_safe_join(keyed_pages, templates, [join_key_col]).withColumns(
        {"host": F.col(join_key_col)["host"], "path": path}
    )
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(
        F.col(template_col)["purity"] > settings.max_purity, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce(rule["verdict"], template_verdict)
    classification = F.struct(
        rule["name"].alias("rule"), verdict.alias("verdict"), f"{template_col}.*"
    )
    return with_struct_fields(keyed_pages, classification).drop(
        join_key_col, template_col
    )
