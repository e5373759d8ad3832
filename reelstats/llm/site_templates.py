"""Extract the main text of web pages, using per-site template detection to remove boilerplate."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from reelstats.llm.corpus import deduplicate_by_id, sanitize_utf8
from reelstats.llm.html_blocks import (
    PageText,
    Subtree,
    extract_article_blocks,
    read_page,
)
from reelstats.llm.tasks import map_texts
from reelstats.operators.joins import (
    StagedLookup,
    salted_join,
    stage_lookup,
    summary_join,
)
from reelstats.storage.scratch import stage

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_SUBTREES_SCHEMA = "array<struct<hash: long, first: int, end: int>>"
_PARSED_SCHEMA = (
    f"page_id long, url string, blocks string, subtrees {_SUBTREES_SCHEMA}, has_article boolean, "
    f"containers {_SUBTREES_SCHEMA}, headlines array<int>"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_chars long, template_blocks long"
)


class TemplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    *,
    template: TemplateThreshold = TemplateThreshold(3, 0.5),
    template_in_article: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Extract the article text from pages (`page_id`, `url`, `html`).

    Removes scripts, menus, headers, footers, sidebars, notices, ads, forms and user comments that
    the markup identifies. Any other element is removed if its subtree's frequency on the host meets
    the `template` threshold, or `template_in_article` for pages with article markup. Pages with
    identical text count once, so a duplicated article is not mistaken for boilerplate. If the
    markup does not identify the main content, falls back to the body of text after the headline.

    Returns one row per page: `page_id`, `url`, `text`, `n_chars` and `template_blocks`, the number
    of blocks removed by template detection. Whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line. Null HTML yields empty text, and a page without a host
    has no template. Rows with a null id are dropped and the rest are deduplicated by id. Empty
    input yields an empty result.
    """
    parsed = stage(_parse_pages(pages), "page-blocks", compression="zstd")
    templates = _detect_site_templates(parsed, template, template_in_article)
    joined = summary_join(
        parsed, templates, ["host"], "left", weight="rows", spread_by="page_id"
    )

    template_hashes = when(col("has_article"), col("in_article")).otherwise(
        col("anywhere")
    )
    pages = joined.select(
        "page_id", "url", *PageText._fields, template_hashes.alias("template")
    )
    return map_texts(pages, _extract_text_batch, _EXTRACTED_SCHEMA, text="blocks")


def _extract_text_batch(batch: pa.RecordBatch) -> list:
    texts, removed_counts = [], []
    for row in batch.to_pylist():
        subtrees, containers = (
            [Subtree(**t) for t in row[n]] for n in ("subtrees", "containers")
        )
        page = PageText(
            row["blocks"].splitlines(),
            subtrees,
            row["has_article"],
            containers,
            row["headlines"],
        )
        blocks, num_removed = extract_article_blocks(page, set(row["template"] or ()))
        texts.append("\n\n".join(blocks))
        removed_counts.append(num_removed)
    return [batch["page_id"], batch["url"], texts, [*map(len, texts)], removed_counts]


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `PageText` columns with newline-delimited blocks, and add its `host`."""

    def parse_batch(batch: pa.RecordBatch) -> list:
        blocks, *structure = zip(
            *map(read_page, batch["html"].to_pylist()), strict=True
        )
        return [batch["page_id"], batch["url"], [*map("\n".join, blocks)], *structure]

    normalized = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_utf8("html").alias("html"),
    )
    parsed = map_texts(
        deduplicate_by_id(normalized, "page_id", "html"),
        parse_batch,
        _PARSED_SCHEMA,
        text="html",
    )
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return parsed.withColumns({"host": host, "text_hash": xxhash64("blocks")})


def _detect_site_templates(
    parsed: DataFrame,
    default_threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
) -> StagedLookup:
    """Return each host's template subtree hashes for both thresholds, and its row count (`rows`).

    Each list is bounded by the host's mean number of subtrees per page divided by the threshold's
    `share`, regardless of how many pages the host has.
    """
    if min(default_threshold.share, article_threshold.share) <= 0:
        raise ValueError("a template's share of the pages must be positive")
    host_pages = parsed.filter(col("host").isNotNull() & (size("subtrees") > 0))
    distinct_pages = count_distinct("text_hash")
    host_counts = host_pages.groupBy("host").agg(
        distinct_pages.alias("pages"), count("*").alias("rows")
    )
    subtree_counts = (
        host_pages.select("host", "text_hash", explode("subtrees.hash").alias("hash"))
        .groupBy("host", "hash")
        .agg(distinct_pages.alias("uses"))
        .filter(col("uses") >= min(default_threshold.pages, article_threshold.pages))
    )

    def meets_threshold(threshold: TemplateThreshold) -> Column:
        return col("uses") >= greatest(
            lit(threshold.pages), threshold.share * col("pages")
        )

    templates = (
        salted_join(
            subtree_counts,
            stage(host_counts, "hosts"),
            ["host"],
            weight="rows",
            spread_by="hash",
        )
        .filter(meets_threshold(default_threshold) | meets_threshold(article_threshold))
        .groupBy("host", "rows")
        .agg(
            collect_list(when(meets_threshold(default_threshold), col("hash"))).alias(
                "anywhere"
            ),
            collect_list(when(meets_threshold(article_threshold), col("hash"))).alias(
                "in_article"
            ),
        )
    )
    return stage_lookup(templates, "site-templates")
