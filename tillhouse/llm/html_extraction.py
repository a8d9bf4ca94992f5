"""Extract the main text of web pages by first removing each site's template.

The first pass hashes every block-level subtree and counts the distinct articles per host that contain
each hash. Grouping by (host, hash) distributes large hosts across all tasks. The second pass attaches
each host's template to its pages with a salted join, removes the template subtrees and extracts the
article from the remaining content.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.execution import (
    Columns,
    with_arrow_columns,
    run_staged_job,
    unused_column_name,
    spread,
)
from tillhouse.llm.html_article import PROSE_TAGS, extract_article_text
from tillhouse.llm.html_tree import Page
from tillhouse.llm.salting import join_salted
from tillhouse.workspace import materialize

# Sentinel subtree hash emitted for every page, so its count is the host's total article count.
_ANY_PAGE = -1

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a site template.

    A subtree must appear in at least a `share` fraction of a host's articles, and in at least `pages`
    of them. Pages with the same article count once, so duplicates are not mistaken for a template.
    Authors do reuse sentences, so paragraphs, headings and lists without attributes must also meet
    `prose_share` and `prose_pages`.
    """

    share: float = 0.4
    pages: int = 3
    prose_share: float = 0.8
    prose_pages: int = 5


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the template subtree hashes for each `host` that has a template.

    `subtrees` holds all template hashes, and `everywhere` the subset that meets the prose thresholds.
    Template size is bounded by the host's mean number of subtrees per article / `thresholds.share`.
    """

    def hash_pages(htmls: pa.Array) -> Columns:
        subtree_hashes, article_hashes = [], []
        for html in htmls.to_pylist():
            page = Page(html or "")
            subtree_hashes.append([_ANY_PAGE, *set(page.subtree_hashes().values())])
            article_hashes.append(
                xxh3_64_intdigest(extract_article_text(page).encode()) >> 1
            )
        return [subtree_hashes, article_hashes]

    def meets_threshold(min_share: float, min_articles: int) -> Column:
        return F.col("articles") >= F.greatest(
            F.col("all_articles") * min_share, F.lit(min_articles)
        )

    def build_templates() -> DataFrame:
        pages_with_host = spread(
            pages.select(_extract_host(pages).alias("host"), "html").filter(
                "host != ''"
            )
        )
        subtree_counts = materialize(
            with_arrow_columns(
                pages_with_host,
                [F.make_valid_utf8("html")],
                "subtrees array<long>, article long",
                hash_pages,
            )
            .select("host", "article", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(F.count_distinct("article").alias("articles"))
            .filter(F.col("articles") >= thresholds.pages)
        )
        host_totals = subtree_counts.filter(F.col("subtree") == _ANY_PAGE).selectExpr(
            "host", "articles AS all_articles"
        )
        frequent_subtree = F.when(
            meets_threshold(thresholds.prose_share, thresholds.prose_pages),
            F.col("subtree"),
        )
        return (
            subtree_counts.filter(F.col("subtree") != _ANY_PAGE)
            .join(host_totals, "host")
            .filter(meets_threshold(thresholds.share, thresholds.pages))
            .groupBy("host")
            .agg(
                F.collect_list("subtree").alias("subtrees"),
                F.collect_list(frequent_subtree).alias("everywhere"),
            )
        )

    return run_staged_job(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with the article from `html`, after removing the template of the `url` host.

    `templates` defaults to `detect_site_templates(pages)`. Character references are decoded, and
    whitespace and block boundaries collapse to single spaces. Null pages and pages without an article
    yield an empty string. Null or malformed URLs have no host, so no template is applied. Duplicate
    rows are preserved.
    """
    templates = detect_site_templates(pages) if templates is None else templates
    host_col = unused_column_name(pages)
    pages_with_host = pages.withColumn(host_col, _extract_host(pages))
    template_col = unused_column_name(pages_with_host)
    host_templates = templates.select(
        F.col("host").alias(host_col),
        F.struct("subtrees", "everywhere").alias(template_col),
    )
    joined = join_salted(
        spread(pages_with_host),
        host_templates,
        host_col,
        pages_with_host.groupBy(host_col).count(),
        F.struct("url", "html"),
    )

    def extract_batch(
        htmls: pa.Array, template_hashes: pa.Array, frequent_hashes: pa.Array
    ) -> Columns:
        texts = []
        for html, *hash_lists in zip(
            htmls.to_pylist(), template_hashes, frequent_hashes, strict=True
        ):
            page = Page(html or "")
            if hash_lists[0].is_valid:
                _delete_template(
                    page,
                    *(set(hashes.values.to_numpy().tolist()) for hashes in hash_lists),
                )
            texts.append(extract_article_text(page))
        return [texts]

    inputs = [
        F.make_valid_utf8("html"),
        F.col(template_col)["subtrees"],
        F.col(template_col)["everywhere"],
    ]
    return with_arrow_columns(joined, inputs, "text string", extract_batch).drop(
        host_col, template_col
    )


def _extract_host(pages: DataFrame) -> Column:
    return F.regexp_extract(
        F.lower(F.coalesce(pages["url"], F.lit(""))), _HOST_PATTERN, 1
    )


def _delete_template(
    page: Page, template_hashes: set[int], frequent_hashes: set[int]
) -> None:
    """Delete the outermost template subtrees in place.

    Recurring prose is kept if it includes an `h1` and makes up most of the remaining text, since it is
    then likely an article published in several versions.
    """
    text_lengths = page.text_lengths()
    prose_nodes = []
    skip_until = 0
    for node, digest in sorted(page.subtree_hashes().items()):
        if node < skip_until or digest not in template_hashes:
            continue
        if page.tags[node] not in PROSE_TAGS or page.attributes[node].strip():
            page.delete(node)
        elif digest in frequent_hashes:
            prose_nodes.append(node)
        else:
            continue
        skip_until = page.ends[node]
    has_headline = any(page.tags[node] == "h1" for node in prose_nodes)
    if not (
        has_headline
        and 2 * sum(text_lengths[node] for node in prose_nodes) > page.text_lengths()[0]
    ):
        for node in prose_nodes:
            page.delete(node)
