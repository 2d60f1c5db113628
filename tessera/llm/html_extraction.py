"""Main text of web pages, found by removing what the pages of a site have in common."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.html_tree import article, read_page, shapes, text_without, worded_shapes
from tessera.session import ship_package

#: An element outside the article belongs to a site's template if so many of its pages have it.
TEMPLATE_PAGES = 5


def site_templates(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """page_id and the hashes of its subtrees that recur on at least ``template_pages`` pages of its host.

    Each subtree has two: one of its shape alone and one that covers its words. A page that was served
    several times counts once, so its own text isn't taken for a template.
    """
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column("html"):
                page = read_page(html.as_py())
                shape = shapes(page)
                found.append(sorted({s for pair in zip(shape, worded_shapes(page, shape), article(page)) if not pair[2]
                                     for s in pair[:2]}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("content"), pa.array(found, pa.list_(pa.int64()))],
                ["page_id", "host", "content", "shapes"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^/:?#]+:)?//([^/?#]*)", 1))
    seen = stored(pages.select("page_id", host.alias("host"), F.xxhash64("html").alias("content"), F.coalesce("html", F.lit("")).alias("html"))
                  .mapInArrow(subtrees, "page_id bigint, host string, content bigint, shapes array<bigint>")
                  .select("page_id", "host", "content", F.explode("shapes").alias("shape")), "page-subtrees")
    recurring = stored(seen.groupBy("host", "shape").agg(F.count_distinct("content").alias("pages"))
                       .where(F.col("pages") >= template_pages).drop("pages"), "site-templates")
    return seen.join(recurring, ["host", "shape"]).groupBy("page_id").agg(F.collect_set("shape").alias("templates"))


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars.

    Where ``main`` or ``article`` elements mark the article, only what they hold is text.
    Subtrees of elements are hashed and counted per host; those outside the article that recur
    across the host's pages are its template and go. Where an ``article`` or ``main`` element marks
    the article, the shape of a subtree is enough; on other pages its words must recur too, so that
    sections with texts of their own stay. What is named as menu, footer, advert, comments and the
    like goes on any page unless it encloses the article, which also serves hosts with few pages. Scripts, styles and markup are never text. Character references are decoded,
    runs of white space become one space, and blocks follow in page order.

    A null html counts as empty and gives an empty text; a page without a url shares a host
    with all others without one. Every input row gives one row, repeated ones too, and other
    columns are ignored.
    """
    ship_package(pages.sparkSession)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_without(read_page(html.as_py()), frozenset(templates.as_py() or ()))
                     for html, templates in zip(batch.column("html"), batch.column("templates"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return (rows.join(site_templates(rows, template_pages), "page_id", "left")
            .select("page_id", "url", "html", "templates")
            .mapInArrow(texts, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
