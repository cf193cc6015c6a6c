"""Extract the main text of web pages by removing subtrees that recur across pages from the same host."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.llm.frames import (
    make_arrow_udf,
    read_table,
    steps,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from cdcmart.llm.markup import Element, Page
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.sinks.scratch import materialize

MIN_PAGES = 3
MIN_SHARE = 0.1

# Plain paragraphs also recur when pages quote each other, so they need a higher share to count as template content.
MIN_PROSE_SHARE = 0.5

_SUBTREES_TYPE = pa.struct(
    {"story": pa.int64(), "blocks": pa.list_(pa.int64()), "prose": pa.list_(pa.int64())}
)


def learn_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Learn a `template` for each `host` in `pages` (`url`, `html`): the hashes of its frequent subtrees.

    A subtree must appear on at least `min_pages` and `min_share` of the host's pages, deduplicated by main text.
    This bounds a template to 1 / `min_share` pages' worth of subtrees, regardless of the host's size.
    Pages whose URL has no host are ignored.
    """
    subtrees = make_text_udf(
        _hash_subtrees, "story long, blocks array<long>, prose array<long>"
    )("html")
    hashed = (
        pages.select(_extract_host("url").alias("host"), "html")
        .filter("host != ''")
        .select("host", subtrees.alias("of"))
    )
    with steps(pages.sparkSession) as checkpoint:
        page_hashes = checkpoint(hashed.select("host", "of.*"), "subtrees")
        host_counts = aggregate_by_key(
            page_hashes, ["host"], count_distinct("story").alias("host_pages")
        )
        blocks = page_hashes.select(
            "host",
            "story",
            *alias_columns(digest=explode("blocks"), share=lit(min_share))
        )
        prose = page_hashes.select(
            "host", "story", explode("prose"), lit(max(min_share, MIN_PROSE_SHARE))
        )
        subtree_counts = (
            blocks.union(prose)
            .groupBy("host", "digest", "share")
            .agg(count_distinct("story").alias("pages"))
        )
        recurring = (
            subtree_counts.filter(col("pages") >= min_pages)
            .join(host_counts, "host")
            .filter("pages >= share * host_pages")
        )
        return materialize(
            recurring.groupBy("host").agg(collect_set("digest").alias("template")),
            "templates",
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with the main text extracted from each row's full `html`.

    `templates` is the output of `learn_site_templates`, and is learned from `pages` if omitted.

    Removes both the host's template and elements that the markup identifies as boilerplate, since ads and comments
    vary between pages and small hosts yield no template. If the page has an article or main element, only that is
    kept, including its plain paragraphs even if they recur. Otherwise, link-only blocks are removed.
    Character references are decoded, and whitespace within and between blocks is collapsed to a single space.

    Null or empty HTML yields empty text, and a null URL matches no template. All rows, including duplicates, are
    returned with their other columns; an existing `text` column is replaced. An empty input gives an empty result.
    """
    templates = learn_site_templates(pages) if templates is None else templates
    # Pages without a host never match a template, so salt their join key to avoid skew.
    join_key = coalesce(
        nullif(_extract_host("url"), lit("")), concat(lit("/"), F.hash("html"))
    )
    rows = wrap_rows(pages, join_key.alias("host")).join(templates, "host", "left")
    return unwrap_rows(
        rows, text=make_arrow_udf(_extract_text_batch, "string")("row.html", "template")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the main text of every page and its length in characters."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _extract_host(url_col: str) -> Column:
    return lower(
        regexp_extract(
            url_col,
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
            1,
        )
    )


def _hash_subtrees(sources: list[bytes]) -> pa.Array:
    rows = []
    for page in (Page(source.decode(errors="replace")) for source in sources):
        blocks = [element for element in page.elements if element.digest is not None]
        prose_hashes = {element.digest for element in blocks if element.is_prose}
        content_hash = (
            xxhash.xxh3_64_intdigest(_extract_page_text(page, set()).encode()) >> 1
        )
        rows.append(
            (
                content_hash,
                list({element.digest for element in blocks} - prose_hashes),
                list(prose_hashes),
            )
        )
    return pa.array(rows, _SUBTREES_TYPE)


def _extract_text_batch(sources: pa.Array, templates: pa.Array) -> pa.Array:
    pages = (
        Page((source.as_py() or b"").decode(errors="replace"))
        for source in sources.cast(pa.large_binary())
    )
    template_sets = (
        set(template.values.to_numpy().tolist()) if template.is_valid else set()
        for template in templates
    )
    return pa.array(map(_extract_page_text, pages, template_sets), pa.string())


def _extract_page_text(page: Page, template: set[int]) -> str:
    excluded = _build_containment_mask(
        page, [element for element in page.elements if _is_boilerplate(element)]
    )
    candidates = [
        element
        for element in page.elements
        if element.kind in ("article", "main") and not excluded[element.first]
    ]
    articles = [element for element in candidates if element.kind == "article"]
    content = (
        [element for element in articles if "h1" in element.holds]
        or articles
        or candidates
    )
    in_content = _build_containment_mask(page, content)

    def should_exclude(element: Element) -> bool:
        if element.kind in ("article", "main") or not element.holds.isdisjoint(
            ("article", "main")
        ):
            return False
        if in_content[element.first] and (element.is_prose or "h1" in element.holds):
            return False
        return element.digest in template or element.kind == "header"

    excluded |= _build_containment_mask(
        page, list(filter(should_exclude, page.elements))
    )
    return page.text(
        in_content & ~excluded
        if content
        else ~(excluded | _build_containment_mask(page, _find_link_only_blocks(page)))
    )


def _is_boilerplate(element: Element) -> bool:
    """Check for hidden or boilerplate markup, ignoring boilerplate hints on wrappers around the main content."""
    if element.kind == "furniture":
        return not ("main" in element.holds or {"article", "h1"} <= element.holds)
    return element.kind == "hidden"


def _find_link_only_blocks(page: Page) -> list[Element]:
    """Return the blocks that have words inside links and none outside them, excluding headlines."""
    in_link = _build_containment_mask(
        page, [element for element in page.elements if element.tag == "a"]
    )[:-1]
    has_words = np.array([any(map(str.isalnum, text)) for text in page.texts])
    link_cumsum, non_link_cumsum = (
        np.append(0, np.cumsum(has_words & mask)) for mask in (in_link, ~in_link)
    )
    blocks = (
        block
        for block in page.elements
        if block.digest is not None and "h1" not in (block.tag, *block.holds)
    )
    blocks_with_links = (
        block for block in blocks if link_cumsum[block.first] < link_cumsum[block.last]
    )
    return [
        block
        for block in blocks_with_links
        if non_link_cumsum[block.first] == non_link_cumsum[block.last]
    ]


def _build_containment_mask(page: Page, elements: list[Element]) -> np.ndarray:
    """Return a mask of the text nodes inside any of `elements`, with one extra entry for the end of the page.

    `elements` must list children before their parents.
    """
    mask = np.zeros(len(page.texts) + 1, bool)
    for element in reversed(elements):
        if not mask[element.first]:
            mask[element.first : element.last] = True
    return mask
