"""Extract the main text of web pages by removing each site's template.

Based on Bar-Yossef and Rajagopalan, "Template Detection via Data Mining and its Applications"
(2002). The first pass hashes every element subtree and counts the pages containing it in each
*section*: a whole host, its pages in one language, or one of its directories at any depth. The
second pass removes recurring subtrees. Only hashes are shuffled, after map-side aggregation, and a
section's template size is bounded regardless of its page count.

Frequency counts can't detect boilerplate that varies between pages, such as ads and reader
comments, or the template of a site with only two pages. Markup heuristics handle those cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import parent_row_indices
from fleetledger.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Page
from fleetledger.llm.steps import MaterializedStep
from fleetledger.llm.tasks import ComputedColumns, map_slices, with_computed_columns
from fleetledger.llm.urls import extract_host
from fleetledger.llm.words import TextBuffer
from fleetledger.operators.joins import force_sort_merge_join, skew_safe_join
from fleetledger.sources.files import unique_name
from fleetledger.sources.scratch import materialize


class TemplateThreshold(NamedTuple):
    """Minimum count and percentage of a section's pages that a template subtree must appear in."""

    pages: int
    percent: int


# Layout elements often have several variants. Prose, especially inside the article element, can
# recur because pages quote or duplicate each other, so it needs a much higher threshold.
TEMPLATE_THRESHOLDS = {
    "layout": TemplateThreshold(3, 1),
    "prose": TemplateThreshold(3, 50),
    "article": TemplateThreshold(5, 80),
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies search share sharing
    sidebar social sponsor sponsored subscribe widget""".split()
)

_HTML_LANG_PATTERN = r"""(?i)<html\s[^<>]*?\blang\s*=\s*["']?([\w-]+)"""
_URL_PATH_PATTERN = "://[^/?#]*([^?#]*)"


def _section_hashes() -> Column:
    """Return a page's section hashes: host, host and language, then directories, outermost first."""
    host = extract_host("url")
    language = F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1))
    path_segments = F.regexp_extract_all(
        F.regexp_extract("url", _URL_PATH_PATTERN, 1), F.lit("[^/]+"), 0
    )
    directory_hashes = F.transform(
        path_segments,
        lambda _, depth: F.xxhash64(host, F.slice(path_segments, 1, depth)),
    )
    host_hashes = F.array(F.xxhash64(host), F.xxhash64(host, F.lit("/"), language))
    return F.when(host != "", F.array_union(host_hashes, directory_hashes))


def site_templates(
    pages: DataFrame, thresholds: Mapping[str, TemplateThreshold] = TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Return each `section` that has recurring subtrees, with their hashes in `template`."""

    def hash_subtrees(html: pa.Array, sections: pa.Array) -> ComputedColumns:
        page_subtrees = [
            {
                subtree_hash: category
                for subtree_hash, category, _ in _PageOutline(page).subtrees()
            }
            for page in TextBuffer.of(html).decoded()
        ]
        return {
            "sections": sections.take(
                parent_row_indices([len(subtrees) for subtrees in page_subtrees])
            ),
            "subtree": [
                subtree_hash for subtrees in page_subtrees for subtree_hash in subtrees
            ],
            "place": [
                category for subtrees in page_subtrees for category in subtrees.values()
            ],
        }

    pages_with_host = pages.filter(extract_host("url") != "").select(
        "html", _section_hashes().alias("sections")
    )
    subtree_counts = (
        map_slices(
            pages_with_host,
            "sections array<bigint>, subtree bigint, place string",
            hash_subtrees,
        )
        .withColumn("section", F.explode("sections"))
        .groupBy("section", "subtree", "place")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min(threshold.pages for threshold in thresholds.values()))
    )
    page_sections = pages_with_host.select(F.explode_outer("sections").alias("section"))
    section_sizes = page_sections.groupBy("section").agg(F.count("*").alias("n_pages"))
    meets_threshold = " OR ".join(
        f"place = '{category}' AND n >= {threshold.pages} AND 100 * n >= {threshold.percent} * n_pages"
        for category, threshold in thresholds.items()
    )
    template_subtrees = skew_safe_join(
        subtree_counts, section_sizes, ["section"]
    ).filter(meets_threshold)
    return template_subtrees.groupBy("section").agg(
        F.collect_list("subtree").alias("template")
    )


def _group_templates_by_sections(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect ordered `templates` per distinct `sections` array, so pages are joined only once."""
    section_lists = pages.select(_section_hashes().alias("sections")).distinct()
    exploded_df = section_lists.select(
        "sections", F.posexplode_outer("sections").alias("depth", "section")
    )
    sorted_templates_sql = "sort_array(collect_list(struct(depth, coalesce(template, array()) AS template)))"
    return (
        skew_safe_join(
            force_sort_merge_join(exploded_df), templates, ["section"], "left"
        )
        .groupBy("sections")
        .agg(F.expr(f"{sorted_templates_sql}.template AS templates"))
        .filter("size(flatten(templates)) > 0")
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add the main `text` and `n_template_blocks` to a DataFrame with `url` and `html` columns.

    `n_template_blocks` counts the text blocks removed as template. `templates` defaults to
    `site_templates(pages)`. Character references are decoded, whitespace within a block is
    collapsed, and blocks (also split at `<br>`) are joined with newlines. If a section's template
    comes from duplicates of a page, that page is extracted using its other sections and its markup.

    Null HTML produces empty text, and a page without a host has no template. Duplicate rows count
    as separate pages and are preserved. Input columns with the same names as the output columns
    are replaced.
    """
    sections_col = unique_name("sections")
    template_col = unique_name("template")
    if templates is None:
        templates = site_templates(pages)
    grouped_templates = materialize(
        _group_templates_by_sections(pages, templates), "site-templates"
    )
    lookup_size = grouped_templates.agg(
        F.expr("sum(size(flatten(templates)) + 2 * size(sections))")
    ).first()[0]
    template_lookup = MaterializedStep(
        grouped_templates.toDF(sections_col, template_col), lookup_size or 0
    )
    joined_df = template_lookup.join_to(
        pages.withColumn(sections_col, _section_hashes()), [sections_col], "left"
    )

    def extract_batch(html: pa.Array, template_hashes: pa.ListArray) -> ComputedColumns:
        results = [
            _PageOutline(page).main_text(
                *(
                    set(template.values.to_numpy().tolist())
                    for template in page_templates
                )
            )
            for page, page_templates in zip(
                TextBuffer.of(html).decoded(), template_hashes
            )
        ]
        return dict(zip(["text", "n_template_blocks"], zip(*results)))

    schema = "text string, n_template_blocks bigint"
    templates_or_empty = F.coalesce(template_col, F.array())
    return with_computed_columns(
        joined_df, schema, extract_batch, "html", templates_or_empty
    ).drop(sections_col, template_col)


class _PageOutline:
    """A parsed page with its boilerplate and article elements identified from the markup."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._before = self._running(map(len, page.blocks))
        self._titles = self._running(
            self._covered(e for e in page.elements if e.tag == "h1")
        )
        main_elements = [
            e for e in page.elements if "main" in (e.tag, e.attributes.get("role"))
        ]
        self._main = max(main_elements, key=self._size, default=None)
        self._furniture = [
            element for element in page.elements if self._is_furniture(element)
        ]

        content_prefix_sums = self._running(
            not is_boilerplate for is_boilerplate in self._covered(self._furniture)
        )
        articles = [
            e
            for e in page.elements
            if e.tag == "article"
            and content_prefix_sums[e.first] < content_prefix_sums[e.end]
        ]
        self._article = max(
            articles,
            key=lambda e: (self._has_title(e), self._size(e)),
            default=self._main,
        )

    def subtrees(self) -> Iterator[tuple[int, str, Element]]:
        """Yield `(hash, category, element)` for each element.

        The category is a key of `TEMPLATE_THRESHOLDS`. The hash covers both subtree and category.
        """
        for element in self._page.elements:
            if self._article and _elements_overlap(element, self._article):
                yield element.digest, "article", element
            elif (
                element.tag in PROSE_TAGS or 2 * self._size(element) > self._before[-1]
            ):
                yield element.digest ^ 1, "prose", element
            else:
                yield element.digest ^ 2, "layout", element

    def main_text(self, *templates: set[int]) -> tuple[str, int]:
        """Remove section templates, host first, and return the text and template block count."""
        blocks = self._page.blocks
        subtrees = list(self.subtrees())
        keep_mask, template_elements = self._wanted(), []
        for depth, template in enumerate(templates):
            matches = [
                element
                for subtree_hash, _, element in subtrees
                if subtree_hash in template
            ]
            template_elements += matches
            remaining_mask = [
                keep and not in_template
                for keep, in_template in zip(keep_mask, self._covered(matches))
            ]
            # Without article markup, all pages look like duplicates until the host template is removed.
            skip_duplicate_check = depth == 0 and not self._article
            if any(remaining_mask) and (
                skip_duplicate_check or not self._is_copy(keep_mask, remaining_mask)
            ):
                keep_mask = remaining_mask
        if not self._article:
            keep_mask = self._around_title(keep_mask)
        n_template_blocks = sum(
            in_template and not keep
            for keep, in_template in zip(keep_mask, self._covered(template_elements))
        )
        return "\n".join(compress(blocks, keep_mask)), n_template_blocks

    def _is_copy(self, keep_mask: list[bool], remaining_mask: list[bool]) -> bool:
        """Return whether the article itself is duplicated across pages.

        `keep_mask` and `remaining_mask` select the blocks before and after template removal.
        Boilerplate can also outweigh a short original article, but that article retains unique body
        text and either a unique heading or, if it has no title, a unique first block.
        """
        page = self._page
        remaining_chars, total_chars = (
            sum(map(len, compress(page.blocks, mask)))
            for mask in (remaining_mask, keep_mask)
        )
        if 2 * remaining_chars >= total_chars:
            return False
        heading_mask = self._covered(e for e in page.elements if e.tag in HEADING_TAGS)
        block_indices = list(compress(range(len(keep_mask)), keep_mask))
        lead_indices = [i for i in block_indices if heading_mask[i]]
        if all(self._titles[i] == self._titles[i + 1] for i in lead_indices):
            lead_indices.append(block_indices[0])
        body = "".join(
            page.blocks[i]
            for i in block_indices
            if remaining_mask[i] and not heading_mask[i]
        )
        return not (
            any(remaining_mask[i] for i in lead_indices) and any(map(str.isalpha, body))
        )

    def _wanted(self) -> list[bool]:
        """Return a mask of blocks not excluded by markup, keeping headings in the article header."""
        page, article = self._page, self._article
        boilerplate_mask = self._covered(self._furniture)
        if not article:
            return [
                not (is_boilerplate or is_link)
                for is_boilerplate, is_link in zip(boilerplate_mask, page.linked)
            ]
        heading_mask = self._covered(e for e in page.elements if e.tag in HEADING_TAGS)
        non_header_boilerplate_mask = self._covered(
            e for e in self._furniture if "header" not in (e.tag, *_labels(e))
        )
        flags = zip(
            self._covered([article]),
            boilerplate_mask,
            heading_mask,
            non_header_boilerplate_mask,
        )
        return [
            in_article
            and not (is_non_header_boilerplate if is_heading else is_boilerplate)
            for in_article, is_boilerplate, is_heading, is_non_header_boilerplate in flags
        ]

    def _around_title(self, keep_mask: list[bool]) -> list[bool]:
        """Restrict `keep_mask` to the smallest element containing the title and most of the text."""
        length_prefix_sums = self._running(
            len(block) * keep for block, keep in zip(self._page.blocks, keep_mask)
        )
        titles = [
            e for e in self._page.elements if e.tag == "h1" and keep_mask[e.first]
        ]
        for element in self._page.elements if len(titles) == 1 else ():
            has_most_text = (
                2
                * (length_prefix_sums[element.end] - length_prefix_sums[element.first])
                > length_prefix_sums[-1]
            )
            is_larger_than_title = self._size(element) > self._size(titles[0])
            if (
                has_most_text
                and is_larger_than_title
                and element.tag != "section"
                and _elements_overlap(element, titles[0])
            ):
                return [
                    keep and in_element
                    for keep, in_element in zip(keep_mask, self._covered([element]))
                ]
        return keep_mask

    def _is_furniture(self, element: Element) -> bool:
        """Return whether the element is boilerplate. Wrappers around the main content never are."""
        if element.tag not in BOILERPLATE_TAGS and BOILERPLATE_WORDS.isdisjoint(
            _labels(element)
        ):
            return False
        if (
            self._main
            and element.first <= self._main.first
            and self._main.end <= element.end
        ):
            return False
        is_content_candidate = (
            element.tag in ("h1", "article")
            or 2 * self._size(element) > self._before[-1]
        )
        return not (is_content_candidate and self._has_title(element))

    def _size(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]

    def _has_title(self, element: Element) -> bool:
        return self._titles[element.first] < self._titles[element.end]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of the elements."""
        depth_deltas = [0] * (len(self._page.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    @staticmethod
    def _running(values: Iterable[int]) -> list[int]:
        return list(accumulate(values, initial=0))


def _labels(element: Element) -> list[str]:
    if not element.attributes:
        return []
    attribute_values = (
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return re.findall("[a-z0-9]+", " ".join(attribute_values))


def _elements_overlap(left: Element, right: Element) -> bool:
    return left.first < right.end and right.first < left.end
