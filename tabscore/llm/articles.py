"""Extract article text from web pages using the slots of each site's template.

The template separates static text from page-specific data and records how much data each slot holds across the
site. The article is the first slot with enough data at or after the title, even if an ad or the comments are longer
on that page. If a site has too few pages for a template, slot sizes come from the page itself. Elements that the
markup identifies as boilerplate are always excluded.

Pages are parsed twice, plus once more to detect the layout if their host has several. They are shuffled only if the
templates are too large to broadcast, in which case large sites are salted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from tabscore.functions.names import column
from tabscore.llm.markup import (
    CONTENT_TAGS,
    TEXT_TAG,
    Node,
    nearest_marked_ancestors,
    parse,
    totals,
)
from tabscore.llm.templates import (
    TemplateToken,
    find_containers,
    extract_host,
    flag_repeated_siblings,
    layout_signature,
    layout_site_key,
    match,
    count_content_chars,
    site_host,
)
from tabscore.llm.text import prepare_workers, clean_text_column
from tabscore.operators.joins import join_summary
from tabscore.storage import materialize

# Below this ratio of data to static text, a host's pages are duplicates of one article and the template is ignored.
_MIN_DATA_RATIO = 0.1
# Minimum size, relative to the largest slot, for a slot after the title to be the article rather than a byline.
_MIN_BODY_RATIO = 0.25
# Minimum size, relative to the main slot, for a later slot to be a continuation rather than a sidebar.
_MIN_PART_RATIO = 0.4
# A container whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.75
# Common element names for a lead paragraph that is separate from the body.
_LEAD_NAME_PATTERN = re.compile(r"(?<![a-z])(?:intro|lead|lede|standfirst)(?![a-z])")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = ("ol", "ul")
# Matches a record field that is short enough to be an author or date and is not just the record's number.
_SIGNATURE_PATTERN = re.compile(r"(?!\D{0,12}\d{1,2}\W?$).{1,60}")


def extract_articles(
    pages: DataFrame,
    templates: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, using the output of ``deduce_templates``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order with two newlines. Null or empty HTML produces empty text. A page whose URL is null or has no
    host is processed without a template. Duplicate rows and null IDs are preserved, and other columns are ignored.
    Long pages are parsed without truncation. Empty input produces no rows.
    """

    def extract_batch(html_batch: pa.Array, template_batch: pa.Array) -> pa.Array:
        pairs = zip(html_batch, template_batch, strict=True)
        return pa.array(
            [
                extract_article_text(page.as_py(), template.as_py())
                for page, template in pairs
            ],
            pa.string(),
        )

    prepare_workers(pages.sparkSession)
    normalized = pages.select(
        column(page_id).alias("page_id"),
        column(url).alias("url"),
        extract_host(url).alias("host"),
        clean_text_column(html).alias("html"),
    )
    joined = _with_template(normalized, materialize(templates))
    return joined.select(
        "page_id",
        "url",
        arrow_udf(extract_batch, "string")("html", "template").alias("text"),
    )


def extract_article_text(html: str, template: str | None = None) -> str:
    """Extract the article text from one page. If it has no title, use the largest slot, taking the first on ties."""
    nodes = parse(html)
    members = match(nodes, template)
    slots = [member for member in members if member]
    if sum(slot.data_chars for slot in slots) < _MIN_DATA_RATIO * sum(
        slot.fixed_chars for slot in slots
    ):
        members = [None] * len(nodes)
    return "\n\n".join(
        nodes[index].text for index in _Page(nodes, members).article_blocks()
    )


def _with_template(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the ``template`` for each page's layout, falling back to the host's template."""

    def layout_signatures(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                layout_signature(parse(page.as_py())) if page.is_valid else None
                for page in html_batch
            ],
            pa.int64(),
        )

    salt_cols = ["page_id", "url"]
    is_host = col("site") == site_host()
    host_templates = templates.where(is_host).withColumnRenamed("site", "host")
    layout_templates = templates.where(~is_host).selectExpr(
        "site", "pages AS own_pages", "template AS own_template"
    )
    if layout_templates.isEmpty():
        return join_summary(pages, host_templates, "host", "pages", salt_cols)
    multi_layout_hosts = layout_templates.select(
        site_host().alias("host"), lit(True).alias("varied")
    ).distinct()
    by_host = join_summary(
        pages,
        host_templates.join(multi_layout_hosts, "host", "left"),
        "host",
        "pages",
        salt_cols,
    )
    site_key = layout_site_key(
        arrow_udf(layout_signatures, "long")(when(col("varied"), col("html")))
    )
    by_layout = join_summary(
        by_host.withColumn("site", site_key),
        layout_templates,
        "site",
        "own_pages",
        salt_cols,
    )
    return by_layout.withColumn("template", coalesce("own_template", "template"))


class _Page:
    """A parsed page that pairs each node with its matching template token, or None for page-specific data."""

    def __init__(self, nodes: Sequence[Node], members: Sequence[TemplateToken | None]):
        self.nodes = nodes
        self.members = members
        self.repeated = flag_repeated_siblings(nodes)
        self.slot_of = find_containers(nodes, self.repeated)
        self.blocks = [
            index
            for index, node in enumerate(nodes)
            if node.tag == TEXT_TAG and not node.is_furniture
        ]
        self.fixed = set(filter(self._is_fixed, self.blocks))
        self.content = nearest_marked_ancestors(
            nodes, (node.tag in CONTENT_TAGS for node in nodes)
        )
        headings = sorted(
            {block for block in self.blocks if nodes[nodes[block].parent].tag == "h1"}
            - self.fixed
        )
        self.title = max(
            headings,
            key=lambda block: (self.content[block] > 0, not nodes[block].link_chars),
            default=0,
        )

    def article_blocks(self) -> list[int]:
        """Return the block indices of the main slot, its enclosing article, the title, the lead and any continuations."""
        slot = self._main_slot()
        article = nearest_marked_ancestors(
            self.nodes, (node.tag == "article" for node in self.nodes)
        )[slot]
        title_slot = self.slot_of[self.title]
        included = self._within(
            article
            or (title_slot if title_slot and self._within(title_slot)[slot] else slot)
        )
        for index in range(self.title + 1, slot) if self.title else ():
            included[index] |= (
                bool(_LEAD_NAME_PATTERN.search(self.nodes[index].name))
                or included[self.nodes[index].parent]
            )
        if not article:
            parts = self._further_parts(slot)
            part_ancestors = nearest_marked_ancestors(
                self.nodes, (index in parts for index in range(len(self.nodes)))
            )
            included = [
                is_included or part > 0
                for is_included, part in zip(included, part_ancestors, strict=True)
            ]
        # If most of the slot repeats on every page, the pages are near-duplicates and the static text is the article.
        is_duplicate = (
            self.members[slot]
            and self.members[slot].fixed_chars > self.members[slot].data_chars
        )
        boilerplate = self._boxes(slot)
        body = [
            block
            for block in self.blocks
            if block == self.title or (included[block] and not boilerplate[block])
        ]
        return [
            block
            for block, next_block in zip_longest(body, body[1:])
            if is_duplicate or self._is_own(block, next_block)
        ]

    def _is_own(self, block: int, next_block: int | None) -> bool:
        """Check whether a block is page-specific data, or a template heading after the title that precedes such data."""
        is_subheading = (
            block > self.title
            and self.nodes[self.nodes[block].parent].tag in _HEADING_TAGS
        )
        return block not in self.fixed or (
            is_subheading and next_block is not None and next_block not in self.fixed
        )

    def _further_parts(self, slot: int) -> set[int]:
        """Return the later siblings of the main slot that continue the article with more paragraphs.

        Outside a semantic content element, a sibling must also hold enough data across the site.
        """
        nodes, slot_sizes = self.nodes, self._slot_data()
        paragraph_blocks = (
            block for block in self.blocks if nodes[nodes[block].parent].tag == "p"
        )
        return {
            candidate
            for candidate in {
                self.slot_of[block]
                for block in paragraph_blocks
                if block not in self.fixed
            }
            if candidate > slot
            and (nodes[candidate].parent, nodes[candidate].tag)
            == (nodes[slot].parent, nodes[slot].tag)
            if self.content[slot]
            or slot_sizes[candidate] >= _MIN_PART_RATIO * slot_sizes[slot]
        }

    def _is_fixed(self, block: int) -> bool:
        """Check whether a block is static template text.

        Optional text in an unnamed element does not count, as it may be a subheading of a widely duplicated article.
        """
        block_token = self.members[block]
        slot_token = self.members[self.slot_of[block]]
        return bool(
            block_token
            and (
                self.nodes[self.nodes[block].parent].name
                or (slot_token and slot_token.group == block_token.group)
            )
        )

    def _slot_data(self) -> dict[int, float]:
        """Return each slot's data size: the site-wide mean for non-repeating template slots, else its size on this page."""
        slot_sizes = dict.fromkeys(self.slot_of, 0.0)
        for block in self.blocks:
            slot_sizes[self.slot_of[block]] += (
                0 if block in self.fixed else count_content_chars(self.nodes[block])
            )
        for slot, member in ((slot, self.members[slot]) for slot in slot_sizes):
            if member and not member.repeats:
                slot_sizes[slot] = member.data_chars
        return slot_sizes

    def _main_slot(self) -> int:
        slot_sizes = self._slot_data()
        last_blocks = {self.slot_of[block]: block for block in self.blocks}
        in_content = self._within(self.content[self.title])
        slots = [
            slot
            for slot in slot_sizes
            if in_content[slot] and last_blocks.get(slot, slot) >= self.title
        ]
        largest_slot = max(slots, key=slot_sizes.get, default=self.content[self.title])
        if not self.title:
            return largest_slot
        body_slots = [
            slot
            for slot in slots
            if slot_sizes[slot] >= _MIN_BODY_RATIO * slot_sizes[largest_slot]
        ]
        candidates = [
            slot
            for slot in body_slots
            if last_blocks.get(slot) != self.title or slot == largest_slot
        ]
        return min(
            candidates,
            key=lambda slot: last_blocks.get(slot, slot),
            default=largest_slot,
        )

    def _boxes(self, slot: int) -> list[int]:
        """Return each node's enclosing boilerplate container, detected by structural heuristics, or 0 if none.

        A container or list is boilerplate if it is mostly links. So is a container after the body that is mostly
        repeated records, such as comments, or whose only content is a heading. Inside an article, records count
        only if they have an author or date.
        """
        nodes = self.nodes
        text_chars = totals(nodes, (len(node.text) for node in nodes))
        link_chars = totals(nodes, (node.link_chars for node in nodes))
        prose_chars = totals(
            nodes,
            (
                count_content_chars(node)
                * (nodes[node.parent].tag not in _HEADING_TAGS)
                for node in nodes
            ),
        )
        contains_slot = totals(nodes, (index == slot for index in range(len(nodes))))
        field_counts = Counter(
            parent for parent, _ in {(node.parent, node.token) for node in nodes}
        )
        body_end = max(
            (block for block in self.blocks if self.slot_of[block] == slot),
            default=slot,
        )
        record_chars = Counter()
        article = nearest_marked_ancestors(
            nodes, (node.tag == "article" for node in nodes)
        )
        signature_counts = totals(nodes, map(self._is_signature, nodes))
        for index, node in enumerate(nodes):
            if (
                self.repeated[index]
                and node.tag in ("div", "article")
                and field_counts[index] > 1
            ):
                record_chars[self.slot_of[index]] += (
                    text_chars[index]
                    if signature_counts[index] or not article[node.parent]
                    else 0
                )

        def is_boilerplate(index: int) -> bool:
            is_cell = nodes[index].tag == "td"
            is_menu = (
                link_chars[index] > _MENU_LINK_DENSITY * text_chars[index]
                and not is_cell
            )
            is_non_content = 2 * record_chars[index] > text_chars[index] or not (
                prose_chars[index] or is_cell
            )
            is_trailing_slot = index > body_end and self.slot_of[index] == index
            return not contains_slot[index] and (
                is_menu or (is_trailing_slot and is_non_content)
            )

        container_mask = (
            self.slot_of[index] == index or node.tag in _LIST_TAGS
            for index, node in enumerate(nodes)
        )
        return nearest_marked_ancestors(
            nodes,
            (
                is_container and is_boilerplate(index)
                for index, is_container in enumerate(container_mask)
            ),
        )

    def _is_signature(self, node: Node) -> bool:
        parent = self.nodes[node.parent]
        is_prose = parent.tag in _HEADING_TAGS or (
            parent.tag in ("li", "p") and not parent.name
        )
        return not is_prose and bool(_SIGNATURE_PATTERN.fullmatch(node.text))

    def _within(self, element: int) -> list[bool]:
        mask = (index == element for index in range(len(self.nodes)))
        return [
            ancestor == element
            for ancestor in nearest_marked_ancestors(self.nodes, mask)
        ]
