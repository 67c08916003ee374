"""Infer a site's template from its pages using equivalence classes (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on every page of its host. Tokens produced by the same part of a
template have the same vector and form an equivalence class. Frequent, properly nested classes make up the
template; everything else on a page is data in the template's slots.

A *site* is either a whole host or the subset of its pages that share a minority layout. Each site has its own
template, so a small section is still detected however large the rest of its host grows.

Vectors are never materialized. Each is represented by the XOR of the hashes of its (page, count) pairs, which
Spark aggregates before the shuffle, so a site may have any number of pages. Only frequent tokens are collected
per site, and their number is at most ``1 / min_share`` times the average token count of a page.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscore.functions.names import column
from tabscore.llm.markup import TEXT_TAG, Node, nearest_marked_ancestors, parse
from tabscore.llm.text import prepare_workers, clean_text_column, text_slices
from tabscore.operators.joins import prepare_lookup
from tabscore.storage import materialize

_GROUPING_TAGS = frozenset("article center div form main section td".split())
_OCCURRENCE_SCHEMA = "struct<token: long, parent: long, is_text: boolean, count: long, place: long, chars: long>"


@dataclass(frozen=True)
class TemplateParams:
    """Frequency thresholds: a token must occur on at least ``min_pages`` and ``min_share`` of its site's pages."""

    min_pages: int = 3
    min_share: float = 0.1


class TemplateToken(NamedTuple):
    """A template token: its equivalence class, its ``rank`` in the class, and whether it ``repeats`` within a page.

    For a container, ``fixed_chars`` is the mean length of its body text that comes from the template, and
    ``data_chars`` is the mean length of the rest.
    """

    group: int
    rank: int
    repeats: bool
    data_chars: float
    fixed_chars: float


class TokenStats(NamedTuple):
    """Per-site aggregates for a token. ``places`` sums the index of its first node on each page."""

    token: int
    parent: int
    is_text: bool
    pages: int
    occurrences: int
    vector: int
    places: int
    chars: int


def extract_host(url: str) -> Column:
    """Return the lowercased host of a URL column, or null if it has none."""
    host = regexp_extract(
        column(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def layout_signature(nodes: Sequence[Node]) -> int:
    """Identify a page's layout by the tag path to its last title, falling back to its first paragraph."""
    titles = (
        node.token
        for node in reversed(nodes)
        if node.tag == "h1" and not node.is_furniture
    )
    paragraphs = (
        node.token for node in nodes if node.tag == "p" and not node.is_furniture
    )
    return next(chain(titles, paragraphs), 0)


def layout_site_key(layout: Column) -> Column:
    """Build the site key for the pages of ``host`` with this layout. The key is null if either is null."""
    return concat("host", lit("#"), layout.cast("string"))


def site_host() -> Column:
    """Extract the host from the ``site`` key."""
    return substring_index("site", "#", 1)


def deduce_templates(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    params: TemplateParams = TemplateParams(),
) -> DataFrame:
    """Return ``site``, its number of ``pages`` and its ``template`` as JSON, for each site with enough pages.

    A layout used by most of a host's pages is covered by the host's template and does not get its own.
    Pages with no host or no content are ignored.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(
        extract_host(url).alias("host"),
        xxhash64(column(page_id), column(url)).alias("page"),
        clean_text_column(html).alias("html"),
    ).where("host IS NOT NULL")
    schema = StructType.fromDDL(
        f"host string, page long, layout long, tokens array<{_OCCURRENCE_SCHEMA}>"
    )
    token_stats = materialize(
        pages_with_host.mapInArrow(
            partial(_extract_token_occurrences, to_arrow_schema(schema)), schema
        )
        .withColumn("site", explode(array("host", layout_site_key(col("layout")))))
        .select("site", "page", inline("tokens"))
        .groupBy("site", "token", "parent", "is_text")
        .agg(
            count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            bit_xor(xxhash64("page", "count")).alias("vector"),
            F.sum("place").alias("places"),
            F.sum("chars").alias("chars"),
        )
        .where(col("pages") >= params.min_pages)
    )
    page_counts = token_stats.where("parent IS NULL").select(
        "site", site_host().alias("host"), "pages"
    )
    site_sizes = prepare_lookup(
        page_counts.join(
            page_counts.where("site = host").selectExpr("host", "pages AS host_pages"),
            "host",
        )
        .where("site = host OR 2 * pages <= host_pages")
        .selectExpr("site", "pages AS site_pages")
    )

    def build_templates(tokens_by_site: pa.Array) -> pa.Array:
        templates = (
            nest_equivalence_classes([TokenStats(**token) for token in tokens.as_py()])
            for tokens in tokens_by_site
        )
        return pa.array(map(json.dumps, templates), pa.string())

    return (
        token_stats.join(site_sizes, "site")
        .where(col("pages") >= params.min_share * col("site_pages"))
        .groupBy("site", "site_pages")
        .agg(collect_list(struct(*TokenStats._fields)).alias("tokens"))
        .select(
            "site",
            col("site_pages").alias("pages"),
            arrow_udf(build_templates, "string")("tokens").alias("template"),
        )
    )


def nest_equivalence_classes(tokens: Sequence[TokenStats]) -> dict[int, TemplateToken]:
    """Group one site's frequent tokens by occurrence vector, and nest the classes top-down from the page root.

    A valid class lies within one slot of its enclosing class, so tokens in different slots that share a vector
    by chance are split into one class per slot. Text whose vector matches no enclosing markup is treated as
    recurring data and does not form a class.
    """
    children = defaultdict(list)
    stats_by_token = {stats.token: stats for stats in tokens}
    for stats in sorted(tokens):
        children[stats.parent].append(stats)
    classes: dict[tuple, list[TokenStats]] = defaultdict(list)
    fixed_chars: dict[int, int] = defaultdict(int)
    # A class is keyed by the vectors of its enclosing classes, followed by its own.
    stack = [(root, (), root.token) for root in children[None]]
    while stack:
        stats, parent_key, container = stack.pop()
        vector = (stats.pages, stats.occurrences, stats.vector)
        if not stats.is_text:
            class_key = (
                parent_key if parent_key[-1:] == (vector,) else (*parent_key, vector)
            )
            classes[class_key].append(stats)
            stack += [
                (child, class_key, stats.token if stats.chars else container)
                for child in children[stats.token]
            ]
        elif vector in parent_key:
            classes[
                parent_key[: len(parent_key) - parent_key[::-1].index(vector)]
            ].append(stats)
            fixed_chars[container] = min(
                fixed_chars[container] + stats.chars, stats_by_token[container].chars
            )
    return {
        stats.token: TemplateToken(
            class_id,
            rank,
            stats.occurrences > stats.pages,
            (
                0
                if stats.is_text
                else round(
                    (stats.chars - fixed_chars[stats.token]) / stats.occurrences, 1
                )
            ),
            round(fixed_chars[stats.token] / stats.occurrences, 1),
        )
        for class_id, members in enumerate(classes.values())
        for rank, stats in enumerate(sorted(members, key=lambda stats: stats.places))
    }


def match(nodes: Sequence[Node], template: str | None) -> list[TemplateToken | None]:
    """Return the matching template token for each node of a page, or None if the node is data.

    Classes are ordered. If a class's members appear out of order on the page, they are all treated as data.
    """
    members = _load_template(template)
    matched = [members.get(node.token) for node in nodes]
    next_rank = defaultdict(int)
    unordered_classes = set()
    for member in filter(None, matched):
        if member.rank > next_rank[member.group]:
            unordered_classes.add(member.group)
        next_rank[member.group] = max(next_rank[member.group], member.rank + 1)
    return [
        None if member is None or member.group in unordered_classes else member
        for member in matched
    ]


def flag_repeated_siblings(nodes: Sequence[Node]) -> list[bool]:
    """Flag each node that is one of several siblings with the same role, such as sections or comments.

    Unnamed elements other than ``section`` have the same role only if they have the same set of child tags.
    """
    child_tags = defaultdict(set)
    siblings = defaultdict(list)
    for index, node in enumerate(nodes):
        child_tags[node.parent].add(node.tag)
        siblings[node.parent, node.token].append(index)
    repeated = [False] * len(nodes)
    for first, *others in siblings.values():
        is_named = nodes[first].name or nodes[first].tag == "section"
        if others and (
            is_named or all(child_tags[other] == child_tags[first] for other in others)
        ):
            for index in (first, *others):
                repeated[index] = True
    return repeated


def find_containers(nodes: Sequence[Node], repeated: Sequence[bool]) -> list[int]:
    """Return the container of each node's text: the nearest enclosing grouping element that is not ``repeated``."""
    return nearest_marked_ancestors(
        nodes,
        (
            node.tag in _GROUPING_TAGS and not is_repeated
            for node, is_repeated in zip(nodes, repeated)
        ),
    )


def count_content_chars(node: Node) -> int:
    """Count the characters of a node that could be article content, excluding links and boilerplate."""
    return 0 if node.is_furniture else len(node.text) - node.link_chars


@lru_cache(maxsize=256)
def _load_template(template: str | None) -> dict[int, TemplateToken]:
    return {
        int(token): TemplateToken(*member)
        for token, member in json.loads(template or "{}").items()
    }


def _extract_token_occurrences(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, html_texts in text_slices(batch["html"]):
            layouts, tokens = zip(
                *(
                    (layout_signature(nodes), _count_tokens(nodes))
                    for nodes in map(parse, html_texts)
                )
            )
            yield pa.record_batch(
                [batch["host"][rows], batch["page"][rows], layouts, tokens],
                schema=schema,
            )


def _count_tokens(nodes: Sequence[Node]) -> list[tuple]:
    if len(nodes) == 1:
        return []
    first_indices = {}
    counts = defaultdict(int)
    char_counts = defaultdict(int)
    for index, (node, container) in enumerate(
        zip(nodes, find_containers(nodes, flag_repeated_siblings(nodes)), strict=True)
    ):
        first_indices.setdefault(node.token, index)
        counts[node.token] += 1
        if length := count_content_chars(node):
            char_counts[node.token] += length
            char_counts[nodes[container].token] += length
    parents = [None, *(nodes[node.parent].token for node in nodes[1:])]
    return [
        (
            token,
            parents[index],
            nodes[index].tag == TEXT_TAG,
            counts[token],
            index,
            char_counts[token],
        )
        for token, index in first_indices.items()
    ]
