"""Parse HTML into a tree of elements and text blocks, each with a token that identifies its role.

Only block-level elements and widgets are kept. An element's token is a hash of its tag path, with classes and
ids, and a text block's token also covers its text. The same tag or text on different paths gets different tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

TEXT_TAG = "#text"
# Block-level elements delimit text blocks. Widgets are inline elements that contain no body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
CONTENT_TAGS = ("article", "main")
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = WIDGET_TAGS | {"aside", "dialog", "footer", "form", "menu", "nav"}
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share sharing "
    "sidebar social subscribe widget".split()
)
# Boilerplate keywords that can also name a topic, and words that describe a container's type or position.
_TOPICAL_WORDS = frozenset("navigation related share sharing social".split())
_CONTAINER_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content icons items links list main media post "
    "posts section site stories this tools top wrap wrapper".split()
)
# Inline elements whose text is suppressed if they are hidden or an advert.
_INLINE_CONTAINER_TAGS = frozenset("a ins small span".split())
_SUPPRESSION_HINT_PATTERN = re.compile(r"\b(?:class|hidden|id|style)\b", re.IGNORECASE)
_ARTICLE_NAME_PATTERN = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
# A class such as ``has-sidebar`` describes the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Maps a start tag to the open elements it implicitly closes and the elements that limit that scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Matches a comment, raw-text element, tag or declaration. An unterminated one consumes the rest of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:(?:[^>]*[\s"'])?/>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        |(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
# Eight significant digits already exceed the maximum code point, and ``int`` raises on thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or a block of ``text``. Nodes are indexed in document order, with the root at index 0.

    ``name`` is an element's class and id. ``is_furniture`` is true if the markup identifies the node as
    boilerplate rather than article content.
    """

    token: int
    parent: int
    tag: str
    name: str = ""
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0

    @property
    def may_name_topic(self) -> bool:
        """Whether a name with a boilerplate keyword may refer to a topic instead, such as ``related-work``."""
        words = set(re.findall("[a-z]+", self.name))
        is_ambiguous = (
            words & _TOPICAL_WORDS and words & BOILERPLATE_WORDS <= _TOPICAL_WORDS
        )
        return bool(
            is_ambiguous
            and words - BOILERPLATE_WORDS - _CONTAINER_WORDS
            and self.tag not in BOILERPLATE_TAGS
        )


def parse(html: str) -> list[Node]:
    """Parse a page into nodes. Missing end tags are inferred and unmatched ones are ignored."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
        if tag and is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    _propagate_boilerplate(builder.nodes)
    return builder.nodes


def nearest_marked_ancestors(nodes: Sequence[Node], marks: Iterable[bool]) -> list[int]:
    """Return the index of each node's nearest marked ancestor, including itself, or 0 if there is none."""
    nearest = [0] * len(nodes)
    for index, (node, is_marked) in enumerate(zip(nodes, marks, strict=True)):
        nearest[index] = index if is_marked else nearest[node.parent]
    return nearest


def totals(nodes: Sequence[Node], values: Iterable[int]) -> list[int]:
    """Sum ``values`` over each node's subtree, including the node itself."""
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def _propagate_boilerplate(nodes: Sequence[Node]) -> None:
    """Flag reader comments and non-article headers as boilerplate, and propagate the flag to descendants.

    An element with a misleading name is exempt if it contains the title and is an article or holds most of the text.
    So is one whose name may be a topic, if it is mostly paragraphs; its text is then classified by the template.
    """
    char_counts = totals(nodes, (len(node.text) for node in nodes))
    title_counts = totals(nodes, (node.tag in ("h1", "main") for node in nodes))
    content_ancestors = nearest_marked_ancestors(
        nodes, (node.tag in CONTENT_TAGS for node in nodes)
    )
    comment_indices = _find_reader_comments(nodes)
    if topic_indices := [
        index
        for index, node in enumerate(nodes)
        if node.is_furniture and node.may_name_topic
    ]:
        prose_chars = totals(
            nodes,
            (
                (len(node.text) - node.link_chars) * (nodes[node.parent].tag == "p")
                for node in nodes
            ),
        )
        for index in topic_indices:
            nodes[index].is_furniture = 2 * prose_chars[index] <= char_counts[index]
    for index, node in enumerate(nodes):
        if node.tag == "header" and not content_ancestors[index]:
            node.is_furniture |= not _ARTICLE_NAME_PATTERN.search(
                f"{node.name} {nodes[node.parent].name}"
            )
        node.is_furniture |= index in comment_indices
    wrapper_indices = _find_page_wrappers(nodes, char_counts)
    for index, node in enumerate(nodes[1:], 1):
        wraps_page = title_counts[index] and (
            node.tag in CONTENT_TAGS or 2 * char_counts[index] > char_counts[0]
        )
        is_boilerplate = (
            node.is_furniture and not wraps_page and index not in wrapper_indices
        )
        node.is_furniture = nodes[node.parent].is_furniture or is_boilerplate


def _find_reader_comments(nodes: Sequence[Node]) -> set[int]:
    """Find articles nested in an article with its own paragraphs, which is how HTML marks up reader comments."""
    article_ancestors = nearest_marked_ancestors(
        nodes, (node.tag == "article" for node in nodes)
    )
    prose_articles = {
        index
        for index, node in zip(article_ancestors, nodes)
        if index and node.tag == "p"
    }
    return {
        index
        for index in set(article_ancestors)
        if index and article_ancestors[nodes[index].parent] in prose_articles
    }


def _find_page_wrappers(nodes: Sequence[Node], char_counts: Sequence[int]) -> set[int]:
    """Find forms and sidebar layouts with a heading and most of the text, if the page has no other content."""
    candidates = [
        index
        for index, node in enumerate(nodes)
        if 2 * char_counts[index] > char_counts[0]
        and (node.tag == "form" or "sidebar" in node.name)
    ]
    if not candidates:
        return set()
    boilerplate_ancestors = nearest_marked_ancestors(
        nodes, (node.is_furniture for node in nodes)
    )
    unflagged_nodes = (
        node for node, ancestor in zip(nodes, boilerplate_ancestors) if not ancestor
    )
    if any(
        node.tag in ("h1", *CONTENT_TAGS) or len(node.text) > node.link_chars
        for node in unflagged_nodes
    ):
        return set()
    heading_counts = totals(nodes, (node.tag in ("h2", "article") for node in nodes))
    # Unlike a sidebar itself, the layout around one contains nested boilerplate.
    boilerplate_counts = totals(nodes, (node.is_furniture for node in nodes))
    return {
        index
        for index in candidates
        if heading_counts[index] and boilerplate_counts[index] > 1
    }


class _ElementInfo(NamedTuple):
    """An element's ``name``, stripped of page-specific numbers, and the flags derived from its markup."""

    name: str
    is_furniture: bool
    is_hidden_or_advert: bool


@dataclass(slots=True)
class _SuppressedElement:
    """An inline element whose text is suppressed, with its tree ``depth`` and the nesting count of its ``tag``."""

    tag: str
    depth: int
    unclosed: int = 1


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, -1, "html")]
        self._open = [0]
        self._depths: dict[str, list[int]] = {
            tag: [] for tag in BLOCK_TAGS | WIDGET_TAGS
        }
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._muted: _SuppressedElement | None = None

    def add_text(self, raw: str) -> None:
        if self._muted:
            return
        self._pieces.append(
            text := unescape(
                _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
            )
        )
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break &= text.isspace()

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_path_token(self.nodes[self._open[-1]].token, f" {text}")
            self.nodes.append(
                Node(
                    token,
                    self._open[-1],
                    TEXT_TAG,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self._muted:
            self._muted.unclosed += tag == self._muted.tag
        elif (
            tag in _INLINE_CONTAINER_TAGS
            and _SUPPRESSION_HINT_PATTERN.search(attributes)
            and _describe_element(tag, attributes).is_hidden_or_advert
        ):
            self._muted = _SuppressedElement(tag, len(self._open))
        elif (
            tag in WIDGET_TAGS
            and not attributes.endswith("/")
            and any(map(str.strip, self._pieces))
        ):
            self._muted = _SuppressedElement(tag, len(self._open))
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS or (
            tag in WIDGET_TAGS and not attributes.endswith("/") and not self._muted
        ):
            self.end_block()
            if tag in BLOCK_TAGS:
                self._end_implied(tag)
            parent, (name, is_boilerplate, _) = self._open[-1], _describe_element(
                tag, attributes
            )
            self.nodes.append(
                Node(
                    _hash_path_token(self.nodes[parent].token, f"{tag} {name}"),
                    parent,
                    tag,
                    name,
                    is_boilerplate,
                )
            )
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.nodes) - 1)

    def end(self, tag: str) -> None:
        if self._muted and tag == self._muted.tag:
            self._muted.unclosed -= 1
            self._muted = self._muted if self._muted.unclosed else None
        if tag == "a":
            self._in_link = False
        elif self._depths.get(tag):
            self.end_block()
            self._close_from(self._depths[tag][-1])
        elif tag == "p":
            self.end_block()

    def _end_implied(self, tag: str) -> None:
        if self.nodes[self._open[-1]].tag == "p":
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max((self._depths[name] or [0])[-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        self._in_link = False
        if self._muted and self._muted.depth > depth:
            self._muted = None
        while len(self._open) > depth:
            self._depths[self.nodes[self._open.pop()].tag].pop()


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> _ElementInfo:
    normalised = _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attributes).lower()
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(normalised)
    }
    classes = attrs.get("class", "").split()
    element_id = attrs.get("id", "")
    # Heading and anchor ids are generated from their text, so they do not indicate the element's role.
    hints = [
        *classes,
        attrs.get("role", ""),
        "" if re.fullmatch(r"a|h\d|span", tag) else element_id,
    ]
    words = re.findall(
        "[a-z]+",
        " ".join(name for name in hints if not name.startswith(_LAYOUT_PREFIXES)),
    )
    style = "".join(attrs.get("style", "").split())
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_site_header = "site-header" in hints or hints[-1] == "header"
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or is_site_header
        or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    name = " ".join(
        [
            *(re.sub(r"[-_]\d+$", "", css_class) for css_class in classes[:1]),
            re.sub(r"\d+", "", element_id),
        ]
    )
    return _ElementInfo(
        name.strip(), is_boilerplate, is_hidden or not ADVERT_WORDS.isdisjoint(words)
    )


def _hash_path_token(parent_token: int, label: str) -> int:
    return xxh64_intdigest(label.encode(), parent_token) >> 1
