"""Extract the main text of web pages by composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Inline markup counts towards the tags of its enclosing block. Link-only lists and elements marked
as boilerplate (menus, ads, etc.) count as link text and are never extracted.
"""

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.texts import sanitize_text, with_computed_columns


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by their role in text extraction.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre search section summary table tbody td tfoot th thead tr ul"
)
_PARAGRAPH_TAGS = _name_set("blockquote p pre")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
# Closed only by their own end tag; other skipped elements also close with their enclosing block.
_OPAQUE_TAGS = _name_set("iframe noscript script style template textarea title")
_DOCUMENT_TAGS = _name_set("html head body")
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav search")

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_ADVERT_WORDS = _name_set("ad ads advert advertisement adverts promo sponsored")
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup related replies share"
    " sidebar social sponsor subscribe"
)
# Words that follow these qualifiers, as in "has-sidebar", do not describe the element itself.
_QUALIFIERS = _name_set("has no with without")

# Start tag -> (open elements it implicitly closes, elements that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "tr": (_name_set("tr"), _name_set("table")),
}
_MIN_MENU_ITEMS = 3
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column with the `main_text` of each row's `html`.

    Null HTML produces an empty string. Rows are processed independently without a shuffle, so
    duplicate rows and null IDs need no special handling.
    """

    def extract(column: pa.Array) -> dict:
        return {"text": [main_text(html) for html in column.to_pylist()]}

    return with_computed_columns(pages, sanitize_text("html"), extract, "text string")


def main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed."""
    nodes = _DomTree(html).nodes
    _compute_densities(nodes)
    blocks, prev_end = [], 0
    for root in sorted(_select_content_nodes(nodes), key=lambda node: node.number):
        subtree = nodes[max(root.number, prev_end) : root.end]
        blocks += [node.text for node in subtree if node.text and not node.is_furniture]
        prev_end = max(prev_end, root.end)
    return " ".join(blocks)


class _Node:
    """A block element or text run. Its subtree covers the preorder indices [`number`, `end`)."""

    def __init__(self, tag: str, parent: "_Node | None", number: int):
        self.tag = tag
        self.parent = parent
        self.number = number
        self.end = number + 1
        self.text = ""
        self.chars = self.link_chars = self.tags = self.link_tags = self.runs = 0
        self.density = self.density_sum = 0.0
        self.densest = number
        self.is_furniture = self.has_headline = self.has_article = (
            self.has_plain_text
        ) = False


class _DomTree(HTMLParser):
    """Parse a page into `nodes` in document order, tolerating misnested tags."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body", None, 0)]
        self._blocks = self.nodes[:]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._link_tags = 0
        self._in_link = False
        self._skipped = None
        self._open_in_skipped = Counter()
        # Huge numeric references hit Python's integer parsing limit and are invalid anyway.
        self.feed(re.sub(r"&#\d{1000,}", "&#0", html))
        # Unterminated markup is not text, and `close` would rescan it from every `<` it contains.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_run()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...]>` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped:
            self._open_in_skipped[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag in _VOID_TAGS:
            self._tags += 1
            if tag in ("br", "hr"):
                self._pieces.append(" ")
        elif tag in _NON_CONTENT_TAGS or (
            attrs and tag not in _DOCUMENT_TAGS and _is_unwanted_inline(dict(attrs))
        ):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
        else:
            self._tags += 1
            if tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)
                self._link_tags += self._in_link

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            self._end_in_skipped(tag)
        elif tag == "a":
            self._in_link = False
        elif self._open.get(tag):
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def _end_in_skipped(self, tag: str) -> None:
        if self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped]:
                self._skipped = None
        elif tag == "head" or (
            self._open.get(tag) and self._skipped not in _OPAQUE_TAGS
        ):
            self._skipped = None
            self.handle_endtag(tag)

    def _start_block(self, tag: str, attrs: dict) -> None:
        self._end_run()
        if self._open["p"]:
            self._close_through("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            enclosing = filter(self._open.get, tags_to_close | scope_tags)
            nearest = max(
                enclosing, key=lambda name: self._open[name][-1], default=None
            )
            if nearest in tags_to_close:
                self._close_through(nearest)
        node = self._add(tag)
        node.has_headline, node.has_article = tag in ("h1", "main"), tag == "article"
        if attrs or tag in _BOILERPLATE_TAGS:
            node.is_furniture = _is_boilerplate(
                tag, attrs, in_article=bool(self._open["article"])
            )
        self._blocks.append(node)
        self._open[tag].append(node.number)

    def _close_through(self, tag: str) -> None:
        self._end_run()
        self._in_link, closed_tag = False, None
        while closed_tag != tag:
            closed_tag = self._blocks.pop().tag
            self._open[closed_tag].pop()

    def _end_run(self) -> None:
        if self._pieces:
            if text := b" ".join("".join(self._pieces).encode().split()).decode():
                run = self._add("")
                run.text, run.chars = text, len(text)
                run.link_chars = min(self._link_chars, len(text))
                run.tags, run.link_tags, run.runs = self._tags, self._link_tags, 1
                run.has_plain_text = run.link_chars < run.chars
            self._pieces = []
        self._link_chars = self._tags = self._link_tags = 0

    def _add(self, tag: str) -> _Node:
        self.nodes.append(_Node(tag, self._blocks[-1], len(self.nodes)))
        return self.nodes[-1]


def _is_hidden(attrs: dict) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))


def _get_class_and_id_words(attrs: dict) -> set[str]:
    """Tokenize an element's class names and id, truncating each at its first qualifier."""
    words = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = map(str.lower, _NAME_PARTS.findall(name))
        words.update(takewhile(lambda part: part not in _QUALIFIERS, parts))
    return words


def _is_unwanted_inline(attrs: dict) -> bool:
    """Match only hidden elements and ads, since an inline "comment" is likely a code snippet."""
    return _is_hidden(attrs) or not _ADVERT_WORDS.isdisjoint(
        _get_class_and_id_words(attrs)
    )


def _is_boilerplate(tag: str, attrs: dict, in_article: bool) -> bool:
    markers = (_BOILERPLATE_WORDS & _get_class_and_id_words(attrs)) | (
        _BOILERPLATE_TAGS & {tag}
    )
    if in_article:
        # A header inside an article contains its headline.
        markers -= {"header"}
    return bool(markers) or attrs.get("role") in _BOILERPLATE_ROLES or _is_hidden(attrs)


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density, sum of child densities and densest descendant in place."""
    body, bottom_up = nodes[0], nodes[:0:-1]
    for node in bottom_up:
        parent = node.parent
        parent.chars += node.chars
        parent.tags += node.tags + bool(node.tag)
        parent.has_headline |= node.has_headline
        parent.has_article |= node.has_article
        parent.has_plain_text |= node.has_plain_text
        parent.runs += node.runs
        parent.end = max(parent.end, node.end)
    for node in nodes[1:]:
        # A form or "sidebar-layout" element holding the article and most of the text is a wrapper.
        has_content = node.has_headline or (node.tag == "form" and node.has_article)
        is_wrapper = (
            has_content and 2 * node.chars > body.chars and node.tag != "header"
        )
        is_menu = node.runs >= _MIN_MENU_ITEMS and not node.has_plain_text
        is_marked_boilerplate = node.is_furniture and not is_wrapper
        node.is_furniture = node.parent.is_furniture or is_marked_boilerplate or is_menu
    for node in bottom_up:
        if node.is_furniture:
            node.link_chars, node.link_tags = node.chars, node.tags + bool(node.tag)
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags

    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    body.density = _composite_density(body, page_link_ratio)
    for node in bottom_up:
        node.density = _composite_density(node, page_link_ratio)
        # A block with a single text run is treated as a leaf.
        if node.tag or node.parent.end - node.parent.number > 2:
            node.parent.density_sum += node.density
    for node in bottom_up:
        if nodes[node.densest].density_sum > nodes[node.parent.densest].density_sum:
            node.parent.densest = node.densest


def _composite_density(node: _Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalized by the proportion of link characters and link tags."""
    chars, tags = node.chars, node.tags or 1
    if chars == node.link_chars:
        return 0.0
    link_penalty = (
        chars / (chars - node.link_chars) * node.link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / (node.link_chars or 1) * tags / (node.link_tags or 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_penalty + math.e))


def _select_content_nodes(nodes: list[_Node]) -> list[_Node]:
    """Return the roots of the subtrees that make up the main content."""
    path = [nodes[nodes[0].densest]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    scope = next((node for node in path if node.tag in ("article", "main")), nodes[0])

    preceding = nodes[scope.number : path[0].number]
    selected = [
        node for node in preceding if node.tag == "h1" and node.chars > node.link_chars
    ][-1:]
    index = scope.number
    main_end = 0
    path_nodes = set(path)
    while index < scope.end:
        node = nodes[index]
        if node.density < threshold:
            index = node.end
            continue
        if node is scope and node.tag == "article":
            # Keep a dense article whole, including its short blocks.
            return [node]
        if node.tag == "main":
            main_end = max(main_end, node.end)
        is_paragraph = node.tag in _PARAGRAPH_TAGS and node.parent in path_nodes
        is_sibling = node.parent is path[0].parent and node.parent is not nodes[0]
        is_content = index < main_end or is_paragraph or is_sibling
        # Links can push the threshold near zero, so other leaf blocks must match the densest node.
        if is_content or node.density_sum or node.density >= path[0].density:
            selected.append(nodes[node.densest])
        index += 1
    return selected
