"""Parse a web page into an outline: a tree of layout elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Layout containers, and block elements that only delimit text.
_CONTAINER_TAGS = {
    *(
        "article",
        "aside",
        "center",
        "details",
        "dialog",
        "div",
        "dl",
        "fieldset",
        "figure",
    ),
    *(
        "footer",
        "form",
        "header",
        "main",
        "menu",
        "nav",
        "ol",
        "section",
        "table",
        "td",
        "tr",
    ),
    "ul",
}
_TEXT_BLOCK_TAGS = {
    *(
        "address",
        "blockquote",
        "caption",
        "dd",
        "dt",
        "figcaption",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
    ),
    *("h6", "legend", "li", "p", "pre", "summary", "th"),
}
_PANEL_TAGS = {"div", "section", "td"}
_IGNORED_TAGS = {
    *(
        "audio",
        "button",
        "canvas",
        "iframe",
        "noscript",
        "object",
        "select",
        "svg",
        "template",
    ),
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
    ),
    *(
        "comments",
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "footer",
    ),
    *(
        "header",
        "masthead",
        "menu",
        "modal",
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
    ),
    *(
        "pagination",
        "popup",
        "promo",
        "related",
        "replies",
        "share",
        "sidebar",
        "social",
    ),
    *("sponsor", "sponsored", "subscribe"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Node:
    """A layout element, or a leaf for its direct text. `path` is stable across a site's pages.

    `furniture` flags boilerplate. `panel` holds the tag and class, id and role keywords of a
    generic container outside <article> and <main>, and is otherwise empty. Leaves inside <article>
    or <main> are `sizable` if together they hold at least a quarter of the page's non-boilerplate
    text, and `leading` if they hold more than half.
    """

    index: int
    parent: int
    path: int
    furniture: bool = False
    in_article: bool = False
    panel: str = ""
    titled: bool = False
    sizable: bool = False
    leading: bool = False
    style: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0


class Outline:
    """A parsed page, with `nodes` (parents first) and `blocks` of (leaf index, text) in page order.

    Parses any string in linear time and tolerates missing or unmatched end tags.
    """

    def __init__(self, host: str, html: str):
        self.nodes = [Node(0, -1, xxhash.xxh3_64_intdigest(host.encode()) >> 1)]
        self.blocks: list[tuple[int, str]] = []
        self._by_path: dict[int, Node] = {}
        self._open = [("", self.nodes[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted: list[tuple[str, int]] = []

        # Truncate long numeric character references: Python rejects integers with thousands of
        # digits, and eight digits already exceed the Unicode range.
        tokens = _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", html))
        self._read_text(tokens[0])
        for closing_slash, tag, attributes, text in zip(
            *(tokens[start::5] for start in range(2, 6))
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._muted:
                self._read_text(text)
        self._end_block()
        self._mark_surroundings()

    def _read_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        self._link_chars += self._in_link * len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
            self._open.append((tag, self._element(tag, attributes)))
            self._open_tags[tag] += 1
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in ("hr", "html", "body"):
            self._end_block()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if self._muted:
                skip_content = tag == self._muted[-1][0]
            else:
                skip_content = (
                    tag in _IGNORED_TAGS
                    or _parse_attributes(attributes, self._open[-1][1].in_article)[1]
                )
            if skip_content:
                self._muted.append((tag, len(self._open)))

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            while self._close_last() != tag:
                pass
        elif self._muted and self._muted[-1][0] == tag:
            self._muted.pop()
        self._in_link &= tag != "a"

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        while self._muted and self._muted[-1][1] > len(self._open):
            self._muted.pop()
        return tag

    def _element(self, tag: str, attributes: str) -> Node:
        """Return the element's node. Plain paragraphs, headings and list items use the parent's."""
        parent = self._open[-1][1]
        if tag == "main":
            self._clear_wrappers(parent)
        parent.titled |= tag == "h1"
        keywords, is_boilerplate = _parse_attributes(attributes, parent.in_article)
        if tag in _TEXT_BLOCK_TAGS and not keywords and not is_boilerplate:
            return parent
        is_boilerplate |= tag in _BOILERPLATE_TAGS and not (
            tag == "header" and parent.in_article
        )
        label = f"{tag} {keywords} {is_boilerplate}"
        parent.style.append(label)
        parent.seen[label] = ordinal = parent.seen.get(label, 0) + (
            tag in _CONTAINER_TAGS
        )
        node = self._child(parent, f"{label} {ordinal}")
        node.furniture |= is_boilerplate
        node.in_article |= tag in ("article", "main")
        node.panel = label if tag in _PANEL_TAGS and not node.in_article else ""
        return node

    def _clear_wrappers(self, node: Node) -> None:
        """Clear the boilerplate flag on ancestors of <main>, such as a form wrapping the page."""
        while node.furniture:
            node.furniture = False
            node = self.nodes[node.parent]

    def _child(self, parent: Node, path_segment: str) -> Node:
        path = xxhash.xxh3_64_intdigest(path_segment.encode(), parent.path) >> 1
        if path not in self._by_path:
            node = Node(
                len(self.nodes), parent.index, path, parent.furniture, parent.in_article
            )
            self._by_path[path] = node
            self.nodes.append(node)
        return self._by_path[path]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            leaf = self._child(self._open[-1][1], "#text")
            leaf.chars += len(text)
            leaf.link_chars += self._link_chars
            self.blocks.append((leaf.index, text))
        self._pieces, self._link_chars = [], 0

    def _mark_surroundings(self) -> None:
        """Flag link-dense leaves outside articles as boilerplate; set `sizable` and `leading`."""
        leaves = [node for node in self.nodes if node.chars and not node.furniture]
        article_chars = sum(leaf.chars for leaf in leaves if leaf.in_article)
        total_chars = sum(leaf.chars for leaf in leaves)
        for leaf in leaves:
            leaf.furniture = not leaf.in_article and leaf.link_chars > 0.6 * leaf.chars
            leaf.sizable = leaf.in_article and 4 * article_chars >= total_chars
            leaf.leading = leaf.in_article and 2 * article_chars > total_chars


def _parse_attributes(attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's class, id and role keywords, and whether it is boilerplate or hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    keywords = [
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", identifiers))
    ]
    boilerplate_words = _BOILERPLATE_WORDS.intersection(keywords) - (
        {"header"} if in_article else set()
    )
    hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
    return " ".join(keywords), bool(boilerplate_words or hidden)
