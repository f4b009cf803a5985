"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Elements whose content is never body text.
SKIPPED_TAGS = "audio canvas iframe noscript object script style svg template textarea title video".split()
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
# Keywords in a class, id or role that indicate boilerplate and main content, respectively.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus "
    "foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo rail recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<unread>{"|".join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unread)\b[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|itemprop|hidden|style", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifiers such as has-sidebar describe what a wrapper contains, not the wrapper itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_A-Z]\S*+")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#(?:0+(?=[0-9])|(?=[0-9]{9}))([0-9]{1,8})[0-9]*")
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_NO_WORDS = frozenset()


@dataclass
class DomTree:
    """DOM nodes stored as parallel lists in document order. Node 0 is the root, and parents precede their children.

    Text blocks are leaves with an empty tag. ``words`` holds the tokens from each element's class, id and role.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    words: list[frozenset[str]] = field(default_factory=lambda: [_NO_WORDS])
    texts: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        words: frozenset[str] = _NO_WORDS,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.words.append(words)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    words, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words += _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", value))
        hidden = (
            hidden
            or name == "hidden"
            or (name == "style" and bool(_HIDING_STYLE.search(value)))
        )
    return frozenset(map(str.lower, words)), hidden


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = DomTree()
        self._open = [("", 0, False)]
        self._open_counts = Counter()
        self._pending, self._pending_link_chars = [], 0

    def text(self, raw: str) -> None:
        if not self._open[-1][2]:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
            self._pending.append(text)
            if self._open_counts["a"]:
                self._pending_link_chars += len(text)

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.tree.add(
                    self._open[-1][1],
                    "",
                    text=text,
                    link_chars=min(self._pending_link_chars, len(text)),
                )
            self._pending, self._pending_link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.text(" ")
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.tree.tags[self._open[-1][1]]
            ) == "p" or current_tag in tags_to_close:
                self.end(current_tag)
        elif tag == "a":
            self.end("a")
        words, hidden = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else (_NO_WORDS, False)
        )
        _, node, parent_hidden = self._open[-1]
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        if is_block or not (in_code or words.isdisjoint(BOILERPLATE_WORDS)):
            self.end_block()
            node = self.tree.add(node, tag, words)
        self._open.append((tag, node, hidden or parent_hidden))
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag in ("p", "br"):
                self.text(" ")
            return
        while True:
            closed_tag, node, _ = self._open[-1]
            if node != self._open[-2][1]:
                self.end_block()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def parse(html: str) -> DomTree:
    """Parse a page into a tree in linear time, dropping scripts, styles, comments and hidden content.

    Character references are decoded, and whitespace within a block is collapsed. Inline elements get a node only if
    their attributes contain a boilerplate keyword. Unmatched end tags are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[pos:])
    builder.end_block()
    return builder.tree
