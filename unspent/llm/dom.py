"""Parse HTML into a tree of block elements and text runs."""

import re
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import numpy as np

# Block-level HTML elements, grouped by their typical role.
BLOCK_KINDS = {
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header hgroup",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quotation": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "division": "div section center details summary",
}
# Common words in class, id and role attributes, grouped by the kind of element they indicate.
HINT_WORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar topbar",
    "masthead": "brand hdr head header logo masthead",
    "colophon": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts banner promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "action": "cta login newsletter search share sharing signup social subscribe subscription tags",
    "discussion": "comment commentlist comments discussion disqus feedback replies reply respond responses",
}
# Neutral words often form compounds with hint words, as in "adbox". Words after a qualifier are ignored because they
# do not describe the element itself, as in "with-sidebar" or "tag-social".
NEUTRAL_WORDS = "area bar block bottom box col container left links list page right section site slot top user wrap"
QUALIFIERS = "category has no tag with without"
KINDS = ("page", "text", "inline", *BLOCK_KINDS)
FLAGS = (*KINDS, *HINT_WORDS, "hidden")
FLAG = {name: 1 << bit for bit, name in enumerate(FLAGS)}
# Flags that indicate boilerplate rather than main content.
BOILERPLATE_FLAGS = (
    *("navigation", "header", "footer", "aside", "form", "hidden"),
    *(hint for hint in HINT_WORDS if hint != "content"),
)

# Elements whose content is not body text, void elements (no end tag), and form controls.
UNRENDERED_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORM_CONTROL_TAGS = set("button input label select textarea".split())
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_BLOCK_FLAGS = {
    tag: FLAG[kind] for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_WORD_FLAGS = {
    word: FLAG[hint] for hint, words in HINT_WORDS.items() for word in words.split()
}
_COMPOUND = re.compile(
    "({0})({0})".format("|".join([*_WORD_FLAGS, *NEUTRAL_WORDS.split()]))
)
_TAGS_CLOSED_BY = {
    tag: {"p", *IMPLIED_END_TAGS.get(tag, "").split()} for tag in _BLOCK_FLAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_MAX_INLINE_NESTING = 32


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    is_unrendered: bool


class Page(HTMLParser):
    """A DOM tree stored as parallel lists in document order. A node's subtree is `range(node, ends[node])`.

    Nodes are block elements, text runs, and inline elements flagged as hidden or as adverts. Malformed HTML is parsed
    leniently: missing end tags are implied, unmatched ones are ignored, and a truncated final tag is dropped.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.depths = [0]
        self.flags = [FLAG["page"]]
        self.inherited = [0]
        self.names = [""]
        self.link_chars = [0]
        self.inline_tags = [0]
        self.controls = [0]
        self.runs: dict[int, list[str]] = {}
        self._open = [_OpenElement("", 0, False, False)]
        self._open_blocks = dict.fromkeys(_BLOCK_FLAGS.keys() | UNRENDERED_TAGS, 0)
        self._tags = [""]
        self._run = None
        self._separator = " "
        self.feed(
            _OVERLONG_REFERENCE.sub(
                "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self.texts = {node: "".join(fragments) for node, fragments in self.runs.items()}
        self.ends = list(range(1, len(self.parents) + 1))
        for node in range(len(self.parents) - 1, 0, -1):
            self.ends[self.parents[node]] = max(
                self.ends[self.parents[node]], self.ends[node]
            )

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_FLAGS
        if is_block and not self._open[-1].is_unrendered:
            while self._tags[self._open[-1].node] in _TAGS_CLOSED_BY[tag]:
                self._close()
        _, node, in_link, is_unrendered = self._open[-1]
        class_name, hint_flags = _parse_attributes(attrs) if attrs else ("", 0)
        if is_block or tag in ("br", "hr"):
            self._run, self._separator = None, " "
        if is_block or (
            hint_flags & (FLAG["hidden"] | FLAG["advert"]) and tag not in VOID
        ):
            node, self._run = (
                self._add(
                    tag,
                    node,
                    _BLOCK_FLAGS.get(tag, FLAG["inline"]) | hint_flags,
                    class_name,
                ),
                None,
            )
        else:
            self.inline_tags[node] += 1
            self.controls[node] += tag in FORM_CONTROL_TAGS
        if tag not in VOID:
            # An `a` with only an id or name is a named anchor rather than a link, and is often left unclosed.
            is_link = tag == "a" and not (
                attrs and all(attribute in ("id", "name") for attribute, _ in attrs)
            )
            self._open.append(
                _OpenElement(
                    tag,
                    node,
                    in_link or is_link,
                    is_unrendered or tag in UNRENDERED_TAGS,
                )
            )
            if tag in self._open_blocks:
                self._open_blocks[tag] += 1

    def handle_endtag(self, tag):
        if (
            self._open_blocks[tag]
            if tag in self._open_blocks
            else self._is_open_inline(tag)
        ):
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._run, self._separator = None, " "

    def handle_data(self, data):
        _, parent, in_link, is_unrendered = self._open[-1]
        if is_unrendered:
            return
        if self._run is None and data.isspace():
            self._separator = " "
            return
        if self._run is None:
            self._run = self._add("", parent, FLAG["text"], "")
            self.runs[self._run], self._separator = [self._separator], ""
        self.runs[self._run].append(data)
        self.link_chars[self._run] += len(data.strip()) * in_link

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which accounts for much of the parsing time."""
        return j

    def _is_open_inline(self, tag: str) -> bool:
        for element in self._open[: -_MAX_INLINE_NESTING - 1 : -1]:
            if element.tag == tag or element.tag in _BLOCK_FLAGS:
                return element.tag == tag
        return False

    def _add(self, tag: str, parent: int, flags: int, class_name: str) -> int:
        self._tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.flags.append(flags)
        self.inherited.append(self.inherited[parent] | flags)
        self.names.append(f"{tag} {class_name}")
        for counts in (self.link_chars, self.inline_tags, self.controls):
            counts.append(0)
        return len(self.parents) - 1

    def _close(self) -> str:
        tag, node, _, _ = self._open.pop()
        if tag in self._open_blocks:
            self._open_blocks[tag] -= 1
        if node != self._open[-1].node:
            self._run = None
        if tag in _BLOCK_FLAGS:
            self._separator = " "
        return tag


def has_flag(flags: np.ndarray, *names: str) -> np.ndarray:
    """Return a boolean mask that is true where any of the named `FLAGS` is set."""
    return flags & sum(FLAG[name] for name in names) != 0


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[str, int]:
    """Return an element's class and the flags inferred from its attributes."""
    class_name, flags = "", 0
    for attribute, value in attributes:
        if attribute in ("class", "id", "role") and value:
            class_name = value if attribute == "class" else class_name
            flags |= _parse_hint_flags(value)
        elif attribute == "hidden" or (attribute, value) == ("aria-hidden", "true"):
            flags |= FLAG["hidden"]
        elif attribute == "style" and value and _HIDDEN_STYLE.search(value):
            flags |= FLAG["hidden"]
    return class_name, flags


@lru_cache(maxsize=4096)
def _parse_hint_flags(value: str) -> int:
    words = []
    for name in value.split():
        for word in takewhile(
            lambda word: word not in QUALIFIERS.split(),
            map(str.lower, _NAME_WORD.findall(name)),
        ):
            words += (
                [word, *compound.groups()]
                if (compound := _COMPOUND.fullmatch(word))
                else [word]
            )
    return sum({_WORD_FLAGS.get(word, 0) for word in words})
