"""Parse an HTML page into text blocks, each with its root-to-leaf tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from string import digits
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _names(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr"
)
_IGNORED_TAGS = _names(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_PAGE_TAGS = _names("body html main")
_BOILERPLATE_TAGS = _names("aside dialog footer menu nav search")
_BOILERPLATE_ROLES = _BOILERPLATE_TAGS | _names(
    "alert banner complementary contentinfo navigation toolbar"
)

# Weights for an element whose class or id marks it as boilerplate, like ``left-sidebar``, and for
# one whose name only contains a boilerplate keyword, like ``related-work``.
NAMED_WEIGHT, _MENTIONED_WEIGHT = 1 / 64, 0.7

# Weight for a header that could belong to either the site or the article.
_HEADER_WEIGHT = 1 / 16

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class and id keywords that suggest boilerplate, that mark it regardless of suffix, and that
# mark an article; followed by a pattern for state modifiers such as ``has-sidebar``.
_FURNITURE_WORDS = _names(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe toolbar widget"
)
_CERTAIN_WORDS = _names(
    "ad ads advert comment comments cookie cookies newsletter sponsored"
)
_STORY_WORDS = _names("article entry post story")
_STATE_MARKER = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with)[-_]\S*|[a-z]+[-_](?:closed|enabled|free|open)\b)"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits, and no code point is that large.
_OVERLONG_REFERENCE = re.compile(r"&#\d{99,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block-level tags and their classes, from the root to one or more elements."""

    tag: str
    parent: "TagPath | None"
    has_class: bool = False
    has_id: bool = False
    # Content weight from the last element's tag, class and id, and the minimum along the path.
    own_weight: float = 1.0
    weight: float = 1.0
    in_content: bool = False
    in_article: bool = False
    is_story: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    path: TagPath
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: TagPath
    # Path for the element's own text. Omits the id so that numbered paragraphs share a path.
    text_path: TagPath
    # Stack index of the nearest block-level element, which may be this one.
    block: int = 0
    # Reason for skipping the element's text: "hidden" or "furniture" (boilerplate). Empty if kept.
    skipped: str = ""
    in_link: bool = False


class BlockParser(HTMLParser):
    """Collects text ``blocks`` and all tag ``paths``, parents first. Tolerates malformed markup.

    Hidden text and text marked as boilerplate by its tag or role are skipped.
    """

    def __init__(self, html: str):
        super().__init__()
        self.paths, self.blocks = [TagPath("", None)], []
        self._stack = [_Element("", *self.paths * 2)]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0
        self.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif is_block and self._stack[-1].skipped != "hidden":
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self._ends_before(tag):
            self._close_down_to(self._stack[-1].block)

        parent, attributes = self._stack[-1], dict(attrs)
        element = parent._replace(
            tag=tag,
            skipped=self._why_skipped(tag, attributes),
            in_link=parent.in_link or "href" in attributes,
        )
        if is_block:
            # Classes and ids in highlighted code and on headings describe the text, not the layout.
            ignore_attrs = (
                tag in HEADING_TAGS or self._n_open["pre"] or self._n_open["code"]
            )
            layout_attrs = {} if ignore_attrs else attributes
            classes = _tokenize_class_or_id(layout_attrs.get("class"))
            ids = _tokenize_class_or_id(layout_attrs.get("id"))
            path_tag = (
                "main" if attributes.get("role") == "main" and tag != "article" else tag
            )
            path = self._path_to(path_tag, classes, ids)
            text_path = self._path_to(path_tag, classes, ())
            if path.own_weight < 1:
                text_path = path
            element = element._replace(
                path=path, text_path=text_path, block=len(self._stack)
            )
        self._stack.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            position = len(self._stack) - 1
            while self._stack[position].tag != tag:
                position -= 1
            self._close_down_to(position)
        elif tag in ("br", "p"):
            # Browsers turn these unmatched end tags into empty elements, which separate words.
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].skipped:
            self._pieces.append(data)
            if self._stack[-1].in_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _ends_before(self, tag: str) -> bool:
        current = self._stack[self._stack[-1].block]
        if self._stack[-1].skipped == "hidden" != current.skipped:
            return False
        return current.tag in ("head", "p") or current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _why_skipped(self, tag: str, attributes: dict) -> str:
        parent_reason = self._stack[-1].skipped
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        if parent_reason == "hidden" or tag in _IGNORED_TAGS or is_hidden:
            return "hidden"
        if tag in _PAGE_TAGS or attributes.get("role") == "main":
            return ""
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
        )
        return "furniture" if is_boilerplate else parent_reason

    def _path_to(self, tag: str, classes: tuple, ids: tuple) -> TagPath:
        parent = self._stack[-1].path
        child_key = (tag, classes, ids)
        if child_key not in parent.children:
            names = () if tag in _PAGE_TAGS else classes + ids
            own_weight = _compute_element_weight(tag, names, parent)
            parent.children[child_key] = TagPath(
                *(tag, parent, bool(classes), bool(ids), own_weight),
                weight=1.0 if tag in _PAGE_TAGS else min(own_weight, parent.weight),
                in_content=parent.in_content or tag in ("article", "main"),
                in_article=parent.in_article or tag == "article",
                is_story=any(not _STORY_WORDS.isdisjoint(words) for words in names),
            )
            self.paths.append(parent.children[child_key])
        return parent.children[child_key]

    def _close_down_to(self, position: int) -> None:
        if (
            self._stack[-1].block >= position
            and self._stack[position].skipped != "hidden"
        ):
            self._end_block()
        while len(self._stack) > position:
            self._n_open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = self._link_chars and self._link_chars / sum(map(len, words))
            self.blocks.append(
                Block(" ".join(words), self._stack[-1].text_path, link_density)
            )
        self._pieces, self._link_chars = [], 0


def _tokenize_class_or_id(value: str | None) -> tuple[tuple[str, ...], ...]:
    """Split each name in a class or id attribute into words, dropping state modifiers."""
    if not value:
        return ()
    names = _STATE_MARKER.sub(
        "", re.sub("(?<=[a-z])(?=[A-Z])", "-", value).lower()
    ).split()
    return tuple(
        filter(None, (tuple(re.findall(r"[^\W\d_][^\W_]*", name)) for name in names))
    )


def _compute_element_weight(
    tag: str, names: tuple[tuple[str, ...], ...], parent: TagPath
) -> float:
    names = [[word.rstrip(digits) for word in words] for words in names]
    if tag == "form" or any(
        w[-1] in _FURNITURE_WORDS or w[0] in _CERTAIN_WORDS for w in names
    ):
        return NAMED_WEIGHT
    is_header = tag == "header" or any(
        w[0] == "header" or w == ["site", "header"] for w in names
    )
    if is_header and not (parent.in_article or parent.is_story):
        return _HEADER_WEIGHT if parent.in_content else NAMED_WEIGHT
    return 1.0 if all(map(_FURNITURE_WORDS.isdisjoint, names)) else _MENTIONED_WEIGHT
