"""Parse a web page into an outline: a tree of layout boxes and the text blocks that each box contains.

Paragraphs, headings and list items count as text of the enclosing box. Unclosed and misnested tags are tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import compress

# HTML elements by category.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary td th tr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

# Each alternative matches to the end of the page if left unclosed, so no input can trigger a rescan.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?"
    r"|(<?[^<]*+)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-social" are modifiers and don't identify the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")


class Role(IntEnum):
    """A box's role, based on its own markup.

    ``FURNITURE`` is always boilerplate. ``SUSPECT`` is boilerplate unless it wraps the article.
    """

    PLAIN = 0
    ARTICLE = 1
    HEADER = 2
    SUSPECT = 3
    FURNITURE = 4


@dataclass(slots=True)
class Box:
    """A layout box. ``style`` lists the labels of its children. Character counts exclude nested boxes."""

    parent: int
    label: str
    role: Role
    style: list[str] = field(default_factory=list)
    characters: int = 0
    link_characters: int = 0
    has_title: bool = False


class Outline:
    """A page's ``boxes``, parents first, and its ``blocks`` as ``(box index, text)`` pairs in document order."""

    def __init__(self, html: str) -> None:
        self.boxes = [Box(-1, "", Role.PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_counts: Counter[str] = Counter()
        self._pending: dict[int, list[str]] = {}
        for _, closing_slash, tag, attributes, text in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text:
                self._add_text(unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)))
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        box_index = self._open[-1][1]
        self._pending.setdefault(box_index, []).append(text)
        if self._open_counts["a"]:
            self.boxes[box_index].link_characters += len(text.strip())

    def _end_block(self) -> None:
        for box_index, fragments in self._pending.items():
            if text := " ".join("".join(fragments).split()):
                self.blocks.append((box_index, text))
                self.boxes[box_index].characters += len(text)
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        is_block = tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS
        if tag in VOID_TAGS or (
            not is_block and f" {attributes}".endswith(("'/", '"/', " /"))
        ):
            return
        if is_block:
            self._close("p")
        if (
            tag == "a"
            or tag == self._open[-1][0]
            and tag in TEXT_BLOCK_TAGS
            and tag != "blockquote"
        ):
            self._close(tag)

        box_index = self._open[-1][1]
        label, role = _classify_element(tag, attributes)
        if is_block:
            self.boxes[box_index].style.append(label)
        if tag in CONTAINER_TAGS or role or (is_block and label != tag):
            self.boxes.append(Box(box_index, label, role))
            box_index = len(self.boxes) - 1
        self.boxes[box_index].has_title |= tag == "h1"
        self._open.append((tag, box_index))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS:
            self._end_block()
        elif (
            self._open[-1][0] in CONTAINER_TAGS or self._open[-1][0] in TEXT_BLOCK_TAGS
        ):
            # An unmatched inline end tag must not close its enclosing block.
            tag = tag if tag in NON_TEXT_TAGS or tag == "a" else ""
        closed_tag = None if self._open_counts[tag] else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def roles(self) -> list[Role]:
        """Classify each box by markup as ``FURNITURE`` (boilerplate), ``ARTICLE`` (the element itself) or ``PLAIN``.

        If the markup identifies a non-empty article, all boxes outside it are boilerplate, unless they contain both the
        title and most of the text. A header inside an article counts as part of that article.
        """
        subtree_sizes = [box.characters for box in self.boxes]
        subtree_has_title = [
            box.has_title or box.label.startswith("main") for box in self.boxes
        ]
        for box_index in range(len(self.boxes) - 1, 0, -1):
            subtree_sizes[self.boxes[box_index].parent] += subtree_sizes[box_index]
            subtree_has_title[self.boxes[box_index].parent] |= subtree_has_title[
                box_index
            ]

        is_boilerplate, in_article = [False], [False]
        for box, size, has_title in zip(
            self.boxes[1:], subtree_sizes[1:], subtree_has_title[1:]
        ):
            is_suspect = (
                box.role == Role.SUSPECT
                or box.role == Role.HEADER
                and not in_article[box.parent]
            )
            is_wrapper = has_title and 2 * size > subtree_sizes[0]
            is_boilerplate.append(
                is_boilerplate[box.parent]
                or box.role == Role.FURNITURE
                or is_suspect
                and not is_wrapper
            )
            is_article = box.role == Role.ARTICLE and size > 0
            in_article.append(
                not is_boilerplate[-1] and (in_article[box.parent] or is_article)
            )
        article_boxes = list(compress(self.boxes, in_article))
        other_boxes = [
            box
            for box, *excluded in zip(self.boxes, in_article, is_boilerplate)
            if not any(excluded)
        ]
        if article_boxes and not (
            _count_characters(other_boxes) > _count_characters(article_boxes)
            and _has_title(other_boxes)
            and not _has_title(article_boxes)
        ):
            is_boilerplate = [not inside for inside in in_article]
        return [
            (
                Role.FURNITURE
                if boilerplate
                else Role.ARTICLE if box.role == Role.ARTICLE else Role.PLAIN
            )
            for box, boilerplate in zip(self.boxes, is_boilerplate)
        ]


def _count_characters(boxes: list[Box]) -> int:
    return sum(box.characters for box in boxes)


def _has_title(boxes: list[Box]) -> bool:
    return any(box.has_title for box in boxes)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's label (its tag plus the words in its id and classes) and its role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids because they are generated from the heading text.
    names = " ".join(
        attrs.get(name, "")
        for name in (["class"] if re.fullmatch("h[1-6]", tag) else ["id", "class"])
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    label = " ".join([tag, *sorted(words)])
    aria_role = attrs.get("role", "").lower()

    is_hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if is_hidden or tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES:
        return label, Role.FURNITURE
    if tag == "form" or words & BOILERPLATE_KEYWORDS:
        return label, Role.SUSPECT
    if tag in ("article", "main") or aria_role in ("article", "main"):
        return label, Role.ARTICLE
    is_header = tag == "header" or (
        tag in CONTAINER_TAGS and words - {"site", "page", "top"} == {"header"}
    )
    return label, Role.HEADER if is_header else Role.PLAIN
