"""Parse a web page into nested containers and text blocks, which form its part of the site style tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags by layout role. Containers divide a page, line breaks only end a text block, and void elements have no content.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = _HEADING_TAGS.union(
    "blockquote br caption dd dt figcaption hr legend li p pre summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": (_CONTAINER_TAGS | _LINE_BREAK_TAGS) - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in an id, class or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright cta "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended "
    "related replies reply share sidebar signup social subscribe toolbar topbar".split()
)
# These indicate boilerplate only outside an article, since an article can have its own header or discussion.
_OUTER_BOILERPLATE_WORDS = frozenset(
    "alert announcement aside disclaimer discussion feedback foot head header legal login rail responses side "
    "trending".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Containers treated as body text when they appear among paragraphs.
_EMBEDDED_CONTENT_TAGS = frozenset("dl figure ol table td ul".split())

# Prior for containers outside those that the page marks as the article.
OUTSIDE_ARTICLE_PRIOR = 0.2
# Containers nested deeper than this are merged into their parent.
_MAX_DEPTH = 256
# Unnamed siblings from this position on share a node, since such high cell or row positions carry no signal.
_MAX_SIBLING_POSITION = 32

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Container:
    """A structural page element. Its ``name`` is the part of its id, class and role that is stable across pages."""

    tag: str = ""
    name: str = ""
    parent: Container | None = None
    depth: int = 0
    # Own or inherited landmark: ``article``, ``main``, or ``named`` for a container with an article-like name.
    landmark: str = ""
    is_furniture: bool = False
    has_title: bool = False
    has_paragraphs: bool = False
    # Child tags, which define the presentation style.
    style: list[str] = field(default_factory=list)
    linked_chars: int = 0
    # Character count of this container and its descendants, excluding links and boilerplate.
    prose: int = 0
    # Markup-based prior that this container is part of the article, from 0 to 1.
    prior: float = 1.0
    # Style tree node id, shared across a host's pages by containers with the same path from the root.
    node: int = 0

    def text_owner(self) -> Container:
        """Return the enclosing container if this is a plain list or table among its paragraphs, otherwise ``self``."""
        box = self
        while (
            box.tag in _EMBEDDED_CONTENT_TAGS
            and not (box.name or box.is_furniture)
            and box.prose >= box.linked_chars
        ):
            box = box.parent
            if box.has_paragraphs and not self.has_paragraphs:
                return box
        return self


@dataclass
class TextBlock:
    box: Container
    text: str
    linked_chars: int


class _OpenElement(NamedTuple):
    tag: str
    box: Container
    # Tag of the nearest block-level element, which may be this one.
    block_tag: str
    unseen: bool


class Outline:
    """A page's containers (``boxes``, parents first) and text ``blocks`` in document order. Accepts any input text."""

    def __init__(self, host: str, page: str) -> None:
        self.boxes = [Container(node=_node_id(0, host))]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenElement("", self.boxes[0], "", False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._linked_chars = 0

        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[position:])
        self._end_block()
        owners = {box: box.text_owner() for box in self.boxes}
        for block in self.blocks:
            block.box = owners[block.box]
        self._set_priors()
        self._set_nodes()

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1].unseen:
            self._runs.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._linked_chars += (
                len(self._runs[-1].strip()) if self._open_tags["a"] else 0
            )

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                # A heading often links to its own article, so don't count it as navigation.
                linked_chars = (
                    0 if self._open_tags["h1"] else min(self._linked_chars, len(text))
                )
                box = self._open[-1].box
                self.blocks.append(TextBlock(box, text, linked_chars))
                box.prose += len(text) - linked_chars
                box.linked_chars += linked_chars
            self._runs, self._linked_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_inline = tag not in _CONTAINER_TAGS and tag not in _LINE_BREAK_TAGS
        if not is_inline:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _NON_TEXT_TAGS and raw_attrs.endswith("/"))
        ):
            return
        _, box, block_tag, hidden = self._open[-1]
        attributes = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        if not is_inline:
            box = self._box_for(box, tag, attributes)
            block_tag = tag
        elif "class" in attributes:
            hidden |= not _ADVERT_WORDS.isdisjoint(_tokenize_names(attributes["class"]))
        self._open.append(
            _OpenElement(
                tag,
                box,
                block_tag,
                hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, _, block_tag, _ = self._open[-1]
            if closed_tag == block_tag:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _box_for(
        self, parent: Container, tag: str, attributes: dict[str, str]
    ) -> Container:
        """Create a container for the element, or return the parent if the element is just part of its body text."""
        parent.style.append(tag)
        parent.has_paragraphs |= tag == "p"
        # A heading's id repeats its text and does not indicate its role.
        keys = ("class", "role") if tag in _HEADING_TAGS else ("id", "class", "role")
        names = [attributes[key] for key in keys if key in attributes]
        words = _tokenize_names(" ".join(names))
        is_outer = (
            not (parent.landmark or words & _ARTICLE_WORDS)
            and {tag, *words} & _OUTER_BOILERPLATE_WORDS
        )
        is_boilerplate = bool(
            is_outer or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
        )
        is_structural = tag in _CONTAINER_TAGS and (
            words or tag == "article" or parent.landmark != "article"
        )
        if not is_boilerplate and (not is_structural or parent.depth >= _MAX_DEPTH):
            return parent

        # Drop digits and secondary classes, which vary between pages.
        name = " ".join(
            _NAME_WORD_PATTERN.findall(
                " ".join(name.strip().partition(" ")[0] for name in names)
            )
        )
        effective_tag = "main" if attributes.get("role") == "main" else tag
        inherited = parent.landmark or ("named" if words & _ARTICLE_WORDS else "")
        landmark = effective_tag if effective_tag in ("article", "main") else inherited
        self.boxes.append(
            Container(
                effective_tag, name, parent, parent.depth + 1, landmark, is_boilerplate
            )
        )
        return self.boxes[-1]

    def _set_nodes(self) -> None:
        """Assign style tree node ids.

        Unnamed containers are keyed by their position before or after the title, so a banner does not shift them.
        """
        positions, title_seen = Counter(), set()
        for box in self.boxes[1:]:
            side = (
                "at"
                if box.has_title
                else "after" if box.parent in title_seen else "before"
            )
            if box.has_title and not box.is_furniture:
                title_seen.add(box.parent)
            positions[box.parent, box.tag, side] += not box.name
            label = (
                box.name
                or f"{side} {min(positions[box.parent, box.tag, side], _MAX_SIBLING_POSITION)}"
            )
            box.node = _node_id(
                box.parent.node, f"{box.tag} {label} {box.is_furniture}"
            )

    def _set_priors(self) -> None:
        root = self.boxes[0]
        total_chars = sum(box.prose for box in self.boxes)
        signature_counts = Counter(map(_container_signature, self.boxes))
        subtree_chars = Counter({box: box.prose for box in self.boxes})
        for box in reversed(self.boxes):
            box.has_title |= "h1" in box.style or box.tag == "main"
            # A wrapper around the title and much of the text is not boilerplate, regardless of its name.
            is_wrapper = box.tag in ("article", "main") or (
                box.tag != "header" and 3 * subtree_chars[box] > total_chars
            )
            box.is_furniture &= not (box.has_title and is_wrapper)
            subtree_chars[box.parent] += subtree_chars[box]
            if box.parent and not box.is_furniture:
                # Repeated siblings, such as teasers or comments, together count as at most two containers.
                box.parent.prose += (
                    box.prose * 2 // max(signature_counts[_container_signature(box)], 2)
                )
                box.parent.has_title |= box.has_title
        for box in self.boxes[1:]:
            box.is_furniture |= box.parent.is_furniture

        article_boxes = _find_article_containers(
            [box for box in self.boxes if not box.is_furniture]
        )
        for box in self.boxes:
            inherited = OUTSIDE_ARTICLE_PRIOR if box is root else box.parent.prior
            box.prior = (
                0.0 if box.is_furniture else 1.0 if box in article_boxes else inherited
            )


def _container_signature(box: Container) -> tuple:
    return box.parent, box.tag, box.name, *box.style


def _find_article_containers(boxes: list[Container]) -> set[Container]:
    """Return the containers marked as the article, or the smallest one with the title and most of the main text."""
    articles = [box for box in boxes if box.tag == "article"]
    if titled_articles := {box for box in articles if box.has_title}:
        return titled_articles
    main = next((box for box in boxes if box.tag == "main"), boxes[0])
    if articles and 4 * sum(box.prose for box in articles) >= main.prose:
        return {
            *articles,
            *(box for box in boxes if box.landmark and "h1" in box.style),
        }
    return {
        next(
            (
                box
                for box in reversed(boxes)
                if box.has_title and 2 * box.prose > main.prose
            ),
            main,
        )
    }


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _node_id(parent_id: int, label: str) -> int:
    return xxh3_64_intdigest(label, seed=parent_id) >> 1
