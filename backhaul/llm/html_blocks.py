"""Parse possibly malformed HTML into a sequence of text blocks with counts of the tags between them."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Standard HTML elements grouped by role. All other elements are treated as containers.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead
    tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_WIDGET_TAGS = frozenset("audio button canvas object select svg video".split())
_BOILERPLATE_TAGS = _WIDGET_TAGS | frozenset(
    "aside dialog footer form menu nav template".split()
)

# Keywords in a class, id or ARIA role that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Modifiers that cancel a boilerplate keyword, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Words that only describe position or layout, so they don't make a boilerplate keyword ambiguous.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container global item left links list main page panel posts
    primary right secondary section site slot stories thread top unit widget""".split()
)

# Cues that text is boilerplate: a tag, an attribute keyword, or a hidden element.
HIDDEN = "hidden"
BOILERPLATE_CUES = frozenset(
    {
        *(f"<{name}>" for name in {*_BOILERPLATE_TAGS, "header"}),
        *_BOILERPLATE_NAMES,
        HIDDEN,
    }
)
# PLAIN marks text with no cue. HEADING marks text in an article header, which may hold both the title and a menu.
PLAIN, HEADING = "plain", "heading"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,});?")

UNMARKED, MAIN, ARTICLE = range(3)
_WRAPPER_RATIO_THRESHOLD = 0.8


class Block(NamedTuple):
    """A text block with its ``cue`` and counts of the tags since the previous block, including those inside this one.

    ``landmark`` is the highest-ranked enclosing landmark (``UNMARKED`` < ``MAIN`` < ``ARTICLE``), and ``gap_landmark``
    is the lowest-ranked one seen since the previous block. ``furniture`` counts boilerplate container tags.
    """

    text: str
    words: int
    mostly_links: bool
    cue: str
    landmark: int
    gap_landmark: int
    text_tags: int
    containers: int
    furniture: int


class _Element(NamedTuple):
    """An open element. ``doubt`` is the id of the possible wrapper that set its ambiguous cue, or 0 if unambiguous."""

    name: str
    cue: str
    doubt: int
    landmark: int
    is_link: bool


def parse_blocks(html: str) -> list[Block]:
    """Parse a page into blocks in document order, decoding character references and collapsing whitespace.

    Comments and raw-text elements such as scripts and styles are skipped. Boilerplate such as menus and adverts is
    kept and tagged with its cue. Inline boilerplate is emitted as a separate block after the block that contains it.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.without_wrappers()


def _decode_charrefs(text: str) -> str:
    """Decode character references, first truncating overlong decimal ones to stay within Python's int digit limit."""
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0};", text
        )
    )


def _detect_cue(
    name: str, attributes: dict[str, str], parent: _Element
) -> tuple[str | None, bool]:
    """Return the element's boilerplate cue, if any, and whether the element could still be a content wrapper."""
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return HIDDEN, False
    if name in _BOILERPLATE_TAGS or (name == "header" and parent.landmark == UNMARKED):
        return f"<{name}>", name == "form"
    ambiguous_cue = None
    for key in ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id"):
        for words in (
            re.findall("[a-z]+", token) for token in attributes.get(key, "").split()
        ):
            if _QUALIFIERS.isdisjoint(words) and (
                keywords := [word for word in words if word in _BOILERPLATE_NAMES]
            ):
                if _LAYOUT_WORDS.issuperset(set(words) - set(keywords)):
                    return keywords[0], False
                # Ignore ids that contain other words: they are usually slugs of section titles.
                ambiguous_cue = ambiguous_cue if key == "id" else keywords[0]
    return ambiguous_cue, True


def _parse_element(
    name: str, raw_attributes: str, parent: _Element, element_id: int
) -> _Element:
    attributes = (
        {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
        }
        if raw_attributes
        else {}
    )
    if name == "main" or attributes.get("role") == "main":
        return _Element(name, PLAIN, 0, max(parent.landmark, MAIN), False)
    element = _Element(
        name, parent.cue, parent.doubt, parent.landmark, parent.is_link or name == "a"
    )
    if name in ("html", "body") or (
        parent.cue in BOILERPLATE_CUES and not parent.doubt
    ):
        return element
    cue, is_ambiguous = _detect_cue(name, attributes, parent)
    if is_ambiguous and (
        name == "article" or attributes.get("itemprop") == "articlebody"
    ):
        return element._replace(cue=PLAIN, doubt=0, landmark=ARTICLE)
    if cue:
        return element._replace(cue=cue, doubt=element_id * is_ambiguous)
    return (
        element._replace(cue=HEADING)
        if name == "header" and parent.cue == PLAIN
        else element
    )


class _BlockParser:
    """Incremental parser that tracks the stack of open elements and the current block."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._stack = [_Element("", PLAIN, 0, UNMARKED, False)]
        self._open_names = Counter()
        self._opened = 0
        self._parts = {}
        self._link_chars = 0
        self._doubts = []
        self._text_tags = self._containers = self._furniture = 0
        self._landmark = self._gap_landmark = UNMARKED

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        text = _decode_charrefs(text) if "&" in text else text
        self._parts.setdefault((element.cue, element.doubt), []).append(text)
        if element.is_link and not any(map(self._open_names.get, _HEADING_TAGS)):
            self._link_chars += len(text.strip())
        self._landmark = element.landmark

    def open(self, name: str, attributes: str) -> None:
        if (
            self._open_names["p"]
            and name not in _INLINE_TAGS
            and name not in _VOID_TAGS
            and not self._in_widget(name)
        ):
            self.close("p")
        if name in _SIBLING_CLOSED_TAGS and self._stack[-1].name == name:
            self.close(name)
        self._opened += 1
        element = _parse_element(name, attributes, self._stack[-1], self._opened)
        self._pass_tag(element)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(element)
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        if not self._open_names[name]:
            if name in ("p", "br"):
                self._pass_tag(self._stack[-1]._replace(name=name))
            return
        while (element := self._stack.pop()).name != name:
            self._open_names[element.name] -= 1
        self._open_names[name] -= 1
        self._pass_tag(element)

    def end_block(self) -> None:
        for (cue, candidate_id), parts in self._parts.items():
            if words := "".join(parts).split():
                text = " ".join(words)
                landmarks = self._landmark, min(self._gap_landmark, self._landmark)
                tag_counts = self._text_tags, self._containers, self._furniture
                self._blocks.append(
                    Block(
                        text,
                        len(words),
                        2 * self._link_chars > len(text),
                        cue,
                        *landmarks,
                        *tag_counts,
                    )
                )
                self._doubts.append(candidate_id)
                self._text_tags = self._containers = self._furniture = 0
                self._gap_landmark = self._landmark
        self._parts, self._link_chars = {}, 0

    def without_wrappers(self) -> list[Block]:
        """Return the blocks, clearing the ambiguous cue of any element that wraps most of the candidate content."""
        candidates = [
            (block, candidate_id)
            for block, candidate_id in zip(self._blocks, self._doubts)
            if candidate_id or block.cue == PLAIN
        ]
        top_landmark = max(
            (block.landmark for block, _ in candidates), default=UNMARKED
        )
        word_counts = Counter()
        for block, candidate_id in candidates:
            word_counts[candidate_id] += block.words * (block.landmark == top_landmark)
        wrapper_ids = {
            candidate_id
            for candidate_id, count in word_counts.items()
            if candidate_id and count > _WRAPPER_RATIO_THRESHOLD * word_counts.total()
        }
        blocks_with_ids = zip(self._blocks, self._doubts)
        return [
            block._replace(cue=PLAIN) if candidate_id in wrapper_ids else block
            for block, candidate_id in blocks_with_ids
        ]

    def _in_widget(self, name: str) -> bool:
        return name in _WIDGET_TAGS or (
            self._stack[-1].cue != PLAIN
            and any(map(self._open_names.get, _WIDGET_TAGS))
        )

    def _pass_tag(self, element: _Element) -> None:
        """Count an element's start or end tag. Its parent must be on top of the stack."""
        parent = self._stack[-1]
        if (
            self._parts
            and element.name not in _INLINE_TAGS
            and not self._in_widget(element.name)
        ):
            self.end_block()
        self._gap_landmark = min(self._gap_landmark, parent.landmark)
        if element.name in _INLINE_TAGS or element.name in _TEXT_BLOCK_TAGS:
            self._text_tags += 1
        elif element.cue in BOILERPLATE_CUES:
            self._furniture += 1
        else:
            self._containers += 1
