"""Parse HTML into leaf blocks: runs of text delimited by block-level tags or line breaks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, void elements (no end tag), and elements skipped because their content isn't body text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to the <p> that any block closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 256

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with its nearest block-level ancestor and the index range of the blocks it contains."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    unread: bool = False
    first_block: int = 0
    end_block: int = 0

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``."""
        return self.first_block <= block_index < self.end_block


@dataclass
class Block:
    """Whitespace-normalised text with its block-level tag, enclosing element and link density."""

    text: str
    tag: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("body")]
        self.open_tags = Counter()
        self.blocks: list[Block] = []
        self.pending: list[str] = []
        self.holders: set[Element] = set()
        self.link_chars = 0

    def _container(self) -> Element:
        top = self.stack[-1]
        return top if top.tag in BLOCK_TAGS else top.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            container = self._container()
            element = self.holders.pop() if len(self.holders) == 1 else container
            self.blocks.append(
                Block(
                    text, container.tag, element, min(1.0, self.link_chars / len(text))
                )
            )
        self.pending, self.holders, self.link_chars = [], set(), 0

    def _pop(self) -> Element:
        element = self.stack.pop()
        element.end_block = len(self.blocks)
        self.open_tags[element.tag] -= 1
        return element

    def _close(self, tag: str) -> None:
        while self._pop().tag != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag in BLOCK_TAGS and self.stack[-1].unread == self._container().unread:
            while tag != "br" and (
                (open_tag := self._container().tag) == "p"
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end_block_if_read()
                self._close(open_tag)
            if not is_hidden:
                self._end_block_if_read()
        if tag in VOID_TAGS:
            return
        if len(self.stack) >= MAX_DEPTH:
            self._pop()
        names = (
            " ".join(attributes.get(name) or "" for name in ("id", "class", "role"))
            if attributes
            else ""
        )
        is_skipped = self.stack[-1].unread or is_hidden or tag in SKIPPED_TAGS
        self.stack.append(
            Element(tag, names, self._container(), is_skipped, len(self.blocks))
        )
        self.open_tags[tag] += 1

    def _end_block_if_read(self) -> None:
        if self.pending and not self.stack[-1].unread:
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag in ("p", "br"):
                self._end_block_if_read()
            return
        for element in reversed(self.stack):
            if element.tag == tag:
                break
            if (
                element.tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and not element.unread
            ):
                return
        if tag in BLOCK_TAGS and not element.unread:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unread:
            self.pending.append(data)
            if not data.isspace():
                self.holders.add(self.stack[-1])
                self.link_chars += len(data) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[Block]:
        """Finish parsing and return the blocks, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[A-Za-z!/?]", self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_block()
        while self.stack:
            self._pop()
        return self.blocks


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with character references decoded. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Shorten numeric references: Python rejects integers with thousands of digits, and code points need at most seven.
    parser.feed(
        re.sub(
            r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*",
            r"&#\1",
            html.removeprefix("\N{BYTE ORDER MARK}"),
        )
    )
    return parser.finish()
