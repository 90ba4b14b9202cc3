"""Text blocks of an HTML page in page order, with the elements that hold them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown.
HIDDEN = frozenset("head title script style template noscript svg iframe object canvas".split())
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())

_TOKEN = re.compile(r"[^\W_]+")


@dataclass
class Block:
    """``path``: tag names and the parts of classes, ids and roles of all elements around ``text``."""

    text: str
    path: frozenset[str]
    linked: float


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.pieces: list[str] = []
        self.linked = self.hidden = self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            path = next((p for tag, p in reversed(self.open) if tag not in INLINE), frozenset())
            self.blocks.append(Block(text, path, self.linked / max(1, sum(map(len, self.pieces)))))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            held = [t for t, _ in self.open]
            if tag not in VOID and "p" in held:  # a paragraph ends where a block starts
                self._close(len(held) - 1 - held[::-1].index("p"))
            elif tag == "li" and held[-1:] == ["li"]:
                self._close(len(held) - 1)
        if tag in VOID:
            return
        if tag == "body":
            self.hidden = 0
        own = {tag}
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                own.update(_TOKEN.findall(value.lower()))
        self.open.append((tag, (self.open[-1][1] if self.open else frozenset()) | own))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden = max(0, self.hidden - (tag in HIDDEN))
            self.links -= tag == "a"
        del self.open[at:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of a page; white space within a block is one space.  A null page has none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
