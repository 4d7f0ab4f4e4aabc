"""What a board's listing page says: its title links and its number and view cells."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_NO_CONTENT = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A new element of these kinds ends an open one, as authors may leave out the closing tag.
_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "a": ("a",)}
_CUT_TAG = re.compile(r"<[^<>]*\Z")


class ListingPage(HTMLParser):
    """Collects ``links`` as (href, text) and the text of the ``cells`` of each class asked for.

    A title link is an ``a`` directly inside a ``div`` directly inside a ``td``,
    with a closing tag.  References are decoded and inner tags left out; white
    space is stripped at both ends.  A tag that the end of the page cuts off is
    left out.
    """

    def __init__(self, html: str, classes: tuple[str, ...] = ()):
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, dict]] = []
        self._links: list[dict] = []
        self._cells: dict[str, list[dict]] = {c: [] for c in classes}
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self.links = [(x["href"], "".join(x["text"]).strip()) for x in self._links if x["closed"]]
        self.cells = {c: ["".join(x["text"]).strip() for x in found] for c, found in self._cells.items()}

    def _end(self, tags: tuple[str, ...], closed: bool) -> None:
        """Leave the innermost open element of these kinds; one outside the current table is out of reach."""
        for at in range(len(self._open) - 1, -1, -1):
            tag, element = self._open[at]
            if tag in tags:
                element["closed"] = closed
                del self._open[at:]
                return
            if tag == "table":
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NO_CONTENT:
            return
        if tag in _ENDS:
            self._end(_ENDS[tag], closed=False)
        given = dict(reversed(attrs))  # the first of repeated attributes counts
        element = {"text": [], "closed": False}
        if tag == "a" and [t for t, _ in self._open[-2:]] == ["td", "div"]:
            element["href"] = (given["href"] or "") if "href" in given else None
            self._links.append(element)
        if tag == "td":
            for name in (given.get("class") or "").split():
                if name in self._cells:
                    self._cells[name].append(element)
        self._open.append((tag, element))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash of '<a/>' has no meaning

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), closed=True)

    def handle_data(self, data: str) -> None:
        for _, element in self._open:
            element["text"].append(data)
