"""The visible text of web pages, laid out as a browser would show it.

A tree builder supplies the tags that pages leave out and a set of rules
tells what is invisible, simple rules of the page's own style sheet included.
Rendering keeps what layout says: paragraphs are apart, lines break where they
break on the page, list items have their marks and table cells stand in
aligned columns.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from arclake.llm.batches import map_columns
from arclake.sources.tables import load

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never shown.
UNSEEN = set(
    "head script style template noscript title meta link iframe object canvas audio video datalist"
    " defs desc metadata symbol".split()
)
#: Inputs that don't show their value as text.
MUTE_INPUTS = set("hidden password checkbox radio file image range color".split())
#: Blocks with a blank line around them, and blocks that only begin a line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
PLAIN = set(
    "address article aside body caption center dd details dialog div dt figcaption footer form header hgroup html legend"
    " li main menu nav option section summary text thead tbody tfoot tr".split()
)
#: A start tag ends the open elements of the second column, unless one of the
#: third is met first.
ENDS = {
    **{tag: ({"p"}, {"td", "th", "button"}) for tag in (SPACED | PLAIN) - {"tr", "thead", "tbody", "tfoot", "option"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu", "td", "th"}),
    "dt": ({"dt", "dd", "p"}, {"dl", "td", "th"}), "dd": ({"dt", "dd", "p"}, {"dl", "td", "th"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}), "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select"}),
}
#: An end tag doesn't reach beyond these, unless it is theirs.
WALLS = {"td", "th", "table"}
TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: Wider cells are wrapped, but for those of a row's last column.
WIDEST_COLUMN = 60
#: Columns and rows that a cell can span, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

_DISPLAY = re.compile(r"display\s*:\s*([a-z-]+)", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*([a-z]+)", re.I)
_COMMENT = re.compile(r"/\*.*?\*/", re.S)
_NESTED = re.compile(r"@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}")
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_SELECTOR = re.compile(r"[a-z][a-z0-9]*|[.#][\w-]+", re.I)


def style_rules(sheet: str) -> dict[str, str]:
    """What a style sheet says about elements that a single tag, class or id
    selects (``p``, ``.note``, ``#menu``).  Rules for some media only are left
    aside."""
    rules: dict[str, str] = {}
    for selectors, style in _RULE.findall(_NESTED.sub("", _COMMENT.sub("", sheet))):
        for selector in map(str.strip, selectors.split(",")):
            if _SELECTOR.fullmatch(selector):
                rules[selector] = f"{rules.get(selector, '')};{style}"
    return rules


class Element:
    """A node of the page's tree; texts stand as strings among ``children``."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self, rules: dict[str, str], parent: Element, shown: bool) -> bool | None:
        """Whether text in the element is seen, given whether its parent's is;
        None if nothing in the element can be."""
        if self.tag in UNSEEN or "hidden" in self.attributes or self.tag == "dialog" and "open" not in self.attributes:
            return None
        if parent.tag == "details" and "open" not in parent.attributes and self.tag != "summary":
            return None
        names = [self.tag, *(f".{name}" for name in (self.attributes.get("class") or "").split()), f"#{self.attributes.get('id')}"]
        style = ";".join([*(rules[name] for name in names if name in rules), self.attributes.get("style") or ""])
        display, visibility = _DISPLAY.findall(style), _VISIBILITY.findall(style)
        if display and display[-1].lower() == "none":
            return None
        return visibility[-1].lower() not in ("hidden", "collapse") if visibility else shown


class TreeBuilder(HTMLParser):
    """Builds the tree; ``root`` is complete after :meth:`close`."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open, self.count, self.styles = [self.root], Counter(), []

    def handle_starttag(self, tag, attributes):
        if tag in ENDS:
            self._end(*ENDS[tag])
        element = Element(tag, dict(attributes))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._end({tag}, set() if tag in TABLE_PARTS else WALLS)

    def handle_data(self, data):
        (self.styles if self.open[-1].tag == "style" else self.open[-1].children).append(data)

    def close(self):
        if re.match(r"<[!/?a-zA-Z]", self.rawdata):  # a comment or tag that never ends
            self.rawdata = ""
        super().close()

    def _end(self, tags, walls):
        """Close the outermost open element of ``tags`` inside the walls."""
        left = sum(self.count[tag] for tag in tags)
        outermost = None
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if not left or tag in walls:
                break
            if tag in tags:
                left -= 1
                outermost = at
                if len(tags) == 1:
                    break
        if outermost is not None:
            for element in self.open[outermost:]:
                self.count[element.tag] -= 1
            del self.open[outermost:]


class Canvas:
    """Lines of text; ``gap`` is how many line ends stand before the next."""

    def __init__(self):
        self.lines, self.run, self.gap = [], [], 0

    def flush(self) -> None:
        line = " ".join("".join(self.run).split())
        self.run = []
        if line:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * (self.gap - 1)
        self.lines += lines
        self.gap = 1

    def block(self, gap: int) -> None:
        self.flush()
        self.gap = max(self.gap, gap)

    def line_break(self) -> None:
        if self.run and "".join(self.run).strip():
            self.flush()
        else:
            self.run = []
            self.gap += 1


class Renderer:
    """Walks a tree without recursion.  List items and table cells are drawn
    on a canvas of their own and then placed on the one around them."""

    def __init__(self):
        self.canvas, self.around, self.lists, self.tables, self.kept = Canvas(), [], [], [], 0

    def text(self, root: Element, rules: dict[str, str]) -> str:
        todo = [(root, iter(root.children), True)]
        self.enter(root)
        while todo:
            element, children, shown = todo[-1]
            child = next(children, None)
            if child is None:
                todo.pop()
                self.leave(element)
            elif isinstance(child, str):
                if shown and not (element.tag == "details" and "open" not in element.attributes):
                    self.write(child)
            elif (seen := child.visible(rules, element, shown)) is not None:
                self.enter(child)
                if child.tag == "input" and seen and (child.attributes.get("type") or "").lower() not in MUTE_INPUTS:
                    self.write(f" {child.attributes.get('value') or ''} ")
                todo.append((child, iter(child.children), seen))
        self.canvas.flush()
        return "\n".join(self.canvas.lines)

    def write(self, text: str) -> None:
        if not self.kept:
            self.canvas.run.append(text)
            return
        *lines, last = text.split("\n")
        for line in lines:
            self.canvas.add(["".join([*self.canvas.run, line]).rstrip()])
            self.canvas.run = []
        self.canvas.run.append(last)

    def enter(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            self.canvas.line_break()
        elif tag in SPACED:
            self.canvas.block(1 if tag in ("ul", "ol") and self.lists else 2)
        elif tag in PLAIN:
            self.canvas.block(1)
        if tag == "pre":
            self.kept += 1
        elif tag in ("ul", "ol"):
            start = element.attributes.get("start") or ""
            self.lists.append([tag, int(start) if re.fullmatch(r"[0-9]{1,9}", start) else 1])
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
        if self.framed(tag):
            self.around.append(self.canvas)
            self.canvas = Canvas()

    def framed(self, tag: str) -> bool:
        return tag == "li" or tag in ("td", "th") and bool(self.tables)

    def leave(self, element: Element) -> None:
        tag = element.tag
        if tag == "pre":
            if self.canvas.run:
                self.canvas.add(["".join(self.canvas.run).rstrip()])
                self.canvas.run = []
            self.kept -= 1
        if self.framed(tag):
            self.canvas.flush()
            lines, self.canvas = self.canvas.lines, self.around.pop()
            if tag == "li":
                self.item(lines)
            else:
                spans = [_span(element, "colspan", MOST_COLUMNS), _span(element, "rowspan", MOST_ROWS)]
                self.tables[-1][-1].append((lines, *spans))
        if tag in ("ul", "ol"):
            self.canvas.block(1)
            self.lists.pop()
        elif tag == "table":
            self.canvas.flush()
            lines = aligned(in_columns(self.tables.pop()))
            if lines:
                self.canvas.add(lines)
        if tag in SPACED:
            self.canvas.block(1 if tag in ("ul", "ol") and self.lists else 2)
        elif tag in PLAIN:
            self.canvas.block(1)

    def item(self, lines: list[str]) -> None:
        mark = "- "
        if self.lists:
            if self.lists[-1][0] == "ol":
                mark = f"{self.lists[-1][1]}. "
            self.lists[-1][1] += 1
        if lines:
            rest = [" " * len(mark) + line if line else "" for line in lines[1:]]
            self.canvas.add([mark + lines[0], *rest])


def _span(element: Element, name: str, most: int) -> int:
    value = element.attributes.get(name) or ""
    return min(int(value), most) if re.fullmatch(r"[1-9][0-9]{0,8}", value) else 1


def in_columns(rows: list[list[tuple[list[str], int, int]]]) -> list[list[list[str]]]:
    """The cells (lines, columns and rows spanned) where they belong: a place
    that a cell beside or above reaches into is empty."""
    out, taken = [], {}  # columns reached from above, with the rows left
    for row in rows:
        placed: list[list[str]] = []
        below = {column: left - 1 for column, left in taken.items() if left > 1}
        for lines, columns, height in row:
            while len(placed) in taken:
                placed.append([])
            if height > 1:
                below.update(dict.fromkeys(range(len(placed), len(placed) + columns), height - 1))
            placed += [lines, *[[]] * (columns - 1)]
        out.append(placed)
        taken = below
    return out


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The rows' cells (lists of lines) in columns, two spaces apart.  Wide
    cells are wrapped; a word that is wider still sticks out."""
    widths: Counter = Counter()
    wrapped = []
    for row in rows:
        last = max((column for column, cell in enumerate(row) if cell), default=0)
        wrapped.append([
            cell if column == last else [part for line in cell for part in _wrapped(line)] for column, cell in enumerate(row)
        ])
        for column, cell in enumerate(wrapped[-1]):
            widths[column] = max(widths[column], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN), 0)
    out = []
    for row in wrapped:
        for at in range(max(map(len, row), default=0)):
            parts = [(cell[at] if at < len(cell) else "").ljust(widths[column]) for column, cell in enumerate(row)]
            out.append("  ".join(parts).rstrip())
    return out


def _wrapped(line: str) -> list[str]:
    if len(line) <= WIDEST_COLUMN:
        return [line]
    return textwrap.wrap(line, WIDEST_COLUMN, break_long_words=False, break_on_hyphens=False)


def visible_text(html: str | None) -> str:
    """All text that the page shows; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return Renderer().text(builder.root, style_rules("".join(builder.styles)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, text`` for every row of ``page_id, html``.  Null and empty
    pages, and pages that show nothing, have an empty text."""
    return map_columns(
        pages, ["page_id", "html"], {"page_id": "long", "text": "string"},
        lambda: lambda ids, pages: (ids, [visible_text(p) for p in pages]),
    )


def page_texts_job(spark, tables_dir: str) -> DataFrame:
    """Visible text of ``pages``."""
    return page_texts(load(spark, tables_dir, "pages"))
