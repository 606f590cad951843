"""Visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
_OPEN_COMMENT = re.compile(r"<[!?].*", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noframes noembed iframe xmp".split())
_UNSEEN = frozenset("head script style template noscript title iframe noframes noembed object svg math audio video "
                    "canvas datalist select textarea".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote".split())
_BLOCKS = _PARAGRAPHS | frozenset("address article aside body center dd details dialog div dt fieldset figcaption figure "
                                  "footer form header hgroup hr html legend li main menu nav section summary caption".split())
_MOST_SPANNED = 100  # columns or rows of a table that one cell may take

# An opening tag closes the open elements named here, up to the one that bounds the search.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    **dict.fromkeys(_BLOCKS - {"li", "dt", "dd", "body", "html", "caption"}, ({"p"}, {"td", "th", "table", "li", "div"})),
}


class Element:
    """``hidden`` elements take no part with all they hold; ``visible`` holds until a child sets it anew."""

    __slots__ = ("tag", "hidden", "visible", "start", "columns", "rows", "children")

    def __init__(self, tag: str, hidden: bool = False, visible: bool | None = None, start: int = 1, columns: int = 1, rows: int = 1):
        self.tag, self.hidden, self.visible, self.start, self.columns, self.rows = tag, hidden, visible, start, columns, rows
        self.children: list[Element | str] = []


def _opened(tag: str, attributes: str) -> Element:
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    style = found.get("style", "")
    hidden = tag in _UNSEEN or "hidden" in found or bool(_NOT_SHOWN.search(style))
    visibility = _VISIBILITY.findall(style)

    def number(name: str, default: int = 1) -> int:
        value = found.get(name, "")
        return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default

    return Element(tag, hidden, visibility[-1].lower() == "visible" if visibility else None, number("start"),
                   min(max(number("colspan"), 1), _MOST_SPANNED), min(max(number("rowspan"), 1), _MOST_SPANNED))


def build_tree(source: str) -> Element:
    """Elements of a page, with the end tags that authors may leave out."""
    root = Element("html")
    stack, open_count, at = [root], {"html": 1}, 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            open_count[element.tag] -= 1
        del stack[depth:]

    last_end = source.rfind(">")
    while at < len(source):
        # Behind the last '>' there is only text, unless a comment is left open.
        token = (_TOKEN if at <= last_end else _OPEN_COMMENT).search(source, at)
        text = source[at:token.start() if token else len(source)]
        if text:
            stack[-1].children.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        closing, tag = (token[1], (token[2] or "").lower()) if token.re is _TOKEN else ("", "")
        if not tag or tag == "html":
            continue
        if closing:
            if open_count.get(tag):
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
            continue
        closes, bounds = _CLOSES.get(tag, ((), ()))
        if any(open_count.get(x) for x in closes):
            depth, lowest = len(stack) - 1, len(stack)
            while depth and stack[depth].tag not in bounds:
                lowest = depth if stack[depth].tag in closes else lowest
                depth -= 1
            close(lowest)
        element = _opened(tag, token[3])
        stack[-1].children.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(source, at)
            if not element.hidden:
                element.children.append(source[at:end.start() if end else len(source)])
            at = end.start() if end else len(source)
        if tag not in _VOID:
            stack.append(element)
            open_count[tag] = open_count.get(tag, 0) + 1
    return root


class _Flow:
    """Text of a page or of one table cell, as it grows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def feed(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        self.parts.append(self.prefix + text)
        self.breaks, self.space, self.prefix = 0, False, ""

    def words(self, text: str) -> None:
        plain = _SPACE.sub(" ", text)
        self.space |= plain.startswith(" ")
        if body := plain.strip(" "):
            self.write(body)
            self.space = plain.endswith(" ")


class _Cell(NamedTuple):
    text: str
    columns: int
    rows: int


def _placed(rows: list[list[_Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """(column, columns taken, lines) of every cell, beside the cells of earlier rows that reach down."""
    taken: dict[int, int] = {}  # rows that a column is still taken for
    placed = []
    for row in rows:
        column, cells, reaching = 0, [], {}
        for cell in row:
            while taken.get(column):
                column += 1
            cells.append((column, cell.columns, [line for line in cell.text.split("\n") if line.strip()]))
            if cell.rows > 1:
                reaching.update(dict.fromkeys(range(column, column + cell.columns), cell.rows))
            column += cell.columns
        taken = {c: n - 1 for c, n in (taken | reaching).items() if n > 1}
        placed.append(cells)
    return placed


def _aligned(rows: list[list[_Cell]], widest: int) -> list[str]:
    """The lines of a table, cells of a column below each other.

    A cell that stands alone in its row keeps its blank lines.  Lines longer than ``widest``
    are not padded for.
    """
    placed = _placed(rows)
    widths: dict[int, int] = {}
    for spanning in (False, True):
        for column, columns, lines in (cell for cells in placed for cell in cells if (cell[1] > 1) == spanning):
            need = max((len(line) for line in lines if len(line) <= widest), default=0)
            have = sum(widths.get(c, 0) + 2 for c in range(column, column + columns)) - 2
            if need > have:
                last = column + columns - 1
                widths[last] = widths.get(last, 0) + need - max(have, 0)
    starts, at = {}, 0
    for column in range(max((c + n for cells in placed for c, n, _ in cells), default=0)):
        starts[column] = at
        at += widths.get(column, 0) + 2
    out = []
    for row, cells in zip(rows, placed):
        filled = [cell for cell in cells if cell[2]]
        if len(filled) == 1 and filled[0][0] == 0:
            out += next(cell.text for cell in row if cell.text.strip()).split("\n")
            continue
        for i in range(max((len(lines) for _, _, lines in filled), default=0)):
            line = ""
            for column, _, lines in filled:
                if i < len(lines):
                    line = (line + "  " if line else "").ljust(starts[column]) + lines[i]
            out.append(line)
    return out


def render(root: Element, widest: int = 40) -> str:
    """All visible text: paragraphs apart, list items marked, table cells aligned."""
    flows, tables, lists = [_Flow()], [], []
    pre, seen, work = 0, [True], [(root, False)]
    while work:
        node, leaving = work.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if not seen[-1]:
                continue
            if pre:
                flow.write(node) if node.strip("\n") else flow.feed(1)
            else:
                flow.words(node)
            continue
        tag = node.tag
        if node.hidden:
            continue
        if not leaving:
            visible = seen[-1] if node.visible is None else node.visible
            if tag == "br":
                flow.breaks, flow.space = flow.breaks + 1, False
                continue
            if tag in _BLOCKS:
                flow.feed(2 if tag in _PARAGRAPHS and not (tag in ("ul", "ol") and lists) else 1)
            if tag in ("ul", "ol"):
                lists.append([tag, node.start])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                if visible:
                    flow.prefix = "  " * max(len(lists) - 1, 0) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                kind[1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                flows.append(_Flow())
            pre += tag == "pre"
            seen.append(visible)
            work.append((node, True))
            work.extend((child, False) for child in reversed(node.children))
            continue
        pre -= tag == "pre"
        seen.pop()
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            flow.prefix = ""  # an empty item marks nothing that follows
        elif tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(_Cell("".join(flows.pop().parts), node.columns, node.rows))
        elif tag == "table":
            for line in _aligned(tables.pop(), widest):
                if line:
                    flow.write(line)
                flow.feed(1 if line else 2)
        if tag in _BLOCKS:
            flows[-1].feed(2 if tag in _PARAGRAPHS and not (tag in ("ul", "ol") and lists) else 1)
    return "".join(flows[0].parts)


def page_text(source: str | None) -> str | None:
    return None if source is None else render(build_tree(source))


def extract_pages(pages: DataFrame, page_id: str = "page_id", source: str = "html") -> DataFrame:
    """page_id and the visible text of every whole page.

    Hidden elements, scripts, styles and the page's head give no text.  Null stays null;
    broken markup never fails: stray ends are ignored and open elements end with the page.
    """
    def extracted(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], pa.array((page_text(x.as_py()) for x in batch["html"]), pa.string())], ["page_id", "text"])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(source).cast("string").alias("html"))
    return rows.mapInArrow(extracted, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")
