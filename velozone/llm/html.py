"""Visible text of web pages, laid out as a text browser would.

The markup is read into nested elements with the end tags that HTML lets
authors leave out.  An element is rendered when it closes: hidden ones vanish,
blocks start on lines of their own, list items get their marks, and table
cells are padded so that columns line up.  Tables that only arrange parts of the
page are read cell by cell.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+(?=>)|[^>]*+)>|<[!?/][^>]*+>?""", re.S)
_HIDING = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|(?:^|\s)type\s*=\s*["']?hidden\b|style\s*=\s*["'][^"']*?(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I)
_START = re.compile(r"""(?:^|\s)start\s*=\s*["']?(-?\d{1,9})""", re.I)
_SPAN = re.compile(r"""(?:^|\s)(col|row)span\s*=\s*["']?(\d{1,5})""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that browsers do not show.
INVISIBLE = set("head script style template noscript iframe noembed noframes object audio video canvas svg datalist title".split())
#: Start tags that leave an open head open.
IN_HEAD = set("html head base basefont bgsound link meta title style script noscript template noframes".split())
#: Blocks, with the empty lines around them.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dl dt fieldset figcaption footer form "
                       "header hgroup html legend li main nav optgroup option search section summary tbody td tfoot th thead tr caption".split(), 0)
BLOCKS |= dict.fromkeys("blockquote figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
_CLOSE_P = set(BLOCKS) - set("body html td th tr tbody thead tfoot caption li dd dt option optgroup legend summary".split())
#: An opening tag ends these open elements, unless one of the others lies between.
IMPLIED = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tr": ("tr td th caption", "table"), "tbody": ("tbody thead tfoot tr td th caption", "table"),
    "thead": ("tbody thead tfoot tr td th caption", "table"), "tfoot": ("tbody thead tfoot tr td th caption", "table"), "body": ("head", ""),
}
IMPLIED = {tag: (set(ends.split()), set(bounds.split())) for tag, (ends, bounds) in IMPLIED.items()}
_P = ({"p"}, set("button td th caption table li dd dt div object".split()))
_SCOPE = {"td": {"table"}, "th": {"table"}, "tr": {"table"}, "li": {"ul", "ol", "menu"}, "p": _P[1]}
_BREAK = object()
#: Elements nested deeper than this end where the next one begins, as in browsers; all text stays.
_MAX_DEPTH = 512


class _Block:
    """Finished lines, and the empty lines wanted around them."""

    __slots__ = ("margin", "text", "cells", "inline", "parts", "span")

    def __init__(self, text: str, margin: int = 0, cells: list[_Block] | None = None, inline: bool = False,
                 parts: list[_Block] | None = None, span: tuple[int, int] = (1, 1)):
        self.text, self.margin, self.inline = text, margin, inline
        self.cells = cells  # of a table row
        self.parts, self.span = parts or [self], span  # of a cell: its blocks, and how many columns and rows it takes


class _Element:
    __slots__ = ("tag", "hidden", "content", "number", "span")

    def __init__(self, tag: str, hidden: bool, number: int = 1, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.content, self.number, self.span = tag, hidden, [], number, span


def _blocks(content: list, preformatted: bool) -> list[_Block]:
    """Content with every stretch of inline text made a block."""
    out, line = [], []
    for item in [*content, None]:
        if isinstance(item, str):
            line.append(item)
        elif item is _BREAK:
            line.append("\n" if preformatted else "\0")
        else:
            text = "".join(line)
            if preformatted:
                text = text.removeprefix("\n").rstrip()
            else:
                text = "\n".join(_SPACE.sub(" ", x).strip(" ") for x in text.split("\0")).strip("\n")
            if text.strip():
                out.append(_Block(text, inline=not preformatted))
            line = []
            if item is not None:
                out.append(item)
    return out


def _indent(text: str, by: int) -> str:
    """``text`` with all lines but the first moved to the right."""
    return re.sub(r"\n(?=[^\n])", "\n" + " " * by, text)


def _join(blocks: list[_Block]) -> str:
    parts, margin = [], 0
    for block in blocks:
        if parts:
            parts.append("\n\n" if max(margin, block.margin) else "\n")
        parts.append(block.text)
        margin = block.margin
    return "".join(parts)


def _place(rows: list[list[_Block]]) -> list[list[tuple[int, _Block]]]:
    """Each row's cells with their columns, past the cells that reach down from rows above."""
    out, taken = [], {}
    for row in rows:
        column, placed, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row:
            while column in taken:
                column += 1
            placed.append((column, cell))
            if cell.span[1] > 1:
                below.update(dict.fromkeys(range(column, column + cell.span[0]), cell.span[1] - 1))
            column += cell.span[0]
        out.append(placed)
        taken = below
    return out


def _table(rows: list[list[_Block]]) -> list[_Block]:
    """Rows with their cells in columns two spaces apart; a cell's line breaks become spaces.

    Where a cell holds several blocks, the row only arranges parts of the page:
    its cells follow each other as blocks.
    """
    out: list[_Block] = []
    placed = [(row, any(len(c.parts) > 1 or not c.parts[0].inline and "\n" in c.text for _, c in row)) for row in _place(rows)]
    columns = sorted({column for row, arranges in placed if not arranges for column, _ in row})
    widths, wide = dict.fromkeys(columns, 0), []
    lines = [None if arranges else [(column, " ".join(cell.text.split()), cell.span[0]) for column, cell in row] for row, arranges in placed]
    for line in filter(None, lines):
        for column, text, span in line[:-1]:  # nothing follows a row's last cell
            if span == 1:
                widths[column] = max(widths[column], len(text))
            else:
                wide.append((column, text, span))
    for column, text, span in wide:
        own = columns[bisect_left(columns, column):bisect_left(columns, column + span)]
        widths[own[-1]] += max(0, len(text) - sum(widths[c] + 2 for c in own) + 2)
    start = dict(zip(columns, accumulate([widths[c] + 2 for c in columns], initial=0)))
    for (row, _), line in zip(placed, lines):
        if line is None:
            out += [part for _, cell in row for part in cell.parts if part.text]
        else:
            text = ""
            for column, cell, _ in line:
                text = text.ljust(start[column]) + cell
            out.append(_Block(text.rstrip()))
    return out


def _close(element: _Element, parent: _Element) -> None:
    """Render an element into its parent."""
    tag = element.tag
    if element.hidden:
        return
    if tag not in BLOCKS:
        parent.content += element.content
        return
    blocks = _blocks(element.content, tag == "pre")
    margin = BLOCKS[tag]
    if tag in ("td", "th"):
        parent.content.append(_Block(_join(blocks), cells=[], parts=blocks, span=element.span))
    elif tag == "tr":
        if any(b.text for b in blocks):
            parent.content.append(_Block("  ".join(b.text for b in blocks), cells=blocks))
    elif tag in ("table", "tbody", "thead", "tfoot"):
        if tag != "table":
            parent.content += blocks
            return
        done, rows = [], []
        for block in [*blocks, None]:
            if block is not None and block.cells:
                rows.append(block.cells)
                continue
            if rows:
                done += _table(rows)
                rows = []
            if block is not None and block.text:
                done.append(block)
        if done:
            parent.content.append(_Block(_join(done), 1))
    elif blocks:
        if tag == "li":
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            parent.content.append(_Block(mark + _indent(_join([_Block(b.text) for b in blocks]), len(mark))))
        elif tag in ("ul", "ol", "menu", "blockquote", "dd"):
            text = _join(blocks)
            parent.content.append(_Block("  " + _indent(text, 2) if tag in ("blockquote", "dd") else text, margin))
        else:  # keep the blocks apart: an outer block adds no lines, only space at its ends
            blocks[0].margin, blocks[-1].margin = max(margin, blocks[0].margin), max(margin, blocks[-1].margin)
            parent.content += blocks


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees.

    A head without an end tag ends at the first text or tag that does not belong
    in one.  A tag whose quotes do not match ends at its first ``>``; one that never
    ends is text, but a comment or end tag that never ends hides what follows.
    """
    html = html or ""
    last = html.rfind(">") + 1  # no tag ends beyond it
    stack, at = [_Element("#page", False)], 0

    def end(tags: set[str], bounds: set[str], all_: bool = False) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    element = stack.pop()
                    _close(element, stack[-1])
                if not all_:
                    return
            elif stack[depth].tag in bounds:
                return

    def leave_head(text: str) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f\0"):
            end({"head"}, set(), all_=True)

    while match := _MARKUP.search(html, at, last):
        leave_head(html[at:match.start()])
        if match.start() > at and not stack[-1].hidden:
            stack[-1].content.append(unescape(html[at:match.start()]).replace("\0", ""))
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(html)
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br":
                stack[-1].content.append(_BREAK)
            else:
                end({tag}, _SCOPE.get(tag, set()))
            continue
        if tag not in IN_HEAD:
            leave_head(tag)
        if tag in _CLOSE_P:
            end(*_P)
        if tag in IMPLIED:
            end(*IMPLIED[tag], all_=True)
        hidden = stack[-1].hidden or tag in INVISIBLE or bool(attributes and _HIDING.search(attributes))
        if tag in VOID:
            if tag == "br" and not hidden:
                stack[-1].content.append(_BREAK)
            elif tag == "hr" and not hidden:
                stack[-1].content.append(_Block("---", 1))
            continue
        if len(stack) > _MAX_DEPTH and stack[-1].hidden == stack[-2].hidden:
            element = stack.pop()
            _close(element, stack[-1])
        start = _START.search(attributes) if tag == "ol" else None
        span = {k.lower(): min(int(n), 1000) or 1 for k, n in _SPAN.findall(attributes)} if tag in ("td", "th") else {}
        stack.append(_Element(tag, hidden, int(start[1]) if start else 1, (span.get("col", 1), span.get("row", 1))))
        if tag in RAW:  # no markup inside
            close = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            if not hidden:
                stack[-1].content.append(unescape(html[at:close.start() if close else None]))
            _close(stack.pop(), stack[-1])
            at = close.end() if close else len(html)
    rest = re.split("<[!?/]", html[at:], maxsplit=1)[0]
    leave_head(rest)
    if not stack[-1].hidden:
        stack[-1].content.append(unescape(rest).replace("\0", ""))
    while len(stack) > 1:
        element = stack.pop()
        _close(element, stack[-1])
    return _join(_blocks(stack[0].content, False))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the html replaced by its visible text, in a last column ``text_col``.

    A null page gives a null text, one without visible text an empty one.  An
    input column named ``text_col`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                text = [None if page is None else visible_text(page) for page in rows.column(html_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in rest], pa.array(text, pa.string())], [*rest, text_col])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*rest).schema)
    return pages.select(*rest, html_col).mapInArrow(render, f"{schema}`{text_col}` string")
