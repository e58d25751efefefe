"""Visible text of web pages, laid out as a browser would show it.

The markup becomes a tree, with the end tags that authors leave out supplied by
rule.  Walking the tree, invisible parts are skipped (by element, attribute or the
page's own style rules), white space collapses, blocks get lines of their own, list
items their marks, and table cells columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.tables import read
from candlewright.llm.words import slices

TAG = re.compile(r"""</?[a-zA-Z](?:[^>"']|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME = re.compile(r"[a-zA-Z][^\s/>]*")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
"""Elements whose content is text up to their end tag."""
UNSEEN = frozenset(
    "head script style template noscript noembed noframes iframe object datalist audio video canvas title "
    "annotation annotation-xml desc defs metadata symbol".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table caption tbody td tfoot th thead tr ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
"""Blocks with an empty line before and after, except lists within lists."""
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "legend", "caption"}
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
"""Start tags that end an open element of the first set, searched up to one of the second."""


NESTED_TABLES = 128
"""Tables deeper within each other are written as plain blocks.  Browsers nest 512 elements, and a table takes four."""
COLUMN_WIDTH = 120
"""A longer cell does not widen its column, as a browser would wrap it; the row's next cell follows it directly."""

COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.S)
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
SELECTOR = re.compile(r"(\*|[a-zA-Z][\w-]*)?((?:[.#][\w-]+)*)")
SCREEN = re.compile(r"(?:@media\s+)?(?:only\s+)?(?:screen|all)?", re.I)
CAPTIONED = frozenset("submit reset button".split())
BLANK_INPUTS = frozenset("hidden checkbox radio range color file password".split())


class Node:
    __slots__ = ("name", "attributes", "children", "display", "visibility")

    def __init__(self, name: str, attributes: dict[str, str]):
        self.name, self.attributes, self.children = name, attributes, []
        self.display = self.visibility = None  # as style sheets and the style attribute say


class StyleSheet:
    """The page's own rules on what is shown: those for elements by name, class and id, without regard to their surroundings."""

    def __init__(self):
        self.rules, self.count = {}, 0

    def add(self, text: str) -> None:
        around, before = [], ""
        for piece in re.split(r"([{}])", COMMENT.sub("", text)):
            if piece == "{":
                around.append(before.rsplit(";", 1)[-1].strip())
            elif piece == "}":
                del around[-1:]
            elif around and not around[-1].startswith("@") and all(SCREEN.fullmatch(a) for a in around[:-1]):
                self._add_rule(around[-1], piece)
            before = piece

    def _add_rule(self, selectors: str, body: str) -> None:
        declarations = [(m[1].lower(), m[2].lower(), bool(m[3])) for m in DECLARATION.finditer(body)]
        for selector in selectors.split(",") if declarations else ():
            match = SELECTOR.fullmatch(selector.strip())
            if match and match[0]:
                parts = re.findall(r"[.#][\w-]+", match[2])
                rank = (sum(p[0] == "#" for p in parts), sum(p[0] == "." for p in parts), match[1] not in (None, "*"))
                parts += [match[1].lower()] if match[1] else []
                self.count += 1
                self.rules.setdefault(parts[0], []).append((set(parts), rank, self.count, declarations))

    def apply(self, node: Node) -> None:
        """Set what the winning declarations say: important ones first, then the element's own, then the most specific."""
        own = node.attributes.get("style")
        found = [(bool(m[3]), (2**30,), 0, m[1].lower(), m[2].lower()) for m in DECLARATION.finditer(own)] if own else []
        if self.rules:
            names = {"*", node.name, *("." + c for c in node.attributes.get("class", "").split()), "#" + node.attributes.get("id", "")}
            for name in names & self.rules.keys():
                for parts, rank, order, declarations in self.rules[name]:
                    if parts <= names:
                        found += [(important, rank, order, key, value) for key, value, important in declarations]
        for *_, key, value in sorted(found, key=lambda f: f[:3]):
            setattr(node, key, value)


def _elements(root: Node, skipped: Iterable[str] = ()) -> Iterator[Node]:
    todo = [root]
    while todo:
        node = todo.pop()
        yield node
        todo += [c for c in reversed(node.children) if isinstance(c, Node) and c.name not in skipped]


def style(root: Node) -> Node:
    """Apply the page's own style sheets and style attributes to its elements."""
    sheet = StyleSheet()
    for node in _elements(root, ("noscript", "template")):
        if node.name == "style" and SCREEN.fullmatch(node.attributes.get("media", "").strip()):
            sheet.add("".join(node.children))
    for node in _elements(root):
        sheet.apply(node)
    return root


def parse(page: str) -> Node:
    """The page as a tree of elements and strings."""
    root = Node("html", {})
    open_, names_open, at, quotes = [root], Counter(["html"]), 0, True

    def close(names: Iterable[str], limits: Iterable[str]) -> None:
        """End the innermost open element of these names, unless one of the limits stands in between."""
        if any(names_open[n] for n in names):
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].name in names:
                    names_open.subtract(n.name for n in open_[i:])
                    del open_[i:]
                if i == len(open_) or open_[i].name in limits:
                    return

    while at < len(page):
        start = page.find("<", at)
        kind = page[start + 1 : start + 2] if start >= 0 else ""
        if kind == "/" and not page[start + 2 : start + 3].isalpha():
            kind = "?"
        if start < 0 or not (kind.isascii() and kind.isalpha() or kind in ("/", "!", "?")):
            end = start + 1 or len(page)
            open_[-1].children.append(page[at:end])
            at = end
            continue
        if start > at:
            open_[-1].children.append(page[at:start])
        tag = TAG.match(page, start) if quotes and kind not in "!?" else None
        quotes = quotes and (tag is not None or kind in "!?")  # a quote without end: from here on tags end at the first >
        ending = "-->" if page.startswith("<!--", start) else ">"
        end = tag.end() if tag else page.find(ending, start) + len(ending)
        if end < len(ending) or end <= start:
            if kind not in "!?":
                open_[-1].children.append(page[start:])
            break
        text, at = page[start:end], end
        if kind in "!?":
            continue
        name = NAME.search(text)
        name, rest = name[0].lower(), text[name.end() : -1]
        if text[1] == "/":
            if name == "p" and not names_open["p"]:
                open_[-1].children.append(Node("p", {}))
            close({name}, {"table"} if name not in ("table", "body", "html") and name not in CLOSED_BY else set())
            continue
        if name in ("html", "body"):
            close({"head"}, set())
            open_[-1].attributes.update(_attributes(rest) if open_[-1] is root else {})
            continue
        if name in ENDS_PARAGRAPH:
            close({"p"}, {"table", "td", "th", "li", "button"})
        if name in CLOSED_BY:
            ends, limits = CLOSED_BY[name]
            if name == "tr":
                close({"td", "th"}, {"table", "tr"})
            close(ends, limits)
        node = Node(name, _attributes(rest))
        open_[-1].children.append(node)
        if text.endswith("/>") and (name in ("svg", "math") or names_open["svg"] or names_open["math"]):
            continue  # only drawings and formulas have elements that end themselves
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            node.children.append(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID:
            open_.append(node)
            names_open[name] += 1
    return root


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)} if text.strip(" /") else {}


def hidden(node: Node) -> bool:
    """Whether the element and all within it take no part in the page."""
    if node.name in UNSEEN or node.display == "none" or node.name == "input" and node.attributes.get("type", "").lower() == "hidden":
        return True
    return node.display is None and ("hidden" in node.attributes or node.name == "dialog" and "open" not in node.attributes)


def visible(node: Node, around: bool) -> bool:
    """Whether the element's own text can be seen: as around it, unless it says otherwise."""
    return around if node.visibility in (None, "inherit") else node.visibility == "visible"


def caption(node: Node) -> str:
    """What an input field shows: its button's caption, its value, or the hint in an empty field."""
    kind = node.attributes.get("type", "text").lower()
    if kind == "image":
        return node.attributes.get("alt", "")
    if kind in BLANK_INPUTS:
        return node.attributes.get("placeholder", "") if kind == "password" else ""
    return node.attributes.get("value", "") or ("" if kind in CAPTIONED else node.attributes.get("placeholder", ""))


def whole(text: str | None, default: int) -> int:
    """The number at the start of an attribute, as browsers read it."""
    match = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(match[1]) if match else default


def item_numbers(list_: Node) -> Iterator[int]:
    """The numbers of an ordered list's items."""
    items = [c for c in list_.children if isinstance(c, Node) and c.name == "li" and not hidden(c)]
    step = -1 if "reversed" in list_.attributes else 1
    number = whole(list_.attributes.get("start"), len(items) if step < 0 else 1)
    for item in items:
        number = whole(item.attributes.get("value"), number)
        yield number
        number += step


def shown_options(select: Node) -> list[Node]:
    """The chosen options; of a menu without a choice the first one that can be chosen."""
    options, todo = [], list(reversed(select.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Node) and not hidden(node):
            if node.name == "option":
                options.append(node)
            else:
                todo += reversed(node.children)
    chosen = [o for o in options if "selected" in o.attributes]
    if "multiple" in select.attributes:
        return chosen
    return chosen[-1:] or [o for o in options if "disabled" not in o.attributes][:1]


class Canvas:
    """Lines of text in the making: collapses white space and keeps count of the line breaks owed."""

    def __init__(self, depth: int = 0):
        self.parts, self.owed, self.space, self.empty, self.depth = [], 0, False, True, depth
        self.blocks = False  # whether any block was drawn

    def write(self, text: str) -> None:
        """Text in which runs of white space count as one space."""
        words = SPACE.sub(" ", text)
        if words.strip(" "):
            self.put(words.strip(" "), self.space or words[0] == " ")
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def put(self, text: str, apart: bool = False) -> None:
        if self.owed and not self.empty:
            self.parts.append("\n" * (self.owed - self.parts[-1].endswith("\n")))  # preformatted text may end its own line
        elif apart and not self.empty and not self.owed:
            self.parts.append(" ")
        self.parts.append(text)
        self.owed, self.space, self.empty = 0, False, False

    def lines(self, n: int) -> None:
        """At least n line breaks before what comes next."""
        self.owed, self.space = max(self.owed, n), False

    def text(self) -> str:
        return "".join(self.parts)


def _rows(table: Node, seen: bool) -> Iterator[tuple[Node, bool, Node]]:
    """The rows, whether they can be seen, and the group that they belong to."""
    todo = [(n, seen, table) for n in reversed(table.children)]
    while todo:
        node, seen, group = todo.pop()
        if isinstance(node, Node) and not hidden(node):
            seen = visible(node, seen)
            if node.name == "tr":
                yield node, seen, group
            elif node.name in ("thead", "tbody", "tfoot"):
                todo += [(n, seen, node) for n in reversed(node.children)]


def _draw_table(table: Node, canvas: Canvas, pre: bool, seen: bool) -> None:
    """Captions, then the rows with the cells of a column starting at the same place.

    Cells can span columns and rows.  Lines within a cell stay beside those of its
    neighbours.  A cell with several blocks, as in tables used for layout, is
    written in full below the row's other cells.
    """
    loose = [n for n in table.children if not isinstance(n, Node) or n.name not in ("thead", "tbody", "tfoot", "tr", "colgroup", "col")]
    draw(loose, canvas, seen=seen)
    rows, taken, widths, last_group = [], {}, {}, None  # taken: for columns that cells above reach into, the first row that is free again
    for number, (row, row_seen, group) in enumerate(_rows(table, seen)):
        if group is not last_group:  # cells end with their group of rows
            taken, last_group = {}, group
        cells, below, column = [], [], 0
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Node) and hidden(cell):
                continue
            own, is_cell = Canvas(canvas.depth + 1), isinstance(cell, Node) and cell.name in ("td", "th")
            draw(cell.children if is_cell else [cell], own, pre, visible(cell, row_seen) if is_cell else row_seen)
            while taken.get(column, 0) > number:
                column += 1
            across = min(max(whole(cell.attributes.get("colspan"), 1), 1), 1000) if is_cell else 1
            down = whole(cell.attributes.get("rowspan"), 1) if is_cell else 1
            if down == 0 or down > 1:
                taken.update(dict.fromkeys(range(column, column + across), number + down if down else 2**31))
            text = own.text()
            if own.blocks and "\n" in text:
                below.append(text)
            elif text:
                lines = text.split("\n")
                cells.append((column, lines))
                if across == 1:
                    widths[column] = max(widths.get(column, 0), min(max(map(len, lines)), COLUMN_WIDTH))
            column += across
        rows.append((cells, below))
    starts, at = {}, 0
    for column in sorted(widths.keys() | {c for cells, _ in rows for c, _ in cells}):
        starts[column] = at
        at += widths.get(column, 0) + 2
    for cells, below in rows:
        lines = [""] * max((len(lines) for _, lines in cells), default=0)
        for column, own_lines in cells:
            for i, text in enumerate(own_lines):
                if text:
                    lines[i] = (lines[i] and lines[i] + "  ").ljust(starts[column]) + text
        for part in ["\n".join(lines), *below]:
            if part:
                canvas.lines(1)
                canvas.put(part)


def draw(nodes: list, canvas: Canvas, pre: bool = False, seen: bool = True) -> None:
    """Write the visible text of nodes and all below them, in order; no recursion but into table cells."""
    # a node with the lists around it, its mark, whether white space counts and whether it can be seen; or line breaks owed after a block
    todo = [(n, 0, None, pre, seen) for n in reversed(nodes)]
    while todo:
        node, depth, mark, pre, seen = todo.pop()
        if isinstance(node, int):
            canvas.lines(node)
        elif isinstance(node, str):
            if not seen:
                canvas.write(" ")
            elif not pre:
                canvas.write(html.unescape(node))
            elif node:
                canvas.put(html.unescape(node), canvas.space)
        elif hidden(node):
            continue
        elif node.name == "br":
            canvas.put("\n") if pre else canvas.lines(min(canvas.owed + 1, 2))
        elif node.name in ("img", "input"):
            if visible(node, seen):
                canvas.write(node.attributes.get("alt", "") if node.name == "img" else f" {caption(node)} ")
        elif node.name == "select":
            seen = visible(node, seen)
            for option in reversed(shown_options(node)):
                todo += [(" ", 0, None, False, seen), (option, 0, None, False, seen), (" ", 0, None, False, seen)]
        else:
            seen = visible(node, seen)
            block = node.name in BLOCKS or node.name == "text"  # a label in a drawing has a place of its own
            gap = 2 if node.name in SPACED and not (depth and node.name in ("ul", "ol")) else 1
            if block:
                canvas.blocks = True
                canvas.lines(gap)
                todo.append((gap, 0, None, pre, seen))
            if node.name == "table" and canvas.depth < NESTED_TABLES:
                _draw_table(node, canvas, pre, seen)
                continue
            if node.name == "li" and seen:
                canvas.put("  " * max(depth - 1, 0) + (mark or "*"))
                canvas.space = True
            inner = depth + (node.name in ("ul", "ol", "menu", "dir"))
            below, children = [], node.children
            if node.name == "details" and "open" not in node.attributes:
                children = [c for c in children if isinstance(c, Node) and c.name == "summary"][:1]
            if node.name in ("pre", "textarea"):
                pre = True
                if children and isinstance(children[0], str):
                    children = [re.sub(r"^\r?\n", "", children[0]), *children[1:]]
            numbers = item_numbers(node) if node.name == "ol" else None
            for child in children:
                item = numbers and isinstance(child, Node) and child.name == "li" and not hidden(child)
                below.append((child, inner, f"{next(numbers)}." if item else None, pre, seen))
            todo += reversed(below)


def visible_text(page: str | None) -> str:
    canvas = Canvas()
    draw([style(parse(page))] if page else [], canvas)
    return canvas.text()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [visible_text(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Visible text of every page row: page_id, url, text.  Null, empty and wholly invisible pages give empty text."""
    pages = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), pages["html"].cast("string").alias("html"))
    return pages.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page of the table ``pages``."""
    return extract_text(read(spark, tables_dir, "pages"))
