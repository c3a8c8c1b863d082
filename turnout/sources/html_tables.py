"""Saved web pages -> the tables they contain, in long form, as a distributed job.

Each page is parsed inside a Python task (``mapInArrow``) with the standard
library's HTML parser; everything after that (choosing the schedule table,
profiling, cleaning) is plain DataFrame work.  The parser follows the usual
conventions of table readers:

* header cells come from ``<thead>`` or, without one, from the leading rows made
  only of ``<th>`` cells; several header rows give tuple-like names, so they
  never equal a plain column name;
* ``colspan`` and ``rowspan`` are expanded, nested markup is flattened to text
  (a nested table's text also belongs to the enclosing cell, and the nested
  table is reported as a table of its own);
* tables or cells hidden with ``display:none`` and commented-out markup are
  skipped; omitted ``</td>``, ``</th>`` and ``</tr>`` tags are closed implicitly;
* cell text has runs of line breaks or of two or more spaces collapsed to one
  space and is trimmed; an empty cell is null.

Output, one row per body row of every table: ``page_id``, ``table_index``
(0-based, document order), ``row_index`` (0-based), ``headers`` and ``cells``.
A table with headers but no body rows yields one row with null ``row_index``
and ``cells``, so later steps still see it.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from collections.abc import Sequence
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_index", T.IntegerType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_SPACE_RUNS = re.compile(r"[\r\n]+|\s{2,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}


# A hidden element whose end tag is left out ends where one of these begins or ends.
_GROUPS = {"thead", "tbody", "tfoot"}
_ENDS_CELL = ({"td", "th", "tr", *_GROUPS}, {"td", "th", "tr", *_GROUPS, "table"})
_ENDS_ROW = ({"tr", *_GROUPS}, {*_GROUPS, "table"})
_ENDS_GROUP = (_GROUPS, {"table"})
_IMPLIED_ENDS = {"td": _ENDS_CELL, "th": _ENDS_CELL, "tr": _ENDS_ROW, "table": (set(), set()),
                 **dict.fromkeys(_GROUPS, _ENDS_GROUP)}


# Text up to a common tag in its plainest form, which is most of a page.
_PLAIN = re.compile(r'([^<]*+)<(?:/(table|thead|tbody|tfoot|tr|th|td|a|b|i|div|span|p|li|ul)'
                    r'|(table|thead|tbody|tfoot|tr|th|td|a|b|i|div|span|p|li|ul)((?: [a-z]+="[^"<>&]*")*))>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z]+)="([^"]*)"')

_MOST_SPANNED = 65_534  # columns or rows; a cell that claims more would only fill the task's memory


def _span(attrs: dict, name: str) -> int:
    try:
        return min(max(1, int(str(attrs.get(name, "1")).strip() or 1)), _MOST_SPANNED)
    except ValueError:
        return 1


class _Table:
    __slots__ = ("rows", "row", "cell", "section")

    def __init__(self):
        self.rows: list[tuple[str | None, list]] = []
        self.row: list | None = None
        self.cell: dict | None = None
        self.section: str | None = None

    def close_cell(self):
        if self.cell is not None:
            self.row.append(self.cell)
            self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
            self.row = None

    def open_row(self):
        self.close_row()
        self.row = []


class TableCollector(HTMLParser):
    """Collects every visible ``<table>`` of one document as raw rows of cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self._skip_tag: str | None = None
        self._skip_depth = 0
        self._skip_tables = 0  # open tables within the hidden element

    def read(self, html: str) -> None:
        """Read a whole document.

        Plain tags go straight to their handlers, as the standard parser takes several times as long
        for them.  It gets everything else, and what follows until nothing is left open in it.
        """
        at = 0
        while at < len(html):
            while plain := _PLAIN.match(html, at):
                text, end, start, attrs = plain.groups()
                if text:
                    self.handle_data(unescape(text))
                if end:
                    self.handle_endtag(end)
                else:
                    self.handle_starttag(start, _PLAIN_ATTRIBUTE.findall(attrs) if attrs else ())
                at = plain.end()
            length = 1  # doubled each time, as the parser starts again at what is open
            while at < len(html):
                tag = html.find("<", at)
                to = html.find(">", max(tag, at + length - 1)) + 1 if tag >= 0 else 0
                to = to or len(html)
                self.feed(html[at:to])
                at, length = to, 2 * length
                if not self.rawdata and self.cdata_elem is None:
                    break
        self.close()

    def _ends_skip(self, tag: str, is_end: bool) -> bool:
        """Whether ``tag`` closes the hidden element without being its end tag."""
        if self._skip_tables or not self.stack:
            return False
        if self._skip_tag not in _IMPLIED_ENDS and self.stack[-1].cell is None:
            return False
        return tag in _IMPLIED_ENDS.get(self._skip_tag, _ENDS_CELL)[is_end]

    def handle_starttag(self, tag, attrs):
        if self._skip_tag is not None and self._ends_skip(tag, is_end=False):
            self._skip_tag = None
        if self._skip_tag is not None:
            self._skip_depth += tag == self._skip_tag
            self._skip_tables += tag == "table" and self._skip_tag != "table"
            return
        a = dict(attrs)
        if a and tag not in _VOID and _HIDDEN_STYLE.search(a.get("style") or ""):
            if self.stack and tag in ("td", "th"):
                self.stack[-1].close_cell()
            elif self.stack and tag in _IMPLIED_ENDS and tag != "table":
                self.stack[-1].close_row()
            self._skip_tag, self._skip_depth, self._skip_tables = tag, 1, 0
            return
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self.stack.append(t)
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = tag
        elif tag == "tr":
            t.open_row()
        elif tag in ("td", "th"):
            t.close_cell()
            if t.row is None:
                t.open_row()
            t.cell = {"text": [], "th": tag == "th",
                      "colspan": _span(a, "colspan") if a else 1, "rowspan": _span(a, "rowspan") if a else 1}

    def handle_endtag(self, tag):
        if self._skip_tag is not None:
            if tag != self._skip_tag and self._ends_skip(tag, is_end=True):
                self._skip_tag = None
            else:
                self._skip_depth -= tag == self._skip_tag
                self._skip_tables -= tag == "table" and self._skip_tag != "table"
                if not self._skip_depth:
                    self._skip_tag = None
                return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in ("td", "th"):
            t.close_cell()
        elif tag == "tr":
            t.close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = None
        elif tag == "table":
            t.close_row()
            self.stack.pop()

    def handle_data(self, data):
        if self._skip_tag is not None:
            return
        for t in self.stack:
            if t.cell is not None:
                t.cell["text"].append(data)


def _clean_text(parts: list[str]) -> str | None:
    text = _SPACE_RUNS.sub(" ", "".join(parts)).strip()
    return text or None


def _expand(rows: list[list[dict]]) -> list[list[str | None]]:
    """Expand colspan and rowspan into a grid of cell texts; a gap before a spanned column is null."""
    out: list[list[str | None]] = []
    pending: dict[int, tuple[str | None, int]] = {}  # column -> (text, rows still to fill)
    for row in rows:
        cells: list[str | None] = []
        col = 0
        queue = deque(row)
        while queue or max(pending, default=-1) >= col:
            if col in pending:
                text, left = pending.pop(col)
                cells.append(text)
                if left > 1:
                    pending[col] = (text, left - 1)
                col += 1
                continue
            if not queue:
                cells.append(None)
                col += 1
                continue
            cell = queue.popleft()
            text = _clean_text(cell["text"])
            for _ in range(cell["colspan"]):
                if cell["rowspan"] > 1:
                    pending[col] = (text, cell["rowspan"] - 1)
                cells.append(text)
                col += 1
        out.append(cells)
    return out


def parse_tables(html: str) -> list[tuple[list[str], list[list[str | None]]]]:
    """Every visible table of ``html`` as (header names, body rows)."""
    parser = TableCollector()
    parser.read(html)
    for t in parser.stack:
        t.close_row()
    result = []
    for t in parser.tables:
        head = [cells for section, cells in t.rows if section == "thead"]
        body = [cells for section, cells in t.rows if section != "thead"]
        if not head:
            while body and body[0] and all(c["th"] for c in body[0]):
                head.append(body.pop(0))
        head_grid, body_grid = _expand(head), _expand(body)
        width = max([len(r) for r in head_grid + body_grid] or [0])
        if len(head_grid) == 1:
            names = [h if h is not None else f"Unnamed: {i}" for i, h in enumerate(head_grid[0])]
        elif len(head_grid) > 1:
            names = [str(tuple(r[i] if i < len(r) else None for r in head_grid))
                     for i in range(width)]
        else:
            names = [str(i) for i in range(width)]
        names += [f"Unnamed: {i}" for i in range(len(names), width)]
        rows = [r + [None] * (width - len(r)) for r in body_grid]
        result.append((names, rows))
    return result


# Output rows per Arrow batch handed back to Spark, so that a batch of large
# pages never turns into one huge output batch.
OUTPUT_ROWS_PER_BATCH = 4096


def _extract_batches(id_col: str, html_col: str, required: frozenset[str], carry: list[str],
                     carried: list[pa.Field]):
    out_schema = pa.schema([
        ("page_id", pa.int64()), ("table_index", pa.int32()), ("row_index", pa.int32()),
        ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string())),
        *([("chosen", pa.int32())] if required else []), *carried,
    ])

    def batch_of(rows):
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, out_schema, strict=True)],
                               schema=out_schema)

    def run(batches):
        rows = []
        for batch in batches:
            columns = [batch.column(c) for c in (id_col, html_col, *carry)]
            # Only one page at a time becomes Python text, which takes up to four times its stored size.
            for page_id, html, *own in (tuple(v.as_py() for v in page) for page in zip(*columns, strict=True)):
                tables = parse_tables(html) if html is not None else []
                if required:
                    own = [next((i for i, (names, _) in enumerate(tables) if required.issubset(names)),
                                None), *own]
                for t_index, (names, body) in enumerate(tables):
                    for r_index, cells in enumerate(body or [None]):
                        rows.append((page_id, t_index, None if cells is None else r_index, names, cells,
                                     *own))
                        if len(rows) == OUTPUT_ROWS_PER_BATCH:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    return run


def extract_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                   required: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Every table of every page in long form (see the module docstring).

    With ``required`` header names, each row also has ``chosen``: the index of the first table of
    its page whose headers include them, or null.  ``carry`` names timestamp columns of the pages to
    repeat on their rows.  Both spare later steps a shuffle by page.

    Pages are independent, so the job scales with the number of tasks.  Output batches hold
    at most ``OUTPUT_ROWS_PER_BATCH`` table rows.  A task holds its input batch as Spark sent it and
    one page as text, however many pages there are.  The input batch size is a
    session setting: for large documents bound it with
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (or lower
    ``spark.sql.execution.arrow.maxRecordsPerBatch``) so that a batch of pages
    fits a Python worker's memory.
    """
    # Ship the parser with the task instead of requiring this package on every executor.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    slim = pages.select(F.col(id_col).cast("bigint").alias(id_col), F.col(html_col).cast("string"),
                        *(F.col(c).cast("timestamp") for c in carry))
    schema = T.StructType([*TABLE_ROWS_SCHEMA.fields,
                           *([T.StructField("chosen", T.IntegerType())] if required else []),
                           *(T.StructField(c, T.TimestampType()) for c in carry)])
    carried = [pa.field(c, pa.timestamp("us", tz="UTC")) for c in carry]
    return slim.mapInArrow(
        _extract_batches(id_col, html_col, frozenset(required), list(carry), carried), schema)


def scan_html(spark: SparkSession, path: str) -> DataFrame:
    """Read saved HTML files, one row per file: ``page_id`` (stable hash of the path),
    ``url`` (the file path), ``saved_at`` (the file's modification time) and ``html``.
    A missing path fails with PATH_NOT_FOUND."""
    df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("html"))
    return df.select(F.xxhash64("url").alias("page_id"), "url", "saved_at", "html")
