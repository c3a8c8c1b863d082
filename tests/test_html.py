"""Table extraction from saved pages and the choice of each page's schedule table.

All pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from turnout.plans import collect
from turnout.sources.html_tables import TableCollector, _extract_batches, extract_tables, parse_tables

HEAD = ("<tr><th>Wk</th><th>Date</th><th>Time</th><th>Home</th><th>Score</th><th>Away</th>"
        "<th>Attendance</th><th>Venue</th></tr>")

SCHEDULE_PAGE = f"""<html><body>
<table><tr><th>Rk</th><th>Squad</th></tr><tr><td>1</td><td>Ash</td></tr></table>
<!-- <table>{HEAD}<tr><td>9</td></tr></table> -->
<div style="display: none"><table>{HEAD}<tr><td>hidden</td></tr></table></div>
<table><tr><th>Home</th><th>Away</th></tr><tr><td>decoy</td><td>x</td></tr></table>
<table class="sched">
<thead>{HEAD}</thead>
<tbody>
<tr><td>1<td>2030-05-01<td>18:00<td><a href="/t/1">Çedar</a> ce<td>0&ndash;0<td>ro Red&nbsp;Oak<td>1,833<td>Süd-Halle</tr>
<tr class="spacer"><td colspan="8"></td></tr>
{HEAD}
<tr><td>1<table><tr><th>Note</th></tr><tr><td>nested</td></tr></table></td><td>2030-05-02</td>
<td rowspan="2">21:00</td><td>Ash as</td><td></td><td>ce Çedar</td><td>500</td><td>East Bowl</td></tr>
<tr><td>2</td><td>2030-05-03</td><td>Birch bir</td><td>1–1</td><td>as Ash</td><td></td><td>North Park</td></tr>
</tbody></table>
<table>{HEAD}<tr><td>second</td></tr></table>
</body></html>"""

EMPTY_PAGE = f"<html><table>{HEAD}</table></html>"
NO_SCHEDULE_PAGE = "<html><table><tr><th>Rk</th></tr><tr><td>1</td></tr></table><p>none</p></html>"


def test_parser_skips_hidden_and_commented_tables():
    tables = parse_tables(SCHEDULE_PAGE)
    headers = [names for names, _ in tables]
    assert headers[0] == ["Rk", "Squad"]
    assert headers[1] == ["Home", "Away"]
    assert headers[2][:4] == ["Wk", "Date", "Time", "Home"]
    assert headers[3] == ["Note"]
    assert len(tables) == 5


def test_parser_cells_spans_entities_and_omitted_tags():
    _, rows = parse_tables(SCHEDULE_PAGE)[2]
    assert rows[0] == ["1", "2030-05-01", "18:00", "Çedar ce", "0–0", "ro Red\xa0Oak", "1,833", "Süd-Halle"]
    assert rows[1] == [None] * 8
    assert rows[2][:3] == ["Wk", "Date", "Time"]
    assert rows[3][4] is None and rows[3][7] == "East Bowl" and rows[3][0] == "1Notenested"
    assert rows[4][:3] == ["2", "2030-05-03", "21:00"]
    assert rows[4][3] == "Birch bir"


def test_table_without_rows_is_still_reported(spark):
    pages = spark.createDataFrame([(1, EMPTY_PAGE)], "page_id long, html string")
    rows = extract_tables(pages).collect()
    assert len(rows) == 1 and rows[0].row_index is None and rows[0].cells is None


def _pages(spark):
    saved = dt.datetime(2030, 6, 1)
    return spark.createDataFrame(
        [(1, saved, SCHEDULE_PAGE), (2, saved, EMPTY_PAGE), (3, saved, NO_SCHEDULE_PAGE)],
        "page_id long, saved_at timestamp, html string")


def test_select_first_matching_table_per_page(spark):
    got = {r.page_id: (r.tables_found, r.table_index, r.found)
           for r in collect.select_schedule_table(_pages(spark)).collect()}
    assert got == {1: (5, 2, True), 2: (1, 0, True), 3: (1, None, False)}


def test_profile(spark):
    got = {r.page_id: (r.rows, r.rows_with_attendance)
           for r in collect.profile_extraction(_pages(spark)).collect()}
    assert got == {1: (5, 3), 2: (0, 0), 3: (0, 0)}


def test_collect_keeps_separators_and_strips_thousands(spark):
    raw = collect.collect_schedule(_pages(spark)).orderBy("feed_id", "line_no").collect()
    assert [(r.feed_id, r.line_no) for r in raw] == [(1, i) for i in range(5)]
    assert raw[0].attendance == "1833" and raw[0].home == "Çedar ce"
    assert raw[1].home is None and raw[1].attendance is None
    assert raw[2].home == "Home"
    assert raw[3].score is None and raw[4].attendance is None


def test_page_jobs_agree_on_stored_pages(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from turnout.plans import page_jobs

    for folder in ("odd", "sf0.01"):
        data_dir = os.path.join(data_root, folder)
        pages = spark.read.parquet(os.path.join(data_dir, "schedule_pages.parquet"))
        tables = page_jobs.page_tables(spark, data_dir).cache()
        choice = page_jobs.schedule_table_choice(spark, data_dir)
        profile = page_jobs.extraction_profile(spark, data_dir)
        raw = page_jobs.collected_schedule(spark, data_dir)

        assert choice.count() == pages.count() == profile.count()
        found = {r.page_id: r.table_index for r in choice.collect()}
        # The chosen table is the first one whose headers hold all three names.
        first = {r.page_id: r.t for r in tables.where(
            F.array_contains("headers", "Home") & F.array_contains("headers", "Away")
            & F.array_contains("headers", "Attendance")).groupBy("page_id").agg(
            F.min("table_index").alias("t")).collect()}
        assert {p: t for p, t in found.items() if t is not None} == first
        assert raw.count() == profile.agg(F.sum("rows")).first()[0]
        per_page = {r.feed_id: r.n for r in raw.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert per_page == {r.page_id: r.rows for r in profile.collect() if r.rows}
        with_att = raw.where(F.col("attendance").isNotNull()).count()
        assert with_att == profile.agg(F.sum("rows_with_attendance")).first()[0]
        tables.unpersist()


def test_small_output_batches_give_the_same_rows(spark, monkeypatch):
    from turnout.sources import html_tables

    pages = _pages(spark).select("page_id", "html")
    def key(r):
        return r.page_id, r.table_index, -1 if r.row_index is None else r.row_index

    want = sorted(key(r) for r in extract_tables(pages).collect())
    monkeypatch.setattr(html_tables, "OUTPUT_ROWS_PER_BATCH", 2)
    got = sorted(key(r) for r in extract_tables(pages).collect())
    assert got == want and len(got) == 11


def _rows_of(body):
    return parse_tables(f"<table>{body}</table><table><tr><td>next</td></tr></table>")


def test_long_spans_reach_every_row():
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(1, 1500))
    (_, body), _ = _rows_of(f"<tr><td rowspan=1500>all</td><td>0</td></tr>{rows}")
    assert body == [["all", str(i)] for i in range(1500)]
    (_, wide), _ = _rows_of("<tr><td colspan=1200>w</td><td>x</td></tr>")
    assert wide == [["w"] * 1200 + ["x"]]


def test_short_row_under_a_spanned_column():
    (_, body), _ = _rows_of("<tr><td>a</td><td>b</td><td rowspan=3>c</td></tr><tr><td>d</td></tr>"
                            "<tr><td>e</td><td>f</td></tr><tr><td>g</td><td>h</td><td>i</td></tr>")
    assert body == [["a", "b", "c"], ["d", None, "c"], ["e", "f", "c"], ["g", "h", "i"]]


def test_hidden_parts_without_end_tags_hide_only_themselves():
    hide = 'style="display:none"'
    tables = _rows_of(f"<tr><td>a<td {hide}>x<td>b<tr><td>c<td {hide}>x<table><tr><td>y</table>z"
                      f"<tr {hide}><td>x<td>x<tr><td>d<td><span {hide}>x<td>e</tr>")
    assert [body for _, body in tables] == [
        [["a", "b", None], ["c", None, None], ["d", None, "e"]], [["next"]]]


def test_huge_spans_are_limited():
    # Made-up markup that claims far more columns and rows than it has.
    html = ('<table><tr><th colspan="1000000000">a</th></tr><tr><td rowspan="99999999999">1</td><td>2</td></tr>'
            "<tr><td>3</td></tr></table>")
    (names, rows), = parse_tables(html)
    assert len(names) == 65_534 and [r[:3] for r in rows] == [["1", "2", None], ["1", "3", None]]


@pytest.mark.parametrize("required", [(), ("Home", "Away")])
def test_a_batch_is_not_held_as_text(required):
    # Made-up pages: a small table after 200,000 characters of filler.
    page = "<p>" + "é" * 200_000 + "</p><table><tr><th>Home</th><th>Away</th></tr><tr><td>1</td></tr></table>"
    batch = pa.record_batch({"page_id": pa.array(range(100)), "html": pa.array([page] * 100)})
    run = _extract_batches("page_id", "html", frozenset(required), [], [])
    tracemalloc.start()
    try:
        found = [i for out in run(iter([batch])) for i in out["page_id"].to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == list(range(100)) and peak < 10 * len(page)


def test_plain_tags_are_read_as_the_standard_parser_reads_them(monkeypatch):
    # Made-up markup: plain rows around comments, scripts, stray signs and unusual tags.
    row = '<tr class="r"><td colspan="2">a &amp; b > c</td><td>d<a href="/e">f</a></td></tr>'
    odd = ["<!-- <td>x</td> > <tr> -->", "<script>if (a</b && c>d) '</td>'</script>", "<TD title='>'>g</TD >",
           '<td title="a>b" rowspan=2>h</td>', "< i &lt <br/> &", '<td style="display:none">j</td>', "<!-- <td>"]
    html = "<table>" + "".join(row + o + row for o in odd)
    rows = [parse_tables(html), parse_tables(f"<table>{row * 100}</table>")]
    fed, feed = [], TableCollector.feed
    monkeypatch.setattr(TableCollector, "feed", lambda self, text: fed.append(text) or feed(self, text))
    parse_tables(f"<table>{row * 100}</table>")
    assert not fed
    monkeypatch.setattr(TableCollector, "read", lambda self, text: (feed(self, text), self.close()))
    assert rows == [parse_tables(html), parse_tables(f"<table>{row * 100}</table>")]
    assert len(rows[0][0][1]) > 10
