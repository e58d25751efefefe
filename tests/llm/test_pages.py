"""Visible text of small pages, as a browser would show it."""

from __future__ import annotations

import pytest

from candlewright.llm.pages import extract_text, visible_text

PAGES = {
    "a cell reaching down keeps its column": (
        "<table><tr><th>Year<th>Name<th>City<tr><td rowspan=2>2024<td>Ann<td>Oslo<tr><td>Bob<td>Rome</table>",
        "Year  Name  City\n2024  Ann   Oslo\n      Bob   Rome",
    ),
    "a cell reaching across does not widen its first column": (
        "<table><tr><td colspan=2>A long heading<td>x<tr><td>a<td>b<td>c</table>", "A long heading  x\na  b  c"
    ),
    "lines of a cell stay beside the next cell": ("<table><tr><td>a<br>b<td>c<tr><td>dd<td>e</table>", "a   c\nb\ndd  e"),
    "cells of layout tables follow each other": ("<table><tr><td><p>a<p>b<td>c</table>", "c\na\n\nb"),
    "wide columns are aligned": (f"<table><tr><td>{'w' * 60}<td>x<tr><td>y<td>z</table>", f"{'w' * 60}  x\ny{' ' * 61}z"),
    "visible within invisible": ("<div style='visibility: hidden'>a <b style='visibility:visible'>b</b> c</div>", "b"),
    "closed details show their summary": ("<details><summary>More</summary>secret</details>", "More"),
    "open details": ("<details open><summary>More</summary>text</details>", "More\ntext"),
    "captions of buttons": ("<input type=submit value=Send><input type=hidden value=x><input placeholder=Name>", "Send Name"),
    "numbers of list items": ("<ol start=3><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n8. c"),
    "numbers that count down": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "rules of the page": (
        "<style>/* x */ .ad, #top { color: red; display: none } p.note{display:none} @media print { b {display:none} }"
        "</style><div class='big ad'>a</div><div id=top>b</div><p class=note>c</p><i class=note>d</i> <b>e</b>",
        "d e",
    ),
    "an element's own style wins": ("<style>.x{display:none}</style><i class=x style='display:inline'>a</i>", "a"),
    "an important rule wins": ("<style>.x{display:none !important}</style><i class=x style='display:inline'>a</i>b", "b"),
    "the more specific rule wins": ("<style>#a{display:block} .x{display:none}</style><i id=a class=x>a</i>", "a"),
    "rules for screens": ("<style>@media screen { .x {display:none} } }</style><i class=x>a</i>b", "b"),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_visible_text(case):
    page, text = PAGES[case]
    assert visible_text(page) == text


def test_nested_tables_and_broken_numbers_do_no_harm():
    assert visible_text("<table><tr><td>" * 3000 + "deep").strip() == "deep"
    assert visible_text("<table><tr><td colspan=x rowspan=-4>a<td rowspan=0>b<tr><td>c</table>") == "a  b\nc"


def test_null_pages_empty_tables_and_extra_columns(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "<p>a", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(extract_text(pages).collect(), key=str) == [(1, "u", ""), (1, "u", ""), (2, None, "a")]
    assert extract_text(pages.limit(0)).collect() == []
