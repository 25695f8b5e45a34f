"""Page text where tags are left open, cells span columns or visibility changes; pages made up for the test."""

from __future__ import annotations

import time

import pytest

from reglink.llm.html_text import extract_text, page_text


@pytest.mark.parametrize("depth", [0, 50, 250, 3000])
def test_items_end_however_many_elements_are_open(depth):
    assert page_text("<ul><li>one" + "<span>" * depth + "<li>two</ul>after") == "- one\n- two\n\nafter"


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<p>x", "<span>x<li>y", "<title></title", "<td>x", "<", "<!-- ", "<a = "])
def test_time_grows_with_the_page(part):
    def taken(count: int) -> float:
        begun = time.process_time()
        page_text(part * count)
        return time.process_time() - begun

    taken(100)
    assert taken(24_000) < 12 * max(taken(6000), 0.02)


def test_cells_that_span_columns_keep_the_others_in_place():
    page = "<table><tr><th colspan=2>both<th>c<tr><td>first<td>second<td>third<tr><td>1<td colspan='9'>2</table>"
    assert page_text(page) == "both           c\nfirst  second  third\n1      2"


def test_visible_parts_of_invisible_elements_are_kept():
    page = "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div><p style='display:none'>no <b style='visibility:visible'>no</b>"
    assert page_text(page) == "yes"


def test_text_that_only_looks_like_tags_stays():
    assert page_text("a < b <i>c</i> 1<2 and x<y") == "a < b c 1<2 and x<y"
    assert page_text('<a title="1 > 0">link</a> <b data-x=\'>\'>bold</b>') == "link bold"


def test_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (None, None, None), (2, "", "y"), (1, "<p>a", "x")], "page_id long, html string, TEXT string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert sorted(r.text for r in found.collect()) == ["", "", "a", "a"]
    assert extract_text(pages.limit(0)).count() == 0
