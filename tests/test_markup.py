"""Tree-building cases of the HTML walker (page snippets made up for the tests)."""

import gc

import pyarrow as pa

from tenurelens.functions import markup
from tenurelens.operators import pages


def test_new_link_and_list_item_close_an_open_link():
    html = '<ul><li><a href="/x">ad<li class="l"><a href="/ShowRatings.jsp?tid=1"><span>A</span><span>B</span></a></ul>'
    assert markup.page_links(html) == [("/x", "ad"), ("/ShowRatings.jsp?tid=1", "AB")]


def test_link_cut_off_by_list_end_is_reopened_around_following_text():
    html = ('<ul><li class="ad"><a href="/campusRatings.jsp?sid=9">rate your school</ul>'
            '<p>Can&#39;t find your professor? <a href="/AddTeacher.jsp">Add one</a></body>')
    assert markup.page_links(html) == [
        ("/campusRatings.jsp?sid=9", "rate your school"),
        ("/campusRatings.jsp?sid=9", "Can't find your professor? "),
        ("/AddTeacher.jsp", "Add one"),
    ]


def test_entities_are_decoded_and_anchors_without_href_skipped():
    html = '<a name="top">x</a><a href="/s?a=1&amp;b=2">T&eacute;st &amp; more</a><br><img src="i.png"><a href=/bare>b</a>'
    assert markup.page_links(html) == [("/s?a=1&b=2", "Tést & more"), ("/bare", "b")]


def test_table_cells_scope_and_date_score_pairing():
    html = ('<div class="grade big">9</div><div class="grade">4.5</div>'
            '<div class="result-title"><b>x</b>Professor in the Fine Arts department</div>'
            '<table><tr><td><div class="date">01/01/2010</div></td><td><span class="score">3.0</span></td></tr>'
            '<tr><td><div class="date">02/02/2011</div><td><span class="score inverse">2.0</span></table>'
            '<div class="date">03/03/2012</div>')
    grade, title, reviews = markup.profile_fields(html)
    assert grade == "4.5"
    assert title == "Professor in the Fine Arts department"
    assert reviews == [(0, "01/01/2010", "3.0"), (1, "02/02/2011", "2.0")]


def test_result_entry_positions_count_dropped_entries():
    html = ('<div id="gs_ab_md"> About 12 results</div>'
            '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"> </h3></div></div>'
            '<div class="gs_r"></div>'
            '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"><a href="/p.pdf">P</a></h3>'
            '<div class="gs_fl"><a href="/scholar?cites=1">Cited by x</a><span><a href="/nested">n</a></span></div></div></div>')
    banner, entries = markup.result_fields(html)
    assert banner == " About 12 results"
    assert [e["pos"] for e in entries] == [0, 2]
    assert entries[1]["title"] == "P" and entries[1]["href"] == "/p.pdf"
    assert entries[1]["links"] == [{"href": "/scholar?cites=1", "text": "Cited by x"}]


def test_older_result_layouts():
    older = ('<div class="gs_r"><h3 class="gs_rt"><a href="/a">Old <b>one</b></a></h3>'
             '<div class="gs_a">X - J, 1999 - h</div><div class="gs_fl"><a href="/scholar?cites=5">Cited by 2</a></div></div>'
             '<div class="gs_r"><h3 class="gs_rt"><span>[CITATION]</span> no link</h3></div>')
    _, entries = markup.result_fields(older, "120201")
    assert entries[0]["title"] == "Old one" and entries[0]["byline"] == "X - J, 1999 - h"
    assert entries[0]["links"] == [{"href": "/scholar?cites=5", "text": "Cited by 2"}]
    assert entries[1]["title"] is None and entries[1]["pos"] == 1
    base = ('<div class="gs_r"><div class="gs_rt"><h3><a href="http://x.example/p.pdf">Base</a></h3></div>'
            '<font size="-1"><span class="gs_fl"><a href="/scholar?cluster=9">All 4 versions</a></span></font></div>')
    _, entries = markup.result_fields(base, "base")
    assert entries == [{"pos": 0, "title": "Base", "href": "http://x.example/p.pdf", "linked": True,
                        "byline": None, "excerpt": None,
                        "links": [{"href": "/scholar?cluster=9", "text": "All 4 versions"}]}]


def test_slash_in_a_start_tag_closes_nothing():
    assert markup.page_links('<a href="/x"/>text</a><br/>') == [("/x", "text")]


def test_stray_angle_bracket_does_not_split_a_text_but_a_comment_does():
    assert markup.result_fields('<div id="gs_ab_md">About 1 < 2 results</div>')[0] == "About 1 < 2 results"
    assert markup.result_fields('<div id="gs_ab_md">About 7<!-- n --> results</div>')[0] == "About 7"


def test_title_of_an_anchor_without_href_and_empty_excerpt():
    html = ('<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">[PDF] <a>Only this</a></h3>'
            '<div class="gs_rs"></div></div></div>'
            '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"><span>[CITATION]</span> Plain</h3></div></div>')
    _, (first, second) = markup.result_fields(html)
    assert (first["title"], first["href"], first["linked"], first["excerpt"]) == ("Only this", None, False, "")
    assert (second["title"], second["linked"], second["excerpt"]) == (" Plain", False, None)


def test_large_batches_are_walked_in_small_parts():
    pages = pa.table({"page_id": range(950), "html": ['<a href="/x">ad</a>'] * 950}).combine_chunks().to_batches()
    for walk in (markup.links_batches, markup.profile_batches):
        parts = list(walk(pages))
        assert [i for part in parts for i in part.column("page_id").to_pylist()] == list(range(950))
        assert max(len(part) for part in parts) <= markup.PAGES_AT_ONCE


def test_a_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        markup.page_links('<ul><li><a href="/x">ad</a></li></ul>')
        assert not [o for o in gc.get_objects() if isinstance(o, markup.Element)]
    finally:
        gc.enable()


def test_stored_walks_hand_few_pages_at_a_time_to_python(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

    rows = pages.store_walked(spark.range(0, 950, 1, 2).mapInArrow(sizes, "n bigint")).collect()
    assert sum(r.n for r in rows) == 950 and max(r.n for r in rows) <= markup.PAGES_AT_ONCE
    assert spark.conf.get(key) == before
