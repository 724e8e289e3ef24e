"""Broken markup of made-up pages: what it hides, and that parsing time stays in proportion to the page."""

import time

import pytest

from gridpanel.llm.main_text import main_text, page_items

WEIGHTS = {"": 1.0, "p": -0.1}


@pytest.mark.parametrize("piece", ["<script>", '<a ">"', "<!x", "<a '\">", "<a x=\"", "<p", "<!-- ", "<svg><math>"])
def test_a_page_that_closes_nothing_is_parsed_in_linear_time(piece):
    start = time.perf_counter()
    page_items(piece * (1_000_000 // len(piece)))
    # It takes about a second; a scan to the page's end for every piece would take many minutes.
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("page, text", [
    ("<p>one<script>if (a<b) x('</p>')</SCRIPT >two</p>", "onetwo"),
    ("<p>one</p><script>two<p>three</p>", "one\n\ntwo\n\nthree"),  # never closed, so it hides nothing
    ("<p>one<!-- <p>two</p> --> three</p>", "one three"),
    ("<p>one</p><!-- two <p>three</p>", "one"),
    ("<p title='a > b'>one</p>", "one"),
    ("<p>one <a href=\"x>two</a></p>", "one two"),  # the quote is never closed
    ("<p>1 < 2 &lt; 3</p>", "1 < 2 < 3"),
    ("<p>one</p><!-- two", "one"),
    ("", ""),
])
def test_markup(page, text):
    assert main_text(page, WEIGHTS) == text
