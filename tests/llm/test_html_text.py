"""Reading of broken markup; all pages are made up for the test."""

import time

import pytest

from encounter_analytics.llm import html_text


@pytest.mark.parametrize("piece", ["<a ", "<a", "<script ", "<!", "<a href='", '<p title="'])
def test_unclosed_tags_are_read_in_linear_time(piece):
    start = time.monotonic()
    list(html_text.blocks_of(piece * (1_000_000 // len(piece))))
    assert time.monotonic() - start < 10


def test_stray_quote_keeps_the_tag_out_of_the_text():
    page = "<p title=\"5\" wide\">Some text.</p><p title='a > b'>More text.</p>"
    assert [text for text, *_ in html_text.blocks_of(page)] == ["Some text.", "More text."]
