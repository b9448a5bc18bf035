"""Pages made up to be broken or hostile: read once, whatever they hold."""

import time

import pytest

from fleetpulse.llm.page_tree import Page

BROKEN = {
    "tags that never end": "<a " * 350_000,
    "quotes that hide every end": '<a b=">" ' * 120_000,
    "scripts that never end": "<script>" + "</script " * 110_000,
    "deep nesting": "<div>" * 100_000 + "</div>" * 90_000,
    "closing tags of nothing": "<div>" * 100_000 + "</p>" * 120_000,
    "declarations that never end": "<!x " * 250_000,
    "an endless number": "&#" + "9" * 1_000_000 + ";",
}


@pytest.mark.parametrize("name", BROKEN)
def test_a_megabyte_of_broken_markup_takes_seconds(name):
    start = time.monotonic()
    page = Page("<p>One</p>" + BROKEN[name])
    page.features()
    assert page.runs[0][1] == "One" and time.monotonic() - start < 20


@pytest.mark.parametrize("source, texts", [
    ("<p>a <b class=x'y>b</b> c</p>", ["a b c"]),
    ("<p>a <i title=\"x>y\" alt='>'>b</i></p>", ["a b"]),
    ("<p>a <i title='x>b</i></p><p>c", ["a b", "c"]),
    ("<p>1 < 2</p>rest <a hre", ["1 < 2", "rest"])])
def test_markup_never_stays_in_the_text(source, texts):
    assert [text for _, text in Page(source).runs] == texts
