"""Lists of links on made-up pages that mark neither their article nor their menus."""

from __future__ import annotations

from lohcohort.llm.html_text import Page, main_text

STORY = "<h1>Head</h1><p>Lead with <a href=#>a link</a> in it.</p><div class=text><p>The story goes on for a while, and ends.</p></div><p>See <a>this</a></p>"
WHOLE = ["Head", "Lead with a link in it.", "The story goes on for a while, and ends.", "See this"]
LINKS = "<ul><li><a href=#>World</a><li><a href=#>Sports and games</a></ul>"


def read(html: str) -> list[str]:
    return main_text(Page(html), None).split("\n\n")


def test_containers_of_links_go():
    around = [("<div class=toplinks>", "</div>"), ("<section id=x7>", "</section>"), ("<table><tr><td>", "</table>")]
    for start, end in around:
        for story in (STORY, f"<div class=post>{STORY}</div>", f"<div><div>{STORY}</div></div>"):
            page = f"<body>{start}{LINKS}{end}{story}<div class=more-stories><h3>More</h3>{LINKS}</div><div class=legal>All rights reserved.</div></body>"
            assert read(page) == WHOLE


def test_links_of_an_article_and_pages_of_links_stay():
    sources = f"<div class=sources>{LINKS}</div>"
    assert read(f"<body><article>{STORY}{sources}</article></body>") == [*WHOLE, "World", "Sports and games"]
    assert read(f"<body>{sources}</body>") == ["World", "Sports and games"]
    assert read(f"<body><a>{sources}<p>in an open link") == ["World", "Sports and games", "in an open link"]


def test_deep_pages_are_read_in_time():
    assert read("<div>" * 3000 + "<p>deep</p>" + "<p>text" * 50)[:2] == ["deep", "text"]
