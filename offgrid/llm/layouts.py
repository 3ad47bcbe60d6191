"""Made-up page layouts with known main text, to train the extractor on.

Real pages come without labels. Here paragraphs taken from real pages are laid out anew in the ways
that sites use: menus, adverts, notices, sidebars, forms and reader comments around and inside the
article. Which paragraphs belong to the article is known by construction.
"""

from __future__ import annotations

import random
from html import escape

_ARTICLES = ('<article>', '<article class="post">', '<main>', '<div class="article-body">', '<div id="content">',
             '<section class="story">', '<div class="entry-content">', '<div itemprop="articleBody">', '<div>')
_MENUS = ('<nav>', '<div class="menu">', '<div id="navbar">', '<ul class="nav">', '<header>', '<div class="breadcrumbs">')
_ADVERTS = ('<div class="ad">', '<div class="banner">', '<div class="sponsored">', '<aside class="promo">', '<div id="ads">')
_NOTICES = ('<div class="cookie-notice">', '<div role="alert">', '<div id="consent">', '<section class="popup">',
            '<div class="notice">')
_SIDES = ('<aside>', '<div class="sidebar">', '<div class="related">', '<div class="widget">', '<section class="popular">')
_COMMENTS = ('<section class="comments">', '<div id="comments">', '<div class="discussion">', '<ol class="comment-list">')
_FORMS = ('<form>', '<form class="newsletter">', '<div class="subscribe">', '<form id="search">')
_FOOTERS = ('<footer>', '<div class="footer">', '<div id="copyright">', '<footer class="site">')
_HEADERS = ('<header>', '<header class="site">', '<div class="header">', '<div class="masthead">')


def _close(opening: str) -> str:
    return f"</{opening[1:].split()[0].rstrip('>')}>"


def layout(prose: list[str], draw: random.Random) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks. Every text gets a running number, so none repeats."""
    count = 0

    def text(most: int | None = None) -> str:
        nonlocal count
        count += 1
        return f"{draw.choice(prose)[:most].strip()} {count}."

    def around(openings: tuple[str, ...], inner: str) -> str:
        opening = draw.choice(openings)
        return f"{opening}{inner}{_close(opening)}"

    def plain(most: int) -> str:
        return draw.choice(("{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>")).format(escape(text(most)))

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/{k}">{escape(text(15))}</a></li>' for k in range(draw.randint(2, 9))) + "</ul>"

    def extra() -> str:
        return draw.choice((
            lambda: around(_ADVERTS, plain(120)), lambda: around(_NOTICES, plain(250)),
            lambda: around(_SIDES, draw.choice((links, lambda: plain(200)))()),
            lambda: around(_FORMS, f"{plain(60)}<input name=q>"), lambda: around(_MENUS, links())))()

    main: set[str] = set()

    def own(most: int | None = None) -> str:
        block = text(most)
        main.add(block)
        return escape(block)

    def part() -> str:
        """What articles hold besides prose: tables, lists of links, pictures with captions, short headings."""
        return draw.choice((
            lambda: "<table>" + "".join("<tr>" + "".join(f"<{c}>{own(draw.choice((3, 9, 25)))}</{c}>" for c in columns) + "</tr>"
                                        for columns in [["th"] * 3, *[["td"] * 3] * draw.randint(1, 6)]) + "</table>",
            lambda: "<ul>" + "".join(f'<li><a href="/{k}">{own(draw.choice((12, 40)))}</a></li>'
                                     for k in range(draw.randint(1, 6))) + "</ul>",
            lambda: f"<figure><img src=a.png><figcaption>{own(draw.choice((15, 60)))}</figcaption></figure>",
            lambda: f"<h{draw.choice((2, 3))}>{own(draw.choice((5, 12)))}</h2>"))()

    body = []
    for k in range(draw.choice((1, 2, 3, 5, 8, 14))):
        # some articles have very long paragraphs
        title = not k and draw.random() < 0.7
        block = text(draw.choice((4, 10, 20, 60))) if title else " ".join(text(draw.choice((20, 80, None, None, None))) for _ in range(draw.choice((1,) * 9 + (12,))))
        main.add(block)
        tag = "h1" if title else draw.choice(("p",) * 8 + ("h2", "blockquote", "li", "pre"))
        inner = f"<b>{escape(block)}<br>" if draw.random() < 0.1 else f"{escape(block)}</{tag}>"
        body.append(f"<ul><li>{escape(block)}</li></ul>" if tag == "li" else f"<{tag}>{inner}")
        if draw.random() < 0.15:
            body.append(part())
        if draw.random() < 0.06:
            body.append(extra())
    comments = around(_COMMENTS, "".join(
        f'<div class="{draw.choice(("comment", "reply", "c"))}"><p>{escape(text())}</p></div>'
        for _ in range(draw.randint(1, 6)))) if draw.random() < 0.4 else ""
    inside = draw.random() < 0.3
    article = around(_ARTICLES, "".join(body) + comments * inside) + comments * (not inside)
    parts = [around(_HEADERS, plain(60) + links()) if draw.random() < 0.4 else "", around(_MENUS, links())]
    parts += [extra() for _ in range(draw.choice((0, 1, 1, 2)))] + [article]
    parts += [extra() for _ in range(draw.choice((0, 0, 1, 2)))] + [around(_FOOTERS, plain(120))]
    page = "".join(parts)
    return f"<html><head><title>{text(60)}</title></head><body>{f'<div>{page}</div>' if draw.random() < 0.3 else page}</body></html>", main
