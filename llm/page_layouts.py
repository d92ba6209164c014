"""Labelled page layouts from which the main text field learns where a table marks no articles.

Each layout is the skeleton of a common kind of page, most of them from before the article
element. data-main-text='1' marks the element that holds the article, '0' what stands inside
it without belonging to it. The field sees no words, only the length of a block and its last
sign, so filler words of drawn lengths stand for the texts:

    {title} a few words   {body} paragraphs, some with headings, lists or quotes
    {line} one sentence   {links} linked words   {items} a list of them
"""

from __future__ import annotations

import re

import numpy as np

_LAYOUTS = (
    # Weblog: named divs, sidebar and comments.
    "<div id='header'><h1><a href='/'>{title}</a></h1><p>{title}</p></div><div class='menu'>{items}</div><div id='content'><div class='post' data-main-text='1'><h2>{title}</h2>{body}<div class='share' data-main-text='0'>{links}</div></div>"
    "<div id='comments'><h3>{title}</h3><div class='comment'><p>{line}</p></div><div class='comment'><p>{line}</p></div></div></div><div class='sidebar'><h3>{title}</h3>{items}<p>{line}</p></div><div id='footer'>&copy; {title}</div>",
    # News site: notices, adverts and related stories around the story.
    "<div class='cookie-notice'><p>{line}</p></div><div class='topbar'>{links}</div><div class='breadcrumb'>{links}</div><div class='story-body' data-main-text='1'><h1>{title}</h1>{body}<div class='advert' data-main-text='0'>{line}</div>{body}</div>"
    "<div class='related'><h3>{title}</h3>{items}</div><div class='newsletter'><form><label>{line}</label><input></form></div><div class='footer'><p>&copy; {line}</p></div>",
    # Table layout without names: menu in one cell, text in the next.
    "<table><tr><td>{links}</td></tr></table><table><tr><td>{items}</td><td data-main-text='1'><h1>{title}</h1>{body}</td></tr></table><table><tr><td>&copy; {title}</td></tr></table>",
    # Hand-written page: the text stands in the body itself.
    "<div data-main-text='0'>{links}</div><h1>{title}</h1>{body}<hr><address data-main-text='0'>&copy; {title}</address>",
    # Divs without names.
    "<div><div>{items}</div><div data-main-text='1'><h1>{title}</h1>{body}</div><div>&copy; {title}</div></div>",
    "<div><ul><li><a href='/'>{title}</a></li></ul></div><div>{line}</div><div data-main-text='1'><h1>{title}</h1>{body}</div><div>{links}</div><div>&copy; {line}</div>",
    # Reference work: contents list before the text.
    "<div id='mw-head'>{links}</div><div id='main-text' data-main-text='1'><h1>{title}</h1><div id='toc' data-main-text='0'><h2>{title}</h2>{items}</div>{body}{body}</div><div id='side-menu'>{items}</div><div class='legal'>{line}</div>",
    # Elements of later pages, with and without names.
    "<header><p>{title}</p></header><nav>{items}</nav><div class='ad'>{line}</div><main data-main-text='1'><h1>{title}</h1>{body}</main><aside><p>{line}</p></aside><footer>&copy; {title}</footer>",
    "<nav>{items}</nav><div class='banner'>{line}</div><article data-main-text='1'><h1>{title}</h1>{body}<aside data-main-text='0'><p>{line}</p></aside></article><section class='comments'><p>{line}</p></section><footer><p>{line}</p></footer>",
    "<nav>{items}</nav><section class='entry' data-main-text='1'><h1>{title}</h1>{body}</section><form class='subscribe'><p>{line}</p></form><footer>{links} &copy; {title}</footer>",
)


def labelled_layouts(number: int) -> list[str]:
    """So many pages, the layouts in turn, each with texts of other lengths."""
    draw = np.random.default_rng(7)
    filler = lambda low, high: " ".join(["word"] * int(draw.integers(low, high)))
    link = lambda: f"<a href='/'>{filler(1, 5)}</a>"

    def body() -> str:
        parts = []
        for _ in range(draw.integers(1, 9)):
            kind = draw.random()
            parts.append(f"<h2>{filler(1, 8)}</h2>" if kind < 0.1 else f"<ul><li>{filler(2, 20)}</li><li>{filler(2, 20)}.</li></ul>" if kind < 0.2 else f"<blockquote><p>{filler(5, 40)}.</p></blockquote>" if kind < 0.25 else f"<p>{filler(3, 120)}.</p>")
        return "".join(parts)

    made = {
        "title": lambda: filler(1, 10), "line": lambda: filler(3, 25) + ".", "body": body, "links": lambda: " | ".join(link() for _ in range(draw.integers(2, 7))),
        "items": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.integers(2, 9))) + "</ul>",
    }
    fill = lambda layout: re.sub(r"\{(\w+)\}", lambda found: made[found[1]](), layout)

    def page(layout: str) -> str:
        # Where no element of its own holds the text, the body does.
        mark = "" if "data-main-text='1'" in layout else " data-main-text='1'"
        return f"<html><head><title>{made['title']()}</title></head><body{mark}>{fill(layout)}</body></html>"

    return [page(_LAYOUTS[i % len(_LAYOUTS)]) for i in range(number)]
