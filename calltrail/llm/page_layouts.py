"""Labelled example pages: the parts that sites put around an article, and how they mark the article.

Pages are put together from these parts with filler words.  Text of the article begins with ``ARTICLE``.
"""

from __future__ import annotations

import random

#: Marks a text as part of the article; the extractor's trainer reads and removes it.
ARTICLE = "\ue000"

_AROUND = (
    "<nav><ul>{links}</ul></nav>", "<div class='menu'><ul>{links}</ul></div>", "<ul id='breadcrumbs'>{links}</ul>",
    "<header><div>{short}</div><p>{line}</p></header>", "<div class='site-header'><h1>{short}</h1><p>{line}</p></div>",
    "<footer><p>&copy; {line}</p></footer>", "<footer>&copy; {short} &middot; {line}</footer>",
    "<div id='footer'><p>{line}</p><ul>{links}</ul></div>",
    "<aside><h2>{short}</h2><p>{text}</p></aside>", "<div class='sidebar'><h3>{short}</h3><p>{text}</p><ul>{links}</ul></div>",
    "<div class='ad'>{line}</div>", "<div class='advert banner'><p>{text}</p></div>", "<div class='sponsored promo'><a>{line}</a></div>",
    "<div class='cookie-notice'><p>{text}</p><button>{short}</button></div>", "<div role='alert' class='notice consent'>{line}</div>",
    "<form><label>{short}</label><input><button>{short}</button></form>", "<form class='newsletter'><p>{line}</p><select><option>{short}</option></select></form>",
    "<section class='comments'><h2>{short}</h2><div class='comment'><p>{text}</p></div><div class='comment'><p>{line}</p></div></section>",
    "<div id='comments'><ol><li><p>{text}</p></li><li><p>{text}</p></li></ol></div>",
    "<div class='related'><h3>{short}</h3><ul>{links}</ul></div>", "<div class='share social'><a>{short}</a><a>{short}</a></div>",
)

_ARTICLES = (
    "<article>{body}</article>", "<article>{body}</article>", "<main>{body}</main>", "<main><article>{body}</article></main>",
    "<div class='post-content'>{body}</div>", "<div id='content' class='entry'>{body}</div>", "<section class='article-body'>{body}</section>",
    "<div class='story'>{body}</div>",
)

_INSIDE = ("<h1>{short}</h1>", "<h2>{short}</h2>", "<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{line}</p>", "<p>{short}</p>",
           "<p><b>{line}<br><p>{text}</p>", "<ul><li>{line}</li><li>{short}</li></ul>", "<blockquote><p>{text}</p></blockquote>",
           "<p>{line} <a>{short}</a> {line}</p>", "<table><tr><td>{short}</td><td>{short}</td></tr></table>", "<pre>{line}</pre>")


def example_pages(count: int, seed: int = 7) -> list[str]:
    """``count`` different labelled pages, the same ones for the same seed."""
    draw = random.Random(seed)

    def words(least: int, most: int, label: str) -> str:
        found = ["".join(draw.choices("aeiouthnrsdl", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return label + " ".join(found).capitalize() + draw.choice(("", ".", ".", "!"))

    def filled(part: str, label: str) -> str:
        links = "".join(f"<li><a href='/x'>{words(1, 3, label)}</a></li>" for _ in range(draw.randint(2, 6)))
        part = part.replace("{links}", links)
        for name, least, most in (("{short}", 1, 5), ("{line}", 4, 16), ("{text}", 12, 90)):
            while name in part:
                part = part.replace(name, words(least, most, label), 1)
        return part

    def around(most: int) -> str:
        return "".join(filled(part, "") for part in draw.sample(_AROUND, draw.randint(0, most)))

    pages = []
    for _ in range(count):
        body = filled("<h1>{short}</h1>", ARTICLE) if draw.random() < 0.8 else ""
        for _ in range(draw.randint(1, 9)):
            body += filled(draw.choice(_INSIDE), ARTICLE)
            if draw.random() < 0.07:
                body += around(1)
        pages.append(f"<html><head><title>{words(1, 9, '')}</title></head><body>{around(4)}"
                     f"{draw.choice(_ARTICLES).replace('{body}', body)}{around(4)}</body></html>")
    return pages
