"""Example pages that teach ``html_text`` which parts of a page are its article.

The pages are made up from the parts below, at random but the same each time. An
element marked ``main`` is article text with all it holds, one marked ``other`` is not.
Articles and the sections around them hold the same kinds of blocks, short and long, so
that a block is judged by the section it stands in.
"""

from __future__ import annotations

import random

ARTICLES = ["article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry text"', 'div class="story"',
            'section class="article body"', 'div class="page"', "div"]
SECTIONS = ["nav", "aside", "footer", "header", "form"]
SECTION_NAMES = """comments comment replies reply discussion sidebar widget related recommended ad ads advert advertisement sponsored banner promo newsletter
    subscribe signup cookie cookies consent notice alert share social menu navigation nav breadcrumb topbar toolbar header footer copyright legal
    disclaimer login search tags author popup modal""".split()
WORDS = {"few": "a few words", "sentence": "a sentence of about ten or twelve words, more or less, in all.",
         "paragraph": "a paragraph of several sentences that tells a part of the story. " * 4}


def text(pick: random.Random) -> str:
    return WORDS[pick.choice(("few", "sentence", "sentence", "paragraph", "paragraph"))]


def block(pick: random.Random, linked: float) -> str:
    """A paragraph, heading, list, quotation or table; ``linked`` is how likely its text is a link."""
    line = lambda words: f"<a>{words}</a>" if pick.random() < linked else words
    kind = pick.choice(("p", "p", "p", "heading", "list", "quote", "table"))
    if kind == "list":
        return f"<ul>{''.join(f'<li>{line(WORDS[pick.choice(("few", "few", "sentence"))])}</li>' for _ in range(pick.randrange(1, 5)))}</ul>"
    if kind == "quote":
        return f"<blockquote><p>{text(pick)}</p></blockquote>"
    if kind == "table":
        return "<table><tr><td>some</td><td>words</td></tr></table>"
    tag = "p" if kind == "p" else pick.choice(("h1", "h2", "h3"))
    return f"<{tag}>{line(WORDS['few'] if kind == 'heading' else text(pick))}</{tag}>"


def blocks(pick: random.Random, linked: float) -> str:
    return "".join(block(pick, linked) for _ in range(pick.randrange(1, 6)))


def section(pick: random.Random) -> str:
    """A part that isn't article text; some hold parts of their own, as comments do."""
    tag = pick.choice(SECTIONS) if pick.random() < 0.4 else f'{pick.choice(("div", "section", "ul"))} class="{pick.choice(SECTION_NAMES)}"'
    inner = text(pick) if pick.random() < 0.2 else blocks(pick, pick.choice((0, 0.2, 0.9)))
    if pick.random() < 0.3:
        inner = f"<div>{inner}</div><div>{blocks(pick, 0)}</div>"
    return f"<{tag} other>{inner}</{tag.split()[0]}>"


def labelled_pages(pages: int = 250, seed: int = 1) -> list[str]:
    pick, made = random.Random(seed), []
    for _ in range(pages):
        before, after = ("".join(section(pick) for _ in range(pick.randrange(4))) for _ in "ab")
        if pick.random() < 0.25:  # text that stands in the page itself
            title = f"<h1 main>{text(pick)}</h1>" if pick.random() < 0.5 else ""
            body = title + "".join(f"<p main>{text(pick)}</p>" for _ in range(pick.randrange(1, 6)))
        else:
            inner = section(pick) if pick.random() < 0.3 else ""
            tag = pick.choice(ARTICLES)
            title = f"<header><h1>{text(pick)}</h1></header>" if pick.random() < 0.3 else ""
            body = f"<{tag} main>{title}{blocks(pick, 0.05)}{inner}{blocks(pick, 0.05) if pick.random() < 0.5 else ''}</{tag.split()[0]}>"
        if pick.random() < 0.3:
            before, after = f'<div class="wrapper">{before}', f"{after}</div>"
        page = f"{before}{body}{after}"
        made.append(page if pick.random() < 0.2 else f"<html><head><title>some words</title></head><body>{page}</body></html>")
    return made
