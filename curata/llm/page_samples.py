"""Labelled pages for fitting the page model, put together from blocks of known kind.

All text in them is made up. An element marked ``keep`` starts main text, one marked ``drop``
starts something else; both hold for what lies inside until the next mark.
"""

from __future__ import annotations

import random

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part place case week company system program question work number night point home water room mother area money story fact month lot right study book eye job word business issue side kind head house service friend father power hour game line end member law car city community name team minute idea body information back parent face others level office door health person art war history party result change morning reason research girl guy moment air teacher force education".split()

#: What surrounds an article: names that sites give such parts, by tag.
AROUND = {
    "nav": ["nav", "main-nav", "menu", "navbar", "navigation", "breadcrumb", "top-menu", "toc"],
    "header": ["header", "site-header", "masthead", "banner", "topbar", "branding"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
    "aside": ["sidebar", "widget", "related", "recommended", "most-read", "popular", "side", "rail"],
    "form": ["search", "login", "newsletter", "subscribe", "signup", "contact-form", "poll"],
    "div": [
        "ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie", "cookie-notice", "consent", "notice", "gdpr", "popup", "modal", "overlay",
        "share", "social", "sharing", "tags", "meta", "byline", "pagination", "pager", "sidebar", "menu", "nav", "header", "footer", "related", "newsletter",
        "subscribe", "alert", "disclaimer", "toolbar", "links", "widget", "banner", "breadcrumbs", "outbrain", "teaser", "login",
    ],
    "section": ["comments", "comment-list", "disqus", "responses", "replies", "discussion", "reviews", "related-posts", "more-stories", "newsletter"],
}
INSIDE = ["", "", "", ' class="content"', ' class="article-body"', ' class="post"', ' id="main"', ' class="entry-content"', ' class="story"', ' class="text"', ' class="body"', ' id="content"', ' class="page"', ' class="main-content"']


def labelled_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = rng.choices(WORDS, k=rng.randint(low, high))
        for k in range(rng.randint(3, 12), len(words), rng.randint(6, 15)):
            words[k] += rng.choice([".", ",", "."])
        text = " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])
        style = rng.random()  # some sites write without stops, in capitals, or with many signs
        return text.replace(".", "").replace(",", "") if style < 0.1 else text.upper() if style < 0.15 else text.replace(" ", " | ") if style < 0.18 else text

    def plain() -> str:
        """A generated class name, as style tools give it, which tells nothing."""
        return f' class="{rng.choice(["css", "sc", "jsx", "x", "c", "style"])}-{rng.randrange(1 << 20):x}"'

    def links(n: int) -> str:
        return "".join(f'<li><a href="/{k}">{text(1, 4)}</a></li>' for k in range(n))

    def other() -> str:
        tag = rng.choice([*AROUND, "div", "div", "div"])
        name = rng.choice(AROUND[tag])
        telling = [f' class="{name}"', f' id="{name}"']
        mark = rng.choice([*telling, *telling, *(telling if tag in ("div", "section") else ["", plain()])])
        if tag == "form":
            inner = f"<label>{text(1, 4)}</label><input name=q><p>{text(3, 12)}</p>"
        elif tag == "nav" or name in ("menu", "nav", "links", "breadcrumbs", "pagination", "related", "tags", "popular"):
            inner = rng.choice([f"<ul>{links(rng.randint(2, 9))}</ul>", f"<h3>{text(1, 3)}</h3><ul>{links(rng.randint(2, 6))}</ul>"])
        elif tag == "section":
            inner = f"<h2>{text(1, 3)}</h2>" + "".join(f'<div class="comment"><b>{text(1, 2)}</b><p>{text(5, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
        else:
            inner = rng.choice([text(2, 40), f"<p>{text(3, 30)}</p>", f"<p>{text(3, 60)}</p><p>{text(3, 25)}</p>", f"<h4>{text(1, 5)}</h4><p>{text(4, 20)} <a href=/x>{text(1, 3)}</a></p>"])
        return f"<{tag} drop{mark}>{inner}</{tag}>"

    holder = rng.choice(["p"] * 7 + ["div", "div", "br"])  # how the site writes paragraphs
    wrapped = plain() if rng.random() < 0.5 else ""

    def paragraph() -> str:
        if holder == "br":
            return f"{text(1, 110)}{rng.choice(['<br><br>', '<br>', '<br/><br/>'])}"
        return f"<{holder}{wrapped if holder == 'div' else ''}>{text(1, 110)}</{holder}>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.7:
            return paragraph()
        if kind < 0.78:
            return f"<h2>{text(1, 8)}</h2>"
        if kind < 0.84:
            return f"<ul>{''.join(f'<li>{text(2, 20)}</li>' for _ in range(rng.randint(2, 6)))}</ul>"
        if kind < 0.88:
            return f"<blockquote><p>{text(5, 50)}</p></blockquote>"
        if kind < 0.92:
            return f"<table><tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr></table>"
        if kind < 0.95:
            return f"<figure><img src=a><figcaption>{text(3, 15)}</figcaption></figure>"
        return f"<pre>{text(5, 30)}</pre>"

    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    inner = [block() for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
    if rng.random() < 0.3:
        inner.insert(rng.randint(0, len(inner)), other())
    title = f"<h1>{text(2, 12)}</h1>" if rng.random() < 0.8 else ""
    head = f"<header>{title}</header>" if title and rng.random() < 0.15 else title
    names = plain() if rng.random() < 0.25 else rng.choice(INSIDE)
    main = f"<{tag} keep{names}>{head}{''.join(inner)}</{tag}>"
    bare = rng.random() < 0.15  # paragraphs without an element of their own around them
    if bare:
        main = "".join(f"<p keep>{text(3, 90)}</p>" for _ in range(rng.randint(1, 5)))
        main = f"<h1 keep>{text(2, 9)}</h1>{main}" if title else main
    around = rng.choice([0, 2, 4, 4])
    before, after = ("".join(other() for _ in range(rng.randint(0, around))) for _ in range(2))
    page = before + main + after
    if rng.random() < 0.4:
        page = f"<div{' keep' if bare else ''}{rng.choice(INSIDE)}>{page}</div>"
    if around and rng.random() < 0.3:
        page = other() + page + other()
    if rng.random() < 0.03:
        return rng.choice([text(3, 80), f"<p keep>{text(2, 80)}</p>"])
    return f"<html><head><title>{text(2, 9)}</title></head><body drop>{page}</body></html>"
