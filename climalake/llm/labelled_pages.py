"""Labelled pages to learn main-text extraction from.

Pages are laid out in many ways from common building blocks of web sites, with
invented words as text.  The attribute ``data-main`` marks the elements that
hold the article; parts without interest inside them carry ``data-main="no"``.
"""

import random

# Of each part: the elements it may be, and class names or ids that sites give it.
FRAME = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination pager skip"),
    "top": ("header div", "header masthead topbar branding site-title logo hero-nav"),
    "side": ("aside div section", "sidebar side widget related popular trending recommended more-stories tags author-box rail"),
    "advert": ("div aside section p ins", "ad ads advert advertisement advertising sponsor sponsored promo promotion banner adsbox"),
    "notice": ("div p section", "notice cookie cookies consent gdpr alert warning disclaimer paywall subscribe message popup modal"),
    "form": ("form div", "form search newsletter signup login contact subscribe-form poll"),
    "share": ("div ul", "share social sharing follow toolbar buttons meta-actions"),
    "comments": ("section div ol", "comments comment comment-list discussion responses replies reply respond disqus reviews"),
    "bottom": ("footer div", "footer bottom copyright legal colophon site-info"),
}
CONTENT = ("article main div section td", "content article post entry story main body text post-body entry-content article-body")
# Numbers of words in a block, for articles and their surroundings alike: length alone tells little.
LENGTHS = (1, 2, 5, 10, 20, 60, 120)
SYLLABLES = "the an ber sch la ción de que re ti on er ou st ung eau ment al or in é ñ ü".split()


def _words(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n)]
    junk = rng.choice(["", "", "", "", "", "***", "!!", " |", "$$$"])
    return (junk + " ").join(words).capitalize() + rng.choice([".", ".", ".", ""])


def _element(rng: random.Random, tags: str, names: str, inner: str, extra: str = "") -> str:
    tag = rng.choice(tags.split())
    name = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}"' if rng.random() < 0.75 or tag in ("div", "p", "td", "section", "ul", "ol") else ""
    return f"<{tag}{name}{extra}>{inner}</{tag}>"


def _part(rng: random.Random, kind: str, extra: str = "") -> str:
    link = lambda n: f'<a href="/{rng.randint(1, 99)}">{_words(rng, n)}</a>'
    links = "".join(f"<li>{link(rng.randint(1, 5))}</li>" for _ in range(rng.randint(2, 8)))
    prose = "".join(f"<p>{_words(rng, rng.choice(LENGTHS))}</p>" for _ in range(rng.randint(1, 4)))
    inner = {
        "menu": links, "share": links,
        "top": f"<h2>{link(3)}</h2><p>{_words(rng, 6)}</p>",
        "side": f"<h3>{_words(rng, 2)}</h3>" + rng.choice([f"<ul>{links}</ul>", prose]),
        "form": f"<label>{_words(rng, 3)}</label><input><select><option>{_words(rng, 1)}</select><button>{_words(rng, 1)}</button>",
        "comments": "".join(f"<div><b>{_words(rng, 2)}</b>{p}</div>" for p in prose.split("\n")) + prose,
        "bottom": f"&copy; {_words(rng, rng.choice(LENGTHS[:4]))} &middot; {rng.choice([link(2), _words(rng, 5)])}",
    }.get(kind) or rng.choice([_words(rng, rng.choice(LENGTHS)), prose])
    return _element(rng, *FRAME[kind], inner, extra)


def _article(rng: random.Random) -> str:
    blocks = [f"<h1>{_words(rng, rng.randint(2, 12))}</h1>"]
    for _ in range(rng.randint(1, 14)):
        text = _words(rng, rng.choice(LENGTHS))
        blocks.append(rng.choice([
            *[f"<p>{text}</p>"] * 8, f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<blockquote>{text}</blockquote>",
            f'<p>{text} <a href="/x">{_words(rng, 2)}</a> {text}</p>', f"<ul><li>{text}</li><li>{text}</li></ul>",
            f"<pre>{text}</pre>", f"<figure><figcaption>{text}</figcaption></figure>", f"<div>{text}</div>",
            f"<table><tr><td>{text}</td><td>{text}</td></tr></table>",
        ]))
    for kind in rng.choices(list(FRAME), k=rng.choice([0, 0, 1, 2, 3])):
        blocks.insert(rng.randint(1, len(blocks)), _part(rng, kind, ' data-main="no"'))
    return _element(rng, *CONTENT, "".join(blocks), " data-main")


def labelled_pages(n: int = 900, seed: int = 3) -> list[str]:
    """So many marked pages; the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        before = [_part(rng, k) for k in rng.sample(["menu", "top", "advert", "notice", "side", "form"], rng.randint(0, 4))]
        after = [_part(rng, k) for k in rng.sample(["comments", "side", "advert", "share", "form", "bottom", "notice"], rng.randint(0, 5))]
        body = "".join([*before, _article(rng), *after])
        pages.append(f"<html><head><title>{_words(rng, 4)}</title></head><body>{rng.choice([body, f'<div>{body}</div>'])}</body></html>")
    return pages
