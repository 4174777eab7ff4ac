"""The main text of web pages by the distribution of text over their blocks.

Markup is cut into blocks of text.  Parts that say what they are (navigation, footers, forms, adverts, comments and so
on, by element, role or class) go first.  Over the other blocks a short window sums the characters outside links;
text begins where that sum surges and ends where it dives, and reaches to the edges of an article element there.
Short or linked paragraphs between two such places belong to the text; only a longer row of links is a menu.
Beside an article element, as for a notice or an advert below it, a passage needs twice as much text to count.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|annotation(?:-xml)?|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|<[a-zA-Z/!?][^>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded mphantom menclose".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: elements that never hold an article's text
ASIDE = frozenset("nav footer aside form button dialog menu header".split())
#: words that mark such a part where a class, id or role has them, alone or with words of layout only
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices popup modal newsletter subscribe signup nav navbar "
                  "navigation menu breadcrumb breadcrumbs header footer sidebar related share sharing social comment comments disqus contentinfo complementary search widget".split())

LAYOUT = frozenset("site page main global top bottom left right center upper lower inner outer primary secondary desktop mobile sticky fixed floating box block bar list item items link links button buttons "
                   "section area region wrapper wrap container content group panel slot unit row column col inline text title body form thread user reader article articles post posts story stories news".split())
#: how the last lines of a page begin or end that state its rights
RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b)|.*\ball rights reserved\W*\Z", re.I | re.S)


def _names_aside(names: str, inside: bool) -> bool:
    """Whether one of the names says that a part holds no article text: ``site-footer`` does, ``related-work`` doesn't."""
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        found = words & MARKS
        if found and words <= MARKS | LAYOUT and not (inside and found == {"header"}):
            return True
    return False


def _marked(name: str, attributes: str, inside: bool, forms: bool) -> bool:
    """Whether the element is a part without article text; a header inside an article belongs to it."""
    if name in ASIDE and not (forms and name == "form"):
        return not (name == "header" and inside)
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if key in ("class", "id", "role") and _names_aside(value, inside):
            return True
    return False


def _blocks(page: str, forms: bool = False) -> list[tuple[str, int, int]]:
    """(text, characters outside links, number of the outermost article element around it), in page order.

    The number is 0 without such an element, and -1 for a main heading there.  With ``forms``, forms are read too.
    """
    out: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked = link = article = articles = depth = inner = at = 0
    around: list[str] = []  # the open article elements
    skip = ""  # the element that is being left out, with ``depth`` open ones of its name and ``inner`` open articles

    def close(heading: bool = False) -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, len(text) - linked if 2 * linked < len(text) else 0, article or -heading))  # mostly links: a menu
        parts, linked = [], 0

    for tag in TOKEN.finditer(page):
        if not skip and tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (link > 0)
        at = tag.end()
        name, closing = (tag[3] or "").lower(), bool(tag[2])
        if not name:
            continue
        if skip:
            if name == skip and not tag[4].endswith("/"):
                depth += -1 if closing else 1
            if depth and name in ("article", "main") and (inner or not closing):
                inner += -1 if closing else 1
                continue
            if depth and not (closing and name in ("body", "html", "article", "main")):
                continue
            skip, inner = "", 0
            if name not in ("article", "main"):
                continue
        if name in INLINE:
            link = max(0, link + (-1 if closing else 1)) if name == "a" else link
            if name == "br":
                parts.append(" ")
            elif not closing and _marked(name, tag[4], article > 0, forms):
                skip, depth = name, 1
            continue
        close(closing and name == "h1")
        link = 0
        if name in ("article", "main"):
            if not closing:
                articles += not around
                around.append(name)
            elif name in around:
                while around.pop() != name:
                    pass
            article = articles if around else 0
        elif not closing and name not in VOID and _marked(name, tag[4], article > 0, forms):
            skip, depth = name, 1
    if not skip:
        parts.append(page[at:])
    close()
    return out


def _dense(plain: list[int], window: int, surge: int) -> list[bool]:
    """For each block, whether it has text and lies where the windows' sums of text are high."""
    return [n > 0 and sum(plain[max(0, i - window // 2) : i + window // 2 + 1]) >= surge for i, n in enumerate(plain)]


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The article's blocks, joined by line feeds; empty if there are none.

    ``surge`` characters outside links in ``window`` neighbouring blocks begin or continue the text.  Between two such
    places only more than ``window`` blocks that are mostly links are left out.  Next to an article element that holds
    text, other passages need ``2 * surge`` characters of their own; a main heading needs none.  Lines on rights at the
    end of the page are left out.  Forms are read only where nothing else has text, as they may enclose a whole page.
    A page without such a place is short, and all blocks of its articles count, or else all its blocks that are not links.
    """
    blocks = _blocks(page or "")
    chosen = _dense([n for _, n, _ in blocks], window, surge)
    if not any(chosen) and re.search("<form", page or "", re.I):
        enclosed = _blocks(page or "", forms=True)
        if any(dense := _dense([n for _, n, _ in enclosed], window, surge)):
            blocks, chosen = enclosed, dense
    while len(blocks) > 1 and blocks[-1][2] <= 0 and RIGHTS.match(blocks[-1][0]):
        del blocks[-1], chosen[-1]
    if not any(chosen):
        chosen = [n > 0 and a > 0 for _, n, a in blocks]
        if not any(chosen):
            return "\n".join(t for t, n, _ in blocks if n)
    reached = {a for (_, _, a), c in zip(blocks, chosen, strict=True) if c and a > 0}
    places: list[int] = []
    for outside, run in itertools.groupby(range(len(blocks)), lambda i: blocks[i][2] <= 0):
        own = list(run)
        if outside and reached and sum(blocks[i][1] for i in own) < 2 * surge:
            places += [i for i in own if chosen[i] and blocks[i][2] < 0]
        else:
            places += [i for i in own if chosen[i] or blocks[i][2] in reached]
    text = [blocks[places[0]][0]]
    for i, j in itertools.pairwise(places):
        between = range(i + 1, j)
        links = sum(blocks[k][1] == 0 for k in between)
        foreign = max(blocks[i][2], blocks[j][2]) > 0 and all(blocks[k][2] <= 0 for k in between)  # beside an article
        if foreign or links > window and 2 * links > len(between):
            between = range(0)
        text += [blocks[k][0] for k in between] + [blocks[j][0]]
    return "\n".join(text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of ``pages`` (page_id, url, html, ...).

    White space inside a block is one space, blocks are joined by one line feed.  Null or empty markup gives an empty
    text; broken markup is read as far as it goes; repeated rows give equal rows; other columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            text = [main_text(x) for x in rows.pop("html")]
            yield rows.assign(text=text, n_chars=[len(x) for x in text])

    fields = {x: pages.schema[x].dataType.simpleString() for x in ("page_id", "url")}
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInPandas(
        run, ", ".join(f"{k} {v}" for k, v in fields.items()) + ", text string, n_chars long")
