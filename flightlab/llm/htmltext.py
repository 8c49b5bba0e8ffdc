"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  Parts that a page marks as something else than
its article (navigation, forms, adverts, comments and so on) are left out.  The first pass decides
blocks with many links against, and blocks of some length with the usual share of stop words for.
The second pass gives every block still open the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|head|textarea|select|button)\b.*?(?:</\1\s*>|\Z)
                     |<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I | re.X)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
OTHER_PARTS = frozenset("nav aside form footer menu dialog".split())
_MARK = """(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notices?|popup|modal|newsletter
    |subscribe|signup|sidebar|widgets?|comments?|disqus|respond|share|sharing|social|related|breadcrumbs?|menu|nav|navbar
    |navigation|pagination|pager|footer|masthead|toolbar|login|search|complementary|contentinfo|dialog|hidden)"""
#: Words that say nothing about a part's purpose, and headers that are not an article's.
_NEUTRAL = "(?:list|area|site|page|global|left|right|top|bottom|main|primary|slot|box|user|posts?|links|wrap(?:per)?|container|section|block|inner|outer)"
_HEADER = "(?:site|page|global|top)[-_]header"
#: Whole class, id and role names that mark a part as something else than the article, such as "ad" or "left-sidebar".
MARKS = re.compile(f"(?:{_NEUTRAL}[-_])*{_MARK}(?:[-_](?:{_MARK}|{_NEUTRAL}))*|{_HEADER}", re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
#: Parts whose end tag may be left out, and the start tags that end them.
IMPLIED_ENDS = {
    "p": BLOCKS | OTHER_PARTS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a and are as at be by for from in is it of on or that the this to was with
    das dem den der des die ein eine für im ist mit nicht sich und von zu
    au ce dans de des du en est et il la le les par pour que qui sur un une
    al como con del el es esta las lo los no por se su y""".split())
MOST_LINKS = 0.5
LEAST_STOP_WORDS = 0.15
LEAST_LENGTH = 60


def left_out(name: str, attributes: str) -> bool:
    """Whether a part's attributes hide it, or mark it as something else than the article; no article is marked by a name."""
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and NOT_SHOWN.search(value):
            return True
        if key in ("class", "id", "role") and name not in ("body", "html", "main", "article") and any(map(MARKS.fullmatch, value.split())):
            return True
    return False


def blocks(page: str) -> list[tuple[str, float, bool]]:
    """Text, share of linked characters and whether it lies in the page's article, for each block."""
    found: list[tuple[str, float, bool]] = []
    text: list[str] = []
    linked = article = breaks = 0
    link = False
    skipped: list[str] = []     # the part that is being left out, and the open parts within it
    position = 0

    def close() -> None:
        nonlocal linked
        raw = "".join(text)
        joined = " ".join(raw.split())
        if joined:
            found.append((joined, linked / max(1, len(raw.strip())), article > 0))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked, breaks
        if piece and not skipped:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece) * link
            if not piece.isspace():
                breaks = 0

    for tag in TAG.finditer(page):
        add(page[position:tag.start()])
        position = tag.end()
        name, closing = (tag[3] or "").lower(), tag[2] == "/"
        if not name:
            continue
        if skipped and name in ("article", "main") and not closing and skipped[0] not in ("article", "main") and not article:
            skipped.clear()     # an unclosed part before the article does not swallow it
        if skipped:
            part = name in BLOCKS or name in OTHER_PARTS
            if closing and name in skipped:
                while skipped.pop() != name:
                    pass
                continue
            if closing:
                # The end of a part around it ends what is left out, if that needs no end tag or the article is over.
                if name in ("article", "main") and article or part and name != "p" and all(s in IMPLIED_ENDS for s in skipped):
                    skipped.clear()
            else:
                while skipped and name in IMPLIED_ENDS.get(skipped[-1], ()):
                    skipped.pop()
                if skipped and part and name != "hr":
                    skipped.append(name)
            if skipped:
                continue
        if name == "a":
            link = not closing
        elif name == "br":
            breaks += 1
            close() if breaks > 1 else add(" ")
        elif name in BLOCKS or name in OTHER_PARTS:
            close()
            link = False
            if closing:
                article -= name in ("article", "main") and article > 0
            elif name in OTHER_PARTS or name == "header" and not article or left_out(name, tag[4]):
                if name != "hr":
                    skipped.append(name)
            else:
                article += name in ("article", "main")
    add(page[position:])
    close()
    return found


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    parts = blocks(page)
    if any(inside for _, _, inside in parts):
        parts = [p for p in parts if p[2]]
    usual = []
    for text, links, _ in parts:
        words = text.lower().split()
        usual.append(links <= MOST_LINKS and len(text) >= LEAST_LENGTH and sum(w in STOP_WORDS for w in words) / len(words) >= LEAST_STOP_WORDS)
    if not any(usual):
        # The page may be in a language whose stop words are not known; length and links decide alone.
        usual = [len(text) >= LEAST_LENGTH for text, _, _ in parts]
    labels = [False if links > MOST_LINKS else True if long else None for (_, links, _), long in zip(parts, usual)]
    # Distance to, and label of, the last decided block on either side; on equal distance text wins.
    sides = []
    for order in (range(len(parts)), range(len(parts) - 1, -1, -1)):
        near: list[tuple[float, bool]] = [(float("inf"), True)] * len(parts)
        last = (float("inf"), parts[0][2] if parts else True)
        for i in order:
            last = (0, labels[i]) if labels[i] is not None else (last[0] + 1, last[1])
            near[i] = last
        sides.append(near)
    kept = [min(a, b, key=lambda side: (side[0], not side[1]))[1] for a, b in zip(*sides)]
    return "\n".join(text for (text, _, _), keep in zip(parts, kept) if keep)


def extract(page: Column) -> Column:
    """The main text of a column of HTML pages; null counts as an empty page and gives the empty text."""

    @F.arrow_udf("string")
    def text_of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return text_of(page)
