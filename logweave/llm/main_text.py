"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass decides by
length, link density and the share of stop words.  Short or unclear blocks stay
open; the second pass gives them the label of the nearest decided block of the
same part of the page.  Parts that the markup names as menus, notices, adverts,
forms or comments are not main text, unless the first pass finds the page's text
there: a name such as "has-sidebar", or a form, may enclose the whole page.
"""

from __future__ import annotations

import heapq
import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import quoted

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their
they this to was we were which with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich ihr im ist mit
nach nicht noch sich sie sind so um und von vor war wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ont ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con del desde el ella ellos entre era esta este fue ha han hay las lo los más mi muy no nos o para pero
por porque se si sin sobre su sus también todo una y ya
""".split())

# Elements that end the block before them and start a new one.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section
select summary table tbody td tfoot th thead title tr ul
""".split())
# Elements that may hold several blocks, and those among them that are never main text.
HOLDERS = frozenset("""
article aside blockquote body dialog div dl fieldset footer form head header li main menu nav ol search section select
span table td ul
""".split())
FURNITURE = frozenset("aside button dialog footer head menu nav search select".split())
# Words in an element's class, id or role that name page furniture.
FURNITURE_WORDS = frozenset("""
ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs captcha comment comments commentlist consent
contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation
newsletter notice notices notification outbrain overlay pager pagination popup promo promoted promotion recommended related
replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola
toolbar widget widgets
""".split())
SILENT = "script|style|noscript|template|textarea|iframe|svg|math|object|canvas|video|audio"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?][^>]*+>""",
    re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[^\W\d_]+")
# Scripts written without spaces, of which about two characters make a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
SENTENCE_END = re.compile("[.!?\u2026\u3002\uff01\uff1f\u061f\u06d4\u0964\u1362]")

SHORT, LINKED, SPOKEN = 12, 0.4, 0.12  # words; share of characters in links; share of stop words
LARGE, MOST = 100, 10  # words of a part that may be the page's text without a heading; times the text elsewhere


@dataclass(eq=False)
class Named:
    """A form, or a part of the page that its class, id or role names as furniture."""

    around: Named | None
    titled: bool = False   # holds an article or a main heading
    words: int = 0         # in blocks that read like main text
    own: int = 0           # those of them in no named part inside this one
    article: bool = False  # some of its own are in an article
    enclosing: bool = False  # holds the page's text, so its name says nothing


@dataclass
class Block:
    text: str
    linked: int       # characters inside links
    part: int         # the article or other part of the page it belongs to
    article: bool
    furniture: bool
    named: Named | None = None
    good: bool | None = None


def _names_furniture(attributes: str) -> bool:
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return any(w.lower() in FURNITURE_WORDS for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names))


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text, in order.  Unclosed and stray tags are taken as they come."""
    out: list[Block] = []
    # Element, part, in an article, furniture, innermost named part.
    stack: list[tuple[str, int, bool, bool, Named | None]] = [("", 0, False, False, None)]
    text: list[str] = []
    linked = parts = in_link = 0

    def close() -> None:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            out.append(Block(whole, linked, *stack[-1][1:]))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            if in_link:
                linked += len(piece.strip())

    # No tag can start after the last ">", so broken ones there are not searched for an end.  An open comment hides the rest.
    at, last = 0, page.rfind(">") + 1
    comment = page.find("<!--", last)
    page = page if comment < 0 else page[:comment]
    for m in TAG.finditer(page, 0, last):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = int(not m[2])
        elif name == "br":
            text.append(" ")
        if name in BLOCKS:
            close()
            in_link = 0
        if name == "h1" and not m[2] and stack[-1][4] and not stack[-1][3]:
            stack[-1][4].titled = True
        if name not in HOLDERS:
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    if name == "span" and stack[i][4] is not stack[i - 1][4]:
                        close()
                    del stack[i:]
                    break
        else:
            if name == "body":
                del stack[1:]
            _, part, article, furniture, named = stack[-1]
            if name in ("article", "main"):
                parts += 1
                part, article = parts, True
                if name == "main":
                    furniture, named = False, None
                elif named and not furniture and not _names_furniture(m[4] or ""):
                    named.titled = True
            elif name in FURNITURE or name == "header" and not article:
                furniture = True
            elif name == "form" or name != "body" and _names_furniture(m[4] or ""):
                if name == "span":
                    close()
                named = Named(named)
            if not (m[4] or "").endswith("/"):
                stack.append((name, part, article, furniture, named))
    add(page[at:])
    close()
    return out


def _find_enclosing(blocks: list[Block], sizes: list[int]) -> None:
    """Mark the named parts that hold the page's text, from the outside in; ``sizes`` has the words of blocks like main text."""
    inside: dict[Named | None, list[Named]] = {}
    seen: set[Named] = set()
    elsewhere, in_article = 0, False
    for b, size in zip(blocks, sizes):
        if b.named is None:
            elsewhere += size
            in_article |= b.article and size > 0
        else:
            b.named.own += size
            b.named.article |= b.article and size > 0
        part = b.named
        while part and part not in seen:
            seen.add(part)
            inside.setdefault(part.around, []).append(part)
            part = part.around
    order = [None]
    for part in order:
        order += inside.get(part, [])
    for part in reversed(order[1:]):
        part.words += part.own
        if part.around:
            part.around.words += part.words
            part.around.titled |= part.titled
    open_parts: list[tuple[bool, int, int, Named]] = []
    number = {part: i for i, part in enumerate(order)}

    def look_into(part: Named | None) -> None:
        for p in inside.get(part, []):
            heapq.heappush(open_parts, (not p.titled, -p.words, number[p], p))

    look_into(None)
    while open_parts:
        part = heapq.heappop(open_parts)[-1]
        if part.titled:
            part.enclosing = part.words > elsewhere * (MOST if in_article else 1)
        else:
            part.enclosing = not in_article and part.words >= LARGE and part.words > elsewhere * MOST
        if part.enclosing:
            elsewhere += part.own
            in_article |= part.article
            look_into(part)


def main_blocks(blocks: list[Block]) -> list[str]:
    """The blocks that are main text.

    A page whose longer texts have few stop words on the whole is in a language
    without a list; sentences take the place of stop words there."""
    sizes, spoken = [], []
    for b in blocks:
        words = [w.lower() for w in WORD.findall(b.text)]
        if b.furniture or b.linked > LINKED * len(b.text):
            b.good = False
        sizes.append(max(len(words), len(UNSPACED.findall(b.text)) // 2))
        spoken.append(sum(w in STOP_WORDS for w in words))
    long = [i for i, b in enumerate(blocks) if b.good is None and sizes[i] >= SHORT]
    foreign = sum(spoken[i] for i in long) < SPOKEN * sum(sizes[i] for i in long)
    for i in long:
        if SENTENCE_END.search(blocks[i].text) if foreign else spoken[i] >= SPOKEN * sizes[i]:
            blocks[i].good = True
    sizes = [size if b.good else 0 for b, size in zip(blocks, sizes)]
    _find_enclosing(blocks, sizes)
    for b in blocks:
        if b.named and not b.named.enclosing:
            b.furniture, b.good = True, False
    # Nearest decided neighbour on either side within the same part; furniture says nothing about an article.
    said = [b.good for b in blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            b = blocks[i]
            if said[i] is not None and not (b.furniture and b.article):
                last[b.part] = (i, said[i])
            elif said[i] is None and b.part in last:
                near[i].append(last[b.part])
    for i, b in enumerate(blocks):
        if b.good is None:
            # Of two equally near neighbours, main text wins; without any, an open block is kept.
            b.good = min(((abs(i - j), not good) for j, good in near[i]), default=(0, False))[1] is False
    return [b.text for b in blocks if b.good]


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text``: blocks in page order, one per line.

    White space inside a block becomes one space and character references are
    decoded.  Null, empty and text-free pages give an empty text.  A column
    already called ``text`` is replaced; all others stay.
    """
    @F.arrow_udf("string")
    def extracted(texts: pa.Array) -> pa.Array:
        return pa.array(["\n".join(main_blocks(blocks_of(t))) if t else "" for t in texts.to_pylist()], pa.string())

    return pages.withColumn(text, extracted(quoted(page)))
