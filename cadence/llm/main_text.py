"""Main text of web pages by line-block distribution.

Markup is stripped so that each block of the page becomes a line and everything that is never main
text (menus, scripts, adverts, comments) leaves blank lines. Where the text in a window of neighbouring
lines rises from zero a stretch of text surges, where it falls back to zero it dives. If the page marks
an article or main part, that part is its main text; otherwise all stretches are that do not consist of
links. Length decides nothing: a title or closing line may stand alone between adverts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import ship_package

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b(?:"[^"]*"|'[^']*'|[^'">])*+>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>
      | <[!?][^>]*>""",
    re.S | re.I | re.X,
)
# Elements that do not interrupt a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = frozenset("head nav footer aside menu dialog".split())
_NAMES = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal
      |comments?|disqus|repl(?:y|ies)|respond|sidebar|side-bar|widget|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|share|sharing|social
      |related|recommended|newsletter|subscribe|complementary|contentinfo|search|pagination|pager)(?![a-z])""",
    re.I | re.X,
)


def _hidden(sizes: list[int], boxes: list[tuple[int, int, bool]], parts: list[tuple[int, int, bool]]) -> bytearray:
    """Which pieces of text the elements ``boxes`` hide; ``sizes`` are lengths without links.

    Layout wrappers are named after what stands beside the text ("has-sidebar"), so a box stays visible if
    it holds the page's main part or article, or if its name is all that speaks against it and it holds
    most of the text that smaller boxes leave. Articles also serve for comments and teasers: one counts if
    no more text than its own stands outside all boxes.
    """
    hidden, boxed = bytearray(len(sizes)), bytearray(len(sizes))
    for first, last, _ in boxes:
        boxed[first:last] = b"\1" * (last - first)
    free = sum(size for size, inside in zip(sizes, boxed) if not inside)
    upto = [0, *accumulate(sizes)]

    def length(span: tuple) -> int:
        return upto[span[1]] - upto[span[0]]

    kept = [(first, last) for first, last, main in parts if main or length((first, last)) >= max(free, 1)]
    if not any(main for _, _, main in parts):
        kept = sorted(kept, key=length)[-1:]
    # Boxes are nested or apart. A Fenwick tree sums the text already hidden inside one, and each piece
    # is hidden once, so that deep nesting costs no more than the page is long.
    gone = [0] * (len(sizes) + 1)

    def hidden_before(at: int) -> int:
        total = 0
        while at:
            total += gone[at]
            at &= at - 1
        return total

    left = sum(sizes)
    for first, last, named in sorted(boxes, key=lambda box: (box[2], length(box))):
        own = length((first, last)) - hidden_before(last) + hidden_before(first)
        if not (named and 2 * own > left) and not any(first <= a < b <= last for a, b in kept):
            at = hidden.find(0, first, last)
            while at >= 0:
                hidden[at] = 1
                node = at + 1
                while sizes[at] and node < len(gone):
                    gone[node] += sizes[at]
                    node += node & -node
                at = hidden.find(0, at + 1, last)
            left -= own
    return hidden


def page_lines(page: str, window: int) -> list[tuple[str, int]]:
    """The page as lines of text, each with the length that counts; blank lines are ``("", 0)``.

    Lines that are only links count nothing. If the page marks an article or main part, only its lines
    are kept, and all of them count.
    """
    pieces: list[tuple[str | None, bool, bool]] = []  # text or the end of a line, in a link, in an article
    boxes, parts, stack = [], [], []
    opened: Counter[str] = Counter()
    at = body = 0

    def pop() -> None:
        nonlocal body
        name, hides, named, main, _, first = stack.pop()
        body -= main
        opened[name] -= 1
        if first < len(pieces):
            if hides:
                boxes.append((first, len(pieces), hides == 1))
            elif main and (name == "main" or not named):
                parts.append((first, len(pieces), name == "main"))

    def add(text: str) -> None:
        if text:
            pieces.append((text, any(entry[4] for entry in stack[-3:]), body > 0))

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name not in _INLINE:
            pieces.append((None, False, body > 0))
        elif name == "br":
            pieces.append((" ", False, body > 0))
        if name == "body" or (name == "p" and not token[2] and stack and stack[-1][0] == "p"):
            while stack and (name == "body" or stack[-1][0] == "p"):
                pop()
        if token[2]:
            if opened[name]:
                while stack[-1][0] != name:
                    pop()
                pop()
        elif name not in _VOID:
            main = name in ("article", "main")
            never = name in _NEVER or (name == "header" and not body)
            named = not never and name not in ("body", "html") and (name == "form" or _NAMES.search(token[4]) is not None)
            link = name == "a" and not (stack and stack[-1][0] in ("h1", "h2"))
            stack.append((name, 2 if never else int(named and not main), named, int(main), link, len(pieces)))
            opened[name] += 1
            body += main
    add(page[at:])
    pieces.append((None, False, body > 0))
    while stack:
        pop()

    hidden = _hidden([0 if text is None or linked else len(text.strip()) for text, linked, _ in pieces], boxes, parts)
    lines: list[tuple[str, int, bool]] = []
    words, own, gap = [], [], False
    for (text, linked, inside), gone in zip(pieces, hidden):
        if gone:
            gap = True
        elif text is not None:
            words.append(text)
            if not linked:
                own.append(text)
        else:
            line = " ".join(html.unescape("".join(words)).split())
            if line:
                counts = inside or len(own) == len(words) or any(c.isalnum() for c in html.unescape("".join(own)))
                lines.append((line, len(line) if counts else 0, inside))
            if gap:
                lines.extend([("", 0, inside)] * window)
            words, own, gap = [], [], False
    marked = any(inside and text for text, _, inside in lines)
    return [(text, size) for text, size, inside in lines if inside or not marked]


def main_text(page: str | None, window: int = 3) -> str:
    """Text between surge and dive points, blocks separated by an empty line.

    ``window`` is the number of lines looked at together; a stretch is left out if lines of links make up
    most of it. Null and empty pages give an empty text.
    """
    stretches, blank = [], window
    for text, size in page_lines(page or "", window):
        if size and blank >= window:
            stretches.append([0, []])
        blank = 0 if size else blank + 1
        if text and stretches:
            stretches[-1][0] += size
            stretches[-1][1].append(text)
    return "\n\n".join(text for size, texts in stretches if 2 * size >= sum(map(len, texts)) for text in texts)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length in code points.

    Null pages have an empty text. All rows stay; the two columns replace others of that name.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in ("text", "n_chars", html_column)]

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("__html")]
            new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new], [*others, "text", "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name in others)
    return pages.select(*others, F.col(html_column).alias("__html")).mapInArrow(extract, fields + "text string, n_chars long")
