"""Main text of web pages from the distribution of text over lines.

Markup is stripped so that every block of a page becomes a line. A line weighs as much as its text
outside links; menus, adverts and other parts around the content leave an empty line. Sums of
these weights over a sliding window of lines rise where the content begins (the surge) and fall to
nothing where it ends (the dive); the text between the two is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No pattern gives back what it has read, so a page is read once, however broken its tags are.
_TAG = re.compile(r"<(?:(!--)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*+))")
_ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_NUMBER = re.compile(r"&#0*(\d+)")

RAW = {"script", "style", "iframe", "textarea", "title"}
AROUND = {
    "head", "nav", "menu", "header", "footer", "aside", "form", "button", "select", "dialog", "noscript", "template", "svg",
}
#: Words in a class, id or role that mark a part as no content.
AROUND_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social",
    "sponsored", "subscribe", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "input", "ins", "kbd", "label", "mark", "noscript", "q", "s", "samp", "select", "small", "span", "strike", "strong",
    "sub", "sup", "svg", "template", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without an end tag end where one of these begins; a paragraph ends at any block.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
    "tbody": ("thead", "tbody", "tr"), "tfoot": ("thead", "tbody", "tr"),
}
#: What is open outside these isn't ended by what begins inside.
SCOPES = {"ul", "ol", "dl", "table", "button", "select", "noscript", "template", "svg"} | MAIN


class Part:
    """An element of a page: the words in its class, id and role, whether it is the page's first
    article or main element, whether it holds that, and whether it lies in a part that never counts."""

    __slots__ = ("name", "words", "first", "holds", "hidden")

    def __init__(self, name: str, attributes: str, hidden: bool):
        found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
        self.name, self.words = name, set(re.split(r"[^a-z]+", found)) if found else set()
        self.first = self.holds = False
        self.hidden = hidden or (name in AROUND and name not in ("form", "header"))

    def is_around(self, inside: bool) -> bool:
        """Whether it is no content; ``inside`` an article, a header is the article's own."""
        if self.name in MAIN:
            return not self.first and not self.words.isdisjoint({"comment", "comments"})
        if self.holds or self.name in ("html", "body"):
            return self.hidden
        own_header = inside or self.name in HEADINGS
        if self.name in AROUND and not (own_header and self.name == "header"):
            return True
        return not (self.words - {"header"} if own_header else self.words).isdisjoint(AROUND_NAMES)


@cache
def _raw_end(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+(?:>|\Z)", re.I)


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(_NUMBER.sub(lambda m: f"&#{m[1] if len(m[1]) < 8 else 0x110000}", text))


def _read(page: str) -> list[tuple[str, bool] | Part | None]:
    """A page in order: text and whether it is a link's, each element where it begins and again
    where it ends, and None for other line breaks. Plain inline elements are left out."""
    items: list[tuple[str, bool] | Part | None] = []
    held: list[Part] = []
    scopes: list[Counter[str]] = [Counter()]
    counts: Counter[str] = Counter()
    begun: set[str] = set()
    at, linked, marked_inline = 0, False, 0

    def end(name: str) -> None:
        """End the innermost element of this name and all that is open inside."""
        nonlocal marked_inline
        last = ""
        while last != name:
            part = held.pop()
            last = part.name
            if last in SCOPES:
                scopes.pop()
            scopes[-1][last] -= 1
            counts[last] -= 1
            marked_inline -= last in INLINE
            items.append(part)

    while tag := _TAG.search(page, at):
        items.append((page[at : tag.start()], linked))
        comment, other, closes, name = tag[1], tag[2], bool(tag[3]), (tag[4] or "").lower()
        if comment or other:
            stop = page.find("-->", tag.start() + 2) if comment else page.find(">", tag.end())
            at = len(page) if stop < 0 else stop + (3 if comment else 1)
            continue
        rest = _ATTRIBUTES.match(page, tag.end())
        at = rest.end()
        if name in RAW and not closes:
            stop = _raw_end(name).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if name == "a":
            linked = not closes and "href" in rest[1].lower()
        elif name == "br":
            items.append((" ", linked))
        elif name not in INLINE:
            linked = False
            items.append(None)
        if closes:
            near = name not in SCOPES and (name in INLINE or name in ("p", "li", "dt", "dd"))
            if (scopes[-1] if near else counts)[name] > 0:
                end(name)
            continue
        if name not in INLINE:
            for ended in ("p", *ENDED_BY.get(name, ())):
                while scopes[-1][ended] > 0:
                    end(ended)
        if name in VOID or rest[1].endswith("/"):
            continue
        part = Part(name, rest[1], bool(held) and held[-1].hidden)
        if name in INLINE:
            if not (marked_inline or name in AROUND or not part.words.isdisjoint(AROUND_NAMES)):
                continue
            marked_inline += 1
        if name in MAIN and name not in begun and not part.hidden:
            begun.add(name)
            part.first = True
            for outer in reversed(held):
                if outer.holds:
                    break
                outer.holds = True
        held.append(part)
        scopes[-1][name] += 1
        counts[name] += 1
        if name in SCOPES:
            scopes.append(Counter())
        items.append(part)
    items.append((page[at:], linked))
    while held:
        end(held[-1].name)
    return items


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The blocks of a page in order as (text, characters outside links, inside an article or main
    element). Parts around the content leave an empty line, inside an article none."""
    lines: list[tuple[str, int, bool]] = []
    piece: list[str] = []
    own, skipped, inside = 0, None, []

    def close() -> None:
        nonlocal own
        text = " ".join("".join(piece).split())
        if text:
            lines.append((text, own, bool(inside)))
        piece.clear()
        own = 0

    open_parts: set[int] = set()
    for item in _read(page):
        if skipped:
            if item is skipped:
                skipped = None
        elif isinstance(item, tuple):
            text = _unescape(item[0])
            piece.append(text)
            own += 0 if item[1] else len(text.strip())
        elif item is None:
            close()
        elif id(item) in open_parts:
            if item.name not in INLINE:
                close()
            if inside and item is inside[-1]:
                inside.pop()
        elif item.is_around(bool(inside)):
            skipped = item
            if item.name not in INLINE:
                close()
                if not inside:
                    lines.append(("", 0, False))
        else:
            open_parts.add(id(item))
            if item.name in MAIN:
                inside.append(item)
    close()
    return lines


def main_text(page: str, window: int = 3, surge: int = 80) -> str:
    """Text between each surge and the next dive, blocks joined by line breaks.

    A dive is a window of lines without text of their own, such as a list of links; the lines in it
    go. What lies between two dives stays if a window in it holds ``surge`` characters, or as many
    as the fullest window of a shorter page. Where a page marks its article, only lines in it count,
    and any text is a surge."""
    lines = page_lines(page)
    marked = any(inside for _, _, inside in lines)
    if marked:
        lines = [line for line in lines if line[2]]
    sizes = [own for _, own, _ in lines]
    if not any(sizes):  # all text is in links
        sizes = [len(text) for text, _, _ in lines]
    before = [0, *accumulate(sizes)]
    sums = [before[min(i + window, len(sizes))] - before[i] for i in range(len(sizes))]
    least = 1 if marked else min(surge, max(sums, default=0))
    kept: list[str] = []
    run: list[str] = []
    peak = empty = 0
    for i, (text, _, _) in enumerate(lines):
        if i + window <= len(lines) and not sums[i]:
            empty = i + window
        if i < empty:
            kept += run if peak >= least else []
            run, peak = [], 0
        else:
            run += [text] if text else []
            peak = max(peak, sums[i])
    return "\n".join(kept + (run if peak >= least else []))


def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(p.as_py() or "") for p in pages), type=pa.string())


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; empty for NULL, empty or content-free pages.

    A tag or comment that never ends takes the rest of its page with it, as in a browser.
    Repeated rows each get their own result; a column named ``output`` is replaced. Pages are read
    where they lie, without a shuffle.
    """
    return pages.withColumn(output, F.arrow_udf(_main_text, "string")(F.col(html_column)))
