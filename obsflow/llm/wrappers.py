"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over tags and text: a sequence whose
parts can be optional or repeated, with slots where texts differ.  Pages of a
host are aligned one after another with the host's wrapper so far; neighbouring
repeats fold into a repeated group, what only one side has becomes optional, and
unequal texts become a slot.  The element that holds most of what varies is the
host's content; the text of every page is read from it, without what the wrapper
knows as a fixed text of a named element, such as a notice on every page.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, partial
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is not markup, tags, and text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, by tag or by a word of their class, id or role.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTAINERS = CONTENT_TAGS | {"section", "div", "td"}
LONGEST_RUN = 12  # tags and texts in a repeated group of several elements; one element can have any length
FIXED_PAGES = 3  # different pages that must share a text before it counts as the host's, not the article's
SALTS = 16  # parts in which a host's pages and wrappers are dealt out
MOST = 0.7  # part of the varying text that a content element holds


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, value, names): an opening or closing tag with its class, id and role, a line each, or a text."""
    for found in TOKEN.finditer(html):
        _, closing, tag, attributes, text = found.groups()
        if text is not None:
            yield "text", text, ""
        elif tag:
            names = "\n".join(filter(None, (a or b or c for a, b, c in NAMES.findall(attributes)))) if "=" in attributes else ""
            yield "close" if closing else "open", tag.lower(), names


def element(tag: str, names: str) -> str:
    """How a wrapper names an element: its tag and names without digits, which number pages and items."""
    return f"{tag} {re.sub(r'[0-9]+', '', names)}".strip()


# A wrapper is a list of parts: ["<", element], [">", tag], ["#", characters, text or None for a slot,
# checksums of some pages with this text], ["+", parts] for a repeated and ["?", parts] for an optional group.


def shape(part: list) -> str:
    if part[0] == "#":
        return "#"
    return part[0] + part[1] if isinstance(part[1], str) else part[0] + "(" + "".join(map(shape, part[1])) + ")"


def merge(a: list, b: list) -> list:
    """One part for two of the same shape."""
    if a[0] == "#":
        same = a[2] is not None and a[2] == b[2]
        return ["#", a[1] + b[1], a[2] if same else None, sorted({*a[3], *b[3]})[:FIXED_PAGES] if same else []]
    return a if isinstance(a[1], str) else [a[0], [merge(x, y) for x, y in zip(a[1], b[1])]]


def page_wrapper(html: str) -> list:
    """The page as a wrapper, with neighbouring repeats folded."""
    parts: list[list] = []
    shapes: list[str] = []
    page = [crc32(html.encode("utf-8", "replace"))]
    open_: list[tuple[str, int]] = []  # tag and where its element starts
    for kind, value, names in tokens(html):
        if kind == "text":
            text = " ".join(unescape(value).split())
            if not text:
                continue
            part = ["#", len(text), text, page]
        else:
            part = ["<", element(value, names)] if kind == "open" else [">", value]
        parts.append(part)
        shapes.append(shape(part))
        if kind == "open" and value not in VOID:
            open_.append((value, len(parts) - 1))
        elif kind == "close":
            start = next((at for tag, at in reversed(open_) if tag == value), None)
            _close(open_, value, lambda e: e[0])
            if start is not None and _fold(parts, shapes, len(parts) - start):
                continue
        for n in range(2, min(LONGEST_RUN, len(parts) - 1) + 1):
            if _fold(parts, shapes, n):
                break
    return parts


def _fold(parts: list[list], shapes: list[str], n: int) -> bool:
    """Fold the last ``n`` parts into the group or the equal parts before them, if they repeat those."""
    if n < 2 or n >= len(parts) or shapes[-n][0] != "<":
        return False
    if shapes[-n - 1] == "+(" + "".join(shapes[-n:]) + ")":
        group = ["+", [merge(a, b) for a, b in zip(parts[-n - 1][1], parts[-n:])]]
        parts[-n - 1 :] = [group]
        del shapes[-n:]
        return True
    if shapes[-n:] == shapes[-2 * n : -n]:
        group = ["+", [merge(a, b) for a, b in zip(parts[-2 * n : -n], parts[-n:])]]
        parts[-2 * n :] = [group]
        shapes[-2 * n :] = [shape(group)]
        return True
    return False


def align(a: list, b: list) -> list:
    """The least general wrapper of this kind that fits what either of two fits."""
    bare = lambda part: shape(part[1][0]) if part[0] == "?" and len(part[1]) == 1 else shape(part)
    inner = lambda part: part[1][0] if part[0] == "?" and len(part[1]) == 1 else part
    left, right = [bare(p) for p in a], [bare(p) for p in b]
    if left == right:
        return [merge(x, y) if x[0] == y[0] else ["?", [merge(inner(x), inner(y))]] for x, y in zip(a, b)]
    joined: list = []
    for what, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if what == "equal":
            joined += align(a[i:j], b[k:m])
        else:
            joined += [p if p[0] == "?" else ["?", [p]] for p in a[i:j] + b[k:m]]
    return joined


def content_element(wrapper: list) -> str:
    """The innermost unrepeated element with most of the varying text (of all text, if none varies); '' if there is none."""
    for varying in (True, False):
        held: dict[str, int] = {}
        total = 0
        open_: list[str] = []

        def walk(parts: list, repeated: bool) -> None:
            nonlocal total
            for part in parts:
                if part[0] == "<" and part[1].split()[0] not in VOID:
                    open_.append(part[1])
                    if part[1].split()[0] in CONTAINERS and not repeated:
                        held.setdefault(part[1], 0)
                elif part[0] == ">":
                    _close(open_, part[1], lambda e: e.split()[0])
                elif part[0] == "#" and not (varying and part[2] is not None) and not any(_aside(*e.partition(" ")[::2]) for e in open_):
                    total += part[1]
                    for e in set(open_) & held.keys():
                        held[e] += part[1]
                elif part[0] in "+?":
                    walk(part[1], repeated or part[0] == "+")

        walk(wrapper, False)
        if total:
            break
    content = [e for e in held if held[e] >= MOST * total and held[e]]
    return next((e for e in content if e.split()[0] in CONTENT_TAGS), content[-1] if content else "")


def fixed_texts(wrapper: list) -> list[tuple[str, str]]:
    """Texts that are the same on all pages which have them, each with the innermost named element around it."""
    found: list[tuple[str, str]] = []
    open_: list[str] = []

    def walk(parts: list) -> None:
        for part in parts:
            if part[0] == "<" and part[1].split()[0] not in VOID:
                open_.append(part[1])
            elif part[0] == ">":
                _close(open_, part[1], lambda e: e.split()[0])
            elif part[0] == "#" and part[2] is not None and len(part[3]) >= FIXED_PAGES:
                found.append((_named_element(open_), part[2]))
            elif part[0] in "+?":
                walk(part[1])

    walk(wrapper)
    return sorted({f for f in found if f[0]})


def _named_element(open_: list[str]) -> str:
    """The innermost element with a class, id or role; '' if the content element or none is nearer."""
    for e in reversed(open_):
        if e.split()[0] in CONTENT_TAGS:
            return ""
        if " " in e:
            return e
    return ""


def _aside(tag: str, names: str, within: bool = False) -> bool:
    """Whether an element is beside the main text by its tag or names.

    ``within`` the content, a name counts only if it says nothing else: there,
    "social history" is a part of the article.
    """
    if tag in ASIDE_TAGS:
        return True
    if not names or tag in CONTENT_TAGS or tag == "body":
        return False
    test = all if within else any
    return any(test(ASIDE_WORDS.search(word) for word in name.split()) for name in names.split("\n") if name.strip())


def _close(open_: list, tag: str, tag_of) -> None:
    """Close the innermost open ``tag`` with all in it; a stray end tag closes nothing."""
    for at in range(len(open_) - 1, -1, -1):
        if tag_of(open_[at]) == tag:
            del open_[at:]
            return


def main_text(html: str, content: str, fixed: frozenset[tuple[str, str]] = frozenset()) -> str:
    """The text blocks of the element ``content``, or of the whole page where it has none, joined by empty lines.

    ``fixed`` holds texts to leave out, with the named element they stand in.
    """
    inside, everywhere = _blocks(html, content, fixed)
    return "\n\n".join(inside or everywhere)


def _blocks(html: str, content: str, fixed: frozenset[tuple[str, str]]) -> tuple[list[str], list[str]]:
    found: tuple[list[str], list[str]] = ([], [])
    open_: list[tuple[str, bool, bool, str]] = []  # tag, whether in the content, whether in something aside, element
    pieces: list[str] = []
    where = (False, False)

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not where[1]:
            found[1].append(text)
            if where[0]:
                found[0].append(text)

    for kind, value, names in tokens(html):
        if kind == "text":
            if not (fixed and where[0] and (_named_element([o[3] for o in open_]), " ".join(unescape(value).split())) in fixed):
                pieces.append(value)
            continue
        if value == "br":
            pieces.append(" ")
        if value not in BLOCKS and not (kind == "open" and _aside(value, names, where[0])) and value not in ASIDE_TAGS:
            if kind == "open" and value not in VOID:
                open_.append((value, *where, element(value, names)))
            elif kind == "close" and open_ and open_[-1][0] == value:
                outer = where
                open_.pop()
                now = open_[-1][1:3] if open_ else (False, False)
                if now != outer:
                    end_block()
                    where = now
            continue
        end_block()
        if kind == "open" and value not in VOID:
            own = element(value, names)
            within = where[0] or bool(content) and own == content
            aside = where[1] or _aside(value, names, within) or (value == "header" and not within)
            open_.append((value, within, aside, own))
        elif kind == "close":
            _close(open_, value, lambda e: e[0])
        where = open_[-1][1:3] if open_ else (False, False)
    end_block()
    return found


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among a task's pages."""
    known: dict[str, list] = {}
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = page_wrapper(html)
            known[host] = align(known[host], page) if host in known else page
    yield _named(known.items(), json.dumps)


def _join(batches: Iterator[pa.RecordBatch], value) -> Iterator[pa.RecordBatch]:
    """``value`` of the wrapper that fits all wrappers of a host, which lie next to each other."""
    host, wrapper = None, []
    for batch in batches:
        done = []
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != host and host is not None:
                done.append((host, wrapper))
            wrapper = align(wrapper, json.loads(text)) if name == host else json.loads(text)
            host = name
        yield _named(done, value)
    if host is not None:
        yield _named([(host, wrapper)], value)


def _named(items, value) -> pa.RecordBatch:
    pairs = [(host, value(wrapper)) for host, wrapper in items]
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in range(2)], ["host", "found"])


def _rule(wrapper: list) -> str:
    """What extraction needs of a wrapper, as JSON: the content element and the fixed texts."""
    return json.dumps([content_element(wrapper), fixed_texts(wrapper)])


@lru_cache(maxsize=256)
def _read_rule(rule: str | None) -> tuple[str, frozenset[tuple[str, str]]]:
    content, fixed = json.loads(rule) if rule else ("", [])
    return content, frozenset(map(tuple, fixed))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html, *_read_rule(rule)) for html, rule in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; the text is empty where there is none.

    Blocks are in page order with an empty line between them, character
    references decoded and white space within a block made one space.  Pages
    without a readable host share a wrapper; null html is an empty page.

    Tasks infer a wrapper for each host they meet.  Those of a host are aligned in
    several parts first and then together, and its pages are dealt out likewise,
    so a host with a third of all pages is no task's alone.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    wrappers = rows.select("host", "html").mapInArrow(_infer, "host string, found string")
    salt = lambda c: F.pmod(F.xxhash64(c), F.lit(SALTS))
    parts = wrappers.repartition("host", salt("found")).sortWithinPartitions("host", "found").mapInArrow(partial(_join, value=json.dumps), "host string, found string")
    rules = parts.repartition("host").sortWithinPartitions("host", "found").mapInArrow(partial(_join, value=_rule), "host string, found string")
    rules = rules.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
    return dealt.join(rules, ["host", "salt"], "left").select("page_id", "url", "html", "found").mapInArrow(_extract, "page_id long, url string, text string")
