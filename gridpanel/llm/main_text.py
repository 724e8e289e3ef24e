"""Main text of web pages, found as the maximum-scoring run of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridpanel.llm.vectors import sampled

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold an article's text.
DROPPED = frozenset("head title script style noscript template svg math iframe object canvas nav footer aside form button select textarea menu dialog video audio".split())
#: Their content is not markup.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "svg", "math", "iframe")
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar sidenav aside complementary widget footer masthead contentinfo toolbar "
    "comment comments disqus respond replies share sharing social related recommended newsletter subscribe signup login search pagination pager skip".split()
)
#: Names of reader comments, which can be longer than the article.
THREADS = frozenset("comment comments disqus respond replies".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Marks that delimit the article on labelled pages.
LABELS = ("article", "main")

_RAW_START = re.compile(r"<(" + "|".join(RAW) + r")\b[^>]*>", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in RAW}
#: A declaration, a tag, or a tag with a quote that is never closed.
_TAG = re.compile(
    r"<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*)[^>]*>",
    re.IGNORECASE,
)
_SIDE_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _beside(attributes: str) -> bool:
    """Whether a class, id or role says that an element stands beside the article."""
    return any(part.lower() in SIDE_WORDS for found in _SIDE_ATTRIBUTE.findall(attributes) for part in _NAME_PART.findall("".join(found)))


def _thread(attributes: str) -> bool:
    """Whether an element's whole class or id is a name of reader comments."""
    return any(name.lower() in THREADS for found in _SIDE_ATTRIBUTE.findall(attributes) for name in "".join(found).split())


def _closings(found: list[tuple[str, str, str]]) -> dict[int, int]:
    """Where the elements that are closed start and end."""
    opened, ends = defaultdict(list), {}
    for i, (tag, end, _) in enumerate(found):
        if tag and not end:
            opened[tag].append(i)
        elif tag and opened[tag]:
            ends[opened[tag].pop()] = i
    return ends


def _markup(page: str) -> Iterator[tuple[int, int, tuple[str, str, str] | None]]:
    """Start and end of each piece of markup, with name, '' or '/', and attributes if it is a tag.

    A search that found nothing is not repeated further on, so the time grows with the page's
    length even if nothing is closed.
    """
    last, unclosed, at = page.rfind(">"), set(), 0
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, None
            continue
        if start > last:  # no tag ends any more, but a comment may still hide the rest
            at = page.find("<!--", start)
            if at < 0:
                return
            continue
        raw = _RAW_START.match(page, start)
        if raw and (name := raw[1].lower()) not in unclosed:
            if closing := _RAW_END[name].search(page, raw.end()):
                at = closing.end()
                yield start, at, None
                continue
            unclosed.add(name)
        if m := _TAG.match(page, start):
            at = m.end()
            tag = m["tag"] or m["tag2"]
            yield start, at, (tag.lower(), m["end"] or m["end2"] or "", m["attributes"] or "") if tag else None
        else:
            at = start + 1


def page_items(page: str) -> list[tuple[str, str, bool]]:
    """Texts ('' and the text) and tags (name, '' or '/') in page order, each with whether it lies in a dropped element."""
    found, at = [], 0
    for start, end, tag in _markup(page):
        if start > at:
            found.append(("", page[at:start], ""))
        at = end
        if tag:
            found.append(tag)
    if at < len(page):
        found.append(("", page[at:], ""))
    # An element that is never closed would hide the rest of the page.
    ends = _closings(found)
    hidden, labelled, until = [False] * len(found), 0, -1
    for i, (tag, value, attributes) in enumerate(found):
        if i > until:
            if tag in LABELS:
                labelled += -1 if value else 1
            elif i in ends and (tag in DROPPED or (tag == "header" and labelled <= 0) or (tag not in ("body", "html") and _thread(attributes))):
                until = ends[i]
        hidden[i] = i <= until
    words = [0, *accumulate(0 if tag or out else len(value.split()) for (tag, value, _), out in zip(found, hidden, strict=True))]

    marks = []
    for label in LABELS:
        spans = [(i, ends[i]) for i, (tag, _, _) in enumerate(found) if tag == label and i in ends and words[ends[i]] > words[i]]
        marks += [max(spans, key=lambda s: words[s[1]] - words[s[0]])] if spans else []
    first, last = marks[-1] if marks and found[marks[-1][0]][0] == "main" else (0, len(found))

    def wraps(start: int, end: int) -> bool:
        """Whether an element holds the longest article or most of the words, so that its name speaks of the page's layout."""
        held = words[max(first, min(end, last))] - words[min(last, max(start, first))]
        return 2 * held > words[last] - words[first] or any(start < a and b < end for a, b in marks)

    until = -1
    for i, (tag, _, attributes) in enumerate(found):
        if i > until and not hidden[i] and i in ends and attributes and tag not in (*LABELS, "body", "html") and _beside(attributes) and not wraps(i, ends[i]):
            until = ends[i]
        hidden[i] |= i <= until
    return [(tag, value, out) for (tag, value, _), out in zip(found, hidden, strict=True)]


def score_weights(inside: Counter, outside: Counter) -> dict[str, float]:
    """Scores from counts on labelled pages: '' for a word (positive), names for tags (negative).

    A tag weighs more, the more often it stands outside articles.
    """
    words = math.log((inside[""] + 1) / (outside[""] + 1) + 1)
    return {"": max(0.1, words)} | {t: -max(0.1, math.log((outside[t] + 1) / (inside[t] + 1) + 1)) for t in {*inside, *outside} - {""}}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Borders of the run with the largest sum, by one scan; the first and shortest of equals."""
    best, borders, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, borders = total, (start, i + 1)
    return borders


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text blocks of the best run of a page, joined by an empty line."""
    items = page_items(page or "")
    other = min(weights.values())
    # What is dropped counts for nothing, so the text on both sides of it stays together.
    scores = [0.0 if dropped else weights.get(tag, other) if tag else weights[""] * len(value.split()) for tag, value, dropped in items]
    start, end = best_run(scores)
    blocks, block = [], []
    for tag, value, dropped in items[start:end]:
        if tag in BLOCKS:
            blocks.append("".join(block))
            block = []
        elif tag in ("br", "td", "th"):
            block.append(" ")
        elif not tag and not dropped:
            block.append(value)
    blocks.append("".join(block))
    return "\n\n".join(text for b in blocks if (text := " ".join(html.unescape(b).split())))


def count_labelled(page: str) -> tuple[Counter, Counter]:
    """Words and tags inside and outside the article of a page that marks it; nothing for other pages."""
    inside, outside, depth, marked = Counter(), Counter(), 0, False
    for tag, value, _ in page_items(page):
        if tag in LABELS:
            depth, marked = max(0, depth + (-1 if value else 1)), True
        elif tag not in ("html", "body"):
            (inside if depth else outside)[tag] += 1 if tag else len(value.split())
    return (inside, outside) if marked else (Counter(), Counter())


def learn_weights(pages: DataFrame, text: str = "html", sample: int = 2000) -> dict[str, float]:
    """Scores of words and tags from those of up to ``sample`` pages whose markup delimits the article."""
    chosen = sampled(pages.select(F.col(text).cast("string").alias("page")), sample).where("page IS NOT NULL")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for frame in frames:
            for page in frame["page"]:
                one, two = count_labelled(page)
                inside.update(one)
                outside.update(two)
        yield pd.DataFrame([(t, inside[t], outside[t]) for t in {*inside, *outside}], columns=["tag", "inside", "outside"])

    # Tag names of a bounded sample.
    rows = chosen.mapInPandas(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside").alias("a"), F.sum("outside").alias("b")).collect()
    return score_weights(Counter({r.tag: r.a for r in rows}), Counter({r.tag: r.b for r in rows}))


def extract_main_text(pages: DataFrame, text: str = "html", output: str = "text", sample: int = 2000) -> DataFrame:
    """Adds each page's article to its row, without menus, headers, footers, notices, adverts, forms and comments.

    Words score positive and tags negative; a linear scan finds the contiguous region
    with the largest sum. The weights come from those of the pages that mark their
    article themselves (``sample`` pages at most). Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an empty
    line. Null pages and pages without text give ''. Rows are kept as they are; a
    column named like ``output`` is replaced.
    """
    weights = learn_weights(pages, text, sample)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return pages.withColumn(output, extract(F.col(text).cast("string")))
