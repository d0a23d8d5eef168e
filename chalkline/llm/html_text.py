"""Main text of web pages by tag-path ratios.

Every piece of text on a page belongs to a path of tags from the root. Per path
the length of the text and its punctuation are added up and divided by the number
of tags; the ratios are smoothed over neighbouring paths and multiplied. Paths
well below the best one are left out. Every article, section or other container
that holds one of the remaining paths belongs to the main text, with its headings
and short lines. Names such as "sidebar" only count against short pieces of text,
and against elements outside of the articles that a page marks as such. Reader
comments, adverts and notices read like articles: what is named as one of these is
left out at any length, as long as the page has other prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.tables import read_table

#: Comments, scripts and other raw elements, tags, and a tag that the page's end cuts off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-zA-Z!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that seldom hold the article, and names that mark such elements.
OUTSIDE = set("head nav header footer aside form button select dialog menu iframe object".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|sidebar"
    r"|menu|nav\w*|breadcrumbs?|footer|header|comments?|disqus|repl(?:y|ies)|related|recommend\w*|login|search)(?:$|[\s_-])", re.I)
#: Whole class names and ids of reader comments, adverts and notices, and the elements that such names count for.
UNWANTED = re.compile(
    r"(?!(?:has|no|with|without|is|show|hide)[-_])(?:[\w-]*[-_])?(?:comments?|disqus|repl(?:y|ies)|ads?|advert\w*|sponsor(?:ed)?|cookies?|consent|gdpr|newsletter)(?:[-_][\w-]*)?"
    r"|notices?|(?:site|privacy|legal|top)[-_]notice", re.I)
UNWANTED_IN = set("article section div ul ol li dl table p span".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
CONTAINERS = set("article main section div td body html".split())
#: Elements whose names say something about all that is in them.
GROUPS = set("section div td ul ol dl table p span".split())
#: An open element of the first kind ends when one of the second kind begins.
CLOSED_BY = {"p": set("p h1 h2 h3 h4 h5 h6 ul ol dl table div article section main nav header footer aside form blockquote pre hr figure".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?]")
#: Share of the best path's score that another path needs to count as content.
THRESHOLD = 0.1
#: What is left of the score of a doubtful path, and the characters a piece from which on names don't count against
#: a path, if it also has half of those of the path with the longest pieces.
DOUBT, PROSE = 0.05, 80


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Path and text of each block in page order; steps that look like menus and the like begin with a minus, comments, adverts and notices with an exclamation mark."""
    stack: list[tuple[str, str]] = []  # tag and step of the path
    out: list[tuple[tuple[str, ...], list[str]]] = []
    at, fresh, number = 0, True, 0

    def text(part: str) -> None:
        nonlocal fresh
        if part and (not fresh or not part.isspace()):
            if fresh:
                out.append((tuple(step for _, step in stack), []))
                fresh = False
            out[-1][1].append(part)

    for m in MARKUP.finditer(page):
        text(page[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            fresh = True
        elif tag == "br":
            text(" ")
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in CONTAINERS and tag in INLINE:
                    break
        elif tag not in VOID:
            for k in range(len(stack) - 1, -1, -1):
                if tag in CLOSED_BY.get(stack[k][0], ()):
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
            number += 1
            names = " ".join(filter(None, (x for n in NAMED.findall(m[4]) for x in n))) if "=" in m[4] else ""
            doubtful = tag in OUTSIDE and not (tag == "header" and any(t in ("article", "main") for t, _ in stack)) \
                or bool(names and tag in GROUPS and OUTSIDE_NAMES.search(names))
            if names and tag in UNWANTED_IN and any(map(UNWANTED.fullmatch, names.split())):
                step = f"!{tag}:{number}"
            else:
                step = f"-{tag}:{number}" if doubtful else f"{tag}:{number}" if tag in CONTAINERS else tag
            stack.append((tag, step))
    text(page[at:])
    found = ((path, " ".join(html.unescape("".join(parts)).split())) for path, parts in out)
    return [(path, words) for path, words in found if words]


def _tag(step: str) -> str:
    return step.lstrip("-!").split(":")[0]


def _holder(path: tuple[str, ...]) -> tuple[str, ...]:
    """Path of the innermost article, or else of the innermost container."""
    tags = [_tag(step) for step in path]
    for kinds in (("article", "main"), CONTAINERS):
        for k in range(len(tags), 0, -1):
            if tags[k - 1] in kinds:
                return path[:k]
    return ()


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The blocks of the main text, joined by line breaks."""
    found = blocks(page or "")
    if not found:
        return ""
    paths = {path: k for k, path in enumerate(dict.fromkeys(p for p, _ in found))}
    totals = np.zeros((len(paths), 3))
    for path, words in found:
        totals[paths[path]] += len(words), len(PUNCTUATION.findall(words)), 1
    ratios = (totals[:, :2] + (0, 1)) / totals[:, 2:]
    smooth = (np.vstack([ratios[:1], ratios[:-1]]) + 2 * ratios + np.vstack([ratios[1:], ratios[-1:]])) / 4
    score = smooth[:, 0] * smooth[:, 1] * totals[:, 2] ** 0.5
    # an element whose own elements have half of the page's text holds the article, whatever its name
    inside = Counter()
    for path, words in found:
        inside.update({step: len(words) for step in path[:-1] if step[0] == "-"})
    half = totals[:, 0].sum() / 2
    unwanted = {path for path in paths if any(step[0] == "!" for step in path)}
    wanted = [path for path, k in paths.items() if path not in unwanted and (ratios[k, 0] >= PROSE or any(_tag(step) in ("article", "main") for step in path))]
    if not wanted:
        unwanted = set()
    doubts = {path: [step for step in path if step[0] == "-" and inside[step] < half or step[0] == "!" and unwanted] for path in paths}
    prose = max(PROSE, ratios[:, 0].max() / 2)
    articles = {path for path in paths if path not in unwanted and any(_tag(step) in ("article", "main") for step in path)}
    for k, (path, steps) in enumerate(doubts.items()):
        if path in unwanted or steps and articles and path not in articles:
            score[k] = 0  # the page itself says what these are, or where its articles are
        elif steps and (ratios[k, 0] < prose or any(_tag(step) in OUTSIDE for step in steps)):
            score[k] *= DOUBT
    kept = {path for path, k in paths.items() if score[k] >= threshold * score.max()}
    holders, cleared = {_holder(path) for path in kept}, {step for path in kept for step in path}
    return "\n".join(words for path, words in found if path in kept or _holder(path) in holders and cleared.issuperset(doubts[path]))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: `page_id, url, text, n_chars`.

    `pages` has `page_id`, `url` and `html`; other columns are ignored. A null or empty
    page, or one without any text of its own, has an empty text. Markup that is left
    open or cut off is read as browsers do. Repeated rows and null ids return a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [main_text(p.as_py()) for p in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
