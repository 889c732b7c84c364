"""Main text of web pages, with the pages' templates deduced from all pages of a host.

Every element and every text of a page is a token, told apart by its path of elements. Tokens that
occur on the same pages of a host form an equivalence class. A class is valid where a text nests in
an element of the same class: the text then stands wherever the element does, so both belong to the
template, such as a notice or the label of a menu. What remains are the slots; those in the article
make up the main text.

A text's pages are among those of its element, so the two are in one class if they are on equally many.
"""

from __future__ import annotations

import hashlib
import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.tables import stored

#: A text of the template is on so many pages with different articles. Smaller hosts have no template:
#: there, tags and class names alone tell what isn't the article.
LEAST_PAGES = 8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Elements without text to read. Those of the inner group run to the end of the page if they aren't closed.
    r"|<((script|style|textarea|iframe|title)|noscript|template|svg|select)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1\s*>|(?(2)\Z|(?!)))"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none\b", re.I)
#: Elements that hold nothing, and tags of those above that are closed in themselves or never.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "script style textarea iframe title noscript template svg select".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
OPTIONS = frozenset("option optgroup".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
ASIDE = frozenset("nav footer aside button head menu dialog option optgroup".split())
MAIN_NAMES = frozenset(["main", "main-content"])
#: Whole names in class, id or role that mark what isn't the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo promotion banner cookie cookies consent notice notices alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies related share "
    "sharing social subscribe newsletter popup modal widget complementary contentinfo search pagination "
    "cookie-banner cookie-notice cookie-consent site-footer page-footer main-menu main-nav site-nav comments-area "
    "comment-list related-posts related-articles share-buttons social-share social-links newsletter-signup".split()
)


class _Beside:
    """An element that seems to stand beside the article, and how many articles and mains are in it."""

    def __init__(self):
        self.held = [0, 0]


def _attributes(tag: str) -> tuple[set[str], bool]:
    """The names in a tag's class, id and role, and whether the tag hides its element."""
    names, hidden = set(), False
    for m in _ATTRIBUTE.finditer(tag):
        key, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if key in ("class", "id", "role"):
            names.update(value.split())
        hidden = hidden or (key == "hidden" and value != "false") or (key == "style" and bool(_NOT_SHOWN.search(value)))
    return names, hidden


def texts(page: str) -> list[tuple[str, str, bool, bool]]:
    """(path, text, in the article, set aside) of every block of text of a page.

    Blocks end at every element that isn't inline; character references are decoded and white
    space becomes single spaces. Names set no body, main or article aside, and no element that all
    articles or mains of the page are in; an article within another, such as a comment, counts as text.
    Of a header within the article only the headings are text, not its bylines and links.
    """
    blocks = []
    # Name, path, in a main, in an article, set aside for sure, and the elements around that seem to be aside.
    stack: list[tuple[str, str, bool, bool, bool, tuple[_Beside, ...]]] = [("", "", False, False, False, ())]
    held = [0, 0]
    parts: list[str] = []
    end = 0
    place = stack[0]
    for tag in [*_TAG.finditer(page), None]:
        part = page[end : tag.start() if tag else len(page)]
        if part:
            parts.append(part)
            place = stack[-1] if stack[-1][0] not in INLINE or len(parts) == 1 else place
        end = tag.end() if tag else end
        name = ((tag[4] or tag[7] or "") if tag else "end").lower()
        if not name and not (tag and tag[1]):
            continue
        if name in INLINE and name != "br":
            closing, breaks = bool(tag[3] or tag[6]), False
        elif name == "br":
            parts.append(" ")
            continue
        else:
            closing, breaks = bool(tag and (tag[3] or tag[6])), True
        if breaks and parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, place))
            parts = []
        if not tag or tag[1]:
            continue
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            if name in ("p", "li") and (open_ := [k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in (name, "ul", "ol", "div", "article")]) and stack[open_[0]][0] == name:
                del stack[open_[0] :]
            while stack[-1][0] in OPTIONS and name not in OPTIONS:
                stack.pop()
            _, path, main, article, aside, beside = stack[-1]
            names, hidden = _attributes(tag[5] or tag[8] or "")
            is_main, is_article = name == "main" or bool(names & MAIN_NAMES), name == "article"
            if not article and (is_main or is_article):
                for counts in (held, *(b.held for b in beside)):
                    counts[0] += is_article
                    counts[1] += is_main
            elif name == "form" or (names & ASIDE_NAMES and name not in ("html", "body")):
                beside = (*beside, _Beside())
            if name in HEADINGS and aside == "header":
                aside = False
            if name == "header" and not aside:
                aside = "header" if main or article else True
            aside = aside or name in ASIDE or (hidden and name not in ("html", "body"))
            label = re.sub(r"\d+", "", f"{name}.{'.'.join(sorted(names))}") if names and name not in INLINE else name
            path = path if name in INLINE or path.endswith("/" + label) else f"{path}/{label}"
            if len(path) > 500:
                path = f"{hashlib.sha256(path.encode()).hexdigest()}/{label[-100:]}"
            stack.append((name, path, main or is_main, article or is_article, aside, beside))
    around = lambda b: any(n and n == total for n, total in zip(b.held, held, strict=True))
    return [
        (path, text, main or article, aside or not all(around(b) for b in beside))
        for text, (_, path, main, article, aside, beside) in blocks
    ]


def _hashes(values: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(values, dtype=object), categorize=False) if values else np.empty(0, np.uint64)


def _main_blocks(page: str | None) -> list[tuple[str, str]]:
    """(path, text) of the blocks that aren't set aside: those in the article, or all if there is none."""
    blocks = [(path, text, article) for path, text, article, aside in texts(page or "") if not aside]
    within = any(article for _, _, article in blocks)
    return [(path, text) for path, text, article in blocks if article or not within]


def _tokens(blocks: list[tuple[str, str]]) -> np.ndarray:
    return _hashes([f"{path}\0{text}" for path, text in blocks]).view(np.int64)


def template_texts(pages: DataFrame) -> DataFrame:
    """The texts that belong to a host's template: (host, template), hashes of path and text in an array."""

    def count(batches):
        for batch in batches:
            hosts, elements, tokens, marks = [], [], [], []
            for host, page in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
                blocks = _main_blocks(page)
                if blocks:
                    # Pages with the same article have the same mark, so copies don't make a template.
                    mark = np.int64(1) << (_hashes(["\n".join(text for _, text in blocks)]).view(np.int64)[0] & 63)
                    found = {path: None for path, _ in blocks}
                    inside = list(dict.fromkeys(blocks))
                    paths = dict(zip(found, _hashes(list(found)).view(np.int64).tolist(), strict=True))
                    elements += [*paths.values(), *(paths[path] for path, _ in inside)]
                    tokens += [*[None] * len(paths), *_tokens(inside).tolist()]
                    hosts += [host] * (len(paths) + len(inside))
                    marks += [int(mark)] * (len(paths) + len(inside))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (elements, tokens, marks))], ["host", "element", "token", "marks"]
            )

    each = pages.select("host", "html").mapInArrow(count, "host string, element long, token long, marks long")
    # Different articles can share a mark, so there are at least as many of them as marks.
    sums = each.groupBy("host", "element", "token").agg(F.count(F.lit(1)).alias("pages"), F.bit_or("marks").alias("marks"))
    sums = stored(sums.where(F.bit_count("marks") >= LEAST_PAGES).drop("marks"), "occurrences")
    elements = sums.where("token is null").select("host", "element", "pages")
    return (
        sums.where("token is not null").join(elements, ["host", "element", "pages"], "left_semi")
        .groupBy("host").agg(F.collect_set("token").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Blocks of text are joined by line breaks, in page order. A page with an article or main element
    has its text there; another page has all that isn't set aside as a menu, header, footer, advert
    and the like. Neither has what is part of its host's template. Null pages have empty text.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    templates = stored(template_texts(pages), "page-templates")

    def extract(batches):
        for batch in batches:
            out = []
            for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                blocks, known = _main_blocks(page), set(template or ())
                if known:
                    blocks = [b for b, token in zip(blocks, _tokens(blocks).tolist(), strict=True) if token not in known]
                out.append("\n".join(text for _, text in blocks))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    both = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return both.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
