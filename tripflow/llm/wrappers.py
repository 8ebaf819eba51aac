"""Main text of web pages, found with wrappers inferred from the pages of each host."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

TOKENS = re.compile(r"""<(script|style|noscript|template|title|textarea)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)
    |<(/?)([a-z][a-z0-9]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*>|([^<]+|<)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
# Elements, and classes, ids and roles made of such words and of places only, that stand beside an article.
ASIDE_TAGS = set("nav header footer aside form button select dialog menu".split())
ASIDE_WORD = (r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|breadcrumbs?|foot\w*|head|header|masthead|comments?|"
              r"respon[ds]\w*|notices?|cookies?|consent|alert|popup|modal|share|social|related|newsletter|subscribe|search)")
PLACE_WORD = "(left|right|top|bottom|main|site|links?|box|bar|block|widget)"
ASIDE_NAME = re.compile(rf"({PLACE_WORD}[-_]+)*{ASIDE_WORD}([-_]+({ASIDE_WORD}|{PLACE_WORD}))*")
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def text_blocks(html: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order, each with the path of elements around it.

    Character references are decoded and white space is made single.  Elements marked as
    no part of an article end in ``!``.  Ids and numbers, which differ from page to page, are
    left out of the path.
    """
    out: list[tuple[str, str]] = []
    path: list[str] = []
    parts: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(("/".join(path), text))
        parts.clear()

    for raw, end, tag, attributes, text in TOKENS.findall(html):
        tag = tag.lower()
        if text:
            parts.append(text)
        elif not tag or tag in INLINE:
            continue
        else:
            close()
            if tag in VOID:
                continue
            if end or tag in ("p", "li"):  # an open paragraph or item ends where the next begins
                open_tags = [p.rstrip("!").split(".")[0] for p in path]
                if tag in open_tags:
                    at = len(open_tags) - 1 - open_tags[::-1].index(tag)
                    if end or not {"ul", "ol", "table", "div", "article", "section"} & set(open_tags[at + 1:]):
                        del path[at:]
            if not end:
                names = [(kind.lower(), name) for kind, value in NAMED.findall(attributes) for name in value.strip("\"'").lower().split()]
                aside = tag in ASIDE_TAGS or any(ASIDE_NAME.fullmatch(name) for _, name in names)
                steady = sorted({re.sub(r"[a-f]*\d[\da-f]*|[/!]", "#", name) for kind, name in names if kind != "id"})
                path.append(".".join([tag, *steady]) + "!" * aside)
    close()
    return out


# A wrapper is a list of slots: [path, optional, repeated, characters seen, pages, texts that stand there on all of these pages].
Wrapper = list[list]


def text_name(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_wrapper(html: str) -> Wrapper:
    return fold([[path, False, False, len(text), 1, [text_name(text)]] for path, text in text_blocks(html)])


def fold(slots: Wrapper, longest: int = 4) -> Wrapper:
    """Turn groups of slots that follow themselves into repeated groups."""
    out: Wrapper = []
    for slot in slots:
        out.append(slot)
        for size in range(1, longest + 1):
            first, second = out[-2 * size:-size], out[-size:]
            if len(first) == size and [s[0] for s in first] == [s[0] for s in second]:
                for a, b in zip(first, second):
                    a[1:] = [a[1] or b[1], True, a[3] + b[3], max(a[4], b[4]), a[5] + b[5]]
                del out[-size:]
                break
    return out


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that matches all pages of both.

    What only one of them has becomes optional.  Text that differs is a slot's content; text that stays is template.
    """
    out: Wrapper = []
    for kind, i, j, k, l in SequenceMatcher(None, [s[0] for s in a], [s[0] for s in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2], x[3] + y[3], x[4] + y[4], sorted(set(x[5]) & set(y[5]))]
                    for x, y in zip(a[i:j], b[k:l])]
        else:
            out += [[s[0], True, *s[2:]] for s in a[i:j] + b[k:l]]
    return fold(out)


def template_texts(wrapper: Wrapper, wrong: list[str], pages: int) -> list[str]:
    """Path and name of each text outside the host's articles that never changes on at least ``pages`` pages.

    Articles stand in the innermost element that holds nearly all changing text; what is fixed in there, such as a
    heading, stays.  Changing text stays wherever it stands.
    """
    slots = [s for s in wrapper if set(marked(s[0])) <= set(wrong)]
    weights: dict[str, int] = {}
    changing = [s for s in slots if s[4] < pages or not s[5]]
    for path, _, _, size, *_ in changing:
        steps = path.split("/")
        for depth in range(len(steps) + 1):
            key = "/".join(steps[:depth])
            weights[key] = weights.get(key, 0) + size
    # Paragraphs and headings are parts of an article, not its frame.
    frames = [p for p, w in weights.items() if w >= 0.9 * sum(s[3] for s in changing)
              and not re.search(r"(^|/)(p|h\d|li|ul|ol|blockquote|pre|td|tr)\b[^/]*$", p)]
    frame = max(frames, key=lambda p: p.count("/") + bool(p), default="")
    return [f"{s[0]} {text}" for s in slots if frame and s[4] >= pages and not f"{s[0]}/".startswith(f"{frame}/") for text in s[5]]


def marked(path: str) -> list[str]:
    """The paths of all marked elements around a block, outermost first."""
    steps = path.split("/")
    return ["/".join(steps[:n + 1]) for n, step in enumerate(steps) if step.endswith("!")]


def wrongly_marked(wrapper: Wrapper) -> list[str]:
    """Marked elements beside which a host has next to no text, such as a form around the whole page.

    Menus, footers and the like stay marked, also on a host that has nothing else.
    """
    wrong: list[str] = []
    while True:
        beside, inside = 0, {}
        for path, _, _, size, *_ in wrapper:
            left = [m for m in marked(path) if m not in wrong]
            if left:
                inside[left[0]] = inside.get(left[0], 0) + size
            else:
                beside += size
        around = [m for m in inside if re.split(r"[.!]", m.rpartition("/")[2])[0] not in ASIDE_TAGS - {"form"}]
        largest = max(around, key=inside.get, default="")
        if not largest or 2 * inside[largest] <= sum(inside.values()) + beside or 20 * beside >= inside[largest]:
            return wrong
        wrong.append(largest)


def article_text(html: str, template: list[str], wrong: list[str]) -> str:
    """All text of a page that is neither marked as aside nor part of its host's template."""
    fixed = set(template)
    return " ".join(text for path, text in text_blocks(html)
                    if set(marked(path)) <= set(wrong) and not (fixed and f"{path} {text_name(text)}" in fixed))


def main_texts(pages: DataFrame, template_pages: int = 5) -> DataFrame:
    """Extract the main text of every page.

    A host's pages are aligned one after another into a wrapper: a sequence of text slots, some
    optional, some repeated.  Every task does so for its own pages first, so even a host with most
    of all pages sends one small wrapper per task to where they are merged.  Text that is the same wherever its
    slot occurs, on at least ``template_pages`` pages, belongs to the host's template and is left out where it stands
    outside the articles, as are elements marked as menus, notices and the like.

    Returns one row per page: ``page_id``, ``url`` and ``text``, empty if there is none.  A NULL page is
    empty; pages without a ``url`` count as one host.  Rows are handled one by one, also when they repeat a
    ``page_id`` or have none.  Other columns are ignored; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        for batch in batches:
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = page_wrapper(html.as_py())
                wrappers[name] = align(wrappers[name], page) if name in wrappers else page
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())],
                                         names=["host", "wrapper"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper: Wrapper = []
        for n, part in enumerate(sorted(parts["wrapper"])):
            wrapper = align(wrapper, json.loads(part)) if n else json.loads(part)
        wrong = wrongly_marked(wrapper)
        return pd.DataFrame({"host": parts["host"][:1], "template": [template_texts(wrapper, wrong, template_pages)], "wrong": [wrong]})

    partial = rows.select("host", "html").mapInArrow(infer, "host string, wrapper string")
    wrappers = saved(partial.groupBy("host").applyInPandas(merge, "host string, template array<string>, wrong array<string>"), "wrappers")

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series, wrong: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, list(t), list(w)) for h, t, w in zip(html, template, wrong)], dtype=object)

    return rows.join(wrappers, "host").select("page_id", "url", extract("html", "template", "wrong").alias("text"))
