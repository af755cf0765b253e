"""Main text of web pages, found with wrappers that are learned per host.

A page is a stream of text slots, each named by the elements around it. Pages of one
host come from few templates, so their streams align. A wrapper is a regular expression
without alternatives over such slots: runs that repeat become repeated groups, and
slots that one stream has and the other lacks become optional groups. Wrappers are
aligned two at a time, first among pages of equal structure in a task, then over the host.

Every group also gathers how much text and how many links it holds, and whether it usually lies
beside the element that holds most of its page. Groups of links and groups that usually lie beside
the main element are not the article. Counts over all pages of a host tell which texts of a slot are
fixed, inside article elements too. A page's text is what its stream puts into the other groups,
without fixed texts and without elements whose names mark the frame around the article.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written

#: Elements that run within a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article.
FRAME_TAGS = frozenset(
    "head nav header footer aside button select option textarea dialog menu iframe "
    "object svg math audio video canvas map".split()
)
#: Elements of the frame too, unless one is wrapped around the titled article.
FORM_TAGS = frozenset(("form", "fieldset"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that lay a page out, so one of them can be the one around the article.
LAYOUT_TAGS = frozenset("html body main article section div form td center".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author banner bio breadcrumb breadcrumbs "
    "comment comments consent contentinfo cookie cookies disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination pager popup promo promoted "
    "recommended related reply replies responses search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget".split()
)
#: Words that may stand beside those in one name: "comment-list" is a frame, "has-sidebar" is not.
PART_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content "
    "count entry field form global group icon icons inner item items left link links list main message "
    "meta module news outer page panel post posts primary respond right row secondary section site "
    "stories story text thread title top trail view wrap wrapper".split()
)
#: Those that tell that an article element is a comment; other names on one are about its subject.
COMMENT_WORDS = frozenset("comment comments reply replies responses".split())
#: Elements that end an open paragraph, and those that end an earlier one of their kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select article section div main nav body".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NO_LETTERS = re.compile(r"[^a-z]+")

Block = tuple[str, str, int]


def page_blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order: the elements around them, the text, linked characters."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(("/".join(label for _, label in stack), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += links and m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            continue
        flush()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID:
            if stack and stack[-1][0] == "p":
                stack.pop()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _SIBLINGS.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i][0] in _SCOPES:
                    break
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower().split() if m[4] else []
            names = [_NO_LETTERS.sub("-", name).strip("-") for name in names]
            stack.append((tag, ".".join([tag, *dict.fromkeys(filter(None, names))])))
    parts.append(html[at:])
    flush()
    return blocks


def repeated_groups(slots: list[str], longest: int = 6) -> list[tuple[int, int]]:
    """Cuts a stream into runs: (slots in the unit, slots in the run), in order.

    At each place the unit is taken whose repetition covers most; a unit that occurs
    once is a single slot.
    """
    out, i = [], 0
    while i < len(slots):
        unit, run = 1, 1
        for n in range(1, longest + 1):
            j = i + n
            while slots[j : j + n] == slots[i : i + n] and j + n <= len(slots):
                j += n
            if j - i > max(run, n):
                unit, run = n, j - i
        out.append((unit, run))
        i += run
    return out


def _group(unit: list[str], repeated: bool) -> dict:
    return {"unit": unit, "optional": False, "repeated": repeated, "chars": 0, "linked": 0, "beside": 0}


#: A text recurs if at least this share of the pages with its slot, and so many of them, carry it.
RECURRING_SHARE = 0.25
RECURRING_PAGES = 4
#: A slot is fixed if on at least this share of its pages it holds recurring texts only. In other
#: slots, such as an article's paragraphs, a text that recurs is a quotation and stays.
FIXED_SHARE = 0.75


def _add(into: dict, more: dict) -> None:
    for k in ("chars", "linked", "beside"):
        into[k] += more[k]


def _text_hash(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def _mark(block: Block) -> int:
    """A block's slot, in the upper half, and its text."""
    return (_text_hash(block[0]) & 0x7FFFFFFF) << 32 | _text_hash(block[1])


def page_marks(blocks: list[Block], outside: list[bool]) -> tuple[int, list[int]]:
    """A page's hash and the marks of its blocks.

    The hash is that of its text outside the frame, so copies of a page count once.
    """
    page = _text_hash(" ".join(b[1] for b, is_outside in zip(blocks, outside) if is_outside))
    return page, sorted({_mark(b) for b in blocks})


#: The main element of a page is the innermost one that holds at least this share of its text.
MAIN_SHARE = 0.75


def beside_main(blocks: list[Block], outside: list[bool]) -> list[bool]:
    """For each block of a page, whether it lies beside the page's main element.

    That is the innermost layout element with most of the text that is neither frame nor
    link, and with the page's title. One page may be misjudged; its host's wrapper tells what is
    usual. ``outside`` is that of :func:`outside_frame`.
    """
    held: Counter[str] = Counter()
    titled: Counter[str] = Counter()
    total = titles = 0
    for (path, text, linked), is_outside in zip(blocks, outside):
        if not is_outside:
            continue
        labels = path.split("/")
        n, title = len(text) - linked, labels[-1].split(".")[0] == "h1"
        total, titles = total + n, titles + title
        for i, label in enumerate(labels):
            if label.split(".")[0] in LAYOUT_TAGS:
                element = "/".join(labels[: i + 1])
                held[element] += n
                titled[element] += title
    inner = [e for e, n in held.items() if n >= MAIN_SHARE * total and titled[e] == titles]
    main = max(inner, key=lambda e: e.count("/"), default="")
    return [bool(main) and not f"{path}/".startswith(f"{main}/") for path, _, _ in blocks]


def page_wrapper(blocks: list[Block], outside: list[bool] | None = None) -> list[dict]:
    """The wrapper that fits one page. ``outside`` is that of :func:`outside_frame`, if it is known."""
    outside = outside_frame(blocks) if outside is None else outside
    slots, out, at = [b[0] for b in blocks], [], 0
    # The main element of a long page stands out more, so its size is what a page's vote weighs.
    beside, size = beside_main(blocks, outside), sum(len(b[1]) for b in blocks)
    for unit, run in repeated_groups(slots):
        group, part = _group(slots[at : at + unit], run > unit), blocks[at : at + run]
        group.update(chars=sum(len(b[1]) for b in part), linked=sum(b[2] for b in part),
                     beside=size if all(beside[at : at + run]) else -size)
        out.append(group)
        at += run
    return out


def align(a: list[dict], b: list[dict]) -> list[dict]:
    """One wrapper for the pages of both: what only one of them has becomes optional."""
    keys = [[tuple(g["unit"]) for g in w] for w in (a, b)]
    if keys[0] != keys[1]:
        out = []
        for kind, i, j, k, n in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
            if kind == "equal":
                out += [_both(x, y) for x, y in zip(a[i:j], b[k:n])]
            else:
                out += [{**g, "optional": True} for g in (*a[i:j], *b[k:n])]
        return out
    return [_both(x, y) for x, y in zip(a, b)]


def _both(x: dict, y: dict) -> dict:
    out = {**x, "optional": x["optional"] or y["optional"], "repeated": x["repeated"] or y["repeated"]}
    _add(out, y)
    return out


@lru_cache(100_000)
def _frame_label(label: str) -> bool:
    """Whether an element's names mark it as part of the frame."""
    tag, *names = label.split(".")
    if tag in ("html", "body", "main"):
        return False
    if tag in FORM_TAGS:
        return True
    marks = COMMENT_WORDS if tag == "article" else FRAME_WORDS
    parts = [set(name.split("-")) for name in names]
    return any(not marks.isdisjoint(words) and words <= FRAME_WORDS | PART_WORDS for words in parts)


def _framing(labels: list[str]) -> list[str]:
    """The elements around a block that can mark it as frame.

    The headers of an article hold its title, so they do not count around a heading inside one.
    """
    tags = [label.split(".")[0] for label in labels]
    start = next((i for i, tag in enumerate(tags) if tag in ("article", "main")), None)
    if start is None or HEADINGS.isdisjoint(tags[start:]):
        return labels
    return labels[:start] + [x for x in labels[start:] if "header" not in re.split(r"[.-]", x)]


def outside_frame(blocks: list[Block]) -> list[bool]:
    """For each block of a page, whether no element around it belongs to the frame.

    The names of elements that hold most of the page's text do not count. If the page has a
    title or an article, they must hold it too: long comments can be most of a page's text.
    A form never counts as holding the page without a title or an article in it.
    """
    chars: Counter[str] = Counter()
    for path, text, _ in blocks:
        chars[path] += len(text)
    held: Counter[str] = Counter()
    titled: set[str] = set()
    elements = {}
    for path, n in chars.items():
        labels = path.split("/")
        framing = set(_framing(labels))
        if FRAME_TAGS.isdisjoint(label.split(".")[0] for label in framing):
            inner = {"/".join(labels[: i + 1]): label for i, label in enumerate(labels)}
            held.update(dict.fromkeys(inner, n))
            if not {label.split(".")[0] for label in labels}.isdisjoint(("h1", "article", "main")):
                titled.update(inner)
            elements[path] = {e: label for e, label in inner.items() if label in framing}
    half = sum(chars[path] for path in elements) / 2
    around = {
        e for e, n in held.items()
        if n > half and (e in titled or not titled and e.rsplit("/", 1)[-1].split(".")[0] not in FORM_TAGS)
    }
    outside = {
        path for path, inner in elements.items() if not any(_frame_label(label) and e not in around for e, label in inner.items())
    }
    return [b[0] in outside for b in blocks]


def _in_article(path: str) -> bool:
    labels = path.split("/")
    return any(label.split(".")[0] in ("article", "main") or ".main" in label or "-main" in label for label in labels)


def _is_title(path: str) -> bool:
    return path.rsplit("/", 1)[-1].split(".")[0] == "h1" and _in_article(path)


def fixed_texts(marks: DataFrame) -> DataFrame:
    """The marks of every host's fixed texts, counted over all of its pages: host, fixed.

    Pages with another text in a fixed slot keep theirs.
    """
    pages = written(marks.groupBy("host", "page").agg(F.min("marks").alias("marks")), "page_marks")

    def slots(of: F.Column) -> F.Column:
        return F.explode(F.array_distinct(F.transform(of, lambda mark: F.shiftright(mark, 32)))).alias("slot")

    holding = pages.select("host", slots(F.col("marks"))).groupBy("host", "slot").agg(F.count("*").alias("pages"))
    times = pages.select("host", F.explode("marks").alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("times"))
    recurring = written(
        times.withColumn("slot", F.shiftright("mark", 32)).join(holding, ["host", "slot"])
        .where(F.col("times") >= F.greatest(F.lit(RECURRING_PAGES), RECURRING_SHARE * F.col("pages"))),
        "recurring_texts",
    )
    by_host = recurring.groupBy("host").agg(F.collect_list("mark").alias("recurring"))
    other = pages.join(by_host, "host").select("host", slots(F.array_except("marks", "recurring")))
    other = other.groupBy("host", "slot").agg(F.count("*").alias("other"))
    fixed = recurring.join(other, ["host", "slot"], "left").where(
        F.col("pages") - F.coalesce("other", F.lit(0)) >= FIXED_SHARE * F.col("pages")
    )
    return fixed.groupBy("host").agg(F.sort_array(F.collect_list("mark")).alias("fixed"))


def article_groups(wrapper: list[dict]) -> list[bool]:
    """For each group of a host's wrapper, whether it can hold the article.

    Outside an article element, groups that are mostly links do not, nor do those that
    usually lie beside the main element of their pages.
    """
    return [
        g["linked"] <= g["chars"] / 2 and g["beside"] <= 0 or all(map(_in_article, g["unit"])) for g in wrapper
    ]


def main_text(blocks: list[Block], wrapper: list[dict], article: list[bool], fixed: set[int]) -> str:
    """The article's blocks in page order, joined by spaces, without the frame and fixed texts.

    If the page has text in an article element, blocks elsewhere do not count. An article
    element that holds nothing but fixed texts keeps them. A title inside it stays even if many
    pages share it.
    """
    slots = [b[0] for b in blocks]
    runs = repeated_groups(slots)
    units, at = [], 0
    for unit, run in runs:
        units.append(tuple(slots[at : at + unit]))
        at += run
    keys = [tuple(g["unit"]) for g in wrapper]
    chosen = [True] * len(units)
    for i, j, n in SequenceMatcher(None, units, keys, autojunk=False).get_matching_blocks():
        chosen[i : i + n] = article[j : j + n]
    taken = [take for take, (_, run) in zip(chosen, runs) for _ in range(run)]
    found = [b for b, take, outside in zip(blocks, taken, outside_frame(blocks)) if take and outside]
    inside = [b for b in found if _in_article(b[0])]
    changing = [b for b in inside or found if _is_title(b[0]) or _mark(b) not in fixed]
    return " ".join(b[1] for b in changing or inside)


def _host() -> F.Column:
    host = F.regexp_extract(F.lower(F.col("url").cast("string")), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    return F.coalesce(host, F.lit(""))


def _merged(rows: pd.DataFrame) -> list[dict]:
    wrappers = [json.loads(w) for w in sorted(rows["wrapper"])]
    wrappers.sort(key=len, reverse=True)
    out = wrappers[0]
    for w in wrappers[1:]:
        out = align(out, w)
    return out


#: About so many wrappers of a host are merged in one task at most.
MERGED_AT_ONCE = 200


def in_parts(wrappers: DataFrame) -> DataFrame:
    """Deals every host's wrappers into parts of about half of MERGED_AT_ONCE, in a column ``part``."""
    parts = wrappers.groupBy("host").agg(F.ceil(F.count("*") * 2 / MERGED_AT_ONCE).alias("parts"))
    return wrappers.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), "parts")).drop("parts")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for every host, from all of its pages: host, wrapper (JSON), fixed (marks of fixed texts).

    The wrappers of a large host are merged in rounds, so no task holds all of them.
    """

    def by_structure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, list[dict]] = {}
            marks = []
            for host, html in zip(batch["host"], batch["html"]):
                blocks = page_blocks(html)
                outside = outside_frame(blocks)
                marks.append((host, None, *page_marks(blocks, outside)))
                wrapper = page_wrapper(blocks, outside)
                key = (host, *((*g["unit"], g["repeated"]) for g in wrapper))
                if key in seen:
                    for old, new in zip(seen[key], wrapper):
                        _add(old, new)
                else:
                    seen[key] = wrapper
            wrappers = [(k[0], json.dumps(w), None, None) for k, w in seen.items()]
            for rows in (wrappers, marks):
                yield pd.DataFrame(rows, columns=["host", "wrapper", "page", "marks"])

    def merge_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], json.dumps(_merged(rows)))], columns=["host", "wrapper"])

    streams = pages.select(_host().alias("host"), F.col("html").cast("string")).mapInPandas(
        by_structure, "host string, wrapper string, page long, marks array<long>"
    )
    streams = written(streams, "wrappers")
    fixed = fixed_texts(streams.where("page is not null"))
    parts = streams.where("wrapper is not null").select("host", "wrapper")
    while (parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > MERGED_AT_ONCE:
        merged = in_parts(parts).groupBy("host", "part").applyInPandas(merge_part, "host string, wrapper string")
        parts = written(merged, "wrappers")
    return parts.groupBy("host").applyInPandas(merge_part, "host string, wrapper string").join(fixed, "host", "left")


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    ``wrappers`` are those of :func:`infer_wrappers`; by default they are inferred from
    ``pages``. A page that is NULL or has no main text gives an empty text. Pages without
    a readable host share one wrapper. Repeated rows are kept.
    """
    if wrappers is None:
        wrappers = written(infer_wrappers(pages), "wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[dict], list[bool], set[int]]] = {}
        for batch in batches:
            texts = []
            for host, html, stored, fixed in zip(*(batch[c] for c in ("host", "html", "wrapper", "fixed"))):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    wrapper = json.loads(stored or "[]")
                    known[host] = wrapper, article_groups(wrapper), set() if fixed is None else {*map(int, fixed)}
                texts.append(main_text(page_blocks(html), *known[host]))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), _host().alias("host")
    )
    found = rows.join(wrappers, "host", "left").mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
