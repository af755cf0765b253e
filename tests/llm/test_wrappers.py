"""Page text: what the learned wrappers decide, and pages of unusual form."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

from rxfield.llm.wrappers import extract_text, infer_wrappers, main_text, page_blocks

_TAGS = re.compile(r"<(/?)(?:article|main)\b")
_NAMES = re.compile(r"""\b(class|id|role)=(["'])(.*?)\2""")


def text_of(html: str) -> str:
    return main_text(page_blocks(html), [], [], set())


def without_meaning(html: str | None, url: str | None) -> str | None:
    """The page with plain ``div`` elements for articles, and names that say nothing, alike on each host."""
    if html is None:
        return None
    host = (url or "").split("/")[2:3]

    def rename(m: re.Match) -> str:
        digits = (str(zlib.crc32(f"{host}{name}".encode())) for name in m[3].split())
        names = ("x" + "".join(chr(97 + int(d)) for d in number) for number in digits)
        return f"{m[1]}={m[2]}{' '.join(names)}{m[2]}"

    return _NAMES.sub(rename, _TAGS.sub(r"<\1div", html))


def texts(df) -> dict:
    return {r["page_id"]: r["text"] for r in df.collect()}


def test_wrappers_find_the_article_without_telling_names(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    rows = [(r["page_id"], r["url"], without_meaning(r["html"], r["url"])) for r in pages.collect()]
    renamed = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = texts(extract_text(pages))
    assert texts(extract_text(renamed)) == expected
    unlearned = infer_wrappers(renamed).where(F.lit(False))
    assert texts(extract_text(renamed, unlearned)) != expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<body><form action='/'><div><h1>Title</h1><p>The story.</p></div></form></body>", "Title The story."),
        ("<body><form action='/'><label>Name</label><p>Log in</p></form></body>", ""),
        ("<body><h1>Title</h1><p>The story.</p><form><p>Write to us</p></form></body>", "Title The story."),
        ("<body><header><h1>Site</h1></header><article><header class='entry-header'><h1>Title</h1><p>By A</p>"
         "</header><p>The story.</p></article></body>", "Title The story."),
        ("", ""),
    ],
)
def test_forms_and_headers(html, text):
    assert text_of(html) == text


def test_shared_title_stays_and_fixed_notes_go(spark):
    page = '<article><h1>Weekly report</h1><p>Week {0} went well, says number {0}.</p><p class="legal">All rights reserved</p></article>'
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    found = texts(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found == {i: f"Weekly report Week {i} went well, says number {i}." for i in range(12)}


def test_fixed_notes_are_counted_over_all_pages(spark):
    # Made-up hosts with two notes that lie on 28 % and 72 % of their pages, so both recur.
    page = '<article><h1>Report</h1><p>Week {0} went well, says number {0}.</p><p class="legal">{1}</p></article>'
    rows = [
        (h * 1000 + i, f"https://{h}.example/{i}", page.format(h * 1000 + i, "Rights reserved" if i % 25 < 7 else "No warranty"))
        for h in range(8) for i in range(200)
    ]
    found = texts(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found == {i: f"Report Week {i} went well, says number {i}." for i, _, _ in rows}


def test_odd_rows(spark):
    long = "word " * 400_000
    rows = [
        (1, "https://a.example/1", f"<p>{long}</p>", "x", "y"),
        (2, "https://a.example/2", "<p>Twice &amp; more</p>", "x", "y"),
        (2, "https://a.example/2", "<p>Twice &amp; more</p>", "x", "y"),
        (3, None, None, None, None),
        (None, "no address", "<p>Here", None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, wrapper string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    by_id = sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found.collect())
    twice = (2, "Twice & more", 12)
    assert by_id == [(0, "Here", 4), (1, long.strip(), len(long) - 1), twice, twice, (3, "", 0)]
    assert extract_text(pages.where("page_id > 9")).count() == 0
