"""Licence scan: texts that are, as a whole, a known licence or licence notice.

Texts are brought to a canonical form: case, punctuation, white space, line breaks, title
and copyright lines and equivalent spellings no longer matter. The digest of that form is looked up among
the digests of known texts. Whole documents are compared, and each of their lines, so
a notice within other text is found as well.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table

#: Full licence texts, one file each, named by licence id.
LICENCE_FOLDER = Path(__file__).parent / "licence_texts"

#: Notices that stand for a licence, as (licence id, text).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
]

#: Spellings that mean the same in a licence, as (variant, canonical), in lower case.
EQUIVALENTS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("sub license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("organisation", "organization"),
    ("authoris", "authoriz"),
    ("favour", "favor"),
    ("per cent", "percent"),
    ("https:", "http:"),
    ("&", "and"),
]


#: Words of which the titles of licences consist.
_TITLE = (
    "the|a|or|of|and|mit|x11|expat|isc|zlib|libpng|apache|bsd|gnu|lesser|library|general|public|affero|free|documentation|"
    "mozilla|creative|commons|legal|code|cc0|cc|by|sa|nc|nd|universal|attribution|sharealike|noncommercial|"
    "noderivatives|international|artistic|unlicense|clause|zero|new|revised|simplified|modified|original|style|"
    "software|licen[cs]es?|version|january|february|march|april|may|june|july|august|september|october|november|"
    r"december|https?|www|org|v?\d++"
)
#: Title and copyright lines before the licence itself.
_HEAD = (
    r"\A(?:[^\p{L}\p{N}©(]*+(?:"
    r"(?:copyright\b|\(c\)|©)[^\n]*+(?:\n|\z)"
    r"|all rights reserved\b[^\p{L}\p{N}\n]*+(?:\n|\z)"
    rf"|(?:[^\p{{L}}\p{{N}}\n]*+(?:{_TITLE})\b)++[^\p{{L}}\p{{N}}\n]*+\n))++"
)
#: Copyright lines further on. A sentence on copyright whose line happens to begin with the word stays.
_COPYRIGHT = r"(?m)^[\s*#/;-]*+(?:copyright\s*+(?:\(c\)|©|[\[{<]|\d{4})|\(c\)\s*+(?:copyright|\d{4}|[\[{<])|©).*$"
#: Addresses that the Free Software Foundation has had.
_ADDRESS = (
    r"\b(?:51 franklin st|59 temple pl|675 mass)[a-z]*(?: (?:ave|avenue|suite|\d{3}|fifth|5th|floor|cambridge|boston|ma))*"
    r" \d{5}(?: \d{4})?(?: usa)?\b"
)


def canonical_text(text: F.Column) -> F.Column:
    """The text in lower case, with words alone, without its title and copyright lines.

    White space around words counts as one space, and equivalent spellings as one.
    """
    plain = F.regexp_replace(F.lower(text), _HEAD, " ")
    plain = F.regexp_replace(plain, _COPYRIGHT, " ")
    plain = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENTS, plain)
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(plain, _ADDRESS, " "), " +", " "))


def text_digest(text: F.Column) -> F.Column:
    """The SHA-256 of the canonical text, or an empty string for NULL.

    It is never NULL, so that a join on it needs no filter that computes it once more.
    """
    return F.coalesce(F.sha2(canonical_text(text).cast("binary"), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with this library: license_id, text.

    Texts with an appendix on how to apply them are also known without it.
    """
    full = [(p.stem, p.read_text("utf-8")) for p in sorted(LICENCE_FOLDER.glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"
    terms = [(name, text[: text.index(end)] + more) for name, text in full if end in text for more in ("", end)]
    return spark.createDataFrame(full + terms + NOTICES, "license_id string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every document, or line of one, that is a known text: one row for each.

    ``known`` has license_id and text; Spark picks the join by its size. Returns doc_id,
    scope (``document`` or ``line``), line (from 1; 0 for a whole document) and
    license_id. Texts that are NULL or hold no word match nothing. A document of one
    line is reported as a document only. Repeated rows are reported each time. If two
    licences share a canonical text, the first by name counts.
    """
    worded = known.where(F.length(canonical_text(F.col("text"))) > 0)
    digests = worded.select("license_id", text_digest(F.col("text")).alias("digest"))
    digests = digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    text = F.col("text").cast("string")
    lines = F.split(text, r"\r?\n")
    units = docs.select("doc_id", F.when(F.size(lines) > 1, F.concat(F.array(text), lines)).otherwise(F.array(text)).alias("units"))
    units = units.select("doc_id", F.posexplode("units").alias("line", "unit"))
    hits = units.withColumn("digest", text_digest(F.col("unit"))).drop("unit").join(digests, "digest")
    scope = F.when(F.col("line") == 0, "document").otherwise("line")
    return hits.select("doc_id", scope.alias("scope"), "line", "license_id")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in all ``documents``."""
    return scan_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
