"""Recognising licence texts and notices by digests of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, the second standing for both.
EQUIVALENT = (("licence", "license"), ("sub license", "sublicense"), ("per cent", "percent"), ("non commercial", "noncommercial"),
              ("copyright owner", "copyright holder"), ("merchantibility", "merchantability"), ("acknowledgement", "acknowledgment"),
              ("favour", "favor"), ("fulfil ", "fulfill "), ("whilst", "while"), ("https", "http"), ("gnu gpl", "gnu general public license"))

WARRANTY = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
AUTHOR = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
          "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
          "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
          "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

#: Whole licence texts and the one-line notices that stand for one, by SPDX identifier.
KNOWN_TEXTS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software. " + WARRANTY),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies. " + AUTHOR),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. " + AUTHOR),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Known texts at most; every executor gets their digests.
MOST_KNOWN = 5000
#: Titles that may stand above a licence text.
TITLES = ("the mit license mit", "the mit license", "mit license", "isc license", "bsd zero clause license", "zero clause bsd license")
#: Copyright lines at the top of a text, at most a title above them; the same words further down belong to the licence.
COPYRIGHT = (r"\A\s*((?:[^\n]{0,60}licen[cs]e[^\n0-9]{0,12}\n)?)"
             r"(?:\s*[^\w\n(©]*(?:copyright\b(?!\s+(?:notice|holder|owner|licen[cs]e|law))|\(c\)|©|all rights reserved)[^\n]*\n)+")


def canonical(text: Column) -> Column:
    """Lower case, without the copyright lines on top, titles and punctuation, in one spelling."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, "$1 ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(text, f"^({'|'.join(TITLES)}) (?=permission )", "")


def known_texts() -> list[tuple[str, str]]:
    """KNOWN_TEXTS and the longer licences in ``license_texts``, each also without its appendix and without item numbers."""
    found = list(KNOWN_TEXTS)
    for file in sorted(files("cartwheel.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        body, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(name, text), (name, re.sub(r"(?m)^\s*\d\. ", " ", text)), (name, body), (name, body + end)]
    return found


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return (doc_id, digest, license, notices), one row per row of ``docs`` (doc_id, text).

    ``digest`` is that of the whole canonical text, and ``license`` the known
    licence with the same digest, else null.  ``notices`` lists, in order of
    name, the licences for which a line of the text is a known notice or text;
    only lines that speak of a licence or permission are looked up.
    ``known`` (license, text) defaults to ``known_texts()`` and may have MOST_KNOWN texts.  Null text
    counts as empty and matches nothing.  Equal rows and repeated ids are kept
    apart; other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(known_texts(), "license string, text string") if known is None else known
    known = known.select("license", canonical(F.col("text")).alias("text")).where("text <> ''")
    digests = known.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license")).limit(MOST_KNOWN + 1).collect()
    if len(digests) > MOST_KNOWN:
        raise ValueError(f"more than {MOST_KNOWN} known texts")
    named = [F.lit(x) for row in digests for x in row]
    named = F.create_map(*named) if named else F.lit(None).cast("map<string, string>")
    # the known digests are few, so they go to the texts
    whole = docs.select("doc_id", "text", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    whole = whole.join(F.broadcast(spark.createDataFrame(digests, "digest string, license string")), "digest", "left")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), r"\R"), lambda line: F.lower(line).rlike("licen[cs]e|permission"))
    rows = whole.select("doc_id", "digest", "license", F.transform(lines, lambda line: F.sha2(canonical(line), 256)).alias("lines"))
    notices = F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda line: named[line]), lambda name: name.isNotNull())))
    return rows.select("doc_id", "digest", "license", notices.alias("notices"))


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence that every document is, and those that its lines name."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
