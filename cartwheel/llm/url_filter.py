"""Judging web addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed

#: For each class of unwanted addresses, telling words and words that go with them.
SoftTerms = Mapping[str, tuple[Sequence[str], Sequence[str]]]

#: One of these words in an address rejects it.
STRICT_TERMS = ("porn", "porno", "pornography", "pornhub", "xxx", "hentai", "milf", "camgirl", "camgirls", "sexcam", "sexcams", "escorts",
                "gangbang", "blowjob", "cumshot", "bukkake", "upskirt", "viagra", "cialis", "levitra", "keygen", "warez", "linkfarm", "clickbait")
#: By class, words that tell what an address offers and words that often go with them.  Two different words
#: of one class reject an address if one of them is telling, so everyday pairs such as free and cheap don't.
SOFT_TERMS = {
    "adult": (("adult", "sex", "sexy", "nude", "nudes", "naked", "erotic", "erotica", "fetish", "escort", "strip", "stripper", "hookup", "swingers"),
              ("x", "free", "video", "videos", "cam", "cams", "live", "hot", "girls", "amateur", "chat", "tube")),
    "gambling": (("casino", "casinos", "poker", "roulette", "blackjack", "baccarat", "slots", "betting", "bet", "bets", "sportsbook", "bookmaker", "gambling",
                  "jackpot", "lotto"), ("win", "bonus", "free", "online", "spins", "odds", "play", "live", "vip")),
    "medicines": (("pills", "pill", "pharmacy", "meds", "steroids", "tramadol", "xanax", "ambien", "phentermine"),
                  ("cheap", "online", "buy", "order", "discount", "generic", "prescription", "diet", "enlargement")),
    "credit": (("loan", "loans", "payday", "forex", "crypto", "bitcoin"), ("fast", "instant", "cash", "cheap", "quick", "easy", "profit", "double", "guaranteed")),
    "copies": (("torrent", "torrents", "crack", "cracked", "serial", "nulled", "replica", "replicas", "counterfeit"),
               ("free", "full", "download", "downloads", "watches", "handbags", "cheap", "key", "keys", "movies")),
    "link spam": (("spam", "backlink", "backlinks", "doorway", "pagerank", "traffic"), ("farm", "farms", "links", "buy", "cheap", "exchange", "bot", "bots", "seo")),
    "advertising": (("ads", "ad", "adserver", "adclick", "popunder", "popup", "banner", "banners", "affiliate"),
                    ("track", "tracker", "tracking", "click", "clicks", "pixel", "impression", "serve", "redirect")),
}
#: Host and path to the verdict for that host, its subdomains and all paths below.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for name, says in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        of, slash, below = name.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + below)
        rule, verdict = rule.when(fits, name), verdict.when(fits, says)
    return rule, verdict


def count_terms(strict: Sequence[str], soft: SoftTerms):
    """A function that counts the different strict and soft terms in each address of a batch.

    One Aho-Corasick automaton finds all terms in one pass.  A term counts only
    between boundaries: the characters beside it are no letters or digits.
    Percent-encoded characters count as what they stand for.  The soft hits are
    those of the class with most, among the classes with a telling term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[str, set[tuple]] = defaultdict(set)
        for term in strict:
            uses[term.lower()].add((None, True))
        for kind, both in soft.items():
            for telling, terms in zip((True, False), both):
                for term in terms:
                    uses[term.lower()].add((kind, telling))
        automaton = ahocorasick.Automaton()
        for term in uses:
            automaton.add_word(term, term)
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            found = []
            for url in batch.column("address").to_pylist():
                url, hits, told = unquote(url).lower(), Counter(), set()
                terms = {term for end, term in (automaton.iter(url) if len(automaton) else ())
                         if not url[max(0, end - len(term)):end - len(term) + 1].isalnum() and not url[end + 1:end + 2].isalnum()}
                for kind, telling in (use for term in terms for use in uses[term]):
                    hits[kind] += 1
                    if telling:
                        told.add(kind)
                found.append((hits.pop(None, 0), max((n for kind, n in hits.items() if kind in told), default=0)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([n for n, _ in found], pa.int32()),
                                              pa.array([n for _, n in found], pa.int32())], ["row", "strict_hits", "soft_hits"])

    return count


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: SoftTerms = SOFT_TERMS, most_soft: int = 1) -> DataFrame:
    """Return ``pages`` (url, ...) with host, path, rule, strict_hits, soft_hits and verdict.

    The longest fitting rule decides.  Without one, an address is blocked if it
    holds a strict term or more than ``most_soft`` different soft terms of one
    class, at least one of them telling, and allowed otherwise.  A null address, or one without ``://``, has empty host
    and path; its words still count.  Columns of ``pages`` named like the added
    ones are replaced.
    """
    rows = boxed(pages, address=F.lower(F.coalesce(F.col("url"), F.lit(""))))
    row_type = pages.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    counted = rows.mapInArrow(count_terms(strict, soft), f"row {row_type}, strict_hits int, soft_hits int")
    host, path = address_parts(F.col("row.url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    bad = (F.col("strict_hits") > 0) | (F.col("soft_hits") > most_soft)
    judged = (counted.withColumn("host", host).withColumn("path", path).withColumn("rule", rule)
              .withColumn("verdict", F.coalesce(verdict, F.when(bad, "block").otherwise("allow"))))
    return unboxed(judged, "host", "path", "rule", "strict_hits", "soft_hits", "verdict")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the address of every page."""
    pages = judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
