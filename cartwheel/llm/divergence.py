"""How far the sources of each language differ in their words, and which words set a source apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.terms import LETTERS, term_lists
from cartwheel.session import shared_dir

#: Distinct terms that a task holds before it hands its counts on.
MOST_HELD = 200_000
#: Rows of 64 bits in the map of kept terms that is sent to executors.
FILTER_WORDS = 1 << 17
#: Postings of one block of terms at least; a task works on one block.
BLOCK_POSTINGS = 20_000
COUNTS = "lang string, source string, term string, n long"


def _term_counter(distinct: bool, known: np.ndarray | None = None):
    """Count terms by language and source: all occurrences, or each once a document.

    With ``known``, a map of bits by checksum, terms without a bit are left out.
    """
    def rows(counts: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms, n = pa.array(own.keys(), pa.binary()), np.fromiter(own.values(), np.int64, len(own))
            if known is not None:
                codes = np.fromiter(map(crc32, own), np.int64, len(own))
                kept = np.flatnonzero(known[codes % FILTER_WORDS] >> (codes >> 26).astype(np.uint64) & np.uint64(1))
                terms, n = terms.take(pa.array(kept)), n[kept]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms.view(pa.string()), pa.array(n)],
                                             ["lang", "source", "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                own, seen = counts[lang.as_py(), source.as_py()], set()
                for terms in term_lists(text.as_py(), LETTERS):
                    own.update(set(terms) - seen if distinct else terms)
                    if distinct:
                        seen.update(terms)
                if sum(map(len, counts.values())) > MOST_HELD:
                    yield from rows(counts)
                    counts.clear()
        yield from rows(counts)

    return count


def _kept_map(vocabulary: DataFrame) -> np.ndarray:
    """A bit for the checksum of every kept term; at most FILTER_WORDS rows are gathered."""
    code = F.crc32("term")
    marks = vocabulary.groupBy((code % FILTER_WORDS).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.floor(code / (1 << 26)).cast("int"))).alias("bits"))
    out = np.zeros(FILTER_WORDS, np.uint64)
    for row in marks.toLocalIterator():
        out[row["word"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
    return out


def _share(n: str, total: str, terms: str) -> Column:
    """A term's share in units of 1e-9, with 5 added to every count; 128-bit decimals keep it exact."""
    return F.expr(f"1 + (cast(1000000000 as decimal(20, 0)) * ({n} + 5)) div nullif({total} + 5 * {terms}, 0)")


def _compare(table: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of its terms.

    Row by row: a source starts with what its peers' zero counts would give and
    scatters its terms through the term-major index into one accumulator over
    all peers, which corrects those that do have the term.  Each pair's distance
    is the sum of the two rows' parts.
    """
    is_head = pc.is_null(table.column("term"))
    heads = table.filter(is_head).sort_by("source")
    names, zero = heads.column("source").combine_chunks(), heads.column("share").to_numpy()
    body = table.filter(pc.invert(is_head))
    source = pc.index_in(body.column("source"), names).to_numpy().astype(np.int64)
    term = body.column("term").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.lexsort((source, term))
    source, term, share = source[order], term[order], body.column("share").to_numpy()[order]
    kinds = int(term[-1]) + 1 if len(term) else 0
    ends = np.searchsorted(term, term, "right")
    rows = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[rows], np.arange(len(names) + 1))
    parts = []
    for g in range(len(names)):
        own = rows[bounds[g]:bounds[g + 1]]
        apart = np.abs(zero - zero[g])
        ordered = np.sort(share[own])
        sums = np.concatenate(([0], np.cumsum(ordered)))
        below = np.searchsorted(ordered, zero)
        peers = zero * (2 * below - len(own)) + sums[-1] - 2 * sums[below] - apart * len(own)
        peers[g + 1:] += apart[g + 1:] * kinds
        after = ends[own] - own - 1  # postings of the term behind this source's
        stops = np.cumsum(after)
        at = np.repeat(own + 1 - stops + after, after) + np.arange(stops[-1] if len(own) else 0)
        peer, mine = source[at], np.repeat(share[own], after)
        np.add.at(peers, peer, np.abs(mine - share[at]) - np.abs(mine - zero[peer]) - np.abs(zero[g] - share[at]) + apart[peer])
        parts.append(np.delete(peers, g))
    n = len(names)
    mine = np.repeat(np.arange(n), max(n - 1, 0))
    other = np.concatenate([np.delete(np.arange(n), g) for g in range(n)]) if n else mine
    return pa.table({"lang": pa.repeat(table.column("lang")[0], len(mine)), "a": names.take(pa.array(np.minimum(mine, other))),
                     "b": names.take(pa.array(np.maximum(mine, other))), "value": np.concatenate(parts) if parts else np.zeros(0, np.int64)})


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for every language and source of ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by their distance, the
    sum over the language's terms of how far the two shares lie apart.  Part
    ``term`` has the ``most_terms`` terms whose share in the source most exceeds
    that in the whole language.  Shares count in units of 1e-9, with 5 added to
    every count, and are exact.  Terms are runs of letters, A-Z in lower case;
    those in fewer than ``least_docs`` documents of the language are left out.
    Ties go by item.

    Null language, source or text count as empty.  A source without terms is
    compared like the others; a language without kept terms has distances of 0.
    Repeated rows count again, other columns are ignored, and an empty table
    gives no rows.

    The texts are read twice: first for the terms to keep, then for their counts
    by source.  A map of kept terms of fixed size drops most others before the
    counts are shuffled; the exact join drops the rest.
    """
    shared_dir(docs.sparkSession)
    lang, source = (F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))
    text = F.col("text").cast("binary").alias("text")
    seen = docs.select(lang, F.lit("").alias("source"), text).mapInArrow(_term_counter(True), COUNTS)
    vocabulary = seen.groupBy("lang", "term").agg(F.sum("n").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term").checkpoint()
    found = docs.select(lang, source, text).mapInArrow(_term_counter(False, _kept_map(vocabulary)), COUNTS)
    counts = (found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
              .join(vocabulary, ["lang", "term"], "left_semi").checkpoint())

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms")).join(
        counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("postings")), "lang")
    # a block has as many postings as its language has pairs of sources, so its result isn't larger than its input
    size = F.greatest(F.lit(BLOCK_POSTINGS), F.pow(F.count("*").over(Window.partitionBy("lang")), 2))
    groups = (docs.select(lang, source).distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0).withColumn("blocks", (1 + F.floor(F.col("postings") / size)).cast("int")).checkpoint())
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    return _pairs(groups, shares).unionByName(_telling_terms(counts, shares, most_terms))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distances between the sources of each language, in blocks of terms."""
    heads = groups.select("lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", F.lit(None).cast("string").alias("term"),
                          F.coalesce(_share("0", "total", "terms"), F.lit(0)).alias("share"))
    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "share")
    pairs = (heads.unionByName(blocks).groupBy("lang", "block").applyInArrow(_compare, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return _ranked(pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value"), "pair")


def _telling_terms(counts: DataFrame, shares: DataFrame, most: int) -> DataFrame:
    """The terms that a source uses more than its language does."""
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    above = shares.join(whole, ["lang", "term"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms"))
    return _ranked(above.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"), "term").where(F.col("rank") <= most)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of all documents, and the words that set each source apart."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
