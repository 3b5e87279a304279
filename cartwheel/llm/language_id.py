"""Language identification with byte context trees (prediction by partial matching)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed
from cartwheel.llm.hashing import slices, text_buffer

UNKNOWN = "und"
#: Bytes of context before a byte, at most.
ORDER = 3
PAD = " " * ORDER
#: Documents of each language that a model learns from.
SAMPLE = 3000
#: Contexts seen less often than this leave prediction to the next shorter one.
LEAST_SEEN = 20
#: A text's code may take this many times the bits a byte that are usual in its language,
#: and this many bits more for each root of its length, as the code of short texts varies widely.
MOST_BITS, SPREAD = 2.5, 20.0


@dataclass
class ContextTree:
    """One language's tree: the costs in bits of every byte after every context it keeps.

    ``symbols`` numbers the bytes seen.  ``second`` leads from the last two
    bytes to a node and ``third`` from there, by the byte before them, to the
    node of the longest context kept.
    """

    symbols: np.ndarray
    second: np.ndarray
    third: np.ndarray
    costs: np.ndarray

    def lengths(self, raw: np.ndarray) -> np.ndarray:
        """Code length of every byte, given the three before it."""
        s = self.symbols[raw]
        width = self.costs.shape[1]
        node = self.second[s[2:-1] * width + s[1:-2]]
        node = self.third[node * width + s[:-3]]
        return np.concatenate((np.zeros(ORDER, np.float32), self.costs.ravel()[node * width + s[3:]]))


def grow_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Build a tree from counts of four-byte runs (three of context and the byte after them).

    After a context seen n times with q different bytes, a byte seen c times has
    probability c / (n + q); any other byte escapes with q / (n + q) to the
    context without its first byte, and in the end to all 256 alike.
    """
    runs = np.stack([(grams >> shift) & 255 for shift in (24, 16, 8, 0)], 1)
    seen = np.unique(runs)
    width = len(seen) + 1
    symbols = np.full(256, width - 1, np.int64)
    symbols[seen] = np.arange(len(seen))
    runs = symbols[runs]

    def refine(row: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Costs after a context that the runs in ``where`` share; ``row`` has those of the shorter one."""
        found = np.bincount(runs[where, 3], counts[where], width)
        total, kinds = found.sum(), np.count_nonzero(found)
        return np.where(found > 0, -np.log2(np.maximum(found, 1) / (total + kinds)), row - np.log2(kinds / (total + kinds)))

    def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(keys, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            if len(part) and counts[part].sum() >= LEAST_SEEN:
                yield int(keys[part[0]]), part

    rows = [refine(np.full(width, 8.0), np.arange(len(runs)))]
    first, second = np.zeros(width, np.int64), np.zeros(width * width, np.int64)
    for a, where in groups(runs[:, 2]):
        first[a] = len(rows)
        rows.append(refine(rows[0], where))
    second[:] = np.repeat(first, width)
    for ab, where in groups(runs[:, 2] * width + runs[:, 1]):
        second[ab] = len(rows)
        rows.append(refine(rows[first[ab // width]], where))
    short = len(rows)
    third = np.repeat(np.arange(short), width)
    for abc, where in groups((runs[:, 2] * width + runs[:, 1]) * width + runs[:, 0]):
        node = second[abc // width]
        third[node * width + abc % width] = len(rows)
        rows.append(refine(rows[node], where))
    return ContextTree(symbols, second, third, np.array(rows, np.float32))


def _padded(text: Column) -> Column:
    """Texts in lower case behind blanks, which are the first byte's context."""
    return F.concat(F.lit(PAD), F.lower(F.coalesce(text, F.lit(""))))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            part = batch.column("text").filter(pa.array(langs == lang))
            for _, some in slices(part):
                raw = text_buffer(some)[0].astype(np.int64)
                grams, counts = np.unique((raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                                                  pa.array(counts, pa.int64())], ["lang", "gram", "n"])


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """About ``per_language`` whole documents (doc_id, text, lang) of each non-null language, chosen by hash."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    known = {lang: n for lang, n in docs.groupBy("lang").count().collect()}
    if not known:
        return docs.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, per_language / n))])
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)


def learn_languages(docs: DataFrame, per_language: int = SAMPLE) -> dict[str, ContextTree]:
    """Learn a tree for each non-null ``lang`` of ``docs`` (doc_id, text, lang).

    About ``per_language`` whole documents of each language are used, chosen by
    hash; this bounds what is collected, whatever the size of the corpus.  Rows
    without text or language teach nothing.
    """
    return _grow_trees(labelled_sample(docs, per_language))


def _grow_trees(sample: DataFrame) -> dict[str, ContextTree]:
    runs = (sample.select("lang", _padded(F.col("text")).alias("text")).mapInArrow(_count_runs, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return {lang: grow_tree(part["gram"].to_numpy(), part["n"].to_numpy()) for lang, part in sorted(runs.groupby("lang"))}


def identify_language(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Return ``docs`` (text, ...) with lang_pred, score and bits.

    Each tree gives the exact length in bits of the whole text; the shortest
    code wins, on ties the first language by name.  ``score`` is the winner's
    probability if all languages are as likely beforehand, and ``bits`` its code
    length for each byte, which is small only for texts like those it learnt
    from.  A text that is null or has no letter, and every text if there are no
    trees, gets ``und``, 0 and null.
    Other columns take no part; those named like the added ones are replaced.
    """
    found = boxed(docs, found=_scored(docs, _padded(F.col("text")), trees), has_letter=F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = found.select("row", F.when(F.col("has_letter"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("has_letter"), F.col("found.score")).otherwise(0.0).alias("score"),
                         F.when(F.col("has_letter"), F.col("found.bits")).alias("bits"))
    return unboxed(found, "lang_pred", "score", "bits")


def _scored(docs: DataFrame, padded: Column, trees: dict[str, ContextTree]) -> Column:
    """lang_pred, score and bits of each padded text; only the texts pass through Python."""
    names = sorted(trees)
    if not names:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    shared = docs.sparkSession.sparkContext.broadcast([trees[name] for name in names])  # a few MB a language

    def score(texts: pa.Array) -> pa.Array:
        bits, size = [np.zeros((0, len(names)))], [np.zeros(0, np.int64)]
        for _, part in slices(texts, 500_000):
            raw, at = text_buffer(part)
            sums = []
            for tree in shared.value:
                lengths = tree.lengths(raw)
                lengths[(at[:-1, None] + np.arange(ORDER)).ravel()] = 0
                sums.append(np.add.reduceat(lengths, at[:-1], dtype=np.float64))
            bits.append(np.stack(sums, 1))
            size.append(np.diff(at) - ORDER)
        bits, size = np.concatenate(bits), np.concatenate(size)
        chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in bits.argmin(1)], pa.string()), pa.array(chance),
                                           pa.array(bits.min(1) / np.maximum(size, 1))], ["lang_pred", "score", "bits"])

    # called non-deterministic, the function runs once a text, not once for each use of its result
    return F.arrow_udf(score, "lang_pred string, score double, bits double").asNondeterministic()(padded)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) whose text is in a language that the labelled ones teach.

    Only letters are judged, as digits, markup and punctuation are in no
    language.  A text is in the language whose tree codes it shortest, if it
    takes at most MOST_BITS times the bits a byte that are usual there, and
    SPREAD divided by the root of its length more.  What is usual is the median
    of labelled texts, a quarter of the sample, under trees learnt from the
    others; a language without such texts may take 8 bits a byte, as without any
    code.  So the other scripts and unrelated languages go, while short texts
    and close relatives of a taught language can stay.
    """
    words = F.regexp_replace("text", r"[^\p{L}\p{M}]+", " ")
    sample = labelled_sample(docs.withColumn("text", words))
    tried = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    usual = (identify_language(sample.where(tried), _grow_trees(sample.where(~tried))).where("bits is not null")
             .groupBy("lang").agg(F.median("bits")).collect())
    trees = _grow_trees(sample)
    limits = {lang: 8.0 for lang in trees} | {lang: MOST_BITS * bits for lang, bits in usual}
    if not limits:
        return docs.limit(0)
    rows = boxed(docs.where(F.col("text").rlike(r"\p{L}")), words=words)
    judged = rows.select("row", _scored(docs, _padded(F.col("words")), trees).alias("found"), F.octet_length("words").alias("size"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("found.lang_pred")]
    return judged.where(F.col("found.bits") <= limit + SPREAD / F.sqrt("size")).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three of four parts by the checksum of the id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), trees).drop("text", "bits")
