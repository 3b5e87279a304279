"""Fingerprints of documents by one-permutation MinHash with packed low-order bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed

BINS = 256
SHINGLE = 5
#: Bins that an empty bin tries in turn before all filled ones are ranked.
PROBES = 6
#: The bits below a bin's number; a bin whose least hash has them all is empty.
NONE = (1 << 56) - 1


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Return ``docs`` with the fingerprint of column ``text`` in column ``name``.

    Every shingle of five words is hashed once.  The hash's top bits choose one
    of 256 bins, and each bin keeps its least hash.  An empty bin copies a
    filled one, looked for in an order of its own that is the same for every
    document, so that two documents agree in a bin with a chance equal to their
    Jaccard similarity.  The fingerprint is one hexadecimal digit a bin, the
    lowest four bits of its hash (hashed again with the bin's number, so that a
    hash that fills several bins counts afresh in each).

    Words are split at ASCII white space; a shorter text is one shingle.  Equal
    texts have equal fingerprints; null and blank texts have the empty string.
    A column of ``docs`` called ``name`` is replaced.
    """
    word = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    rows = boxed(docs, words=F.transform(F.array_remove(word, ""), lambda w: F.xxhash64(w)))
    later = ", ".join(f"get(words, i + {k})" for k in range(1, SHINGLE))
    last = f"greatest(size(words) - {SHINGLE}, 0)"
    # the greatest hash of each bin goes with the others, so that every bin has a least hash and lies at its own number
    rows = rows.select("row", F.size("words").alias("n"), F.expr(
        f"sort_array(concat(transform(slice(words, 1, {last} + 1), (w, i) -> xxhash64(w, {later})), "
        f"transform(sequence(0, {BINS - 1}), b -> shiftleft(cast(b as bigint), 56) | {NONE})))").alias("hashes"))
    rows = rows.select("row", "n", F.expr(
        "filter(hashes, (h, i) -> i = 0 or shiftright(h, 56) <> shiftright(get(hashes, i - 1), 56))").alias("least"))
    rows = rows.select("row", "n", F.expr(f"transform(least, h -> if((h & {NONE}) = {NONE}, null, h))").alias("bins"))
    rows = rows.select("row", "n", "bins", F.filter("bins", lambda h: h.isNotNull()).alias("filled"))
    probes = ", ".join(f"get(bins, cast(pmod(xxhash64(b, {k}), {BINS}) as int))" for k in range(PROBES))
    ranked = "array_min(transform(filled, h -> struct(xxhash64(shiftright(h, 56), b) as rank, h as hash))).hash"
    digits = F.expr(f"transform(bins, (h, b) -> hex(xxhash64(coalesce(h, {probes}, {ranked}), b) & 15))")
    return unboxed(rows.withColumn(name, F.when(F.col("n") > 0, F.array_join(digits, "")).otherwise("")), name)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1.

    Unequal hashes agree in four bits once in 16 cases; the estimate takes
    that share out.  Two empty fingerprints are alike, an empty and a full one
    are not.
    """
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (same - 1 / 16) / (1 - 1 / 16)))))
