"""The best documents for each search item, found exactly by walking two trees at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.terms import LETTERS_AND_DIGITS, term_lists

#: Items searched for in one pass over the documents; every executor holds their tree.
ITEMS_PER_PASS = 20_000
#: Members of a node at each level of both trees, from the roots to single items and documents.
LEVELS = (64, 8, 1)
#: Documents of one tree.
TREE_DOCS = 2048
#: Stands for a null id, which comes last among equal scores.
NO_ID = 2 ** 63 - 1


@dataclass
class ItemTree:
    """The items as a tree whose nodes know the terms of all items below them.

    Term ``i`` is ``terms[i]`` with weight ``weights[i]``.  A weight doesn't
    depend on the item, so a node's greatest weight of a term is that weight or 0.
    At each level, term i is in the nodes ``nodes[starts[i]:starts[i + 1]]``.
    """

    rows: pa.Table
    terms: dict[bytes, int]
    weights: np.ndarray
    common: np.ndarray
    starts: list[np.ndarray]
    nodes: list[np.ndarray]


def _spans(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all postings of ``terms``, and for each the place of its term."""
    sizes = starts[terms + 1] - starts[terms]
    ends = np.cumsum(sizes)
    return np.repeat(starts[terms] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0), np.repeat(np.arange(len(terms)), sizes)


def _order(owner: np.ndarray, common: np.ndarray, count: int) -> np.ndarray:
    """Members sorted by their most common terms, so that neighbours in a tree share their terms.

    ``owner`` is ascending, and ``common`` numbers each entry's term from the most common on.
    """
    lead = np.full((count, 2), len(common) and common.max() + 1)
    order = np.lexsort((common, owner))
    begins = np.searchsorted(owner, np.arange(count))
    sizes = np.diff(np.append(begins, len(owner)))
    for k in range(2):
        lead[sizes > k, k] = common[order[begins[sizes > k] + k]]
    return np.lexsort((lead[:, 1], lead[:, 0]))


def item_terms(rows: pa.Table) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """Number the terms of all items; each item's distinct ones as (owner, term), by owner."""
    terms: dict[bytes, int] = {}
    pairs = []
    for row, text in enumerate(rows.column("text").to_pylist()):
        own = {term for part in term_lists(text, LETTERS_AND_DIGITS) for term in part}
        pairs += [(row, terms.setdefault(term, len(terms))) for term in sorted(own)]
    owner, term = np.array(pairs, np.int64).reshape(-1, 2).T
    return terms, owner, term


def build_tree(rows: pa.Table, found: np.ndarray, documents: int) -> ItemTree:
    """The tree of items (item, item_id, text), with the number of documents that hold each term."""
    terms, owner, term = item_terms(rows)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    common = np.argsort(np.argsort(-found, kind="stable"))
    order = _order(owner, common[term], len(rows))
    place = np.argsort(order)[owner]
    starts, nodes = [], []
    for size in LEVELS:
        width = len(rows) // size + 1
        codes = np.unique(term * width + place // size)
        starts.append(np.searchsorted(codes // width, np.arange(len(terms) + 1)))
        nodes.append(codes % width)
    return ItemTree(rows.select(["item", "item_id"]).take(pa.array(order)), terms, weights, common, starts, nodes)


def document_terms(texts: pa.Array, terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) for the known ``terms`` in each text, and each text's number of terms."""
    sizes, codes, owners = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, text in enumerate(texts.to_pylist()):
        for part in term_lists(text, LETTERS_AND_DIGITS):
            sizes[row] += len(part)
            known = np.array([code for code in map(terms.get, part) if code is not None], np.int64)
            codes.append(known)
            owners.append(np.full(len(known), row))
    pairs, times = np.unique(np.concatenate(owners) * max(len(terms), 1) + np.concatenate(codes), return_counts=True)
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1), times, sizes


class BestDocuments:
    """The best documents so far of every item, and the weakest score among them once there are ``most``."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.weakest = np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, score, doc_id

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate((self.rows, rows), 1)
        item, score, doc = rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.weakest[item[rank == self.most - 1]] = score[rank == self.most - 1]
        self.rows = rows[:, rank < self.most]


def search(tree: ItemTree, best: BestDocuments, docs: np.ndarray, ids: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
    """Add documents to the best of every item.

    Entries (document, term, gain) are sorted by document, and ``ids`` has the
    documents' ids.  The documents form a tree whose nodes hold the greatest gain
    of each term below them.  From the top, a pair of nodes is bounded by the sum
    of weight times greatest gain over the terms that both have.  A pair that
    can't reach the weakest of the best scores of any item below goes with all
    that lies under it; a pair of a single item and document has its exact score.
    """
    place = np.argsort(_order(docs, tree.common[terms], len(ids)))
    order = np.argsort(place)
    levels = []
    for size in LEVELS:
        codes = place[docs] // size * len(tree.weights) + terms
        turn = np.argsort(codes, kind="stable")
        codes, first = np.unique(codes[turn], return_index=True)
        node = codes // len(tree.weights)
        levels.append((np.searchsorted(node, np.arange(-(-len(ids) // size) + 1)), codes % len(tree.weights), np.maximum.reduceat(gains[turn], first)))
    weakest = [np.minimum.reduceat(best.weakest, np.arange(0, len(best.weakest), size)) for size in LEVELS]
    found = []

    def visit(level: int, node: int, alive: np.ndarray | None) -> None:
        bounds, own, gain = levels[level]
        where = slice(bounds[node], bounds[node + 1])
        postings, entry = _spans(tree.starts[level], own[where])
        items = tree.nodes[level][postings]
        value = (tree.weights[own[where]] * gain[where])[entry]
        if alive is not None:
            kept = alive[items // (LEVELS[level - 1] // LEVELS[level])]
            items, value = items[kept], value[kept]
        scores = np.zeros(len(weakest[level]), np.int64)
        np.add.at(scores, items, value)
        alive = scores >= weakest[level]
        if level == len(LEVELS) - 1:
            items = np.flatnonzero(alive)
            found.append(np.stack((items, scores[items], np.full(len(items), ids[order[node]]))))
        elif alive.any():
            parts = LEVELS[level] // LEVELS[level + 1]
            for child in range(node * parts, min((node + 1) * parts, len(levels[level + 1][0]) - 1)):
                visit(level + 1, child, alive)

    for node in range(len(levels[0][0]) - 1):
        visit(0, node, None)
        if sum(part.shape[1] for part in found) > 50_000:
            best.add(np.concatenate(found, 1))
            found.clear()
            weakest = [np.minimum.reduceat(best.weakest, np.arange(0, len(best.weakest), size)) for size in LEVELS]
    if found:
        best.add(np.concatenate(found, 1))


def _counter(terms: dict[bytes, int]):
    """Documents that hold each term; under -1 the documents with any term, under -2 the terms of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            _, term, _, sizes = document_terms(batch.column("text"), terms)
            found += np.bincount(term, minlength=len(terms))
            documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(found[held], [documents, total]))], ["term", "n"])

    return count


def _searcher(shared, documents: int, total: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: ItemTree = shared.value
        best = BestDocuments(len(tree.rows), most)
        for batch in batches:
            for begin in range(0, len(batch), TREE_DOCS):
                part = batch.slice(begin, TREE_DOCS)
                owner, term, times, sizes = document_terms(part.column("text"), tree.terms)
                if len(owner):
                    length = np.array([50 + 50 * n * documents // total for n in sizes.tolist()], np.int64)
                    gains = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
                    search(tree, best, owner, part.column("doc_id").fill_null(NO_ID).to_numpy(), term, gains)
        item, score, doc = best.rows
        rows = tree.rows.take(pa.array(item)).combine_chunks()
        yield pa.RecordBatch.from_arrays([*(rows.column(name).combine_chunks() for name in ("item", "item_id")),
                                          pa.array(doc, mask=doc == NO_ID), pa.array(score)], ["item", "item_id", "doc_id", "score"])

    return run


def best_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``most`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of letters and digits in the whole text, A-Z in lower case.  A
    document's score sums, over the item's distinct terms, the term's weight
    (higher the fewer documents hold it) times a gain that rises with its
    occurrences and falls with the document's length.  Only scores above 0 count;
    equal ones rank by doc_id, which is an integer or null, null last.

    Every task finds the best documents of its own partition for all items, and
    only these are shuffled.  Two passes read the texts: one counts the items'
    terms, the other searches.  Items are taken in groups of ITEMS_PER_PASS, so
    that what is sent to executors is bounded.  Null and blank texts and items have no terms
    and no ranks; equal rows are documents, or items, of their own, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    found = spark.createDataFrame([], f"item long, item_id {item_type}, doc_id long, score long")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        rows = rows.add_column(0, "item", pa.array(np.arange(len(rows)) + (k << 40)))
        terms = item_terms(rows)[0]
        counts = docs.select("text").mapInArrow(_counter(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        counts = dict(zip(counts["term"].tolist(), counts["n"].tolist()))
        if counts.get(-1) and terms:
            tree = build_tree(rows, np.array([counts.get(code, 0) for code in range(len(terms))]), counts[-1])
            shared = spark.sparkContext.broadcast(tree)
            found = found.unionByName(docs.mapInArrow(_searcher(shared, counts[-1], counts[-2], most), found.schema))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
