"""Finding benchmark items in training documents with a block-max BM25 index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.hashing import PUNCTUATION, shingle_hashes, slices, word_hashes

#: Items of one index, which every executor holds; more items take more passes.
ITEMS_PER_PASS = 20_000
BLOCKS = 32
K1, B = 1.2, 0.75
#: Share of an item's score that common terms may give before passages are searched for them.
COMMON = 0.35
PART = 3


@dataclass
class ItemIndex:
    """Inverted index of test items.

    ``terms`` are sorted word hashes; term i has the postings ``starts[i]`` to
    ``starts[i + 1]``.  A weight is the term's share of the BM25 score that the
    item gives itself, so 1 means that a passage has all words of an item.
    ``block_max`` has each term's greatest weight in each block of items.  The
    most common terms together give no item more than COMMON; they aren't
    ``essential``, and ``common_max`` has the most that they give in each block.
    """

    ids: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    essential: np.ndarray
    common_max: np.ndarray
    block_of: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    longest: int


def build_index(table: pa.Table) -> ItemIndex:
    """Index a table of items (item_id, question, answer)."""
    ids, *texts = (column.combine_chunks() for column in table.columns)
    rows = range(len(ids))
    both = pa.array([f"{q or ''} {a or ''}" for q, a in zip(*(column.to_pylist() for column in texts))], pa.string())
    words, bounds = word_hashes(both, PUNCTUATION)
    length = np.diff(bounds)
    owner = np.repeat(np.arange(len(rows)), length)
    terms, term = np.unique(words, return_inverse=True)
    pairs, tf = np.unique(term * len(rows) + owner, return_counts=True)
    term, items = pairs // len(rows), pairs % len(rows)
    df = np.bincount(term, minlength=len(terms))
    idf = np.log1p((len(rows) - df + 0.5) / (df + 0.5))
    weights = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[items] / max(length.mean(), 1)))
    weights /= np.bincount(items, weights, len(rows))[items]
    block_of = np.arange(len(rows)) * BLOCKS // len(rows)
    block_max = np.zeros((len(terms) + 1, BLOCKS), np.float32)
    np.maximum.at(block_max, (term, block_of[items]), weights)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    essential, common = np.append(np.ones(len(terms), bool), False), np.zeros(len(rows))
    for k in np.argsort(-df, kind="stable"):
        where = slice(starts[k], starts[k + 1])
        if (common[items[where]] + weights[where]).max() > COMMON:
            break
        common[items[where]] += weights[where]
        essential[k] = False
    common_max = np.zeros(BLOCKS)
    np.maximum.at(common_max, block_of, common)

    def parts(column: pa.Array) -> list[np.ndarray]:
        shingles, at = shingle_hashes(*word_hashes(column, PUNCTUATION), PART)
        return [np.unique(shingles[a:b]) for a, b in zip(at, at[1:])]

    return ItemIndex(ids, terms, starts, items, weights, block_max, essential, common_max,
                     block_of, parts(texts[0]), parts(texts[1]), int(length.max()))


def search(index: ItemIndex, texts: pa.Array, least_score: float, least_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """Yield (text, item, score, question overlap, answer overlap) for every item found.

    Passages are windows of twice the longest item's words, half overlapping,
    so that any item lies whole in one of them.  The block maxima bound the
    score of a passage with a whole block of items, counting common terms as
    all there; only blocks that could reach the threshold are scored.
    """
    words, bounds = word_hashes(texts, PUNCTUATION)
    at = np.searchsorted(index.terms, words)
    known = index.terms[np.minimum(at, len(index.terms) - 1)] == words
    at[~known] = len(index.terms)
    step = max(index.longest, 16)
    count = np.maximum(1, -(-np.diff(bounds) // step) - 1)
    text = np.repeat(np.arange(len(texts)), count)
    begin = bounds[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    end = np.minimum(begin + 2 * step, bounds[text + 1])
    telling = np.flatnonzero(index.essential[at])
    total = np.zeros((len(telling) + 1, BLOCKS))
    np.cumsum(index.block_max[at[telling]], axis=0, out=total[1:])
    bound = total[np.searchsorted(telling, end)] - total[np.searchsorted(telling, begin)] + index.common_max
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for i in np.flatnonzero((bound > least_score - 0.01).any(1)):
        terms = np.unique(at[begin[i]:end[i]])
        terms = terms[terms < len(index.terms)]
        sizes = index.starts[terms + 1] - index.starts[terms]
        ends = np.cumsum(sizes)
        if not len(terms):
            continue
        rows = np.repeat(index.starts[terms] - ends + sizes, sizes) + np.arange(ends[-1])
        rows = rows[(bound[i] > least_score - 0.01)[index.block_of[index.items[rows]]]]
        scores = np.bincount(index.items[rows], index.weights[rows], len(index.ids))
        if len(found := np.flatnonzero(scores >= least_score)):
            passage = words[begin[i]:end[i]], np.array([0, end[i] - begin[i]])
            shingles = np.concatenate([shingle_hashes(*passage, size)[0] for size in range(1, PART + 1)])
            for item in found:
                overlaps = [np.isin(part, shingles).mean() if len(part) else 1.0 for part in (index.questions[item], index.answers[item])]
                if min(overlaps) >= least_overlap:
                    key = int(text[i]), int(item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(scores[item]), *map(float, overlaps)))
    for (i, item), values in best.items():
        yield i, item, *values


def find_contamination(docs: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.5) -> DataFrame:
    """Return (doc_id, item_id, score, question_overlap, answer_overlap) for each test item in each document.

    ``docs`` has doc_id and text; ``items`` has item_id and either question and
    answer, or text, whose first and second half then count as these; a text of
    up to five words isn't cut and counts as a question without answer.  Every
    passage of every document is a query against the index of items.  An item
    is reported if its BM25 score, relative to its own, reaches
    ``least_score`` and the passage has at least ``least_overlap`` of the
    three-word runs of both its question and its answer; one of these with only
    one or two words must be there as it is.  Case and punctuation don't count.
    Items without words and null or empty texts are never found.
    Items are indexed in groups of 20,000, so that what is sent to executors is
    bounded; each group takes a pass over the documents.
    """
    if "question" not in items.columns:
        words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
        half = F.when(F.size(words) < 2 * PART, F.size(words)).otherwise(F.ceil(F.size(words) / 2)).cast("int")
        items = items.select("item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
                             F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))
    items = items.where(F.concat_ws(" ", "question", "answer").rlike(r"[\p{L}\p{N}]"))
    items = items.select("item_id", F.lower("question").alias("question"), F.lower("answer").alias("answer"))
    passes = -(-items.count() // ITEMS_PER_PASS)
    item_type = items.schema["item_id"].dataType.simpleString()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k)
        if (rows := part.toArrow()).num_rows:
            found = found.unionByName(docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(_searcher(docs, rows, least_score, least_overlap), schema))
    return found


def _searcher(docs: DataFrame, rows: pa.Table, least_score: float, least_overlap: float):
    shared = docs.sparkSession.sparkContext.broadcast(build_index(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = [(row + i, *rest) for row, part in slices(batch.column("text"), 1_000_000)
                     for i, *rest in search(index, part, least_score, least_overlap)]
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), index.ids.take(pa.array(columns[1], pa.int64())),
                 *(pa.array(c, pa.float64()) for c in columns[2:])], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
