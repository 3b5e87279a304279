"""The best documents of each item against the scores of all documents."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from cartwheel.llm import ranked_search
from tests.llm.odd_texts import SCHEMA, odd_rows, words


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain(rows: list[tuple], items: list[tuple], most: int) -> Counter:
    docs = [(row[0], terms(row[1])) for row in rows]
    held = Counter(t for _, own in docs for t in own)
    n, total = sum(1 for _, own in docs if own), sum(sum(own.values()) for _, own in docs)
    out = Counter()
    for item, text in items:
        found = []
        for doc, own in docs:
            m = 50 + 50 * sum(own.values()) * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms(text) if t in own)
            found += [(-score, doc is None, doc)] if score else []
        out.update((item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(found)[:most]))
    return out


@pytest.mark.parametrize("most, docs_in_tree, at_once", [(50, 2048, 20_000), (5, 16, 20_000), (3, 16, 40)])
def test_ranks_equal_all_scores(spark, monkeypatch, most, docs_in_tree, at_once):
    monkeypatch.setattr(ranked_search, "TREE_DOCS", docs_in_tree)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", at_once)
    rows = odd_rows()
    items = [(i, words(1000 + i, 12)) for i in range(90)] + [(90, None), (91, "?"), (92, "unseen"), (None, "the w1"), (3, "w2 w3"), (3, "w2 w3"), (93, rows[30][1])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string"), most).collect()
    assert Counter(map(tuple, got)) == plain(rows, items, most)


def test_empty_tables_have_no_ranks(spark):
    docs, nothing = spark.createDataFrame(odd_rows(), SCHEMA), spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert ranked_search.best_documents(nothing, items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []


def test_node_pairs_are_pruned(monkeypatch):
    """Documents that share no telling term with an item aren't scored for it one by one."""
    import pyarrow as pa

    items = pa.table({"item": [0, 1], "item_id": [0, 1], "text": [b"alpha beta", b"gamma delta"]})
    texts = pa.array([b"alpha beta"] * 8 + [b"alpha"] * 3000)
    numbers = ranked_search.item_terms(items)[0]
    doc, term, times, _ = ranked_search.document_terms(texts, numbers)
    tree = ranked_search.build_tree(items, np.bincount(term, minlength=4), len(texts))
    best = ranked_search.BestDocuments(2, 5)
    scored = []
    add = ranked_search.BestDocuments.add
    monkeypatch.setattr(ranked_search.BestDocuments, "add", lambda self, rows: (scored.append(rows.shape[1]), add(self, rows)))
    for part in (doc < 8, doc >= 8):
        ids = np.arange(8) if part[0] else np.arange(8, 3008)
        ranked_search.search(tree, best, doc[part] - ids[0], ids, term[part], 1000 * times[part])
    assert scored == [8] and sorted(best.rows[2]) == [0, 1, 2, 3, 4]
