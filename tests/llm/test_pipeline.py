"""Pipeline stages lose no clean document and keep the caller's columns, on made-up rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.odd_texts import words

CLASHING = "size int, target int, copies int, leak int, digest int, row int, words int, found int, again int, id int, text_key int, source_size int"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHING}"
OWN = tuple(range(12))


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(1, words(900, 25))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    return spark.createDataFrame([(*row, *OWN) for row in rows], SCHEMA)


def test_unique_texts_stay_whatever_their_ids(spark, root):
    copied, changed, alone = words(1, 80), words(1, 80) + " more", words(2, 80)
    rows = [(3, copied, "en", "a"), (7, changed, "en", "a"), (7, alone, "en", "a"), (None, copied, "en", None), (None, words(3, 50), "en", "a"),
            (None, words(3, 50) + " more", None, "a"), (8, None, "en", "a"), (9, None, "en", "a"), (9, None, "en", "a"), (None, None, None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), root)
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    third = {text for doc, text in got if doc is None and text}
    assert len(third) == 1 and third <= {rows[4][1], rows[5][1]}
    assert got == Counter([(3, copied), (7, alone), (None, third.pop()), (8, None), (9, None), (None, None)])


def test_stages_return_the_columns_as_they_were(spark, root):
    rows = [(i, words(i, 60), "en", "ab"[i % 2]) for i in range(60)]
    docs = table(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns + (["shard", "slot"] if name == "sharding" else [])
        got = [tuple(r)[:len(docs.columns)] for r in kept.collect()]
        assert got and set(got) <= {(*row, *OWN) for row in rows}
        assert stage(spark, docs.limit(0), root).collect() == []


def test_finished_stages_are_removed(spark, root):
    import os

    from cartwheel.session import shared_dir

    rows = [(i, words(i, 60), "en", "ab"[i % 2]) for i in range(60)]
    table(spark, rows).write.parquet(f"{root}/documents.parquet")
    shared = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    assert corpus_pipeline.run(spark, root).count() > 0
    new = [name for name in set(os.listdir(shared)) - before if name.startswith("corpus-")]
    assert len(new) == 1 and os.listdir(f"{shared}/{new[0]}") == ["4"]
