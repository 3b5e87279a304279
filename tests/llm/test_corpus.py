"""Each corpus operator against a plain statement of its rule, on small made-up rows.

The rows hold nulls, empty and very long texts, repeated rows and ids, and
columns with the names that operators add.  All personal data is invented.
"""

import os
import random
import re
import textwrap

import pytest

import corpus_pipeline
from cartwheel.llm import (decontamination, fingerprints, jaccard_join, language_id, licenses, mixing, personal_data, sharding,
                           token_counts, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, row string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 7))) for _ in range(n)]


def edited(text: list[str], seed: int, changes: int) -> list[str]:
    draw, out = random.Random(seed), list(text)
    for _ in range(changes):
        out[draw.randrange(len(out))] = "changed" + str(draw.randrange(1000))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [None, "", "  \n", "one", "One", "a b c", "..., !!", "word " * 30_000]
    for k in range(6):
        base = words(k, 60 + 40 * k)
        texts += [" ".join(base), " ".join(base)] + [" ".join(edited(base, s, s)) for s in range(1, 9)]
    out = [(i, text, ("en", "fr", None)[i % 3], ("b", "a", None, "é")[i % 4], "x", "y", "z") for i, text in enumerate(texts)]
    return [*out, out[9], out[0], (None, texts[9], None, None, "x", "y", "z"), (3, texts[12], "en", "a", "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


def test_near_duplicates_equal_all_pairs(docs, rows, nothing, monkeypatch):
    sets = [shingles(row[1], 5) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = sorted(((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)
    for block in (jaccard_join.BLOCK_SHINGLES, 300):  # the second splits groups over several tasks
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
        assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()), key=str) == wanted
    assert jaccard_join.near_duplicates(nothing).collect() == []


def test_mix_meets_targets_and_repeats(docs, rows, nothing):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "shard", "row", "size", "source_size", "target", "copies"]
    got = mixed.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    total = 0
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        taken, target = sum(r["copies"] * r["size"] for r in own), own[0]["target"]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert target <= 2 * own[0]["source_size"] + 1e-6 and max(r["copies"] for r in own) <= 2
        assert abs(taken - target) <= max(r["size"] for r in own)
        total += target
    assert total == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert mixing.mix_sources(nothing).collect() == []


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 1.25, 2.0).collect()}
    assert got["a"] == 20  # then 367.5 are left for weights 2, 1 and 5, and the last is full at 200
    assert got[None] == 200 and got["b"] == pytest.approx(335 / 3) and got["c"] == pytest.approx(167.5 / 3)


def test_shards_are_even_and_gapless(docs, rows, nothing):
    got = sharding.assign_shards(docs, shards=5).collect()
    assert len(got) == len(rows)
    places = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(5)}
    assert all(slots == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert sharding.assign_shards(nothing).collect() == []


def test_adding_a_shard_moves_few_documents(spark):
    ids = spark.range(20_000).selectExpr("id as doc_id", "'t' as text")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(ids, shards=n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)  # dealing by remainder would move eight ninths


def test_a_thousand_shards_are_even(spark):
    ids = spark.range(50_000).selectExpr("id as doc_id", "'t' as text")
    sizes = [r["count"] for r in sharding.assign_shards(ids, shards=1000).groupBy("shard").count().collect()]
    assert len(sizes) == 1000 and set(sizes) == {50}


def test_fingerprints_estimate_similarity(spark, docs, rows, nothing):
    pairs = [(" ".join(words(s, 400)), " ".join(edited(words(s, 400), s, 4 * s))) for s in range(12)]
    pairs += [("", None), ("a", ""), ("a b", "a b"), ("a b", "a c")]
    table = fingerprints.fingerprints(fingerprints.fingerprints(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
    for r in table.select("a", "b", fingerprints.likeness(table.fa, table.fb).alias("near")).collect():
        a, b = shingles(r["a"], 5), shingles(r["b"], 5)
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
    assert len(fingerprints.fingerprints(docs).collect()) == len(rows)
    assert fingerprints.fingerprints(nothing).collect() == []


def test_languages_are_told_apart(spark, nothing, docs, rows, data_dir):
    labelled = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    trees = language_id.learn_languages(labelled.where("doc_id % 2 = 0"))
    held = language_id.identify_language(labelled.where("doc_id % 2 = 1"), trees).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, trees).collect()}
    assert len(odd) == len({r[0] for r in rows}) and [odd[i] for i in (0, 1, 2, 6)] == ["und"] * 4
    assert language_id.learn_languages(nothing) == {}
    assert {r["lang_pred"] for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_texts_in_no_taught_language_go(spark, data_dir):
    labelled = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Это обычный русский текст о погоде и людях, которые живут в большом городе. ", "这是一个关于天气和城市生活的普通中文文本。",
               "To jest zwykły tekst o pogodzie i ludziach, którzy mieszkają w dużym mieście. ",
               "Tämä on tavallinen teksti säästä ja ihmisistä, jotka asuvat suuressa kaupungissa. "]
    planted = [(-1 - i, text * n, None) for i, (text, n) in enumerate((text, n) for text in foreign for n in (3, 60))]
    short = labelled.where("doc_id % 5 = 0").selectExpr("doc_id + 1000000 as doc_id", "substring(text, 1, 30) as text", "cast(null as string) as lang")
    table = labelled.unionByName(spark.createDataFrame(planted, labelled.schema)).unionByName(short)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == {r["doc_id"] for r in table.where(r"doc_id >= 0 and text rlike '\\p{L}'").collect()}
    assert corpus_pipeline.keep_known_languages(spark, table.limit(0), "").collect() == []


def test_byte_costs_are_probabilities():
    import numpy as np

    raw = np.frombuffer(("   " + " ".join(words(1, 3000))).encode(), np.uint8).astype(np.int64)
    grams, counts = np.unique((raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:], return_counts=True)
    tree = language_id.grow_tree(grams, counts)
    assert (np.exp2(-tree.costs.astype(float)).sum(1) <= 1 + 1e-3).all()
    assert tree.lengths(raw).sum() < 8 * len(raw) / 2


def test_token_counts_equal_the_library(spark, docs, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a", "th", "e ", " ", "  ", "\n", "\t", "é", "日", "🙂", "1", ".", "▁", "<s>"]) for _ in range(30)) for _ in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    for r in token_counts.count_tokens(table, path, limit=50).collect():
        assert r["n_tokens"] == len(model.encode(r["text"] or "")), repr(r["text"])[:200]
        assert r["n_bytes"] == len((r["text"] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 50)
    assert token_counts.count_tokens(nothing, path).collect() == []


def test_benchmark_items_are_found(spark, docs, rows, nothing):
    items = [(i, " ".join(words(100 + i, 20 + i))) for i in range(30)] + [(30, None), (31, "?!")]
    around = [" ".join(words(200 + i, 300)) for i in range(32)]
    hidden = [(1000 + i, f"{around[i][:700]} {items[i][1].upper()}! {around[i][700:]}") for i in range(30)]
    half = [(2000 + i, " ".join(items[i][1].split()[:8]) + " " + around[i]) for i in range(30)]
    table = spark.createDataFrame(hidden + half, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    tests = spark.createDataFrame(items, "item_id int, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table, tests).collect()} == {(1000 + i, i) for i in range(30)}
    assert decontamination.find_contamination(nothing, tests).collect() == []
    assert decontamination.find_contamination(docs, tests.limit(0)).collect() == []


def test_items_of_few_words_are_found(spark):
    filler = " ".join(words(300, 200))
    items = [(0, "What is the capital of France?", "Paris"), (1, "Who wrote the play Hamlet?", "William Shakespeare"), (2, "Why?", None)]
    texts = [f"{filler} What is the capital of France? Paris. {filler}", f"who wrote the play hamlet -- WILLIAM SHAKESPEARE {filler}",
             f"What is the capital of France? Lyon {filler}", f"Who wrote the play Hamlet? Shakespeare, William {filler}", f"{filler} why"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def found(items):
        return {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table, items).collect()}

    assert found(spark.createDataFrame(items, "item_id int, question string, answer string")) == {(0, 0), (1, 1), (4, 2)}
    whole = [(0, "of France? Paris"), (1, "play Hamlet William Shakespeare"), (2, "why"), (3, "capital Lyon")]
    assert found(spark.createDataFrame(whole, "item_id int, text string")) == {(0, 0), (1, 1), (4, 2)}


def test_leaks_go_whatever_their_ids(spark, tmp_path):
    item, clean = " ".join(words(1, 20)), " ".join(words(2, 60))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{clean} {item}"), (None, clean), (7, f"{item} {clean}"), (7, clean), (8, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_base_spans_equal_the_patterns():
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "b.c", "@", ".", "-", " ", "%", "12", "255", "7", "+4", "é"]) for _ in range(25))
        got = personal_data.base_spans(text)
        assert [s[1:] for s in got if s[0] == "email"] == [m.span() for m in re.finditer(PLAIN["email"], text)]
        ips = [m.span() for m in re.finditer(PLAIN["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in got if s[0] == "ip"] == ips
    assert personal_data.base_spans("é 4111 1111-1111 1111, +1 (212) 555-0100") == [("card", 2, 21), ("phone", 23, 40)]
    assert personal_data.base_spans("4111 1111 1111 1112 +1 23") == []
    assert personal_data.base_spans("1" * 50_000) == []


def test_contexts_reveal_unknown_identifiers(spark, docs, rows, nothing):
    told = [(i, f"hello there, my contact is user{i}@mail.example and more") for i in range(20)]
    new = [(100, "well, my contact is QX-77-1234. thanks"), (101, "chapter 12 begins"), (102, "the year is 1999")]
    table = spark.createDataFrame(told + new, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = personal_data.find_personal_data(table).collect()
    assert len(found) == len(told) + len(new) + len(rows)
    learnt = {r["doc_id"]: [tuple(s) for s in r["learnt"]] for r in found if r["learnt"]}
    assert learnt == {100: [("id", 20, 30)]}
    assert personal_data.find_personal_data(nothing).collect() == []


def test_labels_reveal_identifiers_after_changing_words(spark):
    # all names, addresses and numbers are made up
    names = [" ".join(words(i, 2)) for i in range(23)]
    told = [(i, f"{names[i]}\nEmail: user{i}@mail.example") for i in range(10)]
    told += [(i, f"{names[i]} user{i}@mail.example wrote yesterday") for i in range(10, 20)]
    new = [(20, f"{names[20]}\nEmail: QX-77"), (21, f"{names[21]} QX-78 wrote yesterday"), (22, f"{names[22]} 1999 was fine")]
    found = personal_data.find_personal_data(spark.createDataFrame(told + new, "doc_id long, text string")).collect()
    assert {r["doc_id"]: new[r["doc_id"] - 20][1][r["learnt"][0].start:r["learnt"][0].end] for r in found if r["learnt"]} == {20: "QX-77", 21: "QX-78"}


def test_contexts_have_no_length_limit():
    far = "label:" + " " * 500 + "QX-1 " + "y" * 100 + " " * 200 + "z end"
    found = [(s["value"], s["contexts"]) for s in personal_data.instances("w " * 300 + "\n" + far, [])]
    assert len(found) == 1 and found[0][0] == "qx-1"
    assert found[0][1][:3] == ["w label", "label label:", "line label^"] and found[0][1][3].endswith(" z")
    long = ["a" * 60 + tail for tail in "bc"]
    assert len({personal_data.plain(word) for word in long}) == 2


def test_urls_are_judged(spark):
    cases = [("https://A.Example.NET/en/x?y", "a.example.net", "/en/x", "example.net/en/", "allow"), ("http://b.net/de#a", "b.net", "/de", "net/", "block"),
             ("http://b.net", "b.net", "", None, "allow"), ("http://planet/x", "planet", "/x", None, "allow"), (None, "", "", None, "allow"),
             ("no address", "", "", None, "allow"), ("http://free-porn.com/", "free-porn.com", "/", None, "block"),
             ("http://essex.uk/casino", "essex.uk", "/casino", None, "allow"), ("http://x.uk/casino/poker", "x.uk", "/casino/poker", None, "block"),
             ("http://q.org/fr/?u=http://z.net/", "q.org", "/fr/", "org/fr/", "allow")]
    pages = spark.createDataFrame([(i, c[0], "own") for i, c in enumerate(cases)], "page_id int, url string, verdict string")
    got = url_filter.judge_urls(pages).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_everyday_addresses_pass_and_unwanted_ones_do_not(spark):
    fine = ["https://hotel.example/cheap-rooms/free-wifi", "https://shop.example/win-a-bonus", "https://a.example/spam-free-mail", "https://b.example/ad-hoc/report",
            "https://adults-only.example/film-review", "https://c.example/poker-face-lyrics", "https://bank.example/student-loan", "https://d.example/alphabet"]
    bad = ["http://spam-farm.example/", "http://p%6Frn.example/", "http://free-bets.example/", "http://cheap-pills.example/", "http://q.example/ads/track?id=1",
           "http://casino-win.example", "http://e.example/payday-loans", "http://f.example/x?q=crack%20download"]
    pages = spark.createDataFrame([(url,) for url in fine + bad], "url string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()} == dict.fromkeys(fine, "allow") | dict.fromkeys(bad, "block")


def test_licences_are_recognised(spark, docs, rows, nothing):
    mit = licenses.KNOWN_TEXTS[0][1]
    texts = ["MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + mit.replace(" ", "\n", 40).upper(), mit + " But not on Mondays.",
             "some words\nlicensed under the Apache Licence, version 2.0\nmore", None]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == ["MIT", None, None, None]
    assert [r["notices"] for r in got] == [[], [], ["Apache-2.0"], []]
    assert len(licenses.find_licenses(docs).collect()) == len(rows)
    assert licenses.find_licenses(nothing).collect() == []


def test_licences_are_recognised_at_any_line_width(spark):
    whole = [(name, text) for name, text in licenses.KNOWN_TEXTS if len(text) > 300]
    texts = [(name, f"{head}{textwrap.fill(text, width)}\n") for name, text in whole for width in range(20, 100, 3)
             for head in ("", "Copyright (c) 2020 Someone\nCopyright 2021 Another\nAll rights reserved.\n\n", f"{name} License\n\n© Someone\n\n")
             if name != "0BSD" or "License" not in head]
    got = licenses.find_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert [r for r in got if r["license"] != r["doc_id"]] == [] and len(got) == len(texts)


def test_long_licences_are_recognised(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    known = [(name, text) for name, text in licenses.known_texts() if name in names and len(text) > 1000]
    texts = known + [(name, "\n\n".join(textwrap.fill(part, 60) for part in text.split("\n\n"))) for name, text in known]
    got = licenses.find_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert {r["doc_id"] for r in got} == set(names) and all(r["license"] == r["doc_id"] for r in got)
