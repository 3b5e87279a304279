"""Distances between sources against sums over all terms in plain Python."""

import re
from collections import Counter, defaultdict

from cartwheel.llm import divergence
from tests.llm.odd_texts import SCHEMA, odd_rows


def plain(rows: list[tuple], least_docs: int, most: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: c for (known, s), c in counts.items() if known == lang}

        def shares(c: Counter) -> dict:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // total for t in kept}

        share = {s: shares(c) for s, c in own.items()}
        whole = shares(sum(own.values(), Counter()))
        for s, mine in share.items():
            pairs = [(-sum(abs(mine[t] - theirs[t]) for t in kept), o) for o, theirs in share.items() if o != s]
            terms = [(whole[t] - mine[t], t) for t in kept if own[s][t] and mine[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda v: (v[0], v[1].encode()))
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked) if part == "pair" or k < most}
    return out


def test_distances_equal_plain_sums(spark, monkeypatch):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, held, block in ((3, divergence.MOST_HELD, divergence.BLOCK_POSTINGS), (2, 10, 20), (10 ** 6, 10, 20)):
        monkeypatch.setattr(divergence, "MOST_HELD", held)
        monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)  # spreads a language over several tasks
        got = divergence.source_divergence(docs, least, 7).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows, least, 7)
    assert {r.value for r in got} == {0}


def test_an_empty_table_has_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
