"""Packed sequences hold every token once, keep all limits and leave little room."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwheel.llm import packing
from tests.llm.odd_texts import SCHEMA, odd_rows


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(spark, path, encode):
    rows = odd_rows()
    got = packing.pack_examples(spark.createDataFrame(rows, SCHEMA).repartition(3), path, packing.Limits(512, 20, 512), cut=True).collect()
    wanted = Counter((row[0], *encode(row[1]), 2) for row in rows)
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append(r)
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(len(r.ids) for r in pieces)])
        assert [r.offset for r in pieces] == ends[:-1].tolist() and ends[-1] <= 512 and len(pieces) <= 20
        padding += 512 - ends[-1] if ends[-1] & (ends[-1] - 1) else 0
    assert padding <= 0.02 * sum(len(r.ids) for r in got)
    # equal rows can't be told apart, so pieces are put together by id, length and start
    joined = Counter()
    for key in {(r.doc_id, r.doc_tokens) for r in got}:
        own = [r for r in got if (r.doc_id, r.doc_tokens) == key]
        texts = [t for t in wanted.elements() if (t[0], len(t) - 1) == key]
        assert sum(len(r.ids) for r in own) == sum(len(t) - 1 for t in texts)
        assert Counter(i for r in own for i in r.ids) == Counter(i for t in texts for i in t[1:])
        assert all(any(tuple(r.ids) == t[1 + r.start:1 + r.start + len(r.ids)] for t in texts) for r in own)
        joined[key] += len(texts)
    assert sum(joined.values()) == len(rows)


def test_an_empty_table_gives_no_sequences(spark, path):
    assert packing.pack_examples(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_instruction_data_keeps_three_limits_and_stays_whole(spark, path, encode):
    # prompts and answers are made up
    draw = random.Random(3)
    rows = [(i, "ask " * draw.randrange(0, 60), "answer " * draw.randrange(0, 60)) for i in range(400)]
    limits = packing.Limits(tokens=300, segments=6, loss=120)
    got = packing.pack_examples(spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1), path, limits).collect()
    assert sorted(r.doc_id for r in got) == list(range(400))
    prompts = {i: len(encode(prompt)) for i, prompt, _ in rows}
    assert all(r.ids == encode(rows[r.doc_id][1]) + encode(rows[r.doc_id][2]) + [2] for r in got)
    held = defaultdict(lambda: np.zeros(3, int))
    for r in got:
        held[r.sequence_id] += (len(r.ids), 1, len(r.ids) - prompts[r.doc_id])
    assert (np.array(list(held.values())) <= (300, 6, 120)).all()
    least = max(np.array(list(held.values())).sum(0) / (300, 6, 120))
    assert len(held) <= 1.1 * least + 1  # no packing needs fewer sequences than the scarcest limit


def test_long_examples_are_cut_within_the_loss_limit():
    pieces = list(packing.fitting_pieces(iter([packing.Piece("k", 0, bytes(4 * 1000), 150, 1000)]), packing.Limits(200, 9, 100)))
    assert [p.needs() for p in pieces[:3]] == [(200, 1, 50), (100, 1, 100), (100, 1, 100)]
    assert [p.start for p in pieces] == [0, *range(200, 1000, 100)] and sum(p.needs()[0] for p in pieces) == 1000


def test_word_ids_equal_the_library(path, encode):
    draw = random.Random(9)
    ids = packing.WordIds(path)
    parts = ["a", "Th", "e", " ", "  ", "\n", "\t", "é", "é", "İ", "Σ", "日", "🙂", "1", "²", ".", ",", "'s", "<|endoftext|>", " ", "́"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(25)))
        assert np.frombuffer(ids.text(text), np.uint32).tolist() == encode(text), repr(text)
