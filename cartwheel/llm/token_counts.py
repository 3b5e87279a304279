"""Counting subword tokens with a lazily compiled finite-state transducer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed

MARK = "▁"
#: Compiled states and known words kept by one worker; when full, the store is emptied and fills anew.
MOST_STATES, MOST_WORDS, MOST_PAIRS = 250_000, 400_000, 1_000_000
#: Pieces below a trie node up to which states are merged by what can follow.
FEW_PIECES = 4


class Transducer:
    """A deterministic transducer whose transitions say how many tokens a character adds.

    For every prefix of a text, byte-pair merging gives one last token, and a
    token may follow another only if merging the two alone leaves them as they
    are.  A state therefore needs only the tokens that end where a later token
    may still begin: a few trie nodes, each with the token before it and how
    many tokens that part has more or less than the whole.  States are compiled
    when a text first reaches them.
    """

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.trie: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for piece in ranks:
            node = 0
            for char in piece:
                if char not in self.trie[node]:
                    self.trie[node][char] = len(self.trie)
                    self.trie.append({})
                    self.ends.append(None)
                node = self.trie[node][char]
            self.ends[node] = piece
        self.below: list[tuple[str, ...] | None] = [()] * len(self.trie)
        for node in reversed(range(len(self.trie))):  # children have higher numbers
            found = [own for child in self.trie[node].values() for own in ([self.ends[child]] * bool(self.ends[child]), self.below[child])]
            self.below[node] = None if None in found or sum(map(len, found)) > FEW_PIECES else tuple(t for own in found for t in own)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.contexts: dict[tuple[int, str], str | None] = {}
        self.clear()

    def clear(self) -> None:
        self.states: list[tuple] = [((0, "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, the leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.ranks[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` can come after ``before``."""
        if not before:
            return True
        key = before, token
        if key not in self.pairs:
            if len(self.pairs) > MOST_PAIRS:
                self.pairs.clear()
            self.pairs[key] = self.merged(before + token) == [before, token]
        return self.pairs[key]

    def context(self, node: int, before: str) -> str | None:
        """What a state must keep of the token before a trie node, so that equal futures are one state.

        None if none of the pieces below the node can follow it, "" if all can.
        """
        pieces = self.below[node]
        if pieces is None or not before:
            return before
        key = node, before
        if key not in self.contexts:
            if len(self.contexts) > MOST_PAIRS:
                self.contexts.clear()
            can = [self.follows(before, token) for token in pieces]
            self.contexts[key] = "" if all(can) else before if any(can) else None
        return self.contexts[key]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the tokens added on ``char``."""
        if char not in self.ranks:  # spelt as its bytes, and nothing merges across it
            move = 0, len(char.encode("utf-8", "replace"))
        else:
            live, last = [], None
            for node, before, more in self.states[state]:
                if (node := self.trie[node].get(char)) is not None:
                    live.append((node, before, more))
                    if last is None and (token := self.ends[node]) and self.follows(before, token):
                        last = token, more + 1
            token, added = last
            key = (*((node, kept, more - added) for node, before, more in live
                     if self.trie[node] and (kept := self.context(node, before)) is not None), (0, token, 0))
            if key not in self.numbers:
                self.numbers[key] = len(self.states)
                self.states.append(key)
                self.moves.append({})
            move = self.numbers[key], added
        self.moves[state][char] = move
        return move

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that begins in the start state."""
        if len(self.states) > MOST_STATES:
            self.clear()
        moves, state, total = self.moves, 0, 0
        for char in chunk:
            move = moves[state].get(char) or self.compile(state, char)
            state = move[0]
            total += move[1]
        return total


class WordCounts(dict):
    """Token counts of chunks between blanks; a missing one runs the transducer.

    No piece has a blank after another character, so a blank always leads back
    to the same state.  The state map of a chunk that begins there is a constant
    with a count, and composing the maps of a text's chunks means adding counts.
    Line breaks are bytes of their own and reset the state as well; one stands
    as the first character of its chunk, with the blank that parted it left out.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        rest = chunk.lstrip(" ")
        blanks = len(chunk) - len(rest) + (not rest.startswith("\n"))
        total = self.transducer.count(MARK * blanks + rest)
        if len(chunk) < 64:
            self[chunk] = total
        return total

    def text(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if len(self) > MOST_WORDS:
            self.clear()
        text = text.replace(MARK, " ").replace("\n", " \n")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[chunk[1:]] for chunk in re.findall(r" +[^ ]+| +$", " " + text))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """The compiled vocabulary of a SentencePiece byte-pair model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranks = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in ranks) or model.encode("ﬁ a") != model.encode("ﬁ") + model.encode("a"):
        raise ValueError("the vocabulary has pieces across blanks or lines, or rewrites texts")
    return WordCounts(Transducer(ranks))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``docs`` (text, ...) with n_bytes (UTF-8), n_tokens and over_limit.

    The counts are those that SentencePiece gives for ``model_path``, a
    byte-pair model with byte fallback whose pieces hold blanks only in front.
    No special tokens are added, and their names inside a text are ordinary
    characters.  Null text counts as empty, with no tokens.  Texts are counted
    whole.  The model file is sent to the executors, and each worker keeps a
    bounded number of compiled states.  Columns of ``docs`` named like the
    added ones are replaced.
    """
    name = model_path.rsplit("/", 1)[-1]
    docs.sparkSession.sparkContext.addFile(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_counts(SparkFiles.get(name))
        for batch in batches:
            totals = [words.text(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(totals, pa.int64())], ["row", "n_tokens"])

    rows = boxed(docs, text=F.col("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"row {row_type}, n_tokens long")
    counted = counted.withColumn("n_bytes", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long"))
    return unboxed(counted.withColumn("over_limit", F.col("n_tokens") > limit), "n_bytes", "n_tokens", "over_limit")


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents; the model defaults to piece_bpe_32k.model in $TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model_path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
