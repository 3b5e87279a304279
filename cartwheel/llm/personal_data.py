"""Finding personal data by fixed formats and by contexts learnt from them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only their context gives away.
LEARNT = "id"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
EDGES = ".,;:!?()[]{}<>\"'*#$%&|"
#: Different confirmed identifiers that a context needs, and the share of what follows it that they make up.
SUPPORT, PRECISION = 5, 0.8
ROUNDS = 3

SPAN = "kind string, start int, end int"
SCAN = (f"doc_id long, row long, base array<struct<{SPAN}>>, "
        "seen array<struct<start int, end int, contexts array<string>, value string, known boolean>>")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four formats, by start and then kind."""
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        begin = m.start()
        while begin > done and text[begin - 1] in LOCAL_PART:
            begin -= 1
        if begin < m.start():
            found.append(("email", begin, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for kind, pattern, least, most in (("card", CARD, 12, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def plain(word: str) -> str:
    """A word as part of a context, without punctuation around it; a digest stands for a very long one."""
    word = word.strip(EDGES).lower()
    return word if len(word) <= 40 else f"#{blake2b(word.encode(), digest_size=8).hexdigest()}"


def label_contexts(text: str, end: int, last: str | None, first: bool) -> list[str]:
    """The label or first word of the line right before a run of words, and the two words after it.

    ``last`` is the word before the run in its line, and ``first`` says whether it is the line's first.
    """
    found = []
    if last and (word := plain(last.rstrip("="))):
        found += [f"label {word}:"] * last.endswith((":", "=")) + [f"line {word}^"] * first
    after = [m[0] for m in islice(WORD.finditer(text, end), 2)]
    if len(after) == 2 and not TELLING.search("".join(after)):
        found.append("> " + " ".join(map(plain, after)))
    return found


def instances(text: str, base: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Runs of words with digits or @, each with the two words before it and its other contexts."""
    before, run, place, done, in_line = ["", ""], None, (None, False), 0, []
    spans = iter([*base, (None, len(text) + 1, len(text) + 1)])
    span = next(spans)

    def packed() -> dict | None:
        nonlocal span
        begin, stop = run
        contexts = [" ".join(before), *label_contexts(text, stop, *place)]
        while begin < stop and text[begin] in EDGES:
            begin += 1
        while begin < stop and text[stop - 1] in EDGES:
            stop -= 1
        while span[2] <= begin and span[0]:
            span = next(spans)
        return {"start": begin, "end": stop, "contexts": contexts, "value": text[begin:stop].lower(),
                "known": span[1] < stop} if begin < stop else None

    for m in WORD.finditer(text):
        if text.find("\n", done, m.start()) >= 0:
            in_line = []
        done = m.end()
        if TELLING.search(m[0]):
            if not run:
                place = (in_line[-1] if in_line else None, len(in_line) == 1)
            run = (run[0] if run else m.start(), m.end())
        else:
            if run:
                if found := packed():
                    yield found
                before = ["", ""]
            run, before = None, [before[1], plain(m[0])]
        in_line = [*in_line[-1:], m[0]]  # one word, or more than one
    if run and (found := packed()):
        yield found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([("base", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                       ("seen", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("contexts", pa.list_(pa.string())),
                                                    ("value", pa.string()), ("known", pa.bool_())])))])
    for batch in batches:
        base, seen = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = base_spans(text) if TELLING.search(text) else []
            base.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
            seen.append(list(instances(text, spans)) if TELLING.search(text) else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("row"), pa.array(base, types.field("base").type),
                                          pa.array(seen, types.field("seen").type)], ["doc_id", "row", "base", "seen"])


def learn_contexts(seen: DataFrame) -> DataFrame:
    """Contexts that give identifiers away, with their scores, from ``seen`` (context, value, known).

    Contexts and the values after them form a graph.  Known values start with
    confidence 1.  In each round, a context scores the mean confidence of its
    different values, and a value takes the best score among its contexts with
    enough support.
    """
    edges = seen.groupBy("context", "value").agg(F.max("known").alias("known"))
    sure = edges.groupBy("value").agg(F.max(F.col("known").cast("double")).alias("sure")).checkpoint()
    start = sure.where("sure = 1").select("value")
    for k in range(ROUNDS):
        scores = (edges.join(sure, "value").groupBy("context").agg(F.avg("sure").alias("score"), F.count_if(F.col("sure") >= PRECISION).alias("support"))
                  .where((F.col("support") >= SUPPORT) & (F.col("score") >= PRECISION)))
        if k < ROUNDS - 1:
            told = edges.join(scores, "context").groupBy("value").agg(F.max("score").alias("told"))
            told = told.unionByName(start.withColumn("told", F.lit(1.0))).groupBy("value").agg(F.max("told").alias("told"))
            sure = sure.select("value").join(told, "value", "left").select("value", F.coalesce("told", F.lit(0.0)).alias("sure")).checkpoint()
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return (doc_id, base, learnt), one row per row of ``docs`` (doc_id, text).

    ``base`` has the spans (kind, start, end) of e-mail and IP addresses, card
    and phone numbers: leftmost matches that don't overlap within their kind,
    in code points, end exclusive.  These seed a search for identifiers in no
    known format, such as member numbers: the two words before a seed, a label
    or the first word of the line before it, and the two words after it are its
    contexts, contexts and values score each other, and what follows a
    trustworthy context is an identifier (kind ``id``) in ``learnt``, unless it
    overlaps a base span.  Null or empty text has no spans.  Equal rows and
    repeated ids are kept apart; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    scan = rows.mapInArrow(_scan, SCAN).checkpoint()
    seen = scan.select("row", F.inline("seen")).withColumn("context", F.explode("contexts")).drop("contexts")
    contexts = learn_contexts(seen).select("context")
    learnt = (seen.where("not known").join(contexts, "context").groupBy("row")
              .agg(F.sort_array(F.collect_set(F.struct(F.lit(LEARNT).alias("kind"), "start", "end"))).alias("learnt")))
    return scan.join(learnt, "row", "left").select("doc_id", "base", F.coalesce("learnt", F.array().cast(f"array<struct<{SPAN}>>")).alias("learnt"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the spans of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    order = F.array(*map(F.lit, (*KINDS, LEARNT)))

    def joined(spans: Column) -> Column:
        placed = F.sort_array(F.transform(spans, lambda s: F.struct(s.start, F.array_position(order, s.kind), s.kind, s.end)))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.concat("base", "learnt")).alias("spans"))
