"""Dealing documents to shards by consistent hashing with bounded loads."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed

#: The ring is cut into at least this many equal arcs, and into more for many shards.
LEAST_ARCS = 4096


def ring_arcs(shards: int, points: int) -> int:
    """The number of arcs: a power of two with room for all virtual nodes, whatever the number of documents."""
    return max(LEAST_ARCS, 1 << (2 * shards * points - 1).bit_length())


def ring_owners(shards: int, points: int) -> list[int]:
    """The shard at each arc that holds a virtual node, else -1; nodes keep their arcs when shards are added."""
    arcs = ring_arcs(shards, points)
    owners = [-1] * arcs
    for shard in range(shards):
        for point in range(points):
            arc = int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big") % arcs
            while owners[arc] >= 0:
                arc = (arc + 1) % arcs
            owners[arc] = shard
    return owners


def plan_arcs(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """Cut each arc's keys into runs (arc, first, end, shard, slot of the first key).

    A shard may hold its equal part of the total and no more.  Keys go to the
    next virtual node clockwise; those that find its shard full go on clockwise
    to the next shard with room.
    """
    total, owners = sum(counts.values()), ring_owners(shards, points)
    arcs = len(owners)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    limits, runs, over = room.copy(), [], []
    onward = list(range(arcs))  # where to look on from an arc; arcs without room are skipped for good

    def next_node(arc: int, has_room: bool) -> int:
        path = []
        while owners[arc] < 0 or (has_room and not room[owners[arc]]):
            path.append(arc)
            arc = onward[arc] if onward[arc] != arc else (arc + 1) % arcs
        if has_room:
            for passed in path:
                onward[passed] = arc
        return arc

    def take(arc: int, done: int, shard: int) -> int:
        most = min(room[shard], counts[arc] - done)
        if most:
            runs.append((arc, done, done + most, shard, limits[shard] - room[shard]))
            room[shard] -= most
        return done + most

    for arc in sorted(counts):
        node = next_node(arc, has_room=False)
        if (done := take(arc, 0, owners[node])) < counts[arc]:
            over.append((arc, done, node))
    for arc, done, node in over:
        while done < counts[arc]:
            node = next_node(node, has_room=True)
            done = take(arc, done, owners[node])
    return runs


def assign_shards(docs: DataFrame, shards: int = 8, points: int = 64) -> DataFrame:
    """Return ``docs`` (doc_id, text, ...) with ``shard`` and ``slot``, its gapless place there from 0.

    Shard sizes differ by at most one document.  The ring holds ``points``
    virtual nodes a shard, and a document's place on it is the hash of its id and
    text, so that repeated or null ids spread out.  Only the arcs' counts are
    planned outside the executors: 4096, or up to four for each virtual node.
    Within an arc, documents are numbered in ring order, which decides who goes
    on to the next shard.  The same input gives the same shards; equal rows are
    interchangeable.  An empty table gives no rows.  Columns of ``docs`` named
    like the added ones are replaced.
    """
    rows = boxed(docs, place=F.xxhash64("doc_id", "text"))
    rows = rows.withColumn("arc", F.pmod("place", F.lit(ring_arcs(shards, points))).cast("int"))
    counts = {arc: n for arc, n in rows.groupBy("arc").count().collect()}
    runs = docs.sparkSession.createDataFrame(plan_arcs(counts, shards, points), "arc int, first long, end long, shard int, base long")
    number = F.row_number().over(Window.partitionBy("arc").orderBy("place")) - 1
    # at most one run an arc and one more each time a shard is full: some thousand rows, a few MB for thousands of shards
    placed = rows.withColumn("number", number).join(F.broadcast(runs), "arc").where("number >= first and number < end")
    return unboxed(placed.withColumn("slot", F.expr("base + number - first")), "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal document counts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", F.xxhash64("text").alias("text"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return assign_shards(keys).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
