"""Groups of near-duplicate documents by an exact set-similarity join on word shingles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed
from cartwheel.llm.components import connected_components
from cartwheel.llm.hashing import shingle_sets
from cartwheel.session import shared_dir

#: Shingles of one block of a family; a task compares two blocks.
BLOCK_SHINGLES = 400_000
#: Rows of 64 bits in the map that sorts out texts before a shuffle.
FILTER_WORDS = 1 << 17


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct shingles overlap by at least
    ``percent`` (intersection over union); ``component_id`` is the smallest
    doc_id reachable by links.  Words are split at ASCII white space and A-Z is
    lower-cased.  A text with fewer words than a shingle is one shingle.  A null
    or blank text has no shingles and links with nothing: its component is its
    own id.  Equal texts always link, also under one id or a null id.  Other
    columns of ``docs`` are ignored.

    A grouped prefix join in four steps, all exact:

    1. Equal sets become one.  A set with too many shingles that no other set
       has can't reach the similarity, so it leaves; for this a share of the
       shingles, chosen by hash and half as large again as that limit, is counted.
    2. The rest orders its shingles from rare to frequent.  Similar sets share
       one of their first few, the prefix.  Sets with the same prefix and size
       form one group.
    3. Groups that share prefix shingles, directly or through others, form a
       family, and all links lie within families.
    4. Families are compared in blocks of bounded size, so that a very large
       one is spread over tasks: group pairs are filtered by size, then their
       members are verified on whole sets.  Members already connected need no
       further check, so a block returns fewer links than it has members.
    """
    profile, sets = _grouped(docs, shingle_words, percent)
    smallest = sets.groupBy("root").agg(F.min("pick.doc_id").alias("component_id"))
    found = sets.join(smallest, "root").select("digest", "component_id")
    return profile.join(found, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with one row of each group of near duplicates.

    Groups are those of :func:`near_duplicates`.  The row with the smallest
    doc_id stays, one without an id only if its group has no other.  Rows are
    told apart by id and text, so a text of its own stays even if its id is also
    that of a duplicate.  Texts that are null or blank are alike only under the
    same id.  All columns come back as they were.
    """
    profile, sets = _grouped(docs, shingle_words, percent)
    first = sets.groupBy("root").agg(F.min("pick").alias("pick")).select("pick.doc_id", "pick.text_key")
    kept = first.unionByName(profile.where("n_shingles = 0").select("doc_id", "text_key")).select(_id("doc_id").alias("id"), "text_key").distinct()
    rows = boxed(docs, id=_id("doc_id"), text_key=F.xxhash64("text")).join(kept, ["id", "text_key"])
    again = F.row_number().over(Window.partitionBy("id", "text_key").orderBy("id"))
    return rows.withColumn("again", again).where("again = 1").select("row.*")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, n_shingles, digest) of every row, and (digest, pick, root) of every set of shingles.

    ``pick`` has the smallest id with that set, null last, and ``root`` is the same for all connected sets.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profile = docs.mapInArrow(_profiler(shingle_words), "doc_id long, text_key long, n_shingles long, digest long").checkpoint()
    sets = profile.where("n_shingles > 0").groupBy("digest").agg(
        F.min("n_shingles").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("pick"))

    share = min(1.0, 1.5 * (100 - percent) / 100)
    sample = docs.mapInArrow(_sampler(shingle_words, share), "digest long, shingles array<long>")
    alone = (sample.select("digest", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("other")).where("digest = other")
             .groupBy("digest").agg(F.count("*").alias("own")))
    kept = sets.join(alone, "digest", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
    kept = kept.select(F.col("pick.doc_id").alias("pick_id"), F.col("pick.text_key").alias("pick_key")).checkpoint()

    picked = kept.select(_id("pick_id").alias("id"), F.col("pick_key").alias("text_key"))
    members = (_marked(docs, picked).withColumn("id", _id("doc_id")).join(picked, ["id", "text_key"], "left_semi")
               .dropDuplicates(["id", "text_key"]).select("text")
               .mapInArrow(_setter(shingle_words), "digest long, shingles array<long>").checkpoint())
    links = _links(members, percent)
    roots = connected_components(links)
    sets = sets.select("digest", "pick").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    return profile, sets.select("digest", "pick", F.coalesce("root", "digest").alias("root"))


def _marked(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """Drop most texts that aren't picked before they are shuffled.

    Picked texts set bits in a map of fixed size, at most FILTER_WORDS rows, so
    it can be broadcast.  Texts that share a bit by chance stay; the exact join
    that follows drops them.
    """
    word = F.pmod("text_key", F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr("cast(shiftrightunsigned(text_key, 58) as int)")
    marks = picked.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    marks = marks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return docs.withColumn("word", word).join(F.broadcast(marks), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _id(name: str):
    """Ids as join keys: null is a value of its own."""
    return F.coalesce(F.col(name).cast("string"), F.lit("null"))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between digests of ``members`` that connect what is similar, without all pairs."""
    postings = members.select("digest", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    prefixes = (postings.join(common, "shingle").groupBy("digest", "n")
                .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common")))
    # the prefix has n - ceil(n * percent / 100) + 1 shingles; those that no other set has come first
    left = F.expr(f"n * {100 - percent} div 100 + 1 - (n - size(common))").cast("int")
    prefixes = prefixes.withColumn("left", left).where("left > 0").select(
        "digest", "n", F.slice("common.shingle", 1, F.col("left")).alias("prefix"))

    groups = prefixes.withColumn("group", F.min("digest").over(_same_prefix()))
    groups = groups.checkpoint()
    tokens = groups.where("group = digest").select("group", F.explode("prefix").alias("shingle"))
    hubs = tokens.groupBy("shingle").agg(F.min("group").alias("hub"))
    stars = tokens.join(hubs, "shingle").select(F.col("group").alias("a"), F.col("hub").alias("b"))
    families = connected_components(stars).withColumnsRenamed({"node": "group", "root": "family"})
    placed = (groups.join(families, "group", "left").select("digest", "n", "prefix", F.coalesce("family", "group").alias("family"))
              .checkpoint())
    blocks = placed.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("members"))
    # small families share a task; they have no shingle in common, so they don't mix
    bins = 1 + int((placed.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES)
    own = F.col("blocks") > 1
    dealt = (placed.join(blocks.where("members > 1"), "family").join(members, "digest")
             .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(F.when(own, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins))).alias("task"),
                     F.when(own, F.least("block", "other")).otherwise(-1).alias("low"),
                     F.when(own, F.greatest("block", "other")).otherwise(-1).alias("high"),
                     "block", "digest", "prefix", "shingles"))
    return dealt.groupBy("task", "low", "high").applyInArrow(_verifier(percent), "a long, b long")


def _same_prefix():
    return Window.partitionBy("n", F.xxhash64("prefix"))


def _digest(shingles: np.ndarray) -> int:
    """One number for a whole set, from two independent sums over its members."""
    odd = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return int((shingles.sum() ^ (odd ^ (odd >> np.uint64(32))).sum()).astype(np.int64))


def _profiler(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _digest(s) if len(s) else None) for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"),
                 pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.int64())],
                ["doc_id", "text_key", "n_shingles", "digest"])

    return profile


def _set_batches(batches: Iterator[pa.RecordBatch], size: int, below: int | None) -> Iterator[pa.RecordBatch]:
    """Sets as lists, for all shingles or those whose hash is under ``below``; a few MB at a time."""
    for batch in batches:
        digests, parts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            at = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            flat = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.ListArray.from_arrays(at, flat)], ["digest", "shingles"])

        for s in shingle_sets(batch.column("text"), size):
            if len(s):
                digests.append(_digest(s))
                parts.append(s if below is None else s[:np.searchsorted(s, np.uint64(below))])
                held += len(parts[-1])
            if held > 500_000:
                yield packed()
                digests, parts, held = [], [], 0
        yield packed()


def _sampler(size: int, share: float):
    return lambda batches: _set_batches(batches, size, int(share * (2 ** 64 - 1)))


def _setter(size: int):
    return lambda batches: _set_batches(batches, size, None)


def _verifier(percent: int):
    def verify(table: pa.Table) -> pa.Table:
        """Connect the members of two blocks (or of one) that are similar enough."""
        digests, blocks = table.column("digest").to_numpy(), table.column("block").to_numpy()
        prefixes, shingles = table.column("prefix").to_pylist(), table.column("shingles").combine_chunks()
        across = table.column("low")[0] != table.column("high")[0]
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        names, flat = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        mine = np.zeros(len(names), bool)
        component = np.arange(len(digests))
        links = []

        def compare(i: int, others: np.ndarray) -> None:
            """Verify one member against earlier ones that it isn't connected with yet."""
            others = others[component[others] != component[i]]
            if across:
                others = others[blocks[others] != blocks[i]]
            if not len(others):
                return
            lengths = sizes[others]
            ends = np.cumsum(lengths)
            mine[flat[begins[i]:begins[i] + sizes[i]]] = True
            hits = mine[flat[np.repeat(begins[others] - ends + lengths, lengths) + np.arange(ends[-1])]]
            mine[flat[begins[i]:begins[i] + sizes[i]]] = False
            shared = np.add.reduceat(hits, ends - lengths, dtype=np.int64)
            for j in others[100 * shared >= percent * (sizes[i] + lengths - shared)]:
                if component[i] != component[j]:
                    component[component == component[j]] = component[i]
                    links.append((digests[i], digests[j]))

        groups: dict[tuple, list[int]] = defaultdict(list)
        for i in np.argsort(sizes, kind="stable").tolist():
            groups[(int(sizes[i]), *prefixes[i])].append(i)
        seen: dict[int, list[tuple]] = defaultdict(list)
        for (size, *prefix), own in groups.items():
            near = {key: theirs for shingle in prefix for key, least, theirs in seen[shingle] if least * 100 >= percent * size}
            earlier = [j for theirs in near.values() for j in theirs]
            for k, i in enumerate(own):
                compare(i, np.array(earlier + own[:k], np.int64))
            for shingle in prefix:
                seen[shingle].append((own[0], size, own))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return verify


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85% overlap."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4, percent=85)
