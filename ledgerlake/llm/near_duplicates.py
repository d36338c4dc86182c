"""Groups of near-duplicate documents by MinHash.

Texts are compared as sets of word shingles.  Equal sets are one text from the
start.  Minima of many universal hash functions, cut into bands, put similar
texts into common buckets.  In a bucket every text is first compared with one
hub, the text that meets most others, so a large group costs one comparison for
each member and not one for each pair.  What the hubs leave apart is then
compared across the components found so far, if two texts share one of their rarest
shingles, which every link needs.  Signatures sort out most candidates, full sets confirm the
links, and connected components are the groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts, quoted
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import broadcast_if_small, saved

#: A link at a similarity of 0.85 shares none of 24 bands of 5 minima in less than one of a million cases.
BANDS, ROWS = 24, 5
MINIMA = BANDS * ROWS
#: Equal minima that a pair needs for a full comparison; 6 deviations below what 0.8 gives.
ALIKE = 0.58
SHINGLE = 5
#: Counters for the frequency of shingles.  Many share one, which still sets apart those of a large group.
COUNTERS = 1 << 16
#: Words remembered by a task.
REMEMBERED = 250_000


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, hash_of: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle.

    Words are what ASCII white space leaves; only the letters A to Z lose their case.
    """
    words = text.encode().lower().split() if text else []
    w = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(w))
    if not size:
        return w
    h = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + w[k:len(w) - size + 1 + k]
    return np.unique(mixed(h))


_random = np.random.default_rng(2718)
FACTORS = _random.integers(1, 1 << 63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, (MINIMA, 1), np.uint64)
BAND_FACTORS = _random.integers(1, 1 << 63, (1, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def minima(s: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(s), 2048):
        low = np.minimum(low, (FACTORS * s[None, at:at + 2048] + OFFSETS).min(axis=1))
    return low


def bands(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different from one band to the next."""
    keys = (low.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _prints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, n, text_key, bands, signature`` of every row; null keys where there is no word."""

    def begin():
        hash_of = WordHashes()

        def work(texts):
            sizes, keys, buckets, signatures = [], [], [], []
            for t in texts:
                s = shingles(t, hash_of)
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                low = minima(s) if len(s) else None
                buckets.append(bands(low) if len(s) else None)
                signatures.append((low >> np.uint64(56)).astype(np.uint8).tobytes() if len(s) else None)
            return [sizes, keys, pa.array(buckets, pa.list_(pa.int64())), signatures]

        return work

    rows = map_texts(docs, [doc_id], text, "n bigint, text_key binary, bands array<bigint>, signature binary", begin)
    return rows.withColumnRenamed(rows.columns[0], "doc_id")


def _sets(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents in ``wanted`` (``id``)."""
    own = docs.select(quoted(doc_id).alias("id"), quoted(text).cast("string").alias("text"))
    own = own.join(broadcast_if_small(wanted), "id", "left_semi")

    def begin():
        hash_of = WordHashes()
        return lambda texts: [pa.array([shingles(t, hash_of).view(np.int64) for t in texts], pa.list_(pa.int64()))]

    return map_texts(own, ["id"], "text", "shingles array<bigint>", begin)


def _confirmed(pairs: DataFrame, texts: DataFrame, docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose signatures are alike and whose full sets are similar."""
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(MINIMA)), F.lit(0), lambda n, i: n + F.when(
        F.substring("sa", i, F.lit(1)) == F.substring("sb", i, F.lit(1)), 1).otherwise(0))
    prints = texts.select("id", "signature")
    alike = saved(pairs.join(prints.toDF("a", "sa"), "a").join(prints.toDF("b", "sb"), "b")
                  .where(equal >= int(ALIKE * MINIMA)).select("a", "b").distinct(), "pairs")
    wanted = saved(alike.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pairs")
    sets = saved(_sets(docs, doc_id, text, wanted), "sets")
    both = F.size(F.array_intersect("x", "y"))
    return (alike.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .withColumn("i", both).where(100 * F.col("i") >= percent * (F.size("x") + F.size("y") - F.col("i")))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if ``100 * intersection >= percent * union`` of
    their sets of distinct 5-word shingles (``percent`` from 80 up).
    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the document with that id.

    A text without words has no shingles and no links.  A row without an id is
    linked with nothing, has a null ``component_id`` and is kept.  Rows that
    repeat an id are one document: their texts' groups are joined.
    """
    prints = saved(_prints(docs, doc_id, text), "prints")
    texts = saved(prints.where("doc_id is not null and n > 0").groupBy("text_key", "n", "bands", "signature")
                  .agg(F.min("doc_id").alias("id")), "texts")

    met = texts.select("id", "n", F.explode("bands").alias("band"))
    common = met.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = saved(met.join(common, "band"), "buckets")
    weight = met.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = (met.join(weight, "id").groupBy("band").agg(F.max("weight").alias("weight"), F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub")))
    first = met.join(hubs, "band").where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(_confirmed(first, texts, docs, doc_id, text, percent), "links")

    # The texts of a repeated id belong together.
    named = prints.where("doc_id is not null and n > 0").select("doc_id", "text_key").distinct().join(texts.select("text_key", "id"), "text_key")
    versions = named.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("z"), F.collect_set("id").alias("ids")).where("a < z")
    links = saved(links.union(versions.select("a", F.explode("ids").alias("b"))), "links")

    parts = connected_components(links)
    rest = _apart(met, parts, docs, doc_id, text, percent)
    more = _confirmed(rest, texts, docs, doc_id, text, percent)
    groups = connected_components(parts.union(more)).toDF("id", "least")

    of_text = texts.select("text_key", "id").join(groups, "id", "left").select("text_key", F.coalesce("least", "id").alias("least"))
    found = prints.select("doc_id", "n", "text_key").join(saved(of_text, "groups"), "text_key", "left")
    component = F.coalesce("least", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _apart(met: DataFrame, parts: DataFrame, docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Pairs that may be linked, but lie in different components so far, though a bucket holds both.

    Linked texts share so many shingles that they must share one among the first
    few of each, in any order common to all texts.  The order puts rare shingles
    first: variants of one text begin with what sets them apart, and meet only if
    they share that.  A shingle at place p also bounds what a text of n shares, to n - p.
    """
    labelled = met.join(parts.toDF("id", "least"), "id", "left").select("band", "id", F.coalesce("least", "id").alias("part"))
    open_ = labelled.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    wanted = saved(labelled.join(open_.select("band"), "band").select("id", "part").distinct(), "pairs")
    sets = saved(_sets(docs, doc_id, text, wanted.select("id")), "sets")
    slot = F.explode(F.transform("shingles", lambda h: F.pmod(h, F.lit(COUNTERS)))).alias("slot")
    counted = sets.select(slot).groupBy("slot").agg(F.count("*").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["slot"]] = counted["n"]

    def begin(batches):
        for batch in batches:
            rows, found = [], []
            for row, s in enumerate(batch.column(1)):
                s = s.values.to_numpy()
                order = np.lexsort((s, frequency[s % COUNTERS]))[:len(s) - -(-percent * len(s) // 100) + 1]
                rows.append(np.full(len(order), row))
                found.append(np.stack([s[order], np.full(len(order), len(s)), len(s) - np.arange(len(order))]))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), *map(pa.array, np.concatenate(found, axis=1))],
                                                 ["id", "shingle", "n", "most"])

    id_type = sets.schema["id"].dataType.simpleString()
    first = sets.mapInArrow(begin, f"id {id_type}, shingle bigint, n bigint, most bigint").join(wanted, "id")
    first = saved(first, "first")
    met = first.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.mode("part").alias("main")).where("p < q")
    first = saved(first.join(met.select("shingle", "main"), "shingle"), "first")
    # Texts meet by size as well: a partner has at least ``percent`` of the size, and ``most`` bounds it from above.
    size = lambda n: F.floor(F.log(n) / float(np.log(1.03)))
    sizes = F.sequence(size(F.col("n") * (percent / 100)), size(F.greatest(F.col("most") * ((100 + percent) / percent) - F.col("n"), F.col("n") * (percent / 100)) + 1e-6))
    x = first.where("part <> main").withColumn("size", F.explode(sizes)).alias("x")
    y = first.withColumn("size", size(F.col("n"))).alias("y")
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.size") == F.col("y.size")) & (F.col("x.part") != F.col("y.part"))
                  & ((F.col("y.part") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                  & (F.least("x.most", "y.most") * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n")))
                  ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id, and all its columns.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    doc_id_name = f"`{doc_id}`"  # columns are taken from their own table, since docs may have any others
    groups = saved(near_duplicate_groups(docs, percent, doc_id, text).select(quoted(doc_id).alias("id"), "kept"), "groups")
    gone = broadcast_if_small(saved(groups.where("not kept").select("id").distinct(), "groups"))
    kept = docs.join(gone, docs[doc_id_name] == gone["id"], "left_anti")
    repeated = saved(groups.where("kept and id is not null").groupBy("id").count().where("count > 1").select("id"), "groups")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, docs[doc_id_name] == repeated["id"], "left_anti")
    return once.unionByName(kept.join(repeated, docs[doc_id_name] == repeated["id"], "left_semi").dropDuplicates([doc_id]))
