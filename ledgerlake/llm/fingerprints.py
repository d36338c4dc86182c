"""Groups of near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is set if it is set in over half of
the hashes of the document's word shingles.  Fingerprints that differ in few
bits are linked, and connected components are the groups.

Links are found exactly.  Of two fingerprints with at most three differing bits,
one half differs in at most one bit, so there is one search for each half.  Its
vantage-point tree cuts the fingerprints into shards: those within a radius of a
vantage point, by Hamming distance, go one way and the others the other way.  By
the triangle inequality a partner can lie across the cut only if the distance is
within one of the radius; such fingerprints visit both sides.  Inside a shard the
same cuts go on until few enough are left to compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import saved
from ledgerlake.operators.skew import salted_join

#: Words of a shingle, and the seed of its hash.
SHINGLE, SEED = 3, 42
#: Most differing bits of a link, and those of its closer half.
BITS, HALF_BITS = 3, 1
#: Fingerprints that the trees are built from, at most; fingerprints for each shard; and shards for each half, at most.
SAMPLE, SHARD, SHARDS = 1 << 16, 4096, 1 << 12
#: Comparisons made at once, in a shard that is not cut further.
AT_ONCE = 1 << 21


# --- fingerprints ---------------------------------------------------------------------------

def fingerprint(text: str | None) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are what ASCII white space leaves; only the letters A to Z lose their
    case.  Repeated shingles count each time; fewer words than a shingle has are
    one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line, stops = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    size = min(SHINGLE, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), stops[size - 1:].tolist())
    h = np.fromiter((xxhash.xxh64_intdigest(line[a:z], SEED) for a, z in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 14):
        ones += np.unpackbits(h[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])


def document_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, bits`` of every row: the fingerprint as a signed 64-bit number."""
    rows = map_texts(docs, [doc_id], text, "bits bigint", lambda: lambda texts: [[fingerprint(t) for t in texts]])
    return rows.toDF("doc_id", "bits")


# --- vantage-point trees ---------------------------------------------------------------------

def half(bits: np.ndarray, which: int) -> np.ndarray:
    """The lower (0) or upper (1) 32 bits."""
    return (bits >> np.uint64(32 * which)) & np.uint64(0xFFFFFFFF)


def cut(part: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point out of ``part`` and the radius that comes closest to halving it."""
    if not len(part):
        return np.uint64(0), 16
    point = part[len(part) // 2]
    within = np.cumsum(np.bincount(np.bitwise_count(part ^ point), minlength=33))
    return point, int(np.argmin(np.abs(2 * within - len(part))))


def grow(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a tree with ``2 ** depth`` leaves; the children of node i are 2i and 2i + 1."""
    points, radii, parts = np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int64), {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        points[node], radii[node] = cut(part)
        inside = np.bitwise_count(part ^ points[node]) <= radii[node]
        parts[2 * node], parts[2 * node + 1] = part[inside], part[~inside]
    return points, radii


def visits(part: np.ndarray, tree: tuple[np.ndarray, np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every leaf that a half may find a partner in: (index into ``part``, leaf, whether the half itself lives there)."""
    (points, radii), at = tree, np.arange(len(part))
    node, home = np.ones(len(part), np.int64), np.ones(len(part), bool)
    for _ in range(depth):
        far, radius = np.bitwise_count(part[at] ^ points[node]).astype(np.int64), radii[node]
        inner, outer = far - HALF_BITS <= radius, far + HALF_BITS > radius
        at = np.concatenate([at[inner], at[outer]])
        home = np.concatenate([(home & (far <= radius))[inner], (home & (far > radius))[outer]])
        node = np.concatenate([2 * node[inner], 2 * node[outer] + 1])
    return at, node - (1 << depth), home


def join_near(bits: np.ndarray, which: int, group: np.ndarray, home: np.ndarray, other: np.ndarray) -> None:
    """Gives all of ``other`` within reach of one of ``home`` (both indices into ``bits``) one number in ``group``.

    Cuts in two by distance from a vantage point as long as that leaves less to compare.
    """
    if len(home) * len(other) > AT_ONCE:
        point, radius = cut(half(bits[home], which))
        near, far = (np.bitwise_count(half(bits[i], which) ^ point).astype(np.int64) for i in (home, other))
        sides = [(home[near <= radius], other[far - HALF_BITS <= radius]), (home[near > radius], other[far + HALF_BITS > radius])]
        if all(len(h) < len(home) for h, _ in sides):
            for h, o in sides:
                join_near(bits, which, group, h, o)
            return
    rows = max(1, AT_ONCE // max(1, len(other)))
    for at in range(0, len(home), rows):
        some = home[at:at + rows]
        linked = np.bitwise_count(bits[some, None] ^ bits[None, other]) <= BITS
        for i in np.flatnonzero(linked.sum(axis=1) > 1):
            groups = np.unique(group[other[linked[i]]])
            if len(groups) > 1:  # each time one group less, so this is linear in the fingerprints
                group[np.isin(group, groups)] = groups[0]


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints (``bits``, distinct) with at most three differing bits: ``a, b``.

    One link for each fingerprint of a shard and its group there, not one for each pair.
    """
    depth = max(0, min(SHARDS, prints.count() // SHARD)).bit_length()
    sample = prints.orderBy(F.xxhash64("bits")).limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    trees = [grow(half(sample, which), depth) for which in (0, 1)]

    def deal(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for which in (0, 1):
                at, leaf, home = visits(half(bits.view(np.uint64), which), trees[which], depth)
                yield pa.RecordBatch.from_arrays([pa.array(2 * leaf + which), pa.array(bits[at]), pa.array(home)], ["shard", "bits", "home"])

    def search(key, table):
        bits = table.column("bits").to_numpy().astype(np.int64)
        home = table.column("home").to_numpy(zero_copy_only=False)
        group = np.arange(len(bits))
        join_near(bits.view(np.uint64), key[0].as_py() % 2, group, np.flatnonzero(home), np.arange(len(bits)))
        moved = group != np.arange(len(bits))
        return pa.table({"a": bits[moved], "b": bits[group[moved]]})

    dealt = prints.select("bits").mapInArrow(deal, "shard bigint, bits bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


# --- groups ---------------------------------------------------------------------------------

def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every row: ``doc_id, bits, component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; null if no row of the group has an id.  Texts without words have
    fingerprint 0 and are linked like any other.  Rows that repeat an id each keep
    the group of their own text.  An empty table gives no rows.
    """
    prints = saved(document_fingerprints(docs, doc_id, text), "fingerprints")
    classes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected_components(saved(linked_fingerprints(classes), "links")).toDF("bits", "root")
    rooted = saved(classes.join(roots, "bits", "left").select("bits", "least", F.coalesce("root", "bits").alias("root")), "fingerprints")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = saved(salted_join(rooted.select("bits", "root"), least, ["root"]).select("bits", "component_id"), "fingerprints")
    found = salted_join(prints, groups, ["bits"], salt_columns=["doc_id"])
    return found.select(F.col("doc_id").alias(doc_id), "bits", "component_id")
