"""The trie of conversations that begin alike.

Conversations that share their first turns share one path of nodes, so a node
shows how often a beginning occurs and what could be computed once for all of
them.  A node is named by its depth and the smallest conversation below it.

The trie is built as van Emde Boas trees are laid out.  Every turn sequence is
cut at half the greatest depth.  The cut prefixes get their names, distinct
prefixes make the upper trie, and what follows each of them makes the lower
tries.  All parts are cut again at the same time until each is one turn deep, so
a conversation of n turns takes about log n steps.  Totals then go the other way:
the totals of lower tries are grafted onto the path above their root, for parts
of one turn, then two, then four.

No step holds a conversation in one row: a sequence is a block made of two
blocks, and those of two each, down to single turns.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.operators.skew import salted_join

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, pos, role, text``: turns counted from 0 in each conversation by ``turn`` (null first), then role and text.

    A null role or text becomes empty.  Turns are sorted over all conversations at
    once, so that a conversation of very many turns is spread over several tasks.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    ranked = saved(filled.orderBy(*order).withColumns({"at": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "turns")
    parts = ranked.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = saved(parts.select("conv_id", "part", (before - F.col("first")).alias("shift")), "turns")
    return salted_join(ranked, begins, ["conv_id", "part"], salt_columns=["at"]).select("conv_id", (F.col("at") + F.col("shift")).alias("pos"), "role", "text")


def _blocks(turns: DataFrame) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Sequences as nested blocks.

    Returns one row for each conversation (``conv_id, block``), for each size 2, 4, 8
    ... the blocks made of two (``block, left, right``), and the words of each turn
    (``block, words``).  A block without a right half is its left half.
    """
    said = saved(turns.select("conv_id", "pos", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("block"),
                              F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words")), "blocks")
    words = saved(said.groupBy("block").agg(F.max("words").alias("words")), "blocks")
    now, pairs = said.select("conv_id", "pos", "block"), []
    while now.where("pos > 0").limit(1).count():
        odd = F.col("pos") % 2 == 1
        both = now.groupBy("conv_id", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(~odd, F.col("block"))).alias("left"), F.max(F.when(odd, F.col("block"))).alias("right"))
        both = saved(both.withColumn("block", F.when(F.col("right").isNull(), F.col("left")).otherwise(
            F.md5(F.concat(F.lit(f"{len(pairs)}:"), "left", "right")))), "blocks")
        pairs.append(saved(both.where("right is not null").select("block", "left", "right").distinct(), "blocks"))
        now = both.select("conv_id", "pos", "block")
    return now.select("conv_id", "block"), pairs, words


def _nodes(whole: DataFrame, pairs: list[DataFrame], words: DataFrame, root: int) -> DataFrame:
    """``depth, conv_id, parent, n_convs, ending, words`` of every node below the root, from :func:`_blocks`."""
    merged = [F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("ending").alias("ending")]
    # Every row is a path that begins below node ``top`` at depth ``above``; one conversation at most ends with it.
    paths = saved(whole.groupBy("block").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("conv_id").alias("ending"))
                  .select(F.lit(0).cast("bigint").alias("above"), F.lit(root).cast("bigint").alias("top"), "*"), "trie")
    for cuts in range(len(pairs), 0, -1):
        halves = saved(salted_join(paths, pairs[cuts - 1], ["block"], "left", salt_columns=["above", "top", "conv_id"])
                       .select("above", "top", F.coalesce("left", "block").alias("left"), "right", "conv_id", "n_convs", "ending"), "trie")
        upper = saved(halves.withColumn("ending", F.when(F.col("right").isNull(), F.col("ending"))).groupBy("above", "top", "left").agg(*merged), "trie")
        named = upper.select("above", "top", "left", F.col("conv_id").alias("name"))
        lower = salted_join(halves.where("right is not null"), named, ["above", "top", "left"], salt_columns=["right"])
        lower = (lower.groupBy((F.col("above") + 2 ** (cuts - 1)).alias("above"), F.col("name").alias("top"), F.col("right").alias("block"))
                 .agg(*merged))
        paths = saved(upper.withColumnRenamed("left", "block").unionByName(lower), "trie")
    nodes = salted_join(paths, words, ["block"], salt_columns=["above", "top", "conv_id"])
    return nodes.select((F.col("above") + 1).alias("depth"), "conv_id", F.col("top").alias("parent"), "n_convs", "ending", "words")


def _with_totals(nodes: DataFrame, cuts: int, values: list[str]) -> DataFrame:
    """``nodes`` with each of ``values`` summed over the subtree of the node, as far as ``2 ** cuts`` turns reach.

    Before each step, totals cover parts of ``size`` turns.  The node at the end of an
    upper part adds what its lower trie holds to itself and to the path above it.
    """
    sums = [F.sum(v).alias(v) for v in values]
    totals = nodes.select("depth", "conv_id", "parent", *values)
    paths = nodes.select("depth", "conv_id", F.col("parent").alias("top"), F.array("conv_id").alias("path"))
    for size in (2 ** i for i in range(cuts)):
        below = totals.where((F.col("depth") - 1) % (2 * size) == size).groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv_id")).agg(*sums)
        ends = paths.where(F.col("depth") % (2 * size) == size)
        grafts = below.join(ends, ["depth", "conv_id"]).select("depth", F.posexplode("path").alias("i", "conv_id"), *values)
        grafts = grafts.select((F.col("depth") - size + 1 + F.col("i")).alias("depth"), "conv_id", F.lit(None).cast("bigint").alias("parent"), *values)
        totals = saved(totals.unionByName(grafts).groupBy("depth", "conv_id").agg(F.max("parent").alias("parent"), *sums), "trie")
        uppers = ends.select((F.col("depth") + size).alias("depth"), F.col("conv_id").alias("top"), F.col("top").alias("over"), F.col("path").alias("head"))
        lowers = paths.where(F.col("depth") % (2 * size) == 0)
        paths = saved(lowers.join(uppers, ["depth", "top"]).select("depth", "conv_id", F.col("over").alias("top"), F.concat("head", "path").alias("path")), "trie")
    return totals


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of a conversation, the empty one included, and which conversations are equal.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` has the ``conv_id``
    of all conversations, also of those without turns.  Ids are whole numbers; rows
    without one take no part.  Repeated turns count each time.

    The first result has ``conv_id`` (smallest conversation that begins so),
    ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_words``
    (over the subtree: words of the last turn, for each conversation but the first)
    and ``ending`` (smallest conversation that ends here, null if none does).  The
    second has every ``conv_id`` and the ``ending`` it equals.  Without conversations
    both are empty.
    """
    everyone = saved(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct(), "trie")
    root, members = everyone.agg(F.min("conv_id"), F.count("*")).first()
    whole, pairs, words = _blocks(numbered_turns(turns.where("conv_id is not null")))
    silent = everyone.join(whole, "conv_id", "left_anti")
    first = whole.groupBy("block").agg(F.min("conv_id").alias("ending"))
    quiet = silent.agg(F.min("conv_id")).first()[0]
    endings = salted_join(whole, saved(first, "trie"), ["block"], salt_columns=["conv_id"]).select("conv_id", "ending").unionByName(
        silent.select("conv_id", F.lit(quiet).cast("bigint").alias("ending")))

    nodes = saved(_nodes(whole, pairs, words, root), "trie")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv_id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "conv_id"], "left").fillna(0, ["n_children"])
    nodes = saved(nodes.withColumns({"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint"),
                                     "saved_words": (F.col("n_convs") - 1) * F.col("words")}), "trie")
    totals = _with_totals(nodes, len(pairs), ["n_leaves", "saved_words"])
    below = nodes.drop("n_leaves", "saved_words").withColumnRenamed("parent", "parent_conv_id").join(totals.drop("parent"), ["depth", "conv_id"])
    top = totals.where("depth = 1").agg(F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
                                        F.coalesce(F.sum("saved_words"), F.lit(0)).alias("saved_words"))
    top = top.select("*", *[F.lit(x).alias(name) for name, x in (("conv_id", root), ("depth", 0), ("parent_conv_id", None), ("n_convs", members),
                                                                 ("ending", quiet))]).where(F.lit(members > 0))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ending"]
    return below.select(columns).unionByName(top.select(columns)).select(*[F.col(c).cast("bigint") for c in columns]), endings


def listing_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that are equal, ascending and joined by commas: ``ending, ids_sha256``.

    The ids pass through in order, so a long list is never held whole.
    """

    def run(batches):
        ending, digest = None, None
        for batch in batches:
            rows = batch.to_pandas()
            for now, ids in rows.groupby("ending", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if now == ending:
                    digest.update(b"," + text)
                    continue
                if digest:
                    yield pa.RecordBatch.from_pydict({"ending": [ending], "ids_sha256": [digest.hexdigest()]})
                ending, digest = now, hashlib.sha256(text)
        if digest:
            yield pa.RecordBatch.from_pydict({"ending": [ending], "ids_sha256": [digest.hexdigest()]})

    dealt = endings.select("ending", "conv_id").repartition("ending").sortWithinPartitions("ending", "conv_id")
    return dealt.mapInArrow(run, "ending bigint, ids_sha256 string")
