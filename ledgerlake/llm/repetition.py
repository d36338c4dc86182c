"""Periodic runs in documents: stretches of words that repeat with a fixed period.

A crawler trap, a stuck generator or a broken export leaves texts that say the
same words again and again.  A run of period p is a stretch in which words p apart
are equal and that no neighbouring word extends.

Periods are searched by octaves (1, 2 to 3, 4 to 7, ...), each over overlapping
tiles of the document that are a few times longer than its periods.  A run always
covers whole blocks between evenly spaced boundaries of its octave, so a period is
tried at a boundary only if the block there returns after that period.  Z-values
then tell how far the words before and after the boundary agree with those a period
later.  A tile solves this alone and gives fragments; fragments of one document and
period that overlap are stitched by Spark.

Stretches of words are compared by sums of 64-bit hashes, so that any two of a tile
compare in one step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import ROWS_AT_ONCE, map_texts, quoted
from ledgerlake.llm.near_duplicates import WordHashes
from ledgerlake.llm.tables import SMALL_ROWS, saved

#: Fewest words of a run; it also covers two periods.
SHORTEST = 12
#: Words in a row that every run says twice, whatever its period.
SURE = 6
#: Words between the boundaries of the first octaves, so that every run holds a whole block; later it is half the octave.
BLOCKS = {1: 6, 2: 5, 4: 3}
#: Words of a tile, without its margins, for all octaves that fit four times.
TILE = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Tile:
    """Hashes of the words of a tile, with sums that compare stretches of it."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        if len(Tile.powers) <= self.n:
            for name, factor in (("powers", FACTOR), ("inverses", pow(FACTOR, -1, 1 << 64))):
                factors = np.full(2 * self.n + 1, factor, np.uint64)
                factors[0] = 1
                setattr(Tile, name, np.cumprod(factors, dtype=np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * Tile.powers[:self.n], dtype=np.uint64)])

    def stretch(self, at: np.ndarray, length) -> np.ndarray:
        """A number for the words from ``at`` on, the same wherever these words stand."""
        return (self.sums[at + length] - self.sums[at]) * Tile.inverses[at]

    def z_values(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, forwards (1) or backwards (-1); ``a < b``."""
        most = self.n - b if way > 0 else a
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = found + (1 << bit)
            fits = longer <= most
            longer = np.where(fits, longer, found)
            x, y = (a, b) if way > 0 else (a - longer, b - longer)
            found = np.where(self.stretch(x, longer) == self.stretch(y, longer), longer, found)
        return found

    def repeats(self, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Periods of one octave with the first word of a stretch that returns after the period, and the word after it."""
        block = BLOCKS.get(octave, octave // 2)
        starts = np.arange(self.n - block + 1)
        if len(starts) <= octave:
            return (np.zeros(0, np.int64),) * 3
        here = self.stretch(starts, block)
        later = np.lib.stride_tricks.sliding_window_view(np.concatenate([here, np.zeros(octave, np.uint64)]), octave)[octave::block]
        returns = later == here[:(len(later) - 1) * block + 1:block, None]
        if not returns.any():
            return (np.zeros(0, np.int64),) * 3
        returns[1:] &= ~returns[:-1]  # blocks that follow each other belong to one stretch
        at, more = np.nonzero(returns)
        at, period = at * block, octave + more
        real = at + period < len(here)
        at, period = at[real], period[real]
        first, after = at - self.z_values(at, at + period, -1), at + self.z_values(at, at + period, 1)
        return tuple(np.unique(np.stack([period, first, after]), axis=1))


def fragments(words: np.ndarray) -> list[np.ndarray]:
    """``period, first, after`` of the runs of a document, those that a tile cuts off in parts.

    ``after`` is the word after the last one that returns a period later.
    """
    n, found, octave = len(words), [], 1
    if n < SHORTEST or len(np.unique(Tile(words).stretch(np.arange(n - SURE + 1), SURE))) == n - SURE + 1:
        return found
    while 2 * octave <= n:
        together = [octave]
        while 8 * together[-1] <= TILE and 4 * together[-1] <= n:
            together.append(2 * together[-1])
        octave = 2 * together[-1]
        step = max(TILE, 4 * together[-1])
        for at in range(0, n, step):
            low, high = max(0, at - together[-1]), min(n, at + step + 3 * together[-1])
            tile = Tile(words[low:high])
            period, first, after = np.concatenate([tile.repeats(o) for o in together], axis=1)
            # What a neighbouring tile can see as well is decided when the fragments are stitched.
            shared = (at > 0) & (first + low < at + 3 * together[-1]) | (at + step < n) & (after + period + low > at + step - together[-1])
            long = after + period - first >= np.maximum(SHORTEST, 2 * period)
            # Of whole runs over the same words only the smallest period counts.
            whole = np.flatnonzero(long & ~shared)
            _, least = np.unique(np.stack([first, after + period])[:, whole], axis=1, return_index=True)
            keep = np.concatenate([whole[least], np.flatnonzero(shared)])
            found.append(np.stack([period, first + low, after + low])[:, keep])
    return found


def hashed_words(text: str | None, hash_of: WordHashes) -> np.ndarray:
    """Hashes of the words of a text, which ASCII white space separates."""
    words = text.encode().split() if text else []
    return np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, text, row_key``: rows with equal ids and texts share a key."""
    body = quoted(text).cast("string")
    key = F.md5(F.concat_ws(":", quoted(doc_id).cast("string"), F.when(body.isNull(), "-").otherwise("+"), body))
    return docs.select(quoted(doc_id).alias("doc_id"), body.alias("text"), key.alias("row_key"))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All periodic runs: ``row_key, start, length, period``, counted in words.

    A run has at least :data:`SHORTEST` words and two periods, and its period is the
    smallest one it has.  ``row_key`` stands for a row's id and text.
    """

    def begin():
        hash_of = WordHashes()

        def work(texts):
            found = [fragments(hashed_words(t, hash_of)) for t in texts]
            return [[[dict(zip(("period", "first", "after"), map(int, f))) for part in parts for f in part.T] for parts in found]]

        return work

    pieces = map_texts(_keyed(docs, doc_id, text), ["row_key"], "text", "found array<struct<period:bigint,first:bigint,after:bigint>>", begin)
    pieces = pieces.select("row_key", F.inline("found")).distinct()
    same = Window.partitionBy("row_key", "period").orderBy("first", "after")
    reached = F.max("after").over(same.rowsBetween(Window.unboundedPreceding, -1))
    begun = F.when(F.col("first") <= reached, 0).otherwise(1)
    runs = (pieces.withColumn("new", begun).withColumn("part", F.sum("new").over(same))
            .groupBy("row_key", "period", "part").agg(F.min("first").alias("start"), (F.max("after") + F.col("period") - F.min("first")).alias("length"))
            .where((F.col("length") >= SHORTEST) & (F.col("length") >= 2 * F.col("period"))))
    return runs.groupBy("row_key", "start", "length").agg(F.min("period").alias("period"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its runs and its text without their repeats: ``doc_id, runs, collapsed``.

    ``runs`` is ordered by start, then period.  ``collapsed`` keeps the first period
    of each run; a word stays only if no run repeats it.  Words are joined by single
    spaces.  A null text is empty and has no runs; an empty table gives no rows.
    """
    runs = periodic_runs(docs, doc_id, text).groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    runs = saved(runs.select("row_key", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs")), "runs")
    held = runs.agg(F.count("*") + F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    rows = _keyed(docs, doc_id, text).join(F.broadcast(runs) if held <= SMALL_ROWS else runs, "row_key", "left")
    rows = rows.select("doc_id", F.coalesce("runs", F.array().cast(RUN)).alias("runs"), "text")

    def collapse(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, made = batch.slice(at, ROWS_AT_ONCE), []
                for text_, runs_ in zip(part.column(2).to_pylist(), part.column(1).to_pylist()):
                    words = text_.encode().split() if text_ else []
                    if runs_:
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, [r["start"] + r["period"] for r in runs_], 1)
                        np.add.at(change, [r["start"] + r["length"] for r in runs_], -1)
                        words = [w for w, repeated in zip(words, np.cumsum(change)) if not repeated]
                    made.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(made, pa.string())], ["doc_id", "runs", "collapsed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {id_type}, runs {RUN}, collapsed string")
