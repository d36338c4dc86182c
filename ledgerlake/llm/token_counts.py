"""Token counts of whole documents without moving a word between tasks.

Counting looks every word up in two tiers: a compact table of the lengths of
frequent words, broadcast to all tasks, and behind it a cache in each task for
the words that it had to encode itself.  The table only saves time: the counts
are the library's whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts, quoted
from ledgerlake.llm.pieces import PieceEncoder, Remembered

#: Words in the broadcast table (64 characters each at most, so a few megabytes),
#: and the documents, drawn from the whole table, whose words are candidates.
FREQUENT_WORDS, LONGEST, SAMPLED_DOCS = 30_000, 64, 2_000


def frequent_words(docs: DataFrame, text: str, n_words: int = FREQUENT_WORDS, n_docs: int = SAMPLED_DOCS) -> list[str]:
    """The most frequent words of a random sample of about ``n_docs`` documents."""
    share = min(1.0, n_docs / max(1, docs.count()))
    words = docs.select(quoted(text).cast("string").alias("t")).sample(share, seed=7).select(F.explode(F.split("t", "[ \n]")).alias("w"))
    common = words.where(F.length("w").between(1, LONGEST)).groupBy("w").count().orderBy(F.desc("count"), "w").limit(n_words)
    return [r.w for r in common.select("w").collect()]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``n_tokens`` is the number of ids that the sentencepiece library gives for
    the whole text without begin and end ids; ``over_limit`` says whether it
    exceeds ``limit``.  A null or empty text has 0 bytes and tokens.  Repeated
    rows and null ids are kept as they are.
    """
    encoder = PieceEncoder(model)
    words = frequent_words(docs, text) if encoder.cuts else []
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(words, map(len, encoder.segments(words)))))

    def begin():
        encoder = PieceEncoder(model)
        counts = Remembered(encoder, len, table.value)

        def work(texts):
            prepared = [encoder.prepare(t) for t in texts]
            counts.learn(k for k, _, _ in prepared if k)
            n = [len(encoder.plain.encode(normal)) if keys is None else sum(map(counts.__getitem__, keys))
                 for keys, normal, _ in prepared]
            return [[len(t.encode()) if t else 0 for t in texts], n, [x > limit for x in n]]

        return work

    return map_texts(docs, [doc_id], text, "n_bytes bigint, n_tokens bigint, over_limit boolean", begin)
