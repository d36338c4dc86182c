"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash with those of the benchmark, and so
are windows of the words themselves, which find verbatim copies in any case.  Each
hit lays the whole item beside the document, which shows how much of the item
is there.  If the equal words alone are too few, the placeholders have to be filled
consistently: a question with new parameters gives the same old value the same new
value everywhere.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import quoted
from ledgerlake.llm.tables import broadcast_if_small, saved

#: Words of a window.  Windows begin at every word, and shorter items are windows of
#: their own length, so that every run of so many words is met.
WINDOW = 8
#: Words besides placeholders that a template's window of the benchmark needs.
LITERAL = 4
#: An item is in a document if this share of its words is, or so many words.
SHARE, WORDS = 0.6, 13

#: A word with a capital inside a sentence is a name.
NAME = r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu})"
TOKEN = r"\x01?[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*"
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years cent cents dollar dollars euro euros percent degree degrees kmh mph watt watts volt volts""".split()


def tokens(text: Column) -> Column:
    """Words and numbers of a text; names carry a mark in front."""
    return F.regexp_extract_all(F.regexp_replace(text, NAME, "\x01"), F.lit(TOKEN), F.lit(0))


def plain(words: Column) -> Column:
    """Words in lower case, without the marks of names."""
    return F.transform(words, lambda w: F.lower(F.translate(w, "\x01", "")))


def template(words: Column) -> Column:
    """Words in lower case, with ``#`` for numbers, ``@`` for names and ``%`` for units after a number.

    ``words`` has to be a column, not an expression: that would be worked out again for each word.
    """
    first = lambda w: F.substring(w, 1, 1)
    is_number = lambda w: first(w).between("0", "9")

    def typed(word, i):
        after_number = (i > 0) & is_number(F.get(words, i - 1))
        return (F.when(first(word) == "\x01", "@").when(is_number(word), "#")
                .when(after_number & F.lower(word).isin(UNITS), "%").otherwise(F.lower(word)))

    return F.transform(words, typed)


def windows(words: Column, size: int = WINDOW) -> Column:
    """``(at, hash)`` of the windows of ``size`` words, from 0; a shorter text is one window.

    As in :func:`template`, ``words`` has to be a column.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - size))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash")))


def _items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id, words, plain, template`` of the distinct items with any word."""
    rows = benchmark.select(quoted(item_id).alias("item_id"), tokens(quoted(text).cast("string")).alias("words")).distinct()
    return rows.where("size(words) > 0").withColumns({"plain": plain(F.col("words")), "template": template(F.col("words"))})


def _with_telling(items: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``items`` with ``telling``: whether a copy is more than chance.

    Long items always are.  A shorter one is if fewer than one place in all documents
    would have its words in a row by chance.
    """
    short = items.where(F.size("words") < WINDOW).select("plain").distinct()
    if short.isEmpty():
        return items.withColumn("telling", F.lit(True))
    wanted = broadcast_if_small(saved(short.select(F.explode("plain").alias("word")).distinct(), "benchmark"))
    said = docs.select(tokens(quoted(text).cast("string")).alias("words")).select(plain(F.col("words")).alias("plain"))
    total = said.agg(F.coalesce(F.sum(F.greatest(F.size("plain"), F.lit(0))), F.lit(0))).first()[0]
    counts = said.select(F.explode("plain").alias("word")).join(wanted, "word").groupBy("word").agg(F.count("*").alias("n"))
    places = (short.select("plain", F.explode("plain").alias("word")).join(counts, "word", "left")
              .groupBy("plain").agg(F.sum(F.log(F.coalesce("n", F.lit(0.5)) / max(1, total))).alias("chance")))
    common = saved(places.where(F.col("chance") + math.log(max(1, total)) >= 0).select(F.col("plain").alias("common")), "benchmark")
    return saved(items.join(broadcast_if_small(common), F.col("plain") == F.col("common"), "left")
                 .withColumn("telling", F.col("common").isNull()).drop("common"), "benchmark")


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``text_key, doc_id, item_id, n_words, n_matched, exact``.

    One row for each document and item of which the document holds at least 60 %
    of the words or 13 words, at corresponding places, around a run of 8 equal
    ones (all words, if the item has fewer).  Other numbers, names
    and units count as held if they are changed consistently.  An item of less than 8
    words that the corpus would hold by chance, going by the frequency of its words,
    counts only in a document that says nothing else.  ``exact`` tells a
    verbatim copy from one with other numbers, names or units.  Case and
    punctuation don't count.  Items and documents that are null, empty or
    without a word match nothing.  Rows with the same id and text give one row.
    """
    items = saved(_items(benchmark, item_id, item_text), "benchmark")
    literal = F.size(F.filter("part", lambda w: ~w.isin("@", "#", "%")))
    typed = (items.select("item_id", "words", "template", F.explode(windows(F.col("template"))).alias("w"))
             .withColumn("part", F.slice("template", F.col("w.at") + 1, WINDOW)).where(literal >= F.least(F.lit(LITERAL), F.size("part"))))
    verbatim = items.select("item_id", "words", F.explode(windows(F.col("plain"))).alias("w"))
    known = typed.select("item_id", "words", "w").union(verbatim).select(
        "item_id", F.xxhash64("words").alias("item_key"), F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash")).distinct()
    known = broadcast_if_small(saved(known, "benchmark"))

    items = _with_telling(items, docs, text)
    sizes = [r.n for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()] or [WINDOW]
    own = docs.select(text_key(quoted(text)).alias("text_key"), quoted(doc_id).alias("doc_id"), quoted(text).cast("string").alias("text"))
    met = (own.select("text_key", tokens(F.col("text")).alias("words"))
           .select("text_key", plain(F.col("words")).alias("plain"), template(F.col("words")).alias("template"))
           .select("text_key", F.explode(F.concat(*[windows(F.col(c), n) for n in sizes for c in ("plain", "template")])).alias("w")))
    placed = (met.select("text_key", F.col("w.at").alias("at"), F.col("w.hash").alias("hash")).join(known, "hash")
              .select("text_key", "item_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    placed = saved(placed, "leaks")

    # Lay the items beside the texts that they were met in.
    hit = own.join(broadcast_if_small(saved(placed.select("text_key").distinct(), "leaks")), "text_key", "left_semi")
    texts = hit.groupBy("text_key").agg(F.min("text").alias("text")).select("text_key", tokens(F.col("text")).alias("doc_words"))
    texts = texts.select("text_key", plain(F.col("doc_words")).alias("doc_plain"), template(F.col("doc_words")).alias("doc_template"))
    items = items.withColumn("item_key", F.xxhash64("words")).withColumnRenamed("item_id", "item")
    both = placed.join(texts, "text_key").join(
        broadcast_if_small(items), F.col("item_id").eqNullSafe(F.col("item")) & (placed["item_key"] == items["item_key"]))
    both = both.where(F.col("telling") | (F.size("doc_plain") == F.size("plain")))
    at = lambda column, i: F.when(i + F.col("shift") >= 0, F.get(column, i + F.col("shift")))
    equal = F.filter(F.sequence(F.lit(0), F.size("template") - 1), lambda i: (
        F.get("plain", i) == at("doc_plain", i)) | (F.get("template", i) == at("doc_template", i)))
    pairs = F.transform("equal", lambda i: F.struct(F.get("plain", i).alias("was"), at("doc_plain", i).alias("now"),
                                                    F.get("template", i).isin("@", "#", "%").alias("slot")))
    slots = F.array_distinct(F.filter("pairs", lambda p: p["slot"]))
    distinct = lambda field: F.size(F.array_distinct(F.transform("slots", lambda p: p[field])))
    enough = lambda n: (F.col(n) >= WORDS) | (F.col(n) >= SHARE * F.col("n_words"))
    compared = (both.select("text_key", "item_id", F.size("words").alias("n_words"), equal.alias("equal"), "plain", "template", "doc_plain", "shift")
                .select("text_key", "item_id", "n_words", F.size("equal").alias("n_equal"), pairs.alias("pairs"))
                .where(enough("n_equal"))
                .withColumns({"slots": slots, "n_same": F.size(F.filter("pairs", lambda p: p["was"] == p["now"]))})
                .withColumn("consistent", (distinct("was") == F.size("slots")) & (distinct("now") == F.size("slots")))
                .where(F.col("consistent") | enough("n_same"))
                .withColumn("n_matched", F.when(F.col("consistent"), F.col("n_equal")).otherwise(F.col("n_same")))
                .withColumn("exact", F.col("n_same") == F.col("n_equal")))
    leaks = compared.groupBy("text_key", "item_id").agg(F.max(F.struct("n_matched", "exact", "n_words")).alias("best"))
    leaks = leaks.select("text_key", "item_id", "best.n_words", "best.n_matched", "best.exact")
    return (own.select("text_key", "doc_id").distinct().join(broadcast_if_small(saved(leaks, "leaks")), "text_key")
            .select("text_key", F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id), "n_words", "n_matched", "exact"))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    text = text.cast("string")
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds no item, with all their columns."""
    leaks = find_leaks(docs, benchmark, doc_id, text, item_id, item_text).select("text_key").distinct()
    found = broadcast_if_small(saved(leaks.select(F.col("text_key").alias("leaked")), "leaks"))
    return docs.join(found, text_key(docs[f"`{text}`"]) == found["leaked"], "left_anti")
