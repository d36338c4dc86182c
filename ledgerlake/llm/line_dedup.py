"""Boilerplate lines: those that stand on many sites, in many different texts.

Each distinct line gets HyperLogLog sketches of the sites and texts it was seen in.
Sketches are merged by aggregation, partly before the shuffle, so that a line of
a third of all documents costs no more than others.  Lines whose estimate is
near the threshold get an exact count.  Lines on enough sites are cut out of all
documents, but for those whose texts are mostly near copies of each other: such
lines belong to one text that was copied to many sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import quoted
from ledgerlake.llm.decontamination import text_key, windows
from ledgerlake.llm.tables import broadcast_if_small, saved

#: Sites, and different texts, from which a line is boilerplate.
SITES = 8
#: Size of a sketch as a power of two, and the relative error beyond which its estimate decides alone
#: (over five standard deviations of 1.04 / 2 ** (LOG_SIZE / 2)).
LOG_SIZE, ERROR = 10, 0.2
#: Share of runs of RUN words that the texts with a line must have to themselves, or it is part of a copied text:
#: two texts with a ninth each have a similarity of 0.8.  The DRAWN runs of the least hashes stand for a text.
DIFFERENT, RUN, DRAWN = 1 / 9, 3, 32


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_key(line: Column) -> Column:
    """A hash of a line without the white space around it."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def boilerplate_lines(docs: DataFrame, sites: int = SITES, text: str = "text", site: str = "source") -> DataFrame:
    """``key, n_sites, n_texts`` of the lines on at least ``sites`` (2 or more) distinct sites and in as many texts.

    Texts of the same lines are one.  The counts are exact near the threshold and
    estimates above.  White space around a line doesn't count; empty lines and
    rows without a site are left out.
    """
    rows = docs.select(quoted(text).cast("string").alias("text"), F.xxhash64(quoted(site).cast("string")).alias("site"),
                       quoted(site).isNotNull().alias("known")).where("known and text is not null")
    keyed = rows.select("site", F.array_distinct(F.transform(lines(F.col("text")), line_key)).alias("keys"))
    seen = (keyed.select("site", F.xxhash64("keys").alias("page"), F.explode("keys").alias("key"))
            .where(F.col("key") != line_key(F.lit(""))))
    # Most lines stand on one site: two numbers each show that, and only the others need a sketch.
    spread = saved(seen.groupBy("key").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a <> b").select("key"), "lines")
    several = seen.join(broadcast_if_small(spread), "key", "left_semi")
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(LOG_SIZE)))
    sketches = several.groupBy("key").agg(estimate("site").alias("n_sites"), estimate("page").alias("n_texts"))
    least = F.least("n_sites", "n_texts")
    sketches = saved(sketches.where(least >= sites * (1 - ERROR)), "lines")
    clear = least > sites * (1 + ERROR)
    near = broadcast_if_small(saved(sketches.where(~clear).select("key"), "lines"))
    exact = several.join(near, "key", "left_semi").groupBy("key").agg(
        F.count_distinct("site").alias("n_sites"), F.count_distinct("page").alias("n_texts"))
    return sketches.where(clear).unionByName(exact.where(least >= sites))


def _not_copied(met: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``key`` of the lines in ``met`` (``text_key, key``) whose texts are not mostly near copies of each other."""
    own = docs.select(text_key(quoted(text)).alias("text_key"), quoted(text).cast("string").alias("text"))
    own = own.join(broadcast_if_small(saved(met.select("text_key").distinct(), "lines")), "text_key", "left_semi")
    runs = own.select("text_key", F.split("text", r"\s+").alias("words")).select("text_key", windows(F.col("words"), RUN)["hash"].alias("runs"))
    drawn = saved(runs.select("text_key", F.slice(F.sort_array(F.array_distinct("runs")), 1, DRAWN).alias("drawn")).distinct(), "lines")
    counts = (met.join(drawn, "text_key").select("key", (1 / F.size("drawn")).alias("part"), F.explode("drawn").alias("run"))
              .groupBy("key").agg(F.count("*").alias("n"), F.count_distinct("run").alias("different"), F.sum("part").alias("texts")))
    # Copies of one text have as many different runs as one of them.
    one = F.col("n") / F.col("texts")
    return counts.where(F.col("different") - one >= DIFFERENT * (F.col("n") - one)).select("key")


def remove_boilerplate(docs: DataFrame, sites: int = SITES, text: str = "text", site: str = "source",
                       count: str | None = None) -> DataFrame:
    """``docs`` without the lines that stand on at least ``sites`` sites, in as many different texts.

    All rows and columns stay; ``count`` names a further column for the number of
    lines cut.  Lines of a text that was copied to many sites, also with small
    changes (a similarity of 0.8 or more), stay.  Others are cut, also from pages with only
    a few words of their own, and a document of nothing but boilerplate becomes empty.  Null and empty texts stay as they are, line
    breaks between the remaining lines too.
    """
    common = broadcast_if_small(saved(boilerplate_lines(docs, sites, text, site).select("key"), "boilerplate"))
    own = quoted(text).cast("string")
    met = (docs.select(text_key(own).alias("text_key"), F.explode(F.array_distinct(F.transform(lines(own), line_key))).alias("key"))
           .join(common, "key").distinct())
    met = saved(met, "boilerplate")
    met = met.join(broadcast_if_small(saved(_not_copied(met, docs, text), "boilerplate")), "key")
    cuts = saved(met.groupBy("text_key").agg(F.collect_set("key").alias("cut_keys")), "boilerplate")

    # Columns are taken from their own table, since docs may have any others.
    own, names, cuts = docs[f"`{text}`"].cast("string"), docs.columns, broadcast_if_small(cuts)
    every = lines(own)
    kept = F.filter(every, lambda line: ~F.array_contains(cuts["cut_keys"], line_key(line)))
    rest = F.array_join(kept, "\n")
    framed = cuts["cut_keys"].isNotNull()
    joined = docs.join(cuts, text_key(own) == cuts["text_key"], "left")
    columns = [F.when(framed, rest).otherwise(own).alias(c) if c == text else docs[f"`{c}`"] for c in names]
    if count:
        columns.append(F.when(framed, F.size(every) - F.size(kept)).otherwise(0).alias(count))
    return joined.select(*columns)
