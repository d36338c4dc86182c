"""Boilerplate lines, benchmark leaks and the pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlake.llm import decontamination, line_dedup
from tests.llm.rows import SCHEMA, TEXTS, awkward, documents


def test_lines_on_many_sites_are_cut(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        own = [f"text {rng.random()} of document {i} with words of its own" for _ in range(3)]
        shared = [f"line on {n} sites" for n in (1, 5, 7, 8, 9, 12, 20) if i % 20 < n]
        rows.append((i, "\n".join([*shared[:2], *own, *[f" {s}\t" for s in shared[2:]]]), "en", f"site{i % 20}", 0))
    rows += [(1000 + i, t, "en", None if i % 2 else "site1", None) for i, t in enumerate(TEXTS)]
    rows += [(2000 + i, "line on 20 sites\nline on 12 sites", "en", "site1", 0) for i in range(3)]  # nothing of their own
    docs = awkward(spark.createDataFrame(rows, SCHEMA))
    sites = {}
    for _, text, _, site, _ in rows:
        for line in (text or "").split("\n") if site else []:
            sites.setdefault(line.strip(" \t\r"), set()).add(site)
    common = {line for line, s in sites.items() if len(s) >= 8 and line}
    assert common == {f"line on {n} sites" for n in (8, 9, 12, 20)}

    def expected(text):
        kept = [line for line in text.split("\n") if line.strip(" \t\r") not in common]
        return "\n".join(kept)

    found = line_dedup.remove_boilerplate(docs, count="n_cut")
    assert found.columns == docs.columns + ["n_cut"]
    assert {r.doc_id: r.text for r in found.collect()} == {i: t if t is None else expected(t) for i, t, *_ in rows}
    assert line_dedup.remove_boilerplate(docs.where("false")).count() == 0


@pytest.mark.parametrize("n_words", [4, 8, 16])
def test_short_pages_lose_their_boilerplate_and_copies_stay(spark, n_words):
    header = "a long header that stands on every page of all of these sites\nand its second line with many more words"
    own = [" ".join(f"{chr(97 + k)}{i}" for k in range(n_words)) for i in range(40)]
    article = "\n".join(" ".join(f"word{n}of{k}" for k in range(12)) for n in range(8))
    eight = article.replace("word", "term")
    texts = ([f"{header}\n{t}" for t in own] + [article] * 10 + [f"{article}\nseen {i}" for i in range(30)]
             + [f"{eight}\nseen {i}" for i in range(8)])
    docs = spark.createDataFrame([(i, t, "en", f"site{i % 10}", 0) for i, t in enumerate(texts)], SCHEMA)
    assert all(len(t) < len(header) for t in own)
    found = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert found == {i: own[i] if i < 40 else t for i, t in enumerate(texts)}


QUESTION = "a farmer called Anna sells 12 eggs and 30 apples at the market; how much does Anna earn if 12 eggs cost 3 dollars each"


def test_leaks_also_with_new_parameters(spark):
    # Made-up questions and pages.
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, "of the and"), (1, QUESTION)], "item_id bigint, text string")
    changed = QUESTION.replace("Anna", "Boris").replace("12", "40").replace("30", "7").replace("dollars", "euros")
    texts = TEXTS + ["before it. " + QUESTION + " and after it", "intro words here " + changed, QUESTION.upper().lower(),
                     changed.replace("if 40", "if 99"), "a farmer called Anna sells 12 eggs and then goes home to sleep", QUESTION]
    found = decontamination.find_leaks(awkward(documents(spark, texts)), benchmark).collect()
    n = len(TEXTS)
    assert {(r.doc_id - n, r.item_id, r.exact) for r in found if r.doc_id >= n} >= {(0, 1, True), (1, 1, False), (3, 1, False), (5, 1, True)}
    assert {r.doc_id - n for r in found} <= {0, 1, 2, 3, 5}
    kept = decontamination.without_leaks(awkward(documents(spark, texts)), benchmark)
    assert kept.count() == len(texts) - len({r.doc_id for r in found})
    assert decontamination.find_leaks(documents(spark, texts), benchmark.where("false")).count() == 0


def leaks(spark, items, texts):
    """``(doc_id, item_id, exact)`` of the items found, both numbered from 0."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}


def test_verbatim_copies_are_found_in_any_case(spark):
    # Made-up questions; the second has hardly a word besides names and numbers.
    names = "Anna 12, Boris 15, Carla 9, Dora 31, Emil 27, Franz 8: who won"
    texts = [f"before it, {t} and after it" for t in (QUESTION.upper(), QUESTION.title(), names, names.upper())]
    assert leaks(spark, [QUESTION, names], texts) == {(0, 0, True), (1, 0, True), (2, 1, True), (3, 1, True)}


def test_inconsistent_changes_matter_only_where_equal_words_are_too_few(spark):
    # Made-up questions; of the second, 10 of 18 words are neither names nor numbers.
    few = "if Anna has 12 and Boris has 15 then how many more than Anna 12 has Boris 15"
    texts = [QUESTION.replace("if 12", "if 13"), QUESTION.replace("30", "12"),
             few.replace("Anna", "Carla").replace("Boris", "Dora").replace("12", "40").replace("15", "50"),
             "if Carla has 40 and Dora has 50 then how many more than Emil 41 has Franz 51"]
    assert leaks(spark, [QUESTION, few], texts) == {(0, 0, False), (1, 0, False), (2, 1, False)}


def test_short_items_are_found_at_every_place(spark):
    items = [" ".join(f"{chr(97 + n)}{chr(97 + i)}x" for i in range(n)) for n in (2, 5, 7, 8, 9, 10)]
    texts = ["other " * before + item + " words" * 9 for item in items for before in range(9)]
    assert leaks(spark, items, texts) == {(i, i // 9, True) for i in range(len(texts))}


def test_common_words_are_no_leak(spark):
    """Items of one or two everyday words count only in a document of just these words."""
    rng = random.Random(3)
    words = "the of and to a in is it on for".split()
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(100)] + ["The!", "in a zebra quagga park", "of the"]
    assert leaks(spark, ["the", "of the", "zebra quagga"], texts) == {(100, 0, True), (101, 2, True), (102, 1, True)}


def test_stages_with_clashing_column_names(spark):
    docs = awkward(documents(spark, ["a text that stays here", QUESTION, "another text that stays"]))
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 2


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "stage")
        assert docs.columns == names and 0.5 * left < docs.count() <= left, name
        left = docs.count()
    assert corpus_pipeline.run(spark, sf001).count() == left
