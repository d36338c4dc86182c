"""Language and toxicity models on held-out texts of made-up words."""

from __future__ import annotations

import random

from ledgerlake.llm import language, toxicity
from ledgerlake.llm.queries import toxicity_of_documents
from tests.llm.rows import TEXTS, awkward, documents

SYLLABLES = {"aa": "ka ti mo re lun".split(), "bb": "schre ung chen ber tz".split(), "cc": "eau lle ion ais qu".split()}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    model = language.train([sentence(rng, lang) for lang in "aabbcc"[::2] for lang in SYLLABLES for _ in range(60)],
                           [lang for _ in range(3) for lang in SYLLABLES for _ in range(60)])
    texts = [sentence(rng, lang, 12) for lang in SYLLABLES for _ in range(50)] + TEXTS
    found = {r.doc_id: r for r in language.identify_languages(awkward(documents(spark, texts)), model).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    right = [found[i].lang_pred == list(SYLLABLES)[i // 50] and found[i].accepted for i in range(150)]
    assert sum(right) >= 147
    for i, t in enumerate(texts):
        if not language.has_letter(t):
            assert (found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False)
    kept = language.keep_identified(awkward(documents(spark, texts)), model)
    assert kept.columns == awkward(documents(spark, texts)).columns and kept.count() == sum(r.accepted for r in found.values())


def test_every_language_is_learned(spark):
    docs = spark.createDataFrame([(i, f"text {i}", f"l{i}") for i in range(450)], "doc_id bigint, text string, lang string")
    assert {label for label, _ in language.labelled_windows(docs, "lang", "doc_id", "text")} == {f"l{i}" for i in range(450)}


def test_without_labels_every_language_is_undetermined(spark):
    model = language.learn_languages(documents(spark, ["some text"], lang=None))
    assert language.identify_languages(documents(spark, ["some text"]), model).first().lang_pred == "und"


def test_toxicity_of_unseen_texts_and_word_forms(spark):
    rng = random.Random(6)
    stem = lambda: rng.choice(["zwurgel", "fnordik", "blaxxo"]) + rng.choice(SYLLABLES["aa"])  # made-up insults

    def toxic(n):
        words = sentence(rng, "aa", n).split()
        for _ in range(3):
            words.insert(rng.randrange(len(words)), stem())
        return " ".join(words)

    docs = [toxic(60) for _ in range(150)] + [sentence(rng, "aa", 60) for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(450)] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(awkward(documents(spark, docs)), labels)
    texts = [toxic(30) for _ in range(50)] + [sentence(rng, "aa", 30) for _ in range(50)] + TEXTS
    found = {r.doc_id: r for r in toxicity.score_toxicity(awkward(documents(spark, texts)), model).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert sum(found[i].predicted for i in range(50)) >= 48 and sum(found[i].predicted for i in range(50, 100)) <= 2


def test_toxicity_without_labels(spark):
    model = toxicity.learn_toxicity(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(documents(spark, ["a b", None]), model).where("predicted = 0").count() == 2


def test_toxicity_learned_from_few_labels(spark, sf01):
    """Held-out toxic documents score higher than ordinary ones, though some forty toxic ones are learned from."""
    found = {r.doc_id: r.score for r in toxicity_of_documents(spark, sf01).where("held_out").collect()}
    labels = dict(map(tuple, spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic").collect()))
    toxic, ordinary = ([s for i, s in found.items() if labels.get(i) == value] for value in (1, 0))
    higher = sum((a > b) + (a == b) / 2 for a in toxic for b in ordinary) / (len(toxic) * len(ordinary))
    assert len(toxic) > 5 and higher > 0.75
