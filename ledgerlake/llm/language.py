"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed character sequences
inside words, and a linear softmax over that average gives the languages.  Both
are trained by stochastic gradient descent on a bounded sample of labelled
documents.  Some of the sample is held back to calibrate the scores
(temperature) and the score under which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts, quoted

UNDETERMINED = "und"

#: Labelled documents learned from per language, and the characters taken from
#: each at a random place; together they bound what reaches the trainer.
DOCS_PER_LANGUAGE, WINDOW = 1500, 1200
#: Documents learned from in all: with very many languages, each gives fewer.
DOCS = 600_000
#: Embeddings (2 to the power of BITS), their size, and the longest character sequence.
BITS, DIMENSIONS, LONGEST = 15, 16, 4
BUCKETS = 1 << BITS
EPOCHS, RATE = 4, 0.5
#: Share of right predictions that the threshold may reject, measured on the held-back part.
REJECTED = 0.002
#: The threshold is never above this: half a text in one language and half in
#: another scores just under 0.5 for each, and is no reason to reject.
MIXED = 0.4
#: Whole texts are read in stretches of so many characters, which bounds memory.
STRETCH = 1 << 16


def subwords(text: str) -> np.ndarray:
    """Hashed character sequences of the text's words, each word with a mark at both ends."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le"), "<u4")
    letter = LETTERS.take(codes, mode="clip")
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of other characters in a row, the first stands for all
    kept[0] = True
    codes, inside = (codes * letter)[kept], letter[kept]
    h, whole, found = codes, inside, []
    for n in range(1, LONGEST + 1):
        if n > 1:
            if len(h) < 2:
                break
            h = h[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
            # No mark but at the ends: what the shorter sequence has after its first place is inside a word.
            whole = inside[:-1] | inside[1:] if n == 2 else clear[:-1] & inside[n - 2:-1]
        clear = np.ones(len(h), bool) if n < 3 else whole
        found.append(h[whole])
    h = np.concatenate(found) * np.uint32(0x9E3779B1)
    return (h >> np.uint32(32 - BITS)).astype(np.intp)


#: Whether a code point is a letter or a mark on one; those beyond the table count as letters.
LETTERS = np.array([chr(c).isalpha() or 0x300 <= c < 0x370 for c in range(0x3000)] + [True])


def has_letter(text: str | None) -> bool:
    return bool(text) and (text.isalpha() or any(map(str.isalpha, text)))


@dataclass
class LanguageModel:
    """Embeddings (buckets x dimensions) and softmax weights (dimensions x languages)."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        """Calibrated probability of each language, from the whole text."""
        total, n = np.zeros(self.embeddings.shape[1]), 0
        for at in range(0, len(text), STRETCH):
            ids = subwords(text[at:at + STRETCH])
            total += np.bincount(ids, minlength=BUCKETS).astype(np.float32) @ self.embeddings
            n += len(ids)
        return softmax(total / max(1, n) @ self.weights / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the prediction is accepted."""
        if not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0, False
        p = self.scores(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 11) -> LanguageModel:
    """Fit on windows of texts; the same rows always give the same model.

    Every fourth text is shortened to a few words, so that short texts are
    learned and calibrated as well.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = []
    for i, text in enumerate(texts):
        words = text.split()
        if i % 4 == 0 and words:
            k = int(rng.integers(1, 12))
            at = int(rng.integers(0, max(1, len(words) - k)))
            text = " ".join(words[at:at + k])
        if has_letter(text):
            ids, counts = np.unique(subwords(text), return_counts=True)
            rows.append((ids, (counts / counts.sum()).astype(np.float32), languages.index(labels[i])))
    order = rng.permutation(len(rows))
    held, learned = order[:len(rows) // 5], order[len(rows) // 5:]
    model = LanguageModel(languages, rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                          np.zeros((DIMENSIONS, len(languages)), np.float32))
    steps, done = max(1, EPOCHS * len(learned)), 0
    for _ in range(EPOCHS):
        for r in rng.permutation(learned):
            ids, share, label = rows[r]
            rate = np.float32(RATE * (1 - done / steps))
            hidden = share @ model.embeddings[ids]
            error = softmax(hidden @ model.weights)
            error[label] -= 1
            back = model.weights @ error
            model.weights -= rate * np.outer(hidden, error)
            # A sequence's own share is small; each counts alike, so frequent ones do not drown the rest.
            model.embeddings[ids] -= rate * back * np.sqrt(share)[:, None]
            done += 1
    if len(held):
        logits = np.array([rows[r][1] @ model.embeddings[rows[r][0]] @ model.weights for r in held])
        calibrate(model, logits, np.array([rows[r][2] for r in held]))
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray) -> None:
    """Temperature of least log loss; a threshold that all but :data:`REJECTED` of the right predictions reach."""
    at = np.arange(len(labels))
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[at, labels], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = softmax(logits / model.temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == labels]
    model.threshold = min(MIXED, float(np.quantile(right, REJECTED, method="lower"))) if len(right) else 0.0


def labelled_windows(docs: DataFrame, label: str, doc_id: str, text: str, per_language: int = DOCS_PER_LANGUAGE) -> list:
    """A bounded sample of ``(label, window)``, spread over the whole table by a hash of the id."""
    rows = docs.select(quoted(label).cast("string").alias("label"), quoted(doc_id).cast("string").alias("id"),
                       quoted(text).cast("string").alias("text")).where("label is not null and id is not null")
    counts = rows.groupBy("label").count().orderBy(F.desc("count"), "label").collect()
    if not counts:
        return []
    per_language = max(1, min(per_language, DOCS // len(counts)))
    draw = (F.xxhash64("id", F.lit(1)) % 1_000_000 + 1_000_000) / 2_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r.label, min(1.0, per_language / r["count"]))]), F.col("label"))
    start = F.pmod(F.xxhash64("id", F.lit(2)), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)).cast("int") + 1
    drawn = rows.where(draw < share).select("label", F.substring("text", start, F.lit(WINDOW)).alias("window"), draw.alias("at"))
    return sorted((r.label, r.window) for r in
                  drawn.where("window is not null").orderBy("at").limit(2 * per_language * len(counts)).collect())


def learn_languages(docs: DataFrame, label: str = "lang", doc_id: str = "doc_id", text: str = "text") -> LanguageModel:
    """A model of the labelled rows of ``docs``; without any, it rejects every text."""
    rows = labelled_windows(docs, label, doc_id, text)
    return train([r[1] for r in rows], [r[0] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
                       keep: tuple = ()) -> DataFrame:
    """Language of every document: ``doc_id`` and ``keep``, then ``lang_pred, score, accepted``.

    The whole text is scored.  A null text, or one without a letter, is ``und``
    with score 0 and not accepted; other texts always get a learned language, and
    ``accepted`` says whether the score reaches the calibrated threshold.  Equal
    scores go to the language first in the alphabet.  Repeated rows are kept.
    """

    def begin():
        return lambda texts: list(zip(*map(model.predict, texts))) if texts else [[], [], []]

    return map_texts(docs, [doc_id, *keep], text, "lang_pred string, score double, accepted boolean", begin)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns."""

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.predict(t)[2]).astype(bool)

    # Only the text goes through Python; the other columns stay where they are.
    return docs.where(accepted(quoted(text).cast("string")))
