"""Toxicity by compression distance.

One zstandard dictionary is trained on the wording of toxic documents, one on
that of ordinary documents.  A window of text that the toxic dictionary
compresses better than the ordinary one speaks for toxicity, also when the word
itself is new and only its stem is known.  The windows are single words: most
repeat, so each is compressed once per task.  The strongest windows of a text
and their share give its score; weights and thresholds are calibrated on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts, quoted

#: Labelled documents learned from per class, and the characters taken from each
#: at a random place; together they bound what reaches the trainer.
DOCS_PER_CLASS, WINDOW = 3000, 4000
#: Bytes of a dictionary.
DICTIONARY = 1 << 15
#: A stem belongs to toxic wording if it is so many times more frequent there than
#: expected, and so many standard deviations above that.
EXCESS, SIGNIFICANT = 4, 3
#: Words remembered by a task, and the longest part of one that is compressed at once.
REMEMBERED, LONGEST = 1_000_000, 40
#: Lower levels cut a short window into pieces too carelessly to compare it.
LEVEL = 19
WORD = re.compile(r"\w+")
#: From this score a document counts as toxic.
TOXIC = 0.3


class Codes(dict):
    """Four scattered bytes for each character, so that the compressor finds stems of any length and nothing else."""

    def __missing__(self, character: str) -> bytes:
        spread = (ord(character) + 1) * 0x9E3779B97F4A7C15 * 0xBF58476D1CE4E5B9 >> 29
        self[character] = code = (spread & 0xFFFFFFFF).to_bytes(4, "little")
        return code


CODES = Codes()


def wide(word: str) -> bytes:
    """A word with its ends marked, as codes."""
    return b"".join(map(CODES.__getitem__, f" {word} "))


class Distances(dict):
    """Bytes that each word takes less with the toxic dictionary than with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.sizes = []
        for content in (ordinary, toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            rules = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            self.sizes.append(zstandard.ZstdCompressor(dict_data=known, compression_params=rules).compress)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        ordinary, toxic = self.sizes
        parts = [wide(word[at:at + LONGEST]) for at in range(0, len(word), LONGEST)]
        self[word] = d = max(len(ordinary(p)) - len(toxic(p)) for p in parts)
        return d


@dataclass
class ToxicityModel:
    """Dictionaries of both wordings, the distance from which a window counts, and the weights of a text's features."""

    toxic: bytes = b""
    ordinary: bytes = b""
    least: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __post_init__(self):
        self.distances = Distances(self.toxic, self.ordinary) if self.toxic and self.ordinary else None

    def __reduce__(self):
        return ToxicityModel, (self.toxic, self.ordinary, self.least, self.weights)

    def features(self, text: str | None) -> np.ndarray:
        """A constant, the greatest distance, and number and share of the windows that count."""
        words = Counter(WORD.findall(text.lower())) if text and self.distances is not None else {}
        if not words:
            return np.array([1.0, 0, 0, 0])
        d = np.fromiter(map(self.distances.__getitem__, words), float, len(words))
        n = np.fromiter(words.values(), float, len(words))
        counted = n[d >= self.least].sum()
        return np.array([1.0, max(0.0, d.max()) / 10, np.log1p(counted), np.log1p(100 * counted / n.sum())])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def stems(texts: list[str]) -> Counter:
    """In how many surroundings (the words before and after) each beginning of a word occurs, whole words included.

    Copies of a text have the same surroundings, so they don't make its words look frequent.
    """
    places = set()
    for text in texts:
        words = WORD.findall(text.lower())
        places.update(zip(["", *words], words, [*words[1:], ""]))
    return Counter(w[:n] for _, w, _ in places for n in range(3, min(len(w), LONGEST) + 1))


def telling(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Stems that are significantly more frequent in toxic texts than ordinary wording explains."""
    bad, good = stems(toxic), stems(ordinary)
    rate = bad.total() / max(1, good.total())
    return {s for s, n in bad.items() if n - rate * good[s] >= SIGNIFICANT * np.sqrt(n + rate * rate * good[s]) and n >= EXCESS * rate * good[s]}


def dictionary(words: Counter) -> bytes:
    """The most frequent of these words, as many as fit; the best known ones are last, where references are shortest."""
    content, size = [], 0
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        content.append(wide(word[:LONGEST]))
        size += len(content[-1])
        if size > DICTIONARY:
            break
    return b"".join(reversed(content))


def trained(words: Counter) -> bytes:
    """A dictionary that zstandard trains on these words, each given as often as it occurs; the words themselves if they are too few."""
    samples = [wide(w[:LONGEST]) for w in sorted(words.elements())]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return dictionary(words)


def train(toxic: list[str], ordinary: list[str], odds: float = 1) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, thresholds and weights from the rest.

    ``odds`` says how much more likely a text is toxic than among the given ones.
    """
    learn, check = (lambda x: [t for i, t in enumerate(x) if i % 3]), (lambda x: x[::3])
    words = lambda texts: Counter(w for t in texts for w in set(WORD.findall(t.lower())))
    marks = telling(learn(toxic), learn(ordinary))
    said = words(learn(toxic))
    # The trainer drops rare words; those that tell most go to the end, where references are shortest.
    wording = Counter({w: n for w, n in said.items() if any(w[:k] in marks for k in range(3, len(w) + 1))})
    model = ToxicityModel(trained(said) + dictionary(wording), trained(words(learn(ordinary))))
    if model.distances is None or not check(toxic) or not check(ordinary):
        return ToxicityModel(weights=np.array([-3.0, 0, 0, 0]))
    labels = np.array([1.0] * len(check(toxic)) + [0.0] * len(check(ordinary)))
    texts = check(toxic) + check(ordinary)
    best = np.inf
    for least in range(2, 16):
        model.least = least
        x = np.array([model.features(t) for t in texts])
        weights, loss = fitted(x, labels)
        if loss < best:
            best, chosen = loss, (least, weights)
    chosen[1][0] += np.log(odds)
    return ToxicityModel(model.toxic, model.ordinary, *chosen)


def fitted(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights by Newton's method, and the log loss."""
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def labelled_windows(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, per_class: int) -> tuple[list, list]:
    """Windows of toxic and of ordinary documents: at most ``per_class`` each, spread over all labels by a hash of the id."""
    drawn = None
    for value in (1, 0):
        rows = labels.select(quoted(doc_id).alias("id"), quoted(label).alias("toxic")).where((F.col("toxic") == value) & F.col("id").isNotNull())
        rows = rows.distinct().orderBy(F.xxhash64("id", F.lit(3)), "id").limit(per_class)
        drawn = rows if drawn is None else drawn.union(rows)
    start = F.pmod(F.xxhash64("id", F.lit(4)), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)).cast("int") + 1
    own = docs.select(quoted(doc_id).alias("id"), quoted(text).cast("string").alias("text")).where("text is not null")
    found = own.join(F.broadcast(drawn), "id").select("id", "toxic", F.substring("text", start, F.lit(WINDOW)).alias("window")).distinct()
    rows = sorted(found.orderBy("id").limit(2 * per_class).collect())
    return [r.window for r in rows if r.toxic], [r.window for r in rows if not r.toxic]


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
                   per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """A model from the rows of ``labels`` (1: toxic, 0: ordinary); without both classes, all texts get one low score."""
    toxic, ordinary = labelled_windows(docs, labels, label, doc_id, text, per_class)
    counts = dict(labels.where(quoted(doc_id).isNotNull()).groupBy(quoted(label)).count().collect())
    drawn = lambda value: min(1, per_class / max(1, counts.get(value, 0)))
    return train(toxic, ordinary, drawn(0) / drawn(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = TOXIC, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every document: ``doc_id, score, predicted``.

    The whole text is scored, from 0 to 1; ``predicted`` is 1 from ``least`` on.
    A null text, or one without a word, gets the score of a text without any
    toxic window.  Repeated rows and null ids are kept.
    """

    def begin():
        def work(texts):
            scores = [model.score(t) for t in texts]
            return [scores, [int(s >= least) for s in scores]]

        return work

    return map_texts(docs, [doc_id], text, "score double, predicted int", begin)
