"""Toxicity scores that see through disguised words.

Writers hide words by swapping letters for digits and signs, spacing letters
out or repeating them.  Each such token is a noisy reading of a word: its
characters span a lattice of possible letters, and a Viterbi search takes the
path that a character model of the whole corpus finds likeliest.  Texts are
scored by their restored words.

The words that mark toxic documents come from labels: those whose document
frequency differs between toxic and other documents far beyond chance.  A
document's score grows with its strongest marks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.arrow_text import text_pieces
from ratingflow.llm.tables import stored
from ratingflow.sources.tables import load

#: Labelled documents of each class that the marks are learned from, at most.
LEARNED_DOCUMENTS = 10_000
#: Log-likelihood ratio from which a word's frequencies differ beyond chance.  Few words of the bounded sample reach it.
LEAST_RATIO = 15.0
#: Marks that count for a document.
STRONGEST = 3
REMEMBERED_TOKENS = 500_000

#: Letters that a digit or sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}

#: Character classes of the model: 0 between words, 1 to 26 for a to z, 27 for any other letter.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[192:] = 27
_CLASS[128:192] = -1  # later bytes of a character


def count_trigrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``code`` and ``n`` of every sequence of three character classes, over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                c = _CLASS[data]
                c = c[c >= 0]
                c = np.concatenate([[0, 0], c[(c > 0) | (np.roll(c, 1) > 0)], [0, 0]])
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["code", "n"])

    return docs.select(text).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of a class after two others, smoothed by shorter contexts."""
    counts = np.zeros(CLASSES**3)
    for row in count_trigrams(docs, text).collect():  # at most CLASSES ** 3 rows
        counts[row["code"]] = row["n"]
    three = counts.reshape(CLASSES, CLASSES, CLASSES)
    one = (three.sum(axis=(0, 1)) + 1) / (three.sum() + CLASSES)
    two = (three.sum(axis=0) + 5 * one) / (three.sum(axis=(0, 2))[:, None] + 5)
    return np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5))


def _letter_class(c: str) -> int:
    return 0 if c == " " else ord(c) - 96 if "a" <= c <= "z" else 27


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised token, in lower case.

    A space in the token may part two words or stand between letters of one.
    """
    states = {(0, 0): (0.0, "")}
    for i, char in enumerate(token):
        if char.isalpha():
            options = [(char, 0.0)]
            if i and token[i - 1] == char:
                # Words rarely double a letter and never triple it.
                options.append(("", 0.2 if token[i - 2:i] == char * 2 or token[i + 1:i + 2] == char else 3.0))
        elif char == " ":
            options = [("", 0.0), (" ", 0.0)]
        else:
            options = [(c, 1.0) for c in LOOKALIKES.get(char, "")]
            options.append(("", 9.0 if options else 0.5))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in states.items():
            for letter, cost in options:
                if letter:
                    c = _letter_class(letter)
                    state, value = (b, c), (score - cost + model[a, b, c], word + letter)
                else:
                    state, value = (a, b), (score - cost, word)
                if state not in after or value > after[state]:
                    after[state] = value
        states = after
    return max((score + model[a, b, 0], word) for (a, b), (score, word) in states.items())[1]


_EDGES = re.compile(r"^[^\w@$]+|(?<![^\w@$])[^\w@$]+$|([@$])\1\1+$")
_WORDS = re.compile(r"[^\W\d_]+")
#: Signs between letters, a look-alike beside a letter, or a doubled letter.
_DISGUISED = re.compile(r"[^\W\d_][^\w\s]*[*._-]+[^\w\s]*[^\W\d_]|[^\W\d_][^\w\s]*[\d@$!|+(]|[\d@$!|+(][^\w\s]*[^\W\d_]|([^\W\d_])\1")
_SPACED = re.compile(r"(?<!\S)(?:\w\s){2,}\w(?!\w)")
#: Longer tokens are read in windows of so many characters, each of which starts in the middle of the one before.
WINDOW = 80
#: What stands between the words of a long token, and what a window needs to be worth restoring.
_BREAKS = re.compile(r"[^\w@$!|+(]+|_+")
_WORTH = re.compile(r"[^\W\d_][\d@$!|+(]|[\d@$!|+(][^\W\d_]| [^\W\d_] |([^\W\d_])\1")


def restore_windows(token: str, model: np.ndarray) -> Iterator[str]:
    """The likeliest words in a long token.

    Words at the edges of a window may be cut, so they are left to the next
    one; every word of up to 36 characters lies inside some window.
    """
    token = _BREAKS.sub(" ", token)
    for start in range(0, max(1, len(token) - WINDOW // 2), WINDOW // 2):
        part = token[start:start + WINDOW]
        if _WORTH.search(part):
            words = restore(part, model).split()
            yield from words[start > 0:len(words) - (start + WINDOW < len(token))]


class Reader(dict):
    """The marks in each distinct token, found once: token -> tuple of (word, weight)."""

    def __init__(self, model: np.ndarray, marks: dict[str, float] | None):
        super().__init__()
        self.model, self.marks = model, marks

    def __missing__(self, token: str) -> tuple:
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        words = _WORDS.findall(token)
        bare = _EDGES.sub("", token)
        if len(bare) > WINDOW // 2:
            words.extend(restore_windows(bare, self.model))
        elif " " in token:
            words = restore(token, self.model).split()
        elif _DISGUISED.search(bare):
            words.append(restore(bare, self.model))
        if self.marks is None:
            found = tuple((w, 0.0) for w in words)
        else:
            found = tuple((w, self.marks[w]) for w in words if w in self.marks)
        self[token] = found
        return found

    def read(self, text: str) -> dict[str, float]:
        """The distinct marks of a text (or all its words, without marks) with their weights."""
        text = text.lower()
        tokens = set(text.split())
        for letters in _SPACED.findall(text):
            tokens.update((re.sub(r"\s", "", letters), re.sub(r"\s", " ", letters)))
        return dict(pair for token in tokens for pair in self[token])


def _strength(weights: dict[str, float]) -> float:
    return sum(sorted(weights.values(), reverse=True)[:STRONGEST])


def learn_marks(labelled: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of the words that mark toxic texts, and the strength from which a text is toxic.

    ``labelled`` holds ``text`` and ``toxic``, a bounded number of rows.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model, None)
        for batch in batches:
            for text, toxic in zip(*[c.to_pylist() for c in batch.columns]):
                found = list(reader.read(text or "")) + [""]  # the empty word counts documents
                yield pa.record_batch([pa.array(found), pa.array([toxic] * len(found), pa.int32())], names=["word", "toxic"])

    counts = (labelled.select("text", "toxic").mapInArrow(words, "word string, toxic int").groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    total = counts.where("word = ''").first()
    if total is None or not total["t"] or not total["c"]:
        return {}, 1.0
    nt, nc = float(total["t"]), float(total["c"])
    share = (F.col("t") + F.col("c")) / (nt + nc)

    def part(seen: F.Column, expected: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (part(F.col("t"), share * nt) + part(F.col("c"), share * nc)
                 + part(nt - F.col("t"), (1 - share) * nt) + part(nc - F.col("c"), (1 - share) * nc))
    weight = F.log(((F.col("t") + 0.5) / (nt + 1)) / ((F.col("c") + 0.5) / (nc + 1)))
    rows = (counts.where("word != ''").select("word", weight.alias("weight"), ratio.alias("ratio"))
            .where((F.col("weight") > 0) & (F.col("ratio") > LEAST_RATIO)).collect())
    marks = {r["word"]: r["weight"] for r in rows}
    scored = strengths(labelled, model, marks, ["toxic"]).collect()
    return marks, best_cut(np.array([r["strength"] for r in scored]), np.array([r["toxic"] for r in scored]))


def best_cut(strength: np.ndarray, toxic: np.ndarray) -> float:
    """The strength that parts toxic from other texts with the best F1, halfway to the next lower one."""
    values = np.unique(strength)
    tp = np.array([toxic[strength >= v].sum() for v in values])
    fp = np.array([(1 - toxic)[strength >= v].sum() for v in values])
    best = int(np.argmax(np.where(values > 0, 2 * tp / (tp + fp + toxic.sum()), -1)))
    return float((values[best] + (values[best - 1] if best else 0.0)) / 2) or 1.0


def strengths(docs: DataFrame, model: np.ndarray, marks: dict[str, float], keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``strength``, the sum of each text's strongest marks."""
    shared = docs.sparkSession.sparkContext.broadcast((model, marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(*shared.value)
        for batch in batches:
            found = [_strength(reader.read(t.as_py() or "")) for t in batch.column(len(keep))]
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(found, pa.float64())], names=[*keep, "strength"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*[F.col(f"`{c}`") for c in keep], text).mapInArrow(run, ", ".join([*fields, "strength double"]))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of up to ``LEARNED_DOCUMENTS`` documents per class, the same ones in every run."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    picked = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(LEARNED_DOCUMENTS) for c in (0, 1)]
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic"),
                  "toxic-sample")


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1, of every text; 0.5 or more means toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` for documents to learn from.  A
    null or empty text has no marks and a score near 0.  Without labels of
    both classes no text is toxic.
    """
    model = character_model(docs)
    marks, cut = learn_marks(labelled_sample(docs, labels), model)
    return (strengths(docs, model, marks, keep)
            .withColumn("score", 1 / (1 + F.exp(F.lit(4 / cut) * (cut - F.col("strength"))))).drop("strength"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a hash of doc_id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = load(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(load(spark, data_dir, "documents"), labels, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
