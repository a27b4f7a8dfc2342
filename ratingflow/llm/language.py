"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards and gives every byte position
a probability per language.  A document's probabilities are the mean over its
letters.  It is trained in numpy, by backpropagation through time, on windows
from a bounded sample of labelled documents.

Long texts are read in segments side by side.  A segment also reads some bytes
before and after it, so its own positions see their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.arrow_text import text_pieces
from ratingflow.sources.tables import load

UNITS = 4
#: Training windows per language, and bytes in each.
SAMPLE_WINDOWS, WINDOW_BYTES = 1_500, 80
STEPS, BATCH, RATE = 300, 128, 0.02
#: Bytes per segment, and bytes read around it.
SEGMENT, AROUND = 240, 16
UNKNOWN = "und"

_LETTER = np.zeros(256, np.float32)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


def _gates(inputs: np.ndarray, h: np.ndarray, p: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """One step: keep gate, reset gate, recurrent part of the candidate, candidate."""
    g = inputs[:, :2 * UNITS] + h @ p["U"]
    g = 0.5 * np.tanh(0.5 * g) + 0.5
    q = h @ p["Q"]
    return g[:, :UNITS], g[:, UNITS:], q, np.tanh(inputs[:, 2 * UNITS:] + g[:, UNITS:] * q)


def read(codes: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """States (time, unit, row) of one direction over byte codes (time, row).

    Units stand before rows and results go into arrays that exist already:
    most of the time goes into these few operations.
    """
    # A sigmoid is a tanh of half its argument.
    half = np.repeat(np.float32([0.5, 1.0]), [2 * UNITS, UNITS])
    inputs, recurrent = (p["W"] * half).T.copy(), (np.concatenate([p["U"], p["Q"]], axis=1) * half).T.copy()
    out = np.empty((len(codes), UNITS, codes.shape[1]), np.float32)
    h = np.zeros_like(out[0])
    x, r = np.empty((2, 3 * UNITS, codes.shape[1]), np.float32)
    gates, new = x[:2 * UNITS], x[2 * UNITS:]
    for t, row in enumerate(codes):
        np.take(inputs, row, axis=1, out=x, mode="clip")
        np.matmul(recurrent, h, out=r)
        gates += r[:2 * UNITS]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        r[2 * UNITS:] *= gates[UNITS:]
        new += r[2 * UNITS:]
        np.tanh(new, out=new)
        before, h = h, out[t]
        np.subtract(before, new, out=h)
        h *= gates[:UNITS]
        h += new
    return out


def _learn(codes: np.ndarray, p: dict[str, np.ndarray], states: np.ndarray, grad: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction, from those of its states, backwards through time."""
    out = {k: np.zeros_like(v) for k, v in p.items()}
    inputs = np.empty((*codes.shape, 3 * UNITS), np.float32)
    back = np.zeros_like(states[0])
    for t in range(len(codes) - 1, -1, -1):
        h = states[t - 1] if t else np.zeros_like(states[0])
        keep, reset, q, new = _gates(p["W"][codes[t]], h, p)
        d = grad[t] + back
        dn = d * (1 - keep) * (1 - new * new)
        dg = np.concatenate([d * (h - new) * keep * (1 - keep), dn * q * reset * (1 - reset)], axis=1)
        dq = dn * reset
        back = d * keep + dg @ p["U"].T + dq @ p["Q"].T
        out["U"] += h.T @ dg
        out["Q"] += h.T @ dq
        inputs[t] = np.concatenate([dg, dn], axis=1)
    flat = codes.ravel()
    for j in range(3 * UNITS):
        out["W"][:, j] = np.bincount(flat, weights=inputs[..., j].ravel(), minlength=256)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class Network:
    """Weights of both directions and of the output, and the languages they tell apart."""

    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    output: dict[str, np.ndarray]

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, row) at every position."""
        v = self.output["V"].T
        scores = np.matmul(v[:, :UNITS], read(codes, self.forward))
        scores += np.matmul(v[:, UNITS:], read(codes[::-1], self.backward)[::-1])
        scores += self.output["b"][:, None]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(texts: list[str], languages: list[str], seed: int = 3) -> Network:
    """Fit a network to short texts and their languages."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    raw = [t.encode()[:WINDOW_BYTES] for t in texts]
    codes = np.array([np.frombuffer(r.ljust(WINDOW_BYTES, b"\0"), np.uint8) for r in raw]).T

    def direction() -> dict[str, np.ndarray]:
        return {k: (random.normal(size=s) * 0.3).astype(np.float32)
                for k, s in (("W", (256, 3 * UNITS)), ("U", (UNITS, 2 * UNITS)), ("Q", (UNITS, UNITS)))}

    net = Network(names, direction(), direction(),
                  {"V": (random.normal(size=(2 * UNITS, len(names))) * 0.3).astype(np.float32), "b": np.zeros(len(names), np.float32)})
    parts = [net.forward, net.backward, net.output]
    mean, square = ([{k: np.zeros_like(v) for k, v in p.items()} for p in parts] for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(labels), BATCH)
        x, y = codes[:, chosen], labels[chosen]
        a, b = (read(c, p).transpose(0, 2, 1) for c, p in ((x, net.forward), (x[::-1], net.backward)))
        states = np.concatenate([a, b[::-1]], axis=2)
        error = _softmax(states @ net.output["V"] + net.output["b"])
        error[:, np.arange(BATCH), y] -= 1
        error *= (_LETTER[x] / max(_LETTER[x].sum(), 1))[..., None]
        back = error @ net.output["V"].T
        grads = [_learn(x, net.forward, a, back[..., :UNITS]), _learn(x[::-1], net.backward, b, back[::-1, :, UNITS:]),
                 {"V": np.einsum("tbi,tbj->ij", states, error), "b": error.sum(axis=(0, 1))}]
        for p, g, m, s in zip(parts, grads, mean, square):
            for k in p:
                m[k] += 0.1 * (g[k] - m[k])
                s[k] += 0.01 * (g[k] ** 2 - s[k])
                p[k] -= RATE * (1 - step / (STEPS + 1)) * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)
    return net


def pooled(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probabilities (row, language) over the letters of each row's text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // SEGMENT)
    rows = np.repeat(np.arange(len(sizes)), counts)
    if not len(rows):
        return np.zeros((len(sizes), len(net.languages)))
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + number * SEGMENT
    total, weight = np.zeros((len(rows), len(net.languages))), np.zeros(len(rows))
    for a in range(0, len(rows), 2048):  # bounds the memory for states
        own = rows[a:a + 2048]
        at = starts[a:a + 2048] + np.arange(-AROUND, SEGMENT + AROUND)[:, None]
        inside = (at >= offsets[own]) & (at < offsets[own + 1])
        codes = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
        found = net.positions(codes)[AROUND:-AROUND]
        letters = (_LETTER[codes] * inside)[AROUND:-AROUND]
        total[a:a + 2048] = np.einsum("tlb,tb->bl", found, letters)
        weight[a:a + 2048] = letters.sum(axis=0)
    sums = np.zeros((len(sizes), len(net.languages)))
    np.add.at(sums, rows, total)
    return sums / np.maximum(np.bincount(rows, weights=weight, minlength=len(sizes)), 1)[:, None]


def training_windows(labelled: DataFrame) -> DataFrame:
    """``lang`` and ``text``: one window, anywhere in its text, from up to ``SAMPLE_WINDOWS`` documents per language."""
    place = F.xxhash64("doc_id", "lang", F.lit("window"))
    room = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    windows = rows.select("lang", place.alias("place"), F.substring("text", (F.pmod(place, room) + 1).cast("int"), F.lit(WINDOW_BYTES)).alias("text"))
    order = Window.partitionBy("lang").orderBy("place")
    return windows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_WINDOWS).select("lang", "text")


def identify(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (its probability) for every text of ``docs``.

    ``labelled`` holds ``doc_id``, ``text`` and ``lang`` to learn from.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from.
    """
    sample = training_windows(labelled).orderBy("lang", "text").collect()  # bounded by SAMPLE_WINDOWS per language
    net = train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else Network([UNKNOWN], {}, {}, {})
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(len(keep))):
                if net.forward:
                    p = pooled(net, data, offsets)
                else:
                    p = np.zeros((end - first, 1))
                best = p.argmax(axis=1)
                yield pa.record_batch([*[c.slice(first, end - first) for c in batch.columns[:len(keep)]],
                                       pa.array([net.languages[i] for i in best]), pa.array(np.clip(p.max(axis=1), 0, 1)),
                                       batch.column(len(keep) + 1).slice(first, end - first)], names=[*keep, "lang_pred", "score", "letters"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select(*[F.col(f"`{c}`") for c in keep], "text", letters).mapInArrow(
        run, ", ".join([*fields, "lang_pred string, score double, letters boolean"]))
    return found.select(*keep, F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by a hash of doc_id, is never learned from."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify(docs, docs.where(~held_out), ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
