"""Passages that repeat across documents, exactly or with small changes.

A passage is found from seeds: all runs of ``SEED_WORDS`` words.  In a passage
with a fifth of its words changed, some run of this length is always left.
Every seed is matched with its first occurrence in the corpus only.  A passage
that a third of all documents hold thus costs one match per seed and document,
never one per pair of documents.

The parts of a passage may have their first occurrences in different documents,
all too short there.  Every document that holds the passage then has the same
first occurrences in the same order.  Stretches of ``LEAST_WORDS`` words with
such mixed origins are seeds of their own, matched with their own first
occurrence, so an exact repeat is found wherever its parts stood before.

Matches between two documents are chained in order, with a cost for the gap
between successive ones; a Fenwick tree finds the best chain up to each match.
Each chain is then aligned word by word: its ends grow as long as four of five
words agree, and the longest common subsequence gives its identity.

There are about as many seeds as words, so they travel in buckets: one row
holds the seeds of many documents as plain bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.arrow_text import mix, shingles, text_pieces, word_hashes
from ratingflow.llm.tables import WORD, stored, texts_of
from ratingflow.sources.tables import load

SEED_WORDS = 4
#: A passage has this many words or more in both documents.
LEAST_WORDS = 50
#: Share of a passage's words that both texts have in the same order.
LEAST_IDENTITY = 0.8
#: Matches on one diagonal that start at most this many words apart are one segment.
NEAR = 18
#: Words from a chain's first match to the end of its last; shorter ones are chance.
LEAST_CHAIN = 12
#: Chain score lost per word that lies between two matches, on either side.
GAP_COST = 0.25
#: Score lost per changed word where a chain's end grows; an agreeing word gains 1.  Growth ends this far below its best score.
CHANGE_COST, GROWTH_DROP = 4, 12
#: Characters of text whose seeds share a bucket, about, and the fewest buckets.
BUCKET_CHARS, LEAST_BUCKETS = 8_000_000, 64


def deal(keys: np.ndarray, columns: list[np.ndarray], kinds: list[tuple[type, int]], buckets: int) -> pa.RecordBatch:
    """Rows of ``bucket`` and ``data``, the columns' values whose keys fall into the bucket.

    A kind says how many of a value's lower bytes are kept.  Bytes of the same
    rank stand together, which makes them easy to compress.
    """
    bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    ordered = [c[order].view(np.uint8).reshape(len(order), c.itemsize)[:, :kept] for c, (_, kept) in zip(columns, kinds)]
    data = [b"".join(c[a:b].T.tobytes() for c in ordered) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]
    return pa.record_batch([pa.array(bucket[cuts], pa.int32()), pa.array(data, pa.binary())], names=["bucket", "data"])


def undeal(data: list[bytes], kinds: list[tuple[type, int]]) -> list[np.ndarray]:
    """The columns of ``deal`` again, from all rows of a bucket."""
    width = sum(kept for _, kept in kinds)
    parts: list[list[np.ndarray]] = [[] for _ in kinds]
    for row in data:
        n, at = len(row) // width, 0
        for part, (kind, kept) in zip(parts, kinds):
            values = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
            values[:, :kept] = np.frombuffer(row, np.uint8, n * kept, at).reshape(kept, n).T
            part.append(values.view(kind).ravel())
            at += n * kept
    return [np.concatenate(p) for p in parts]


def per_bucket(dealt: DataFrame, kinds: list[tuple[type, int]], work: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``work`` makes of the columns of each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if bucket != now and held:
                    yield from work(*undeal(held, kinds))
                    held = []
                now = bucket
                held.append(data.as_py())
        if held:
            yield from work(*undeal(held, kinds))

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


DEALT = "bucket int, data binary"
#: Seeds are compared within their bucket, where 6 bytes tell them apart however many buckets there are.
SEED_KINDS = [(np.uint64, 6), (np.int64, 8), (np.int32, 4)]
MATCH_KINDS = [(np.int64, 8), (np.int32, 4), (np.int64, 8), (np.int32, 4)]


def find_seeds(docs: DataFrame, text: str, key: str, buckets: int) -> DataFrame:
    """Seeds with their document and the place of their first word, dealt by seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, _, data, offsets in text_pieces(batch.column(1)):
                hashes, rows = word_hashes(data, offsets)
                runs, at = shingles(hashes, rows, SEED_WORDS)
                if len(runs):
                    # In a few words said over and over the same runs come back; their number tells them apart.
                    order = np.argsort(mix(runs + rows[at].astype(np.uint64)), kind="stable")
                    far = (runs[order[1:]] != runs[order[:-1]]) | (rows[at[order[1:]]] != rows[at[order[:-1]]]) | (at[order[1:]] - at[order[:-1]] > NEAR)
                    new = np.concatenate([[True], far])
                    number = np.empty(len(runs), np.int64)
                    number[order] = np.arange(len(runs)) - np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
                    runs = np.where(number == 0, runs, mix(runs + number.astype(np.uint64)))
                    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                    yield deal(runs, [runs, ids[first + rows[at]], place[at].astype(np.int32)], SEED_KINDS, buckets)

    return docs.select(key, text).where(F.col(key).isNotNull()).mapInArrow(run, DEALT)


def match_seeds(seeds: DataFrame, buckets: int) -> DataFrame:
    """Every seed that two documents share: document, place, first document and place there, dealt by document."""
    def run(seed: np.ndarray, doc: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((at, doc, seed))
        seed, doc, at = seed[order], doc[order], at[order]
        new = np.concatenate([[True], seed[1:] != seed[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(seed)) - 1
        group = np.cumsum(new) - 1
        shared = np.flatnonzero((doc[first] != doc[last])[group])
        source = first[group[shared]]
        yield deal(doc[shared], [doc[shared], at[shared], doc[source], at[source]], MATCH_KINDS, buckets)

    return per_bucket(seeds, SEED_KINDS, run, DEALT)


class Fenwick:
    """Largest (score, match) among keys up to a given one."""

    def __init__(self, n: int):
        self.best = [(0.0, -1)] * (n + 1)

    def add(self, key: int, value: tuple[float, int]) -> None:
        key += 1
        while key < len(self.best):
            if value > self.best[key]:
                self.best[key] = value
            key += key & -key

    def upto(self, key: int) -> tuple[float, int]:
        out, key = (0.0, -1), key + 1
        while key > 0:
            out = max(out, self.best[key])
            key -= key & -key
        return out


def chains(x: np.ndarray, y: np.ndarray, length: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, end, source start, source end) of the best chains over matched segments sorted by ``x``.

    A segment follows another if it lies behind it in both texts.  Moving the
    gap cost into the scores (each holds its distance from the origin) turns
    the best predecessor into a maximum over a prefix of ``y``.
    """
    n = len(x)
    starts, ends = np.unique(y, return_inverse=True)
    reach = np.searchsorted(starts, y + length, "left").tolist()
    xs, ys, ls, rank = x.tolist(), y.tolist(), length.tolist(), ends.tolist()
    tree, score, before = Fenwick(len(starts) + 1), [0.0] * n, [-1] * n
    waiting = sorted(range(n), key=lambda i: xs[i] + ls[i])
    done = 0
    for i in range(n):
        while done < n and xs[waiting[done]] + ls[waiting[done]] <= xs[i]:
            j = waiting[done]
            tree.add(reach[j], (score[j] + GAP_COST * (xs[j] + ys[j] + 2 * ls[j]) + 1e9, j))
            done += 1
        best, j = tree.upto(rank[i])
        linked = best - 1e9 - GAP_COST * (xs[i] + ys[i])
        score[i] = ls[i] + max(0.0, linked if j >= 0 else 0.0)
        before[i] = j if j >= 0 and linked > 0 else -1
    used, out = [False] * n, []
    for i in sorted(range(n), key=lambda i: -score[i]):
        if used[i]:
            continue
        j = i
        while True:
            used[j] = True
            if before[j] < 0 or used[before[j]]:
                break
            j = before[j]
        out.append((xs[j], xs[i] + ls[i], ys[j], ys[i] + ls[i]))
    return out


def _segments(doc: np.ndarray, source: np.ndarray, x: np.ndarray, y: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Matches of ``words`` words near each other on one diagonal become one segment: (first match, length) of each."""
    order = np.lexsort((x, y - x, source, doc))
    doc, source, x, y = doc[order], source[order], x[order], y[order]
    new = np.ones(len(x), bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (y[1:] - x[1:] != y[:-1] - x[:-1])
               | (x[1:] - x[:-1] > NEAR))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(x)) - 1
    return doc[first], source[first], x[first], y[first], x[last] + words - x[first]


def mixed_stretches(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Hash, document and place of every stretch of ``LEAST_WORDS`` words whose seeds are all shared, but first stood apart."""
    order = np.lexsort((at, doc))
    doc, at, source, source_at = doc[order], at[order], source[order], source_at[order]
    n = LEAST_WORDS - SEED_WORDS + 1
    turns = np.cumsum(np.concatenate([[True], (source[1:] != source[:-1]) | (source_at[1:] - source_at[:-1] != 1)]))
    start = np.arange(max(0, len(doc) - n + 1))
    end = start + n - 1
    start = start[(doc[end] == doc[start]) & (at[end] - at[start] == n - 1) & (turns[end] != turns[start])]
    origin = mix(source.view(np.uint64) + mix(source_at.astype(np.uint64)))
    total = np.zeros(len(start), np.uint64)
    for j, factor in enumerate(mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        total += origin[start + j] * factor
    return [mix(total), doc[start], at[start]]


CHAIN = ["id", "source", "start", "end", "source_start", "source_end"]


def find_chains(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray, words: int) -> list[tuple[int, ...]]:
    """Chains (the columns ``CHAIN``) between different documents from matches of ``words`` words."""
    other = doc != source
    if not other.any():
        return []
    doc, source, x, y, length = _segments(doc[other], source[other], at[other].astype(np.int64), source_at[other].astype(np.int64), words)
    order = np.lexsort((y, x, source, doc))
    doc, source, x, y, length = (c[order] for c in (doc, source, x, y, length))
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])]))
    reach = np.maximum.reduceat(x + length, new) - x[new]
    far = reach >= LEAST_CHAIN
    return [(doc[a], source[a], *c) for a, b in zip(new[far], np.append(new[1:], len(x))[far])
            for c in (chains(x[a:b], y[a:b], length[a:b]) if b - a > 1 else [(x[a], x[a] + length[a], y[a], y[a] + length[a])])
            if c[1] - c[0] >= LEAST_CHAIN]


def chain_matches(matches: DataFrame, words: int, buckets: int) -> DataFrame:
    """Chains between documents from the result of ``match_seeds``.

    For matches of single seeds, rows with ``bucket`` and ``data`` instead of a
    chain hold the mixed stretches, dealt like seeds.
    """
    def run(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = find_chains(*columns, words)
        if found:
            yield pa.record_batch([*[pa.array(np.asarray(c, np.int64)) for c in zip(*found)], pa.nulls(len(found), pa.int32()),
                                   pa.nulls(len(found), pa.binary())], names=names)
        if words == SEED_WORDS:
            stretches = mixed_stretches(*columns)
            dealt = deal(stretches[0], stretches, SEED_KINDS, buckets)
            yield pa.record_batch([*[pa.nulls(dealt.num_rows, pa.int64())] * len(CHAIN), *dealt.columns], names=names)

    names = [*CHAIN, "bucket", "data"]
    return per_bucket(matches, MATCH_KINDS, run, ", ".join([*[f"`{c}` long" for c in CHAIN], DEALT]))


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``b``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two texts have in common from their start."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    first = int(differ.argmax()) if n else 0
    return first if n and differ[first] else n


def growth(a: np.ndarray, b: np.ndarray, credit: int | None = None) -> tuple[int, int]:
    """Words of each text, from its start, in which both go on alike over single changed, added or missing words.

    The end is where the score is best or, with ``credit``, the last place
    where the score has not used it up.
    """
    i = j = score = 0
    best = 0 if credit is None else -credit
    end = (0, 0)
    while score > best - GROWTH_DROP:
        n = agreeing(a[i:], b[j:])
        i, j, score = i + n, j + n, score + n
        if n and score >= best:
            best, end = score if credit is None else best, (i, j)
        if i >= len(a) or j >= len(b):
            break
        skip = max(((1, 1), (1, 0), (0, 1)), key=lambda s: agreeing(a[i + s[0]:i + s[0] + NEAR], b[j + s[1]:j + s[1] + NEAR]))
        i, j, score = i + skip[0], j + skip[1], score - CHANGE_COST
    return end


def align(a: np.ndarray, b: np.ndarray, start: int, end: int, other_start: int, other_end: int) -> tuple[int, int, int, int, float]:
    """The chain with its ends grown while the texts stay alike, and its identity.

    If that is too short for a passage, its ends also take in agreeing words
    behind changed ones, as far as its identity allows.
    """
    def identity() -> tuple[int, int]:
        x, y = a[start:end], b[other_start:other_end]
        same = len(x) if len(x) == len(y) and (x == y).all() else common_words(x.tolist(), y.tolist())
        return same, max(len(x), len(y))

    before, other_before = growth(a[:start][::-1], b[:other_start][::-1])
    after, other_after = growth(a[end:], b[other_end:])
    start, other_start, end, other_end = start - before, other_start - other_before, end + after, other_end + other_after
    for backward in (True, False):
        same, longest = identity()
        credit = same - CHANGE_COST * (longest - same)
        if min(end - start, other_end - other_start) < LEAST_WORDS and credit >= 0:
            if backward:
                more, other = growth(a[max(0, start - LEAST_WORDS):start][::-1], b[max(0, other_start - LEAST_WORDS):other_start][::-1], credit)
                start, other_start = start - more, other_start - other
            else:
                more, other = growth(a[end:end + LEAST_WORDS], b[other_end:other_end + LEAST_WORDS], credit)
                end, other_end = end + more, other_end + other
    same, longest = identity()
    return start, end, other_start, other_end, same / longest


def _word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, end, data, offsets in text_pieces(texts):
        hashes, rows = word_hashes(data, offsets)
        yield from np.split(hashes, np.searchsorted(rows, np.arange(1, end - first)))


def align_chains(found: DataFrame, docs: DataFrame, text: str, key: str) -> DataFrame:
    """Aligned passages of the chains that are long and alike enough.

    The source's words are fetched once per distinct stretch, with some words
    around it, so a source that very many documents repeat is read once.
    """
    around = LEAST_WORDS
    firsts = found.select(F.col("source").alias("node"), "source_start", "source_end").distinct()
    texts = texts_of(docs, found.select(F.col("id").alias("node")), text, key).withColumnRenamed("node", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w[max(0, a - around):b + around].tobytes()
                     for w, a, b in zip(_word_lists(batch.column(3)), batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.record_batch([*batch.columns[:3], pa.array(words, pa.binary())], names=stretch + ["words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, i, source, a, b, c, d, other in zip(_word_lists(batch.column(7)), *[c.to_pylist() for c in batch.columns[:7]]):
                skipped = max(0, c - around)
                a, b, c, d, same = align(words, np.frombuffer(other, np.uint64), a, b, c - skipped, d - skipped)
                if min(b - a, d - c) >= LEAST_WORDS and same >= LEAST_IDENTITY:
                    rows.append((i, int(a), int(b), source, int(c + skipped), int(d + skipped), float(same)))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)

    stretch = ["source", "source_start", "source_end"]
    names = ["id", "start", "end", "source", "source_start", "source_end", "identity"]
    sources = (firsts.join(texts_of(docs, firsts, text, key), "node").select(F.col("node").alias("source"), *stretch[1:], "text")
               .mapInArrow(cut, "source long, source_start long, source_end long, words binary"))
    return (found.join(sources, stretch).join(texts, "id").select("id", "source", "start", "end", "source_start", "source_end", "words", "text")
            .mapInArrow(compare, "id long, start long, `end` long, source long, source_start long, source_end long, identity double"))


def _inner() -> Column:
    """Whether another stretch of the same document holds this one whole; of equal stretches all but the first do."""
    before = Window.partitionBy("id").orderBy("start", F.desc("end"), "source", "source_start", "source_end")
    return F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("end"), F.lit(False))


def find_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages of ``LEAST_WORDS`` words or more that a document repeats from one with a smaller id.

    ``id``, ``start`` and ``end`` (words, from 0, end not included) say where
    the passage stands, ``source`` and its places where it came first, and
    ``identity`` how alike they are.  A passage within another one isn't
    reported, so copies of copies don't multiply rows.  Null and short texts have no passages; rows with a null id are left
    out, and rows that share an id are compared with other ids only.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, chars // BUCKET_CHARS)
    matches = match_seeds(find_seeds(docs, text, key, buckets), buckets)
    found = stored(chain_matches(matches, SEED_WORDS, buckets), "passage-chains")
    mixed = match_seeds(found.where("data IS NOT NULL").select("bucket", "data"), buckets)
    both = found.where("data IS NULL").select(CHAIN).union(chain_matches(mixed, LEAST_WORDS, buckets).select(CHAIN))
    ranked = stored(both.distinct().withColumn("inner", _inner()), "passage-all-chains")
    outer = stored(align_chains(ranked.where("NOT inner"), docs, text, key), "passages")
    # A chain within another one only counts where the other has led to no passage.
    spans = outer.select(F.col("id").alias("span_id"), F.col("start").alias("first"), F.col("end").alias("last")).distinct()
    rest = stored(ranked.where("inner").join(
        spans, (F.col("id") == F.col("span_id")) & (F.col("first") <= F.col("start")) & (F.col("end") <= F.col("last")), "left_anti"), "passage-rest")
    found = outer.union(align_chains(rest, docs, text, key)).distinct()
    return found.withColumn("inner", _inner()).where("NOT inner").drop("inner")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document has; ``n_chars`` follows the text.

    Documents without such a passage stay as they are, those with nothing
    left go.
    """
    spans = find_passages(docs).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        import re

        def cut(text: str, found: list) -> str:
            words = [m.span() for m in re.finditer(WORD, text)]
            out, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found):
                first, last = words[start][0], words[min(end, len(words)) - 1][1]
                out.append(text[at:max(at, first)])
                at = max(at, last)
            return "".join([*out, text[at:]])

        return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(spans, F.col("row.doc_id") == F.col("id"), "left")
    left = (joined.where("spans IS NOT NULL").withColumn("text", without("row.text", "spans"))
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return joined.where("spans IS NULL").select("row.*").unionByName(
        left.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    return find_passages(load(spark, data_dir, "documents")).withColumnsRenamed({"id": "doc_id", "source": "source_doc_id"})
