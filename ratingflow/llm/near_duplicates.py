"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Each distinct run of five words in a document arrives repeatedly, as a Poisson
process whose rate is its weight.  Every arrival falls into one of the
signature's registers, which keep their earliest arrival.  A run stops when
its next arrival is later than all registers, so most runs need one or two
draws.  Two signatures agree in a register with a probability that is the
probability Jaccard similarity of the weighted runs.

A text that repeats a run gets a second signature, in which all runs weigh the
same.  Without repeats both are equal, so two texts always meet by the
similarity of their plain sets too, which the exact comparison uses.

Documents that agree in all registers of a band become candidates.  Candidates
form groups, and within a group the exact Jaccard similarity of the sets of
runs decides.  Copies with the same words are reduced to one document before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.arrow_text import mix, shingles, text_pieces, word_hashes
from ratingflow.llm.components import components
from ratingflow.llm.tables import stored, texts_of
from ratingflow.sources.tables import load

WORDS = 5
THRESHOLD = 0.8
#: 24 bands of 5 registers miss a pair of similarity 0.8 once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Runs of words in a block, about; larger candidate groups are dealt into blocks.
BLOCK = 1_000_000
#: Documents of a large group that join all its blocks.
PIVOTS = 8


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, 52-bit hash, weight) of the distinct runs of words of each row; weight is 1 + ln(count)."""
    hashes, rows = word_hashes(data, offsets)
    runs, at = shingles(hashes, rows, WORDS)
    keys = np.sort((rows[at].astype(np.uint64) << np.uint64(52)) | (runs >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), 1 + np.log(counts)


def signatures(rows: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` rows: in each register, 32 bits of the run that arrived first."""
    earliest = np.full(n * REGISTERS, np.inf)
    winner = np.zeros(n * REGISTERS, np.uint32)
    active, now, drawn, step = np.arange(len(runs)), np.zeros(len(runs)), 0, 1
    while len(active):
        draw = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(runs[active][:, None] * np.uint64(0xD1342543DE82EF95) + draw)
        wait = -np.log((random >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights[active][:, None]
        times = now[:, None] + np.cumsum(wait, axis=1)
        cells = rows[active][:, None] * REGISTERS + ((random & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        flat, t = cells.ravel(), times.ravel()
        np.minimum.at(earliest, flat, t)
        won = np.flatnonzero(earliest[flat] == t)
        winner[flat[won]] = runs[active[won // step]].astype(np.uint32)
        latest = earliest.reshape(n, REGISTERS).max(axis=1)
        going = times[:, -1] < latest[rows[active]]
        active, now = active[going], times[going, -1]
        drawn, step = drawn + step, min(step * 2, 64)
    return winner.reshape(n, REGISTERS)


def band_hashes(rows: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """One hash for each band of the signatures of ``n`` rows."""
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    signature = signatures(rows, runs, weights, n).reshape(n, BANDS, ROWS)
    return mix((signature * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def text_bands(rows: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> pa.Array:
    """The bands of each row, and those of its plain set if the row repeats a run."""
    repeats = np.bincount(rows[weights > 1], minlength=n) > 0
    mine = repeats[rows]
    plain = band_hashes((np.cumsum(repeats) - 1)[rows[mine]], runs[mine], np.ones(mine.sum()), repeats.sum()) if mine.any() else np.zeros((0, BANDS), np.int64)
    owners = np.concatenate([np.arange(n), np.flatnonzero(repeats)])
    values = np.concatenate([band_hashes(rows, runs, weights, n), plain])[np.argsort(owners, kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(BANDS * (1 + repeats))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))


def describe(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``id``, ``n_words``, ``words_key`` (equal for texts with the same words, null without words), ``bands``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                n = end - first
                hashes, rows = word_hashes(data, offsets)
                counts = np.bincount(rows, minlength=n)
                place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                whole = np.zeros(n, np.uint64)
                np.add.at(whole, rows, mix(hashes + mix(place.astype(np.uint64))))
                yield pa.record_batch([
                    batch.column(0).slice(first, n), pa.array(counts), pa.array(whole.view(np.int64), mask=counts == 0),
                    text_bands(*weighted_shingles(data, offsets), n)],
                    names=["id", "n_words", "words_key", "bands"])

    return docs.select(key, text).where(F.col(key).isNotNull()).mapInArrow(run, "id long, n_words long, words_key long, bands array<long>")


def similar_pairs(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (a, b) that join all sets as their pairs with a Jaccard similarity of ``THRESHOLD`` would.

    A turn compares one set with all others at once.  The most typical sets
    come first, and a set that one of them has linked needs no turn yet.  Then
    every set outside the largest component takes its turn, so no link between
    two components is missed.
    """
    if not sets:
        return []
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    # For each member, the sets that have it.
    holders = owners[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes, minlength=len(values))
    firsts = np.cumsum(counts) - counts
    labels, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    links = []

    def turn(i: int) -> None:
        done[i] = True
        mine = codes[starts[i]:starts[i] + sizes[i]]
        n = counts[mine]
        shared = np.bincount(holders[np.repeat(firsts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        near = np.flatnonzero(shared >= THRESHOLD * (sizes + sizes[i] - shared) - 1e-9)
        for label in np.unique(labels[near]):
            if label != labels[i]:
                links.append((i, int(near[labels[near] == label][0])))
                labels[labels == label] = labels[i]

    typical = np.argsort(-np.add.reduceat(counts[codes], starts) / sizes, kind="stable").tolist()
    for i in typical:
        if np.count_nonzero(labels == labels[i]) == 1:
            turn(i)
    turned = True
    while turned:  # another component may have become the largest since a set was passed over
        turned = False
        for i in typical:
            if not done[i] and labels[i] != np.argmax(np.bincount(labels)):
                turn(i)
                turned = True
    return links


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    ids = group["id"].to_numpy()
    column = pa.array(group["text"], pa.large_string())
    sets = []
    for first, end, data, offsets in text_pieces(column):
        rows, runs, _ = weighted_shingles(data, offsets)
        sets += np.split(runs, np.searchsorted(rows, np.arange(1, end - first)))
    full = [i for i, s in enumerate(sets) if len(s)]
    ids, links = ids[full], similar_pairs([sets[i] for i in full])
    return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"]).astype("int64")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id`` and ``class_id``, the smallest id among the documents it is a near copy of, itself included.

    Documents are in one class if a chain of pairs with a similarity of at
    least 0.8 joins them.  A document without words is alone in its class.
    Rows that share an id count as one document.  Rows with a null id are left
    out.
    """
    described = stored(describe(docs, text, key), "near-described")
    # From here to the last step, the first document with the same words stands for all of them.
    firsts = stored(described.where("words_key IS NOT NULL").groupBy("words_key").agg(F.min("id").alias("first"), F.count("*").alias("n")), "near-firsts")
    distinct = described.join(firsts, ["words_key"]).where("id = first").select("id", F.explode("bands").alias("band"))
    buckets = distinct.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    candidates = components(distinct.join(buckets, "band").select(F.col("id").alias("a"), "b"))
    groups = stored(candidates.join(described.select(F.col("id").alias("node"), "n_words"), "node"), "near-groups")
    classes = components(compare_candidates(docs, groups, text, key).union(_same_id(described, firsts)))
    named = firsts.join(classes, F.col("first") == F.col("node"), "left").select("words_key", F.coalesce("component", "first").alias("class_id"))
    return (described.select("id", "words_key").join(named, "words_key", "left")
            .groupBy("id").agg(F.min(F.coalesce("class_id", "id")).alias("class_id")))


def _same_id(described: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links between the different texts of rows that share an id."""
    repeated = described.groupBy("id").agg(F.min("words_key").alias("low"), F.max("words_key").alias("high")).where("low < high")
    keys = described.join(repeated, "id").select("words_key", "low").distinct()
    return (keys.join(firsts, "words_key").join(firsts.select(F.col("words_key").alias("low"), F.col("first").alias("b")), "low")
            .select(F.col("first").alias("a"), "b"))


def compare_candidates(docs: DataFrame, groups: DataFrame, text: str, key: str) -> DataFrame:
    """Links between similar documents of each candidate group (``node``, ``component``, ``n_words``).

    A large group is dealt into blocks, each compared by itself; a few
    documents are in all of them and join what is alike.  Only documents that
    are still apart from their group's largest class then meet all its blocks.
    """
    pivots = F.array_distinct(F.array(*[F.min(F.struct(F.xxhash64("node", F.lit(i)), "node"))["node"] for i in range(PIVOTS)]))
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n_words") / BLOCK).cast("int").alias("n"), pivots.alias("pivots"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    every = F.sequence(F.lit(0), F.col("n") - 1)
    once = dealt.select("node", "component", F.lit(0).alias("guest"), F.explode(
        F.when(F.array_contains("pivots", F.col("node")), every).otherwise(F.array("block"))).alias("block"))
    links = stored(_compared(docs, once, text, key), "near-links")
    large = stored(dealt.where("n > 1").select("node", "component", "n", "block", "n_words"), "near-large")
    if large.isEmpty():
        return links
    classes = components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
    named = large.join(classes.select("node", F.col("component").alias("class")), "node", "left").withColumn("class", F.coalesce("class", "node"))
    largest = (named.groupBy("component", "class").agg(F.count("*").alias("members"))
               .groupBy("component").agg(F.max(F.struct("members", "class"))["class"].alias("largest")))
    apart = stored(named.join(largest, "component").where(F.col("class") != F.col("largest")), "near-apart")
    guests = apart.groupBy("component").agg(F.ceil(F.sum("n_words") / BLOCK).cast("int").alias("guests"))
    hosts = large.join(guests, "component").select("node", "component", F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("guest"), "block")
    visits = apart.join(guests, "component").select(
        "node", "component", F.pmod(F.xxhash64("node", F.lit("guest")), F.col("guests")).cast("int").alias("guest"), F.explode(every).alias("block"))
    return links.union(_compared(docs, hosts.union(visits).distinct(), text, key))


def _compared(docs: DataFrame, placed: DataFrame, text: str, key: str) -> DataFrame:
    return (placed.join(texts_of(docs, placed, text, key), "node").select(F.col("node").alias("id"), "component", "guest", "block", "text")
            .groupBy("component", "guest", "block").applyInPandas(_compare, "a long, b long"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller ``doc_id``.

    Rows with a null ``doc_id`` stay.
    """
    copies = near_duplicate_classes(docs).where("id != class_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(load(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
