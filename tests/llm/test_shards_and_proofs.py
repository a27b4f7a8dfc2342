"""Shards, whitened embeddings and proofs on small made-up tables, against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import manifest, places, sharding, whitening

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, tree string, shard string, digest string"


def made_up(spark, n, seed=1):
    """Documents of which one source holds most, with nulls, repeated rows and columns that the operators might name themselves."""
    rng = random.Random(seed)
    rows = [(i, None if i % 11 == 3 else "xyz é\n"[:rng.randint(1, 6)] * rng.choice([0, 1, 1, 5, 40]), rng.choice([None, "aa", "bb"]),
             rng.choice([None, "", "s1", "é", *["hot"] * 6]), i, 1, "t", "s", "d") for i in range(n)]
    return spark.createDataFrame(rows + rows[5:8], SCHEMA)


def test_places_have_no_gaps(spark):
    rows = made_up(spark, 500).select(F.coalesce("source", F.lit("-")).alias("group"), "doc_id")
    by_group = {}
    for r in sorted(places.numbered(rows, "group", "doc_id").collect(), key=lambda r: r.place):
        by_group.setdefault(r.group, []).append(r)
    for found in by_group.values():
        assert [r.place for r in found] == list(range(len(found))) and {r.n for r in found} == {len(found)}
        assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 4, 1100])
def test_proofs_lead_to_the_root_that_all_rows_give(spark, n):
    docs = made_up(spark, n)
    leaves = docs.select("source", F.col("doc_id").alias("key"), manifest.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest"))
    by_source = {}
    for r in docs.collect():
        fields = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        by_source.setdefault(r.source, []).append((r.doc_id, sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])))
    subroots = {s: brute_root([d for _, d in sorted(rows)]) for s, rows in by_source.items()}
    root = brute_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    found = (manifest.prove(manifest.build_manifest(leaves))
             .withColumns({"folded": manifest.folded(F.col("digest"), F.col("siblings")), "wrong": manifest.folded(F.lit("x"), F.col("siblings"))}).collect())
    assert sorted((r.key, r.digest) for r in found) == sorted(x for rows in by_source.values() for x in rows)
    assert all(r.subroot == subroots[r.source] and r.root == r.folded == root != r.wrong for r in found)


def test_shards_are_even_whatever_the_metadata(spark):
    docs = made_up(spark, 900)
    for rows in (docs, docs.withColumns({"source": F.lit("one"), "lang": F.lit(None).cast("string"), "text": F.lit("the same text")})):
        shards = sharding.assign_shards(rows, shards=7).collect()
        assert sorted(r.doc_id for r in shards) == sorted(r.doc_id for r in docs.collect())
        sizes, slots = np.zeros(7), {}
        for r in shards:
            sizes[r.shard] += r["size"]
            slots.setdefault(r.shard, []).append((r.slot, r.doc_id))
        assert np.abs(sizes - sizes.mean()).max() <= max(r["size"] for r in shards)
        for found in slots.values():
            assert [slot for slot, _ in sorted(found)] == list(range(len(found))) and [i for _, i in sorted(found)] == sorted(i for _, i in found)


def test_shards_reach_their_target_and_are_written_whole(spark, tmp_path):
    docs = made_up(spark, 300)
    shards = sharding.assign_shards(docs, target_bytes=4000).cache()
    total = shards.agg(F.sum("size")).first()[0]
    assert shards.select("shard").distinct().count() == round(total / 4000)
    sharding.write_shards(docs, shards, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    want = sorted(map(str, docs.drop("shard").collect()))
    assert sorted(map(str, written.select(docs.drop("shard").columns).collect())) == want


def embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_whitening_equals_a_direct_decomposition(spark):
    random_ = np.random.default_rng(3)
    vectors = (random_.standard_normal((400, 12)) * np.linspace(0.05, 0.4, 12)).astype(np.float32).tolist()
    odd = [None, [], vectors[0][:-1] + [None], vectors[0][:-1] + [float("nan")], vectors[0][:-1] + [float("inf")], vectors[0][:5]]
    rows = whitening.whole_vectors(embeddings(spark, vectors + odd + vectors[:100] * 2), "vec_id", "embedding")
    fit = whitening.fit_whitening(rows, 8)
    x = np.floor(64 * np.array(vectors + vectors[:100] * 2, np.float32).astype(float)).astype(int) + 1_000_000
    off = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(off.T / len(x), bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert fit.n == 600 and np.allclose(fit.variances, values, rtol=1e-10)
    want = np.abs(off / len(x) @ directions / np.sqrt(values))
    found = sorted(whitening.whiten(rows, fit).collect(), key=lambda r: (r.id, r.component))
    assert np.allclose(np.abs([r.whitened for r in found]), want.ravel(), atol=1e-9)
    assert [r.deviation for r in found[::8]] == (off**2).sum(axis=1).tolist()
    assert whitening.identity_error(rows, fit) < 1e-10


def test_sums_of_many_tasks_equal_those_of_few(spark, monkeypatch):
    rows = whitening.whole_vectors(embeddings(spark, [[a / 4, a * a / 8, 1.0] for a in range(40)]), "vec_id", "embedding").repartition(5)
    few = whitening.summed(rows, lambda x: x.sum(axis=0), "long")
    monkeypatch.setattr(whitening, "TASKS_AT_ONCE", 2)
    assert few.tolist() == whitening.summed(rows, lambda x: x.sum(axis=0), "long").tolist()


def test_whitening_leaves_out_dimensions_that_do_not_vary(spark):
    vectors = [[a / 4, a / 4, 1.0, b / 2] for a in range(5) for b in range(3)] * 10
    rows = whitening.whole_vectors(embeddings(spark, vectors), "vec_id", "embedding")
    fit = whitening.fit_whitening(rows)
    assert len(fit.variances) == 2 and whitening.identity_error(rows, fit) < 1e-10
    same = whitening.whole_vectors(embeddings(spark, [[1.0, 2.0]] * 5), "vec_id", "embedding")
    assert whitening.whiten(same, whitening.fit_whitening(same)).isEmpty()


def test_empty_tables(spark):
    docs = made_up(spark, 9).where("false")
    leaves = docs.select("source", F.col("doc_id").alias("key"), "digest")
    assert manifest.prove(manifest.build_manifest(leaves)).isEmpty()
    assert sharding.assign_shards(docs, target_bytes=100).isEmpty() and sharding.assign_shards(docs, shards=5).isEmpty()
    rows = whitening.whole_vectors(embeddings(spark, []), "vec_id", "embedding")
    assert whitening.whiten(rows, whitening.fit_whitening(rows)).isEmpty()
