"""Corpus operators on small made-up documents, against brute-force versions and exact round trips."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingflow.llm import fingerprints, mixing, near_duplicates, packing, passages, quality_rules, tokens

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, size long, row string, seed string, bin string"


def made_up(spark, texts):
    """Documents with columns whose names the operators might use themselves."""
    rows = [(i, t, None if i % 5 == 4 else "xx", None if i % 7 == 6 else f"s{i % 3}", len(t or ""), "w", 7, "r", "s", "b")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 999)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, other = words(300, 1), words(200, 2)
    near = base[:100] + ["changed"] + base[101:]
    return [" ".join(base), None, "", " ".join(base), " ".join(near), "a b", "a b", " \n\t ", "same line\nsame line\nno", "é" * 30_000,
            " ".join(other), " ".join(words(60, 3) + base[:80] + words(40, 4)), "the " * 100, " ".join(words(12, 5) * 3),
            " ".join(other[:120] + words(5, 6) + other[120:]), "a  b   c \n\n d"]


def test_quality_measures(spark, texts):
    def brute(text):
        found = re.findall(WORD, text or "")
        windows = collections.Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        covered = {j for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        return len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered)

    docs = made_up(spark, texts)
    for r in quality_rules.build_ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == brute(texts[r.doc_id])
    kept = quality_rules.keep_accepted(docs, quality_rules.BASE)
    assert kept.dtypes == docs.dtypes
    assert {r.doc_id for r in kept.collect()} == {
        i for i, t in enumerate(texts) if brute(t)[0] >= 10 and 100 * brute(t)[3] <= 20 * brute(t)[0]}


def test_ablation_counts(spark, texts):
    ledger = quality_rules.build_ledger(made_up(spark, texts))
    bits = [r.failed_bits for r in ledger.collect()]
    for r in quality_rules.ablation(ledger).collect():
        policy = {p.version: p for p in (quality_rules.BASE, quality_rules.STRICT)}[r.policy]
        bit = quality_rules.Policy("one", (r.rule,)).mask
        hit = [b & policy.mask for b in bits]
        assert (r.documents, r.rejected_by_policy, r.rejected_by_rule, r.rejected_only_by_rule) == (
            len(bits), sum(h != 0 for h in hit), sum(h & bit != 0 for h in hit), sum(h == bit for h in hit))


def test_near_duplicate_classes_equal_brute_force(spark, texts):
    def runs(text):
        found = re.findall(WORD, text.lower())
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: runs(t or "") for i, t in enumerate(texts)}
    want = {i: min(j for j in sets if j == i or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in sets}
    docs = made_up(spark, texts)
    assert {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == want
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.dtypes == docs.dtypes and {r.doc_id for r in left.collect()} == set(want.values())


def test_near_copies_that_repeat_a_line_are_found(spark):
    rows = []
    for k in range(10):
        start, line = words(30, 600 + k), words(12, 700 + k)
        rows += [" ".join(start + line), " ".join(start + 60 * line)]
    found = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(made_up(spark, rows)).collect()}
    assert found == {i: i - i % 2 for i in range(20)}


def test_passages_are_found_and_cut(spark, texts):
    docs = made_up(spark, texts)
    found = {(r.id, r.source): r for r in passages.find_passages(docs).collect()}
    assert {(3, 0), (4, 0), (11, 0), (14, 10)} <= set(found)
    assert (found[11, 0].start, found[11, 0].end, found[11, 0].source_start) == (60, 140, 0)
    assert found[14, 10].identity == pytest.approx(200 / 205)
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert 3 not in left and left[0] == texts[0] and len(left[11].split()) == 100


@pytest.mark.parametrize("every", [6, 10, 15])
def test_passages_with_evenly_changed_words_are_found(spark, every):
    rows = []
    for k, n in enumerate((56, 80, 120, 200)):
        shared = words(n, 100 + k)
        changed = [f"changed{i}" if i % every == every - 1 and i < n - 1 else w for i, w in enumerate(shared)]
        rows += [" ".join(words(40, 200 + k) + shared + words(40, 300 + k)), " ".join(words(30, 400 + k) + changed + words(30, 500 + k))]
    found = {(r.id, r.source) for r in passages.find_passages(made_up(spark, rows)).collect()}
    assert found == {(1, 0), (3, 2), (5, 4), (7, 6)}


def test_passage_whose_parts_stood_apart_before_is_found(spark):
    one, two = words(30, 21), words(30, 22)
    rows = [one + words(20, 23), words(20, 24) + two, words(9, 25) + one[-12:] + two[:12],
            words(30, 26) + one + two + words(30, 27), words(10, 28) + one + two + words(10, 29)]
    found = [(r.id, r.start, r.end, r.source, r.source_start, r.source_end)
             for r in passages.find_passages(made_up(spark, [" ".join(r) for r in rows])).collect()]
    assert found == [(4, 10, 70, 3, 30, 90)]


def test_mix_meets_targets(spark, texts):
    docs = made_up(spark, [" ".join(words(5 + i % 40, i)) for i in range(300)])
    sizes = mixing.word_sizes(docs)
    taken = mixing.count_copies(sizes, mixing.mixing_plan(sizes)).collect()
    got = collections.Counter()
    for r in taken:
        got[r.source] += r.copies * r["size"]
        assert 0 <= r.copies <= 3
    targets = {r.source: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in taken))
    assert all(abs(got[s] - t) <= 20 for s, t in targets.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.dtypes == docs.dtypes
    assert collections.Counter(r.doc_id for r in mixed.collect()) == collections.Counter({r.doc_id: r.copies for r in taken if r.copies})


def test_mix_meets_targets_beside_a_dominant_document(spark):
    rows = []
    for s in range(12):  # in each source one document holds half of all words
        rows += [(100 * s + i, f"s{s:02}", 1000 if i == 0 else 20, 7919 * (100 * s + i)) for i in range(51)]
    sizes = (spark.createDataFrame(rows, "doc_id long, source string, size long, n long")
             .select("doc_id", "source", "size", F.xxhash64("n").alias("seed")))
    weight = F.when(F.col("source") < "s06", 1.0).otherwise(3.0)
    got, targets = collections.Counter(), {}
    for r in mixing.count_copies(sizes, mixing.mixing_plan(sizes, weight)).collect():
        got[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
    assert all(abs(got[s] - t) <= 20 for s, t in targets.items())


def test_mix_ends_when_repeated_rows_fit_only_apart(spark):
    rows = [(i // 2, "a", 60, i // 2) for i in range(6)] + [(9, "b", 200, 9)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, n long").withColumn("seed", F.xxhash64("n"))
    taken = mixing.count_copies(sizes, mixing.mixing_plan(sizes)).collect()
    got = collections.Counter()
    for r in taken:
        got[r.source] += r.copies * r["size"]
    assert len(taken) == 7 and all(abs(got[r.source] - r.target) <= 200 for r in taken)
    assert len({(r.doc_id, r.copies) for r in taken}) == 4


def test_longer_documents_are_taken_more_often_by_their_odds(spark):
    sizes = (spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").alias("source"),
                                      F.element_at(F.array(F.lit(10), F.lit(100), F.lit(1000)), (F.col("id") % 3 + 1).cast("int")).cast("long").alias("size"))
             .withColumn("seed", F.xxhash64("doc_id")))
    taken = mixing.count_copies(sizes, mixing.mixing_plan(sizes)).collect()
    for source in ("a", None):
        mine = [r for r in taken if r.source == source]
        copies = {n: np.mean([r.copies for r in mine if r["size"] == n]) for n in (10, 100, 1000)}
        expected = {n: mine[0].expected[int(np.log2(n))] for n in copies}
        assert expected[10] < expected[100] < expected[1000]
        assert sum(n * e for n, e in expected.items()) * 1000 == pytest.approx(mine[0].target)
        assert copies == pytest.approx(expected, abs=0.06)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_whole_text_encoding(tokenizer):
    encoder = tokens.Encoder(tokenizer)
    parts = [" ", "  ", "\n", "a", "The", "é", "\t", "1", "'s", ".", "<|endoftext|>", "\x1c", "\xa0", "字", "µ", "ß"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    plain = Tokenizer.from_file(tokenizer)
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(["a <|endoftext|>"])[0].endswith(np.uint32(50256).tobytes())
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    for n in range(len(ranks) + 1):
        assert tokens.unpack_ranks(*tokens.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_hold_all_ids_in_order(spark, texts, tokenizer, tmp_path):
    docs = made_up(spark, texts)
    tokens.write_token_files(tokens.encode_documents(docs, tokenizer), str(tmp_path / "out"))
    encoder, start = tokens.Encoder(tokenizer), 0
    for r in tokens.read_token_files(spark, str(tmp_path / "out")).orderBy("doc_id").collect():
        want = encoder.whole(texts[r.doc_id] or "") + b"\0\0\0\0"
        assert (r.start, bytes(r.ids)) == (start, want)
        start += len(want) // 4


def test_sequences_hold_every_piece(spark, texts, tokenizer):
    docs = made_up(spark, texts * 20).repartition(40)
    packed = packing.pack(packing.cut_documents(docs, tokenizer, 512, keep_ids=True), 512).cache()
    pieces = packed.collect()
    total = sum(r.length for r in pieces)
    rows = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert sum(map(len, rows.values())) == 4 * total and max(map(len, rows.values())) <= 4 * 512
    assert len(rows) <= 1.05 * total / 512 + 1
    for r in pieces:
        assert rows[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids) and zlib.crc32(r.ids) == r.ids_crc32


def test_fingerprint_likeness_equals_that_of_the_digests(spark, texts):
    def paragraphs(text):
        data = (text or "").encode()
        return set(fingerprints.digests(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[1].tolist())

    rows = [(i * len(texts) + j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    for r in fingerprints.compare_versions(docs, "a", {"b": "b"}).collect():
        a, b = map(paragraphs, rows[r.id][1:])
        assert r.near_b == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
        if (rows[r.id][1] or "") == (rows[r.id][2] or ""):
            assert r.fingerprint == r.b_fingerprint


def test_a_changed_paragraph_gives_exactly_its_digests():
    def digests(lines):
        data = "\n".join(lines).encode()
        return fingerprints.digests(np.frombuffer(data, np.uint8), np.array([0, len(data)]))

    old = [" ".join(words(2 + i % 9, i)) for i in range(200)]
    new = old[:70] + ["another paragraph here"] + old[71:]
    rows, keys, signs = fingerprints.differences(digests(old), digests(new), 1)
    assert dict(zip(keys.tolist(), signs.tolist())) == {int(digests(old[70:71])[1][0]): 1, int(digests(new[70:71])[1][0]): -1}
    moved = [f"{old[0]} {old[1].split()[0]}", " ".join(old[1].split()[1:]), *old[2:]]
    assert len(fingerprints.differences(digests(old), digests(moved), 1)[0]) == 4


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], SCHEMA)
    for step in (quality_rules.keep_accepted, near_duplicates.drop_near_duplicates, passages.drop_repeated_passages, mixing.mixed_documents):
        assert step(docs).isEmpty()
    assert packing.pack(packing.cut_documents(docs, tokenizer)).isEmpty()
