"""Near copies and repeated passages in made-up texts with large groups, repeated ids and very long words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ratingflow.llm import arrow_text, near_duplicates, passages

DOCS = "doc_id long, text string, spans string, span_id string, id long, row string"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 999)) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x", 7, "r") for i, t in enumerate(texts)], DOCS)


def near_copies(n, seed=1, length=80):
    """Copies of one text, each with one to four words changed, some of them alike."""
    rng, base = random.Random(seed), words(length, seed)
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(length)] = f"new{rng.randint(0, 9)}"
        out.append(" ".join(copy))
    return out


def runs(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_classes(texts):
    sets, label = [runs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return dict(enumerate(label))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 1500])
def test_large_groups_give_the_classes_of_all_pairs_in_any_row_order(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = near_copies(120) + [" ".join(words(70, 50 + i)) for i in range(20)]
    found = [{r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
             for docs in (table(spark, texts), table(spark, texts).repartition(7, "text"))]
    assert found[0] == found[1] == brute_classes(texts)


def test_rows_that_share_an_id_are_one_document(spark):
    one, two = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(1, one), (2, one), (2, two), (3, two), (3, "  "), (4, " "), (5, None), (5, one), (6, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1, 6: 6}


def test_long_texts_read_in_pieces_have_the_same_hashes(monkeypatch):
    rng = random.Random(4)
    text = "".join(rng.choice(["a", "B", "é", " ", "\n", "xyz" * 20]) for _ in range(3000)).encode()
    data = np.frombuffer(text, np.uint8)
    offsets = np.array([0, len(data)])
    whole = arrow_text.word_hashes(data, offsets)
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(arrow_text, "PIECE_BYTES", size)
        found = arrow_text.word_hashes(data, offsets)
        assert (found[0] == whole[0]).all() and (found[1] == whole[1]).all()


def test_copies_of_copies_do_not_multiply_passages(spark):
    texts = near_copies(60)
    found = passages.find_passages(table(spark, texts)).collect()
    assert {r.id for r in found} == set(range(1, 60)) and len(found) <= 65
    assert all(r.source < r.id for r in found)


def test_few_words_repeated_over_and_over_give_few_passages(spark):
    rng = random.Random(2)
    texts = [" ".join(words(20, i) + ["on", "and"] * rng.randint(60, 300)) for i in range(40)]
    found = passages.find_passages(table(spark, texts)).collect()
    assert {r.id for r in found} == set(range(1, 40)) and len(found) <= 160


def test_exact_passages_equal_those_of_a_brute_force_search(spark):
    rng, texts = random.Random(9), []
    for i in range(30):  # texts of their own words with stretches of earlier texts between them
        text = words(30, 1000 + i)
        for k in range(rng.randint(0, 3) if texts else 0):
            old = rng.choice(texts)
            at = rng.randrange(len(old))
            text += old[at:at + rng.choice([20, 55, 90])] + words(25, 2000 + 10 * i + k)
        texts.append(text)
    want, seen = {}, set()
    for i, text in enumerate(texts):
        windows = [tuple(text[j:j + 50]) for j in range(len(text) - 49)]
        want[i] = {p for j, w in enumerate(windows) if w in seen for p in range(j, j + 50)}
        seen |= set(windows)
    found = {i: set() for i in want}
    for r in passages.find_passages(table(spark, [" ".join(t) for t in texts])).collect():
        found[r.id] |= set(range(r.start, r.end))
    assert all(want[i] <= found[i] for i in want)
    assert sum(len(found[i] - want[i]) for i in want) <= 0.05 * sum(map(len, want.values()))


def test_columns_may_have_any_name(spark):
    docs = table(spark, near_copies(3))
    assert passages.drop_repeated_passages(docs).dtypes == docs.dtypes
    assert near_duplicates.drop_near_duplicates(docs).dtypes == docs.dtypes
