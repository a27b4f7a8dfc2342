"""Language, toxicity and chat formatting on made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import chat, language, toxicity

# Invented words stand for two languages; "zorgat" is this test's invented insult.
ALPHA, BETA = "tha eri ono wen sti".split(), "kü dös gäl müx fjö".split()


def text(parts, n, seed, extra=()):
    rng = random.Random(seed)
    found = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n)] + list(extra)
    rng.shuffle(found)
    return " ".join(found)


def test_languages_of_held_out_texts(spark):
    rows = [(i, text((ALPHA, BETA)[i % 2], 5 + i % 90, i), ("alpha", "beta")[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000, None, "alpha"), (1001, "", None), (1002, "12 !?", "beta")], docs.schema)
    found = {r.doc_id: r for r in language.identify(docs.union(odd), docs.where("doc_id < 200"), ["doc_id"]).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in rows if i >= 200)
    assert right >= 98
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert {r.lang_pred for r in language.identify(docs, docs.limit(0), ["doc_id"]).collect()} == {"und"}


@pytest.fixture(scope="module")
def scored(spark):
    hidden = ["z0rgat", "zorrrgat", "z o r g a t", "z.o.r.g.a.t", "zoorgat", "zorg47", "a z o r g a t",
              "thaeri/onowen/ono_tha_wensti_erisi/sti-z0rg4t-tha/eriwen/ononon/wen"]
    rows = [(i, text(ALPHA, 40, i, ["a", "a"] + (["zorgat"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    rows += [(1000 + i, text(ALPHA, 30, i) + " " + word, 1) for i, word in enumerate(hidden)] + [(2000, None, 0), (2001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return rows, {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs.where("doc_id < 300"), ["doc_id"]).collect()}


def test_toxic_texts_and_disguised_words(scored):
    rows, scores = scored
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)


def test_long_runs_of_signs_are_read_in_linear_time():
    reader = toxicity.Reader(np.zeros((toxicity.CLASSES,) * 3), {})
    start = time.perf_counter()
    for text_ in (" ".join("0123456789" * 10_000), "a" + "." * 100_000 + "b", "1" * 100_000, "x" * 100_000):
        assert reader.read(text_) == {}
    assert time.perf_counter() - start < 60


def test_no_labels_means_not_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, labels, ["doc_id"]).collect())


def test_reply_trees(spark):
    # made-up chat turns, some written like the template's own marks
    rows = [(1, "a", None, "user", "q|>x", 0.0), (1, "b", "a", "assistant", "<|end|>\n\\<|", 1.0), (1, "c", "a", "assistant", "best", 5.0),
            (1, "d", "c", "user", None, 5.0), (2, "x", "y", "user", "circle", 1.0), (2, "y", "x", "user", "circle", 2.0),
            (3, "o", "missing", "a|>\\", "t", None)] + [(4, f"{i:03}", f"{i - 1:03}" if i else None, "assistant", str(i), 1.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "conv_id long, node string, parent string, role string, text string, score double")

    def read(branches):
        done = chat.format_conversations(messages, branches).select(
            "conv_id", "leaf", chat.read_turns(F.col("text")).alias("turns"), chat.learned_text(F.col("segments")).alias("loss"))
        return {(r.conv_id, r.leaf): ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}

    best = read(1)
    assert set(best) == {(1, "d"), (3, "o"), (4, "069")}
    assert best[1, "d"] == ([("user", "q|>x"), ("assistant", "best"), ("user", "")], "best")
    assert best[4, "069"][1] == "".join(map(str, range(70)))
    both = read(2)
    assert both[1, "b"] == ([("user", "q|>x"), ("assistant", "<|end|>\n\\<|")], "<|end|>\n\\<|")
    assert both[3, "o"][0] == [("a|>\\", "t")]
