"""Boundary cases of the catalog, paging and score operators on rows built here."""

from __future__ import annotations

import pytest

from ratingflow.operators import catalog as C, scores as S

USERS = "user_id string, name string, member_since string, review_count bigint, average_stars double, useful bigint, image string"
BIZ = ("business_id string, name string, address string, city string, state string, categories string, "
       "review_count bigint, stars double, hours struct<Monday:string,Tuesday:string,Wednesday:string,"
       "Thursday:string,Friday:string,Saturday:string,Sunday:string>, image string")


def test_user_profile_defaults(spark):
    rows = [("u1", "", None, 0, 4.0, None, None), ("u2", " Zoë ", "2020-01-01", 7, 3.25, 0, "img/u2")]
    got = {r.user_id: r for r in C.user_profiles(spark.createDataFrame(rows, USERS)).collect()}
    assert (got["u1"].name, got["u1"].member_since, got["u1"].review_count, got["u1"].average_stars,
            got["u1"].useful, got["u1"].image) == ("N/A", "N/A", "N/A", "4", "0", C.DEFAULT_PLACEHOLDER)
    assert (got["u2"].name, got["u2"].review_count, got["u2"].average_stars, got["u2"].useful) == \
        (" Zoë ", "7", "3.25", "0")


def test_business_profile_defaults(spark):
    rows = [("b1", None, None, "X", "Y", None, 0, 0.0, None, ""),
            ("b2", "Cafe", "1 Main", "", None, "Bars, Cafes", 3, 4.5,
             (None, None, None, None, None, "9:0-17:0", None), "img")]
    got = {r.business_id: r for r in C.business_profiles(spark.createDataFrame(rows, BIZ)).collect()}
    assert (got["b1"].location, got["b1"].categories, got["b1"].saturday_hours, got["b1"].stars,
            got["b1"].review_count) == ("N/A,X,Y", "", "N/A", "N/A", "N/A")
    assert (got["b2"].location, got["b2"].saturday_hours, got["b2"].stars) == ("1 Main,N/A,N/A", "9:0-17:0", "4.5")


def test_prefix_is_literal(spark):
    ids = spark.createDataFrame([("_ab",), ("-x",), ("%y",), ("ab",), ("Ab",)], "user_id string")
    assert sorted(r.user_id for r in C.search_users(ids, "_").collect()) == ["_ab"]
    assert sorted(r.user_id for r in C.search_users(ids, "%").collect()) == ["%y"]
    assert sorted(r.user_id for r in C.search_users(ids, "a").collect()) == ["ab"]
    assert C.search_users(ids, "").count() == 5


@pytest.mark.parametrize("n,page,rows,more", [(0, 1, 0, None), (10, 1, 10, False), (11, 1, 10, True),
                                              (11, 2, 1, False), (11, 3, 0, None)])
def test_browse_pages(spark, n, page, rows, more):
    ids = spark.createDataFrame([(f"a{i:02d}",) for i in range(n)], "user_id string")
    got = C.browse_page(ids, "user_id", page, 10).collect()
    assert len(got) == rows
    assert [r.slot for r in got] == list(range(1, rows + 1))
    if rows:
        assert {r.has_more for r in got} == {more}


def test_page_below_one_is_an_error(spark):
    ids = spark.createDataFrame([("a",)], "user_id string")
    with pytest.raises(ValueError):
        C.browse_page(ids, "user_id", 0)


def test_paginate_partitions_ids(spark):
    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(23)], "user_id string")
    got = sorted(C.paginate(ids, "user_id", 10).collect(), key=lambda r: r.id)
    assert [(r.page, r.slot) for r in got] == [(1 + i // 10, 1 + i % 10) for i in range(23)]
    assert [r.has_more for r in got] == [i < 20 for i in range(23)]


def test_positions_are_dense_and_ordered(spark):
    ids = [f"{c}{i}" for c in "-0Aa_z" for i in range(7)]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string").repartition(5)
    got = sorted((r.position, r.user_id) for r in C.positions(df, "user_id", partitions=4).collect())
    assert got == list(enumerate(sorted(ids, key=lambda s: s.encode())))


def test_resolve_drops_impossible_picks(spark):
    up = spark.createDataFrame([(0, "u0"), (1, "u1")], "position long, user_id string")
    bp = spark.createDataFrame([(0, "b0")], "position long, business_id string")
    req = spark.createDataFrame([(1, 0, 0), (2, None, 0), (3, 2, 0), (4, -1, 0), (5, 1, 0), (6, 0, 0)],
                                "request_id long, user_index long, business_index long")
    got = sorted((r.request_id, r.user_id, r.business_id) for r in C.resolve_pairs(req, up, bp).collect())
    assert got == [(1, "u0", "b0"), (5, "u1", "b0"), (6, "u0", "b0")]


@pytest.mark.parametrize("payload,score", [('{"score":3.5}', 3.5), ('{"score":"3.5"}', 3.5), ("{}", None),
                                           ("x", None), ("", None), (None, None), ('{"score": "NaN"}', None),
                                           (' {"score" : 2.9 } ', 2.9), ('{"score": 4.2, "model": "h"}', 4.2),
                                           ('{"score": 3.5},', None), ('{"score": null}', None)])
def test_parse_scores(spark, payload, score):
    df = spark.createDataFrame([(1, payload)], "payload_id long, payload string")
    assert S.parse_scores(df).first().score == score


@pytest.mark.parametrize("score,pct,band,rating", [(1.62, 32, "low", 1.6), (1.625, 33, "medium", 1.7),
                                                   (3.27, 65, "medium", 3.3), (3.275, 66, "high", 3.3),
                                                   (5.0, 100, "high", 5.0), (-0.4, -8, "low", -0.4)])
def test_gauge(spark, score, pct, band, rating):
    df = spark.createDataFrame([(1, f'{{"score": {score}}}')], "payload_id long, payload string")
    r = S.score_bands(df).first()
    assert (r.pct, r.band) == (pct, band)
    assert abs(r.rating - rating) < 1e-9


def test_huge_score_does_not_fail(spark):
    df = spark.createDataFrame([(1, '{"score": 1e300}')], "payload_id long, payload string")
    r = S.score_bands(df).first()
    assert r.score == 1e300 and r.pct is None and r.band is None
