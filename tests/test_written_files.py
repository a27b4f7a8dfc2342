"""Files written by the publishing jobs parse with a standard JSON parser and keep their order."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from ratingflow.plans import publish
from tests.conftest import data_dir


def _data_files(folder):
    return sorted(f for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)
                  if not f.endswith(".crc"))


def test_user_cards_read_in_file_order_come_in_position_order(spark):
    out = tempfile.mkdtemp(prefix="cards-") + "/u"
    rows = publish.publish_user_cards(spark, data_dir("sf0.01"), shards=4, out=out)
    records = []
    for f in _data_files(out + "/json"):
        with open(f, encoding="utf-8") as h:
            arr = json.load(h)
        assert isinstance(arr, list)
        records += arr
    assert [r["position"] for r in records] == list(range(rows.count()))
    assert len({r["user_id"] for r in records}) == len(records)


def test_rating_splits_are_json_lines_by_folder(spark):
    out = tempfile.mkdtemp(prefix="splits-") + "/s"
    rows = publish.export_rating_splits(spark, data_dir("odd"), out=out)
    seen = {}
    for split in ("train", "test"):
        for f in _data_files(f"{out}/split={split}"):
            with open(f, encoding="utf-8") as h:
                for line in h:
                    obj = json.loads(line)
                    assert set(obj) == {"user_id", "business_id", "stars", "review_date"}
                    seen[(obj["user_id"], obj["business_id"])] = split
    assert len(seen) == rows.count()
    assert all(seen[(r.user_id, r.business_id)] == r.split for r in rows.collect())


def test_score_pages_one_record_per_line(spark):
    out = tempfile.mkdtemp(prefix="pages-") + "/p"
    rows = publish.render_score_pages(spark, data_dir("odd"), out=out)
    ids = []
    for f in _data_files(out + "/json"):
        with open(f, encoding="utf-8") as h:
            ids += [json.loads(line)["payload_id"] for line in h]
    assert sorted(ids) == sorted(r.payload_id for r in rows.collect())
