"""JSON array files and JSON-lines files: round trips, empty input, corrupt files."""

from __future__ import annotations

import json
import os
import tempfile

from ratingflow.sources.json_files import read_json_arrays, read_review_lines, write_json_arrays
from tests import feed_reference as ref

SCHEMA = "id STRING, text STRING, n BIGINT, x DOUBLE, nested STRUCT<a: STRING, b: BIGINT>"

ROWS = [
    ("1", 'brace } quote " newline \n tab \t é 😀 backslash \\', 3, 1.5, ("x", 1)),
    ("2", None, None, None, None),
    ("3", "  padded  ", 0, -0.1, (None, None)),
    ("4", "", 12345678901, 1e-7, ("}", 2)),
]


def _files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path)
                  if not f.startswith((".", "_")))


def test_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = tempfile.mkdtemp(prefix="arrays-") + "/out"
    write_json_arrays(df, out, shards=3)
    files = _files(out)
    assert 1 <= len(files) <= 3
    seen = []
    for f in files:
        with open(f, encoding="utf-8") as h:
            arr = json.load(h)
        assert isinstance(arr, list)
        seen += [o["id"] for o in arr]
        assert all("text" in o for o in arr)  # nulls are written, not left out
    assert sorted(seen) == ["1", "2", "3", "4"]
    rows, bad = read_json_arrays(spark, out, SCHEMA)
    assert bad.count() == 0
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        tuple(tuple(v) if isinstance(v, tuple) else v for v in r) for r in ROWS)


def test_zero_rows_write_one_empty_array(spark):
    out = tempfile.mkdtemp(prefix="arrays-") + "/empty"
    write_json_arrays(spark.createDataFrame([], SCHEMA), out, shards=4)
    files = _files(out)
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as h:
        assert json.load(h) == []


def test_corrupt_array_files_are_reported_whole(spark):
    out = tempfile.mkdtemp(prefix="arrays-")
    with open(os.path.join(out, "good.json"), "w") as h:
        h.write('[{"id": "a", "n": 1}, {"id": "b", "n": 2}]')
    with open(os.path.join(out, "trailing.json"), "w") as h:
        h.write('[{"id": "c", "n": 1},\n{"id": "d", "n": 2},\n]')  # made-up broken file
    with open(os.path.join(out, "cut.json"), "w") as h:
        h.write('[{"id": "e", "n": 1}, {"id": "f", "n"')  # made-up truncated file
    with open(os.path.join(out, "object.json"), "w") as h:
        h.write(' {"id": "g", "n": 1, "nested": {"a": "[x]", "b": 2}}')  # made-up object, not an array
    with open(os.path.join(out, "spaced.json"), "w") as h:
        h.write('\n  [ {"id": "h", "text": "[not a start]"} ]\n')
    rows, bad = read_json_arrays(spark, out, SCHEMA)
    assert sorted(r.id for r in rows.collect()) == ["a", "b", "h"]
    assert sorted(os.path.basename(r.file) for r in bad.collect()) == ["cut.json", "object.json", "trailing.json"]


def test_review_lines_are_numbered_per_file(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    os.makedirs(os.path.join(root, "day1"))
    # Made-up review lines, including a blank line, a repeat and a broken line.
    content = {
        "day1/a.jsonl": ['{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5}', "",
                         '{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5}',
                         '{"review_id": "r2", "stars": "4"},'],
        "b.jsonl": ['{"review_id": "r3", "text": "a}b", "stars": 2.0, "useful": 3}'],
    }
    for name, lines in content.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as h:
            h.write("".join(line + "\n" for line in lines))
    got = {(r.feed_file, r.line_no): r for r in read_review_lines(spark, root).collect()}
    want = {(name, i + 1): ref.parse(line) for name, lines in content.items() for i, line in enumerate(lines)}
    assert set(got) == set(want)
    for k, p in want.items():
        for f, v in p.items():
            assert getattr(got[k], f) == v, (k, f)


def test_repeated_field_names_and_numbers_before_a_line_end(spark):
    from ratingflow.api import parse_scores

    # made-up payloads
    payloads = spark.createDataFrame([('{"score":4,"m":"a","m":"b"}',), ('{"score":"4\\n"}',), ('{"score":"4"}',)], "payload string")
    got = {r["payload"]: r["score"] for r in parse_scores(payloads, "payload").collect()}
    assert got == {'{"score":4,"m":"a","m":"b"}': 4.0, '{"score":"4\\n"}': None, '{"score":"4"}': 4.0}


def test_content_after_the_first_array_is_reported(spark, tmp_path):
    # made-up files, all but one corrupt
    for name, text in (("good", '[{"a":1}]\n'), ("two", '[{"a":2}][{"a":3}]'), ("junk", '[{"a":4}] x'), ("object", '{"a":5}')):
        (tmp_path / f"{name}.json").write_text(text)
    rows, bad = read_json_arrays(spark, str(tmp_path), "a INT")
    assert [r["a"] for r in rows.collect()] == [1]
    assert sorted(r["file"].rsplit("/", 1)[1] for r in bad.collect()) == ["junk.json", "object.json", "two.json"]


def test_every_shard_of_a_short_table_is_an_array(spark, tmp_path):
    write_json_arrays(spark.range(1), str(tmp_path / "out"), 8)
    files = [p.read_text() for p in (tmp_path / "out").glob("part-*")]
    assert files and sum(len(json.loads(text)) for text in files) == 1


def test_files_stay_below_a_number_of_bytes(spark, tmp_path):
    # lengths vary, with some records over half the limit and one over all of it
    rows = [(i, "é" * (i % 40) + "x" * (600 if i % 50 == 7 else 1500 if i == 123 else 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "n long, text string").repartition(7)
    write_json_arrays(df, str(tmp_path / "sorted"), None, order_by="n", file_bytes=1000)
    write_json_arrays(df, str(tmp_path / "any"), None, file_bytes=1000)
    write_json_arrays(df, str(tmp_path / "one"), None)
    for name in ("sorted", "any", "one"):
        files = sorted((tmp_path / name).glob("part-*"))
        arrays = [json.loads(f.read_text("utf-8")) for f in files]
        assert all(arrays[1:])
        got = [(r["n"], r["text"]) for array in arrays for r in array]
        assert (got if name == "sorted" else sorted(got)) == rows
        if name == "one":
            assert len(files) == 1
        else:
            assert all(f.stat().st_size <= 1000 or [r["n"] for r in a] == [123] for f, a in zip(files, arrays))
            assert len(files) <= 2.5 * sum(f.stat().st_size for f in files) / 1000
    write_json_arrays(df.limit(0), str(tmp_path / "none"), None)
    assert [f.read_text() for f in (tmp_path / "none").glob("part-*")] == ["[]\n"]
