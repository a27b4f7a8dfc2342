"""The command line lists every job and runs one."""

from __future__ import annotations

from ratingflow.plans.catalogue import jobs


def test_job_list_covers_the_registered_jobs():
    names = set(jobs())
    for expected in ("build_ratings", "predict_item_cf", "compare_models", "stream_score_requests",
                     "write_json_arrays", "validate_reviews", "tune_item_cf", "business_rating_trend"):
        assert expected in names
    assert "artifacts" not in names


def test_runs_one_job(tmp_path):
    import os
    import subprocess
    import sys

    from tests.conftest import data_dir
    out = tmp_path / "bands"
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    subprocess.run([sys.executable, "-m", "ratingflow", "score_bands", data_dir("sf0.001"), "--out", str(out),
                    "--master", "local[2]"], check=True, env=env, capture_output=True, timeout=600)
    assert any(p.name.startswith("part-") for p in out.iterdir())
