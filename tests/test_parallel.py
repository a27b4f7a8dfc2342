"""Independent jobs run side by side."""

from __future__ import annotations

import threading

from ratingflow.plans.parallel import side_by_side


def test_jobs_run_at_the_same_time_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=30)  # passes only while two jobs run

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert side_by_side(spark, [lambda: job(3), lambda: job(5)]) == [3, 5]
