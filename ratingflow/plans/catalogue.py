"""Every job of the package by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingflow.plans import (catalog, feed, insights, models, publish, quality, recommender, refresh, scores, suggestions,
                              tuning)
from ratingflow.streaming import jobs as streaming

MODULES = (recommender, catalog, scores, quality, feed, publish, models, tuning, refresh, insights, suggestions, streaming)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules that take (spark, data_dir)."""
    out = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != m.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_argcount < 2 or code.co_varnames[:2] != ("spark", "data_dir"):
                continue
            if str(getattr(fn, "__annotations__", {}).get("return")) != "DataFrame":
                continue
            out[name.removesuffix("_job")] = fn
    return out
