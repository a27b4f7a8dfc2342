"""ratingflow: review analytics and rating prediction on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers and writers for the parquet tables and JSON files.
* ``functions`` -- reusable column expressions (clamping, display text, JSON fields).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- jobs that read the tables from a data folder and run operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
