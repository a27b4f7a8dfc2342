"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the job that
applies it to the tables of a data folder.  Intermediate tables go to the
shared folder named by ``spark.checkpoint.dir``.
"""
