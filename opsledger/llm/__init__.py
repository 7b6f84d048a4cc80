"""Preparation of text corpora for model training, as Spark jobs.

Each module holds one operator over DataFrames, and the job that applies it to
a whole table: token counting and encoding, quality rules and scores,
toxicity scores, near-duplicate and repeated-passage removal, collapsing of
periodic runs, licence detection, source mixing, chat formatting, exact vector
search and whitening.
"""
