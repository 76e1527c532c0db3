"""tidemark: sentiment analytics over timestamped community posts, on Spark.

The package turns landed post dumps and collector feed lines into a typed posts
table, scores post text with a classifier and two lexicon methods, keeps an
append-only store of scoring runs, cleans and bucketizes that store into dense
time series, and computes the tables behind a sentiment dashboard.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions; I/O lives in :mod:`tidemark.sources` and composite jobs in
:mod:`tidemark.plans` and :mod:`tidemark.streaming`.
"""

__version__ = "0.1.0"
