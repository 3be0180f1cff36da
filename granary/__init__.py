"""granary: composable Spark DataFrame operators for text statistics, rating
leaderboards, sentiment classifiers, topic models, market-basket mining,
route-graph analytics, streaming sentence sentiment and compressed-file ingest.

Layout:

- ``granary.functions``: ``Column -> Column`` expressions (tokenizers, scores,
  renderers).  They run inside the JVM and work on batch and streaming frames.
- ``granary.operators``: ``DataFrame -> DataFrame`` operators that know nothing
  about where their input comes from.
- ``granary.sources``: readers and writers (text, CSV, compressed files, ZIP
  archives).
- ``granary.streaming``: Structured Streaming sources and publishers.
- ``granary.plans``: end-to-end jobs bound to the project's tables; each takes
  ``(spark, base_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
