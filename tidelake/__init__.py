"""tidelake: data-lake ingestion, maintenance and monitoring jobs written as Spark DataFrame operators.

Subpackages:

* ``sources`` / ``sinks`` - reading and writing files, tables, databases, topics and object stores.
* ``functions`` - column-level helpers (name normalisation, payload codecs, hashing, text layout).
* ``operators`` - reusable DataFrame-to-DataFrame steps (bucketing, keyword search, metric
  evaluation, alert runs, heavy hitters, nested projections).
* ``maintenance`` - lake table history, compaction, vacuum and storage reports.
* ``streaming`` - checkpointed Structured Streaming jobs over topics and metric feeds.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, tables_dir)``; ``python -m tidelake``
  runs any of them.
"""

__version__ = "0.1.0"
