"""fieldstone: Spark-native analytics over event, web-session, commerce and monitoring data.

Layout:

* ``functions``  - column expressions (pure ``pyspark.sql.Column`` builders).
* ``sources``    - readers and writers: parquet tables, JSON / CSV / SequenceFile loaders, file scans.
* ``operators``  - reusable DataFrame-to-DataFrame building blocks (dedup, explores, constraints,
  rates and runs, models, snapshots, batch inference).
* ``plans``      - complete analyses per domain, each ``f(spark, tables_dir) -> DataFrame``.
* ``streaming``  - Structured Streaming forms of the monitoring jobs.
"""

from fieldstone.session import build_session, checkpoint_dir, store_root

__all__ = ["build_session", "checkpoint_dir", "store_root"]
