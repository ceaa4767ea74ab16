"""stationflow: bike-share station analytics on Apache Spark.

The library turns landed station feeds into an idempotent station table,
archives the table's change stream into a Parquet lake of UTC day folders,
stages the lake incrementally and builds analytical marts over the staged
snapshots. Every transformation is a DataFrame -> DataFrame function built
from Spark column expressions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions``  column expressions (time handling, status rules, payload checks)
* ``sources``    readers and writers (tables, lake folders, feeds, sinks)
* ``operators``  reusable relational building blocks (sequences, latest rows,
  idempotent append, connected components)
* ``plans``      the jobs and marts, each a composition of operators
* ``streaming``  Structured Streaming jobs (capture, archive, live marts)
"""

__version__ = "0.1.0"
