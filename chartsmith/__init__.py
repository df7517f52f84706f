"""chartsmith: turn landed music-catalog API responses into validated chart snapshots with Spark.

The library is organised by layer:

* ``chartsmith.functions``  - Column -> Column helpers (text, time, keys, JSON).
* ``chartsmith.operators``  - generic DataFrame -> DataFrame operators (parsing, ordering,
  runs and sessions, quality gates, graph iterations, fuzzy joins, sketches).
* ``chartsmith.sources``    - table readers and the distributed API fetcher.
* ``chartsmith.sinks``      - partitioned Parquet targets, JDBC, CSV and clustered tables.
* ``chartsmith.plans``      - the domain jobs: snapshots, loads, chart analytics, catalog,
  search resolution, API monitoring, collaboration graphs and payload profiling.
* ``chartsmith.streaming``  - Structured Streaming ingestion and incremental rebuilds.
"""

__version__ = "0.1.0"
