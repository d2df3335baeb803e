"""cadence: layered (bronze, silver, gold) music-listening pipelines on Spark.

The package lands a raw track catalogue, listeners' saved-track snapshots, API pages and a
transaction topic; cleans, deduplicates, enriches and partitions them; publishes analytics
marts; and recommends unsaved tracks from each listener's taste. Everything is expressed with
the DataFrame API, Spark SQL functions, Structured Streaming and MLlib.

Layout:

* ``cadence.functions`` - column expressions (dates, periods, keys, list literals, JSON, vectors)
* ``cadence.sources`` / ``cadence.sinks`` - readers and writers (files, catalog, JDBC, pages)
* ``cadence.operators`` - DataFrame-to-DataFrame building blocks
* ``cadence.streaming`` - checkpointed streaming jobs
* ``cadence.plans`` - end-to-end jobs over a folder of tables, one per published result
"""

__version__ = "0.1.0"
