"""DataFrame-to-DataFrame building blocks of the pipelines.

* ``catalogue`` - cleaning, profiling, line-ups, periods, scaling
* ``library`` - snapshots, deduplication, set differences, listener counts
* ``marts`` - the joined library and its four marts
* ``features`` - API audio features, liked vectors, taste profiles
* ``kmeans`` - per-listener k-means (deterministic Lloyd rounds, MLlib)
* ``recommend`` - candidate scoring and exact per-listener top n
* ``transactions`` - strict decoding, deduplication, quarantine
* ``songs`` - insert-only song store
"""
