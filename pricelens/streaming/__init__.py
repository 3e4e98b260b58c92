"""Structured Streaming jobs: keep results current as price rows and files arrive.

Each job is a streaming query with a checkpoint folder (progress survives
stops and restarts) and a ``foreachBatch`` sink that merges the batch into a
parquet result table, rewriting only the partitions the batch touches.  Sinks
replace keys with the full aggregate values Spark keeps in its state store, so
replaying a batch after a failure changes nothing.
"""
