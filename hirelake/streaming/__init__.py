"""Structured Streaming jobs: landing export files and keeping tables current.

Raw export folders are read as file streams with the declared schemas.
Landing appends them through Spark's file sink, which records every file it
has written in the sink's own log and so lands each input file exactly once
across restarts.  The derived tables are kept by ``foreachBatch``: each
micro-batch is one incremental warehouse run whose number is the batch id, so
a batch Spark replays after a failure rewrites the same table versions.
"""
