"""tallystream: count keyed events from message topics and line files on Spark.

The package turns raw topic records (key and value bytes plus topic, partition,
offset and broker time) into per-key counts for each arrival interval, renders
them as metric lines, CSV, JSON records or batched JSON arrays, and delivers them
to topics, HTTP collectors, the console or partitioned files.  The same
operators serve tables (backfills) and Structured Streaming (live runs).

Layout:
    sources    readers for topic records, line files and job profiles
    functions  column expressions: payload decoding, time buckets, renderings
    operators  DataFrame -> DataFrame steps: decode, count, dedup, offsets,
               sketches, sessions, Thrift-JSON
    sinks      writers: topic, HTTP collector, console, partitioned archive,
               merged tables
    streaming  the micro-batch runner, checkpoints and stateful operators
    plans      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
