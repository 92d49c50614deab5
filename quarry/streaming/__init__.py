"""Structured Streaming jobs.

Each job is a streaming DataFrame plan plus a ``foreachBatch`` sink that is
safe to replay: after a failure Spark re-runs the last micro-batch with the
same batch id, and every sink here either overwrites that batch's own output
or merges idempotently.  Progress and operator state live in the checkpoint
folder given to ``start``, so a stopped query resumes where it stopped and
reads only input it has not processed yet.

State grows with the number of keys (words, movies, buyers, transactions)
and is kept since the start; on a cluster, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state is not held on
the JVM heap.
"""
