"""Structured Streaming jobs over the transaction topic.

Every job is a ``foreachBatch`` query.  Each micro-batch writes its results
into its own ``batch_id=<n>`` partition of each output table (replacing
that partition if the batch is replayed after a failure), and readers see a
table through a keyed reduction, so a restarted stream never leaves two
rows for one key.  Metrics are kept as signed per-batch deltas and summed
when read.
"""
