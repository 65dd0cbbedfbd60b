"""Structured Streaming forms of the incremental jobs.

Each stream reads a stored table as a file stream, keeps its running state in
Spark's state store (streaming aggregations) where a result can be
maintained incrementally, and writes every micro-batch through
``foreachBatch`` into an epoch-numbered folder.  Writing an epoch's folder in
overwrite mode makes a replayed epoch (after a restart from the checkpoint)
replace its own earlier output, so nothing is counted or inserted twice.
Once the stream is drained, a batch step reads the log and finishes the
job; rows may arrive in any order and any split.
"""
