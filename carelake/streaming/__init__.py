"""Incremental versions of the loads and running analyses.

Delivered files land in a folder, either as Parquet files in the line-table
layout (one landing file holds whole delivered files) or as the delivered
text files themselves.  Each job is a Structured
Streaming query over that folder with a checkpoint, so a stopped job resumes
where it left off.  Results go to batch logs (``BatchLog``): every micro-batch
writes its output to a fresh attempt folder under its own batch id, and
readers keep the first complete attempt of each batch, which makes the output
exactly-once on top of the engine's replayable source and state without ever
deleting anything.  Reading a log back merges it into the current table.
"""
