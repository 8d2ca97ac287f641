"""Incremental jobs on Structured Streaming: file sources read in arrival order, repeated lines
and edges recognised by Spark's state store (so a batch never re-reads what came before), one
``foreachBatch`` merge per micro-batch into tables keyed by batch id, and a checkpoint.

Exactly-once: Spark replays an unfinished micro-batch with the same id and the same files, and
every write of a batch goes to a folder named by that id (a new state version, or a batch
folder of an append-only table) computed only from earlier batches. A replay writes a new
attempt under the same id that readers take instead of the earlier one, so a restart from the
checkpoint neither loses nor double-counts a line, and nothing is deleted."""
