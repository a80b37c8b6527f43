"""Streaming jobs that keep reports current while input rows arrive.

Each job reads one table as a file stream and processes micro-batches with ``foreachBatch``.
A batch writes its contribution under a folder named by its batch id, replacing that folder if
the batch is replayed after a failure, so a restart from the checkpoint resumes from the last
committed input without losing or double counting rows. The current result is derived from all
committed contributions.
"""
