"""Structured Streaming jobs over landed extracts and API responses.

Extracts land as files in a landing folder, oldest first; the jobs read
them with the file stream source (``maxFilesPerTrigger`` bounds a
micro-batch) and keep their progress in a checkpoint folder, so a stopped
job restarts where it left off.  Every sink write is idempotent per
micro-batch (partitions keyed by the batch, or whole partitions replaced),
so a micro-batch replayed after a failure is not applied twice.
"""
