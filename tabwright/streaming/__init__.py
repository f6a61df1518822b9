"""Continuous forms of the change-driven jobs.

Each stream reads a raw table as a file stream, handles every
micro-batch in ``foreachBatch`` and keys everything it writes by the
batch id, so a batch that is retried after a failure replaces its own
partial output instead of adding to it. Progress lives in the query's
checkpoint; stopping and restarting with the same checkpoint and output
folder continues where the last finished batch ended.
"""
