"""Streaming jobs that incrementally update a table as source rows arrive.

Source rows can arrive weeks late, so the jobs accept all late data and use no watermark.
Without a watermark, Spark's state store would retain every order indefinitely, duplicating the output
table. The jobs therefore keep their state in the published tables: each micro-batch is aggregated and
applied exactly once, tracked by batch ID. Order- and line-level tables are append-only,
so a batch writes only its changes; daily and monthly reports are overwritten.

The final table does not depend on arrival order or batch boundaries, and a job can be stopped
at any point and restarted with the same output directory.
Static tables must already contain the records that an incoming row references. Changing ``codes`` on
restart affects only rows that arrive afterwards.
"""
