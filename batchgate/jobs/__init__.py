"""Jobs that run deliveries through quality gates and publish those that pass.

A run may process one delivery or a backlog. Each delivery is validated as if it ran on its own,
in ascending ``batch_id`` order, but all share the same few Spark jobs. A dataset allows one writer
at a time and rejects concurrent writers.
"""
