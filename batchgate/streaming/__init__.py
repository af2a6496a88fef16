"""Structured Streaming versions of the jobs and checks.

Every ``start_*`` function returns a running query whose checkpoint is stored next to its results. By
default the query processes the available data and stops; a restart resumes from the checkpoint. No
watermark is used, because sales can arrive months late and no row may be dropped.
"""
