"""Dataset-agnostic DataFrame operators.

Most accept ``by``, the grouping columns that identify a batch, store or dataset, so that any
number of groups can be processed in the same few Spark jobs.
"""
