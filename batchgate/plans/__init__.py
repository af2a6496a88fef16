"""Quality plans: the declarative configuration that a job needs for a dataset."""
