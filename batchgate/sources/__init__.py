"""Readers for incoming batches, and storage for tables, reports, states and metric history."""
