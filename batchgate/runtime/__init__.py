"""Session utilities shared by all layers: scratch storage, leases, concurrent actions and DataFrame helpers."""
