"""DataFrame operators of the warehouse: integrity, dimensions, facts, merges, checks, repairs."""
