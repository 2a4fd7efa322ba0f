"""starmart: load a dimensional sales warehouse on Spark and keep its data trustworthy.

The package stages raw delivery batches, splits them into accepted and
rejected rows, grades them against quality rules, repairs gaps with an audit
trail, builds a star schema, merges later batches with type 2 customer
history and fact upserts, and publishes sales, staff and logistics
aggregates.  Every operator is a DataFrame transformation, so Catalyst plans
it and a cluster runs it.
"""

__all__ = ["session", "specs"]
