"""Which written tables are current."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from starmart.plans.store import Store


class Ledger:
    """Makes the tables of a delivery batch current together.

    New tables are written beside the old ones. Then one row, which names them all, is
    appended here, and readers follow the last row. A run that stops before that leaves
    the former tables current, and a batch that has its row isn't applied again.
    """

    def __init__(self, store: Store, name: str = "ledger"):
        self.store, self.name = store, name

    def entries(self) -> list[Row]:
        rows = self.store.read_or_none(self.name)
        return rows.orderBy("place").collect() if rows is not None else []  # one row a batch

    def applied(self, batch_no: int) -> bool:
        return any(r["batch_no"] == batch_no for r in self.entries())

    def commit(self, batch_no: int, tables: Mapping[str, str | list[str]]) -> None:
        """``tables`` gives the names in the store of the parts that each table consists of, one or
        several. All must be written by now."""
        parts = {name: [where] if isinstance(where, str) else list(where) for name, where in tables.items()}
        unfinished = [where for found in parts.values() for where in found if not self.store.finished(where)]
        if unfinished:
            raise ValueError(f"not written yet: {', '.join(unfinished)}")
        self.store.append(self.name, self.store.spark.createDataFrame(
            [(len(self.entries()), batch_no, parts)], "place int, batch_no int, tables map<string,array<string>>").coalesce(1))

    def parts(self) -> dict[str, list[str]]:
        """The parts of each current table; none before the first commit."""
        entries = self.entries()
        return dict(entries[-1]["tables"]) if entries else {}

    def current(self) -> dict[str, DataFrame]:
        return {name: self.store.spark.read.parquet(*map(self.store.path, where)) for name, where in self.parts().items()}

    def branch(self, name: str) -> Ledger:
        """A ledger that goes on from these tables without changing what is current here."""
        other = Ledger(self.store, name)
        if self.entries() and not other.entries():
            other.commit(self.entries()[-1]["batch_no"], self.parts())
        return other
