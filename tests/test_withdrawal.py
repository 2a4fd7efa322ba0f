from starmart import jobs
from starmart.plans.ledger import Ledger
from starmart.plans.store import Store
from starmart.plans.withdrawal import withdraw_batch


def test_withdrawal_writes_the_facts_once_per_later_batch(spark, small_dir, tmp_path):
    loaded, raw = jobs.warehouse(spark, small_dir), jobs.raw_tables(spark, small_dir)
    written = len(loaded.store.written)
    for name, before, batch_no, later in (("first", loaded.initial, 2, 1), ("last", loaded.initial, 3, 0)):
        ledger = Ledger(loaded.store).branch(f"withdrawal-test/{name}")
        star = withdraw_batch(spark, raw, ledger, before, batch_no, published=Store(spark, f"{tmp_path}/{name}"))
        facts = [n for n in loaded.store.written[written:] if n.endswith("/fact_sales")]
        assert len(facts) == 1 and bool("batch_3" in facts[0]) == bool(later)
        assert ledger.current()["fact_sales"].count() == star.facts.count() > 0
        written = len(loaded.store.written)
