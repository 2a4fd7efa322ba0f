from starmart.streaming import waiting_room
from starmart.streaming.waiting_room import run_waiting_room

LINES = "order_id bigint, product_id bigint, unit_price double, quantity bigint, discount double, batch_no int"
HEADERS = "order_id bigint, customer_id string, order_date string, batch_no int"


def test_a_stopped_run_is_repeated_without_losing_or_repeating_lines(spark, tmp_path, monkeypatch):
    """Batches are joined as whole tables, whatever the number of orders; only what a new batch decides is added."""
    def deliver(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/landing/{name}")

    def run():
        streams = [spark.readStream.schema(schema).parquet(f"{tmp_path}/landing/{name}")
                   for name, schema in (("lines", LINES), ("headers", HEADERS))]
        run_waiting_room(spark, *streams, f"{tmp_path}/room")

    def decided():
        rows = spark.read.parquet(f"{tmp_path}/room/lines").collect()
        return sorted((r.batch_no, r.order_id, r.outcome, r.header_batch, r.customer_id, r.amount) for r in rows)

    deliver("lines", [(1, 7, 2.0, 3, 0.0, 1), (1, 7, 2.0, 4, 0.0, 1), (2, 7, 1.0, 1, 0.0, 1), (3, 7, 1.0, 1, 0.0, 1)], LINES)
    deliver("headers", [(1, "A", "2024-01-01", 1), (1, "B", None, 1)], HEADERS)
    run()  # no batch is complete yet
    deliver("lines", [(1, 7, 5.0, 1, 0.0, 2)], LINES)
    deliver("headers", [(2, "C", "2024-01-02", 2)], HEADERS)
    run()
    first = [(1, 1, "matched", 1, "B", 8.0)]
    assert decided() == first

    deliver("lines", [(9, 7, 1.0, 1, 0.0, 3)], LINES)
    deliver("headers", [(9, "D", None, 3)], HEADERS)
    progress = waiting_room.PROGRESS
    monkeypatch.setattr(waiting_room, "PROGRESS", "stopped here")
    try:
        run()
    except Exception:
        pass
    monkeypatch.setattr(waiting_room, "PROGRESS", progress)
    run()
    run()
    assert decided() == first + [(1, 2, "matched", 2, "C", 1.0), (1, 3, "expired", None, None, 1.0), (2, 1, "matched", 1, "B", 5.0)]
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/room/rejects").collect()] == [3]
