"""The change feed, replayed over the old state, gives the state after the load."""

from pyspark.sql import functions as F

from conftest import folder
from dwellwatch import jobs


def test_feed_replays_to_the_loaded_state(spark):
    path = folder("sf0.001")
    state = {r["waybill"]: r["payload"] for r in jobs._load_plan(spark, path).initial.collect()}
    names = jobs._tables(spark, path).payload_columns()
    feed = jobs.parcel_changes(spark, path).orderBy("received_at", "file_name").collect()
    assert {r["change"] for r in feed} == {"insert", "update", "delete"}
    for r in feed:
        before = state.pop(r["waybill"], None)
        assert (before is None) == (r["change"] == "insert")
        if r["change"] == "update":
            assert r["changed"] == [n for n, a, b in zip(names, before, r["payload"]) if a != b] != []
        else:
            assert r["changed"] == []
        if r["change"] != "delete":
            state[r["waybill"]] = r["payload"]
    after = jobs._load_plan(spark, path).replay.final_state().select("waybill", F.col("payload"))
    assert state == {r["waybill"]: r["payload"] for r in after.collect()}
