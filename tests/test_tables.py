"""Keyed-table upserts: latest arrival wins, replays are harmless, compaction changes nothing."""


from hostwatch.operators.upsert import latest_per_key, merge_latest
from hostwatch.sinks.keyed import KeyedTable, string_schema

SCHEMA = string_schema(["key", "v"])


def _updates(spark, rows):
    return spark.createDataFrame(rows, "key string, v string, t bigint, p int")


def test_latest_per_key_and_merge(spark):
    ups = _updates(spark, [("a", "1", 1, 0), ("a", "2", 2, 0), ("a", "3", 2, 1), ("b", "x", None, 0), ("b", "y", 0, 0), (None, "n", 1, 0)])
    latest = {r.key: r.v for r in latest_per_key(ups, "key", ["t", "p"], ["key", "v"]).collect()}
    assert latest == {"a": "3", "b": "y", None: "n"}
    current = spark.createDataFrame([("a", "old"), ("c", "keep")], "key string, v string")
    merged = {r.key: r.v for r in merge_latest(current, ups, "key", ["t", "p"], ["key", "v"]).collect()}
    assert merged == {"a": "3", "b": "y", "c": "keep", None: "n"}


def test_keyed_table_replay_and_compaction(spark, tmp_folder):
    table = KeyedTable(spark, f"{tmp_folder}/t", SCHEMA)
    table.initialize(spark.createDataFrame([("a", "0"), ("z", "z0")], SCHEMA))
    batches = [_updates(spark, [("a", "1", 1, 0), ("b", "1", 1, 0)]), _updates(spark, [("a", "2", 2, 0), ("a", "2x", 1, 0)])]
    for i, b in enumerate(batches):
        table.upsert(b, i, order_by=["t", "p"])
    before = sorted(tuple(r) for r in table.current().collect())
    assert before == [("a", "2"), ("b", "1"), ("z", "z0")]
    table.upsert(batches[1], 1, order_by=["t", "p"])
    assert sorted(tuple(r) for r in table.current().collect()) == before
    compacted = sorted(tuple(r) for r in table.compact().collect())
    assert compacted == before
    assert [k for _, k in table.versions()] == ["snapshot"]
    table.upsert(_updates(spark, [("z", "z1", 5, 0)]), 2, order_by=["t", "p"])
    assert dict(tuple(r) for r in table.current().collect())["z"] == "z1"


def test_batches_in_any_order_give_the_same_table(spark, tmp_folder):
    batches = [_updates(spark, [("a", str(t), t, 0), ("b", str(-t), -t, 0)]) for t in (1, 2, 3)]
    for name, order in (("up", (0, 1, 2)), ("mixed", (2, 0, 1))):
        table = KeyedTable(spark, f"{tmp_folder}/{name}", SCHEMA, base=spark.createDataFrame([("a", "0"), ("z", "z0")], SCHEMA))
        for i, at in enumerate(order):
            table.upsert(batches[at], i, order_by=["t", "p"])
        assert sorted(tuple(r) for r in table.current().collect()) == [("a", "3"), ("b", "-1"), ("z", "z0")]
        assert sorted(tuple(r) for r in table.compact().collect()) == [("a", "3"), ("b", "-1"), ("z", "z0")]
        table.upsert(batches[0], 9, order_by=["t", "p"])
        assert dict(tuple(r) for r in table.current().collect())["a"] == "3"


def test_a_new_stream_is_seen_after_compaction(spark, tmp_folder):
    """Each stream numbers its batches from 0; its rows count all the same."""
    table = KeyedTable(spark, f"{tmp_folder}/t", SCHEMA)

    def run(name, rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_folder}/{name}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_folder}/{name}")
        query = (stream.writeStream.foreachBatch(lambda batch, i: table.upsert(batch, i))
                 .option("checkpointLocation", f"{tmp_folder}/checkpoint-{name}").trigger(availableNow=True).start())
        query.awaitTermination()

    run("first", [("a", "1"), ("b", "1")])
    run("second", [("a", "2")])
    assert {r.key: r.v for r in table.current().collect()} == {"a": "2", "b": "1"}
    table.compact()
    run("third", [("b", "3")])
    assert {r.key: r.v for r in table.current().collect()} == {"a": "2", "b": "3"}
