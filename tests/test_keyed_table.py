"""A table of the newest row per key through upserts, repeated batches and a crash. Rows are made up for the tests."""

import random

import pytest

from aerowx.streaming.history import BatchStore, KeyedTable

SCHEMA = "k string, at long, v string"


def contents(spark, folder):
    return {r.k: (r.at, r.v) for r in KeyedTable(folder).read(spark, SCHEMA).collect()}


def test_equals_a_dictionary(spark, tmp_path):
    rng, wanted, folder = random.Random(0), {}, str(tmp_path)
    assert contents(spark, folder) == {}
    for batch in range(4):
        rows = [(f"k{rng.randrange(30)}", rng.randrange(100), rng.choice([None, "a", "b"])) for _ in range(25)]
        KeyedTable(folder, parts=5).upsert(spark.createDataFrame(rows, SCHEMA), "k", ["at"], batch)
        for k, at, v in rows:
            wanted[k] = max(wanted.get(k, (-1, None)), (at, v), key=lambda r: (r[0], r[1] is not None, r[1] or ""))
        assert contents(spark, folder) == wanted


def test_only_changed_parts_are_written_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    folder = str(tmp_path)
    KeyedTable(folder, parts=8).upsert(spark.createDataFrame([(f"k{i}", 1, "old") for i in range(50)], SCHEMA), "k", ["at"], 0)
    for _ in range(2):
        KeyedTable(folder).upsert(spark.createDataFrame([("k1", 2, "new")], SCHEMA), "k", ["at"], 1)
    assert sorted(KeyedTable(folder).version().values()) == [0] * 7 + [1]
    assert contents(spark, folder) == {f"k{i}": (1, "old") for i in range(50)} | {"k1": (2, "new")}


def test_a_crash_before_the_rename_leaves_the_old_version(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    KeyedTable(folder).upsert(spark.createDataFrame([("a", 1, "old")], SCHEMA), "k", ["at"], 0)
    publish = BatchStore.publish

    def crash(self, batch_id, write):
        def write_and_crash(staged):
            write(staged)
            raise OSError("storage is gone")

        publish(self, batch_id, write_and_crash)

    new = spark.createDataFrame([("a", 2, "new"), ("b", 1, "new")], SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(BatchStore, "publish", crash)
        with pytest.raises(OSError, match="storage is gone"):
            KeyedTable(folder).upsert(new, "k", ["at"], 1)
    assert contents(spark, folder) == {"a": (1, "old")}
    KeyedTable(folder).upsert(new, "k", ["at"], 1)
    assert contents(spark, folder) == {"a": (2, "new"), "b": (1, "new")}
