"""Versioned tables and idempotent appends."""

from pyspark.sql import functions as F

from tidewatch.sources import store


def test_versions_are_new_folders_and_latest_wins(spark, tmp_path):
    root = str(tmp_path / "topics")
    store.write_version(spark.createDataFrame([(0, "a")], "topic_id int, w string"), root)
    store.write_version(spark.createDataFrame([(0, "b")], "topic_id int, w string"), root)
    assert [v for v, _ in store.committed_versions(spark, root)] == [0, 1]
    assert store.read_latest(spark, root).first().w == "b"


def test_explicit_version_is_written_once(spark, tmp_path):
    root = str(tmp_path / "t")
    store.write_version(spark.createDataFrame([(1,)], "x int"), root, version=5)
    store.write_version(spark.createDataFrame([(2,)], "x int"), root, version=5)
    assert store.read_latest(spark, root).collect()[0].x == 1


def test_append_new_rows_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "docs")
    rows = spark.createDataFrame([(1, "en", "a"), (2, "en", "b")], "doc_id long, language string, text string")
    store.append_new_rows(rows, target, ["doc_id"], ["language"])
    store.append_new_rows(rows, target, ["doc_id"], ["language"])
    assert spark.read.parquet(target).count() == 2


def test_only_changed_partitions_are_written_again(spark, tmp_path):
    root, made = str(tmp_path / "t"), lambda rows: rows.withColumn("double", F.col("x") * 2)

    def refresh(rows, rule="r"):
        found = store.refresh_partitions(spark.createDataFrame(rows, "day string, x int"), F.col("day"), rule, made, root)
        assert sorted(tuple(r) for r in found.collect()) == sorted((day, x, 2 * x) for day, x in rows)
        listed = store.read_latest(spark, f"{root}/versions")
        return {r.part: r.folder for r in listed.collect()} if listed else {}

    assert refresh([]) == {}
    first = refresh([("a", 1), ("a", 1), ("b", 2), ("c", 3)])
    assert refresh([("b", 2), ("c", 3), ("a", 1), ("a", 1)]) == first
    second = refresh([("a", 1), ("a", 1), ("b", 2), ("b", 5)])
    assert second.keys() == {"a", "b"} and second["a"] == first["a"] and second["b"] != first["b"]
    assert len(store.committed_versions(spark, f"{root}/versions")) == 2
    assert refresh([("a", 1), ("a", 1), ("b", 2), ("b", 5)], "another rule")["a"] != first["a"]
