"""Tests for table sinks, the shared directory and session configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, rand

from tests.compare import assert_same_rows, collect_rows
from watchtally.session import apply_tuning_defaults
from watchtally.sinks import tables
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import exists, materialize, materialized, get_shared_dir
from watchtally.sinks.tables import KeyedTable, Table, restate
from watchtally.sources.tables import CONFIG_ROWS_SETTING, collect_config_rows

TABLE_SCHEMA = "key string, version int, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SCHEMA).coalesce(1)


def test_read_skips_incomplete_loads(spark, rows, out_dir):
    table = Table(spark, out_dir, TABLE_SCHEMA)
    assert table.read().count() == 0
    table.append(rows(("a", 1, "whole")))
    no_marker_writer = rows(("b", 1, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{out_dir}/load=2")
    assert table.append(rows(("c", 1, "whole"))) == 3
    assert_same_rows(table.read().select("key"), [("a",), ("c",)])


def test_supports_paths_with_glob_characters(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "a [b] {c}*"), TABLE_SCHEMA, ["key"])
    table.append(rows(("x/y=z", 1, "kept")))
    assert collect_rows(table.read()) == [("x/y=z", 1, "kept")]


def test_only_missing_keys_are_appended(spark, rows, out_dir):
    table = Table(spark, out_dir, TABLE_SCHEMA, ["version"])
    table.append_missing(
        rows(("a", 1, "first"), (None, 1, "first")), ["key", "version"]
    )
    table.append_missing(
        rows(("a", 1, "again"), (None, 1, "again"), ("a", 2, "first")),
        ["key", "version"],
    )
    assert_same_rows(
        table.read(), [("a", 1, "first"), (None, 1, "first"), ("a", 2, "first")]
    )


def test_upsert_resolves_conflicts_by_precedence_then_write_order(spark, rows, out_dir):
    table = KeyedTable(spark, out_dir, TABLE_SCHEMA, ["key"], precedence=["version"])
    table.upsert(rows(("a", 2, "newer"), ("b", 1, "stays"), (None, 1, "before")))
    table.upsert(rows(("a", 1, "older"), (None, 1, None)))
    assert_same_rows(
        table.read(), [("a", 2, "newer"), ("b", 1, "stays"), (None, 1, None)]
    )


def test_replace_deletes_missing_rows_and_writes_only_changes(spark, rows, out_dir):
    table = KeyedTable(spark, out_dir, TABLE_SCHEMA, ["key"])
    table.upsert(
        rows(("same", 1, "x"), ("changed", 1, "x"), ("gone", 1, "x"), ("other", 1, "x"))
    )
    table.replace(
        table.read().where("key != 'other'"),
        rows(("same", 1, "x"), ("changed", 2, "x")),
    )
    assert_same_rows(
        table.read(), [("same", 1, "x"), ("changed", 2, "x"), ("other", 1, "x")]
    )
    assert ("same",) not in collect_rows(table.changes.read_loads([2]).select("key"))


def test_compaction_retains_old_load_directories(spark, rows, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LOADS", 3)
    table = KeyedTable(spark, out_dir, TABLE_SCHEMA, ["key"])
    for version in range(4):
        table.upsert(rows(("shared", version, "x"), (f"own {version}", version, "x")))
    assert table.changes.loads() == [4, 5]
    assert len(list(Path(out_dir).glob("load=*"))) == 5
    assert_same_rows(
        table.read(), [("shared", 3, "x"), *((f"own {n}", n, "x") for n in range(4))]
    )


def test_writer_with_cached_loads_skips_directory_listing(
    spark, rows, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_LOADS", 3)
    reader, writer = (
        KeyedTable(spark, out_dir, TABLE_SCHEMA, ["key"]) for _ in range(2)
    )
    writer.upsert(rows(("early", 0, "x")))
    Path(out_dir, "load=2").mkdir()
    writer.changes.remember_loads()
    with monkeypatch.context() as patcher:
        patcher.delattr(tables, "find")
        with pytest.raises(AnalysisException):
            writer.upsert(rows(("refused", 0, "x")).drop("text"))
        for version in range(3):
            writer.upsert(rows(("shared", version, "x")))
    assert writer.changes.loads() == reader.changes.loads() == [6, 7]
    assert_same_rows(reader.read(), [("early", 0, "x"), ("shared", 2, "x")])


def test_restate_overwrites_existing_rows(rows, out_dir):
    restate(out_dir, rows(("stale", 1, "x")))
    assert collect_rows(restate(out_dir, rows(("fresh", 1, "x")))) == [
        ("fresh", 1, "x")
    ]


def test_restate_is_atomic_on_failure(spark, rows, out_dir, monkeypatch):
    table = Table(spark, out_dir, TABLE_SCHEMA)
    original_parquet = DataFrameWriter.parquet
    table.append(rows(("old", 1, "x")))
    for fail_after_write, expected in ((False, "old"), (True, "new")):

        def simulate_failure(writer, path, fail_after_write=fail_after_write):
            if fail_after_write:
                original_parquet(writer, path)
            raise OSError("stopped")

        monkeypatch.setattr(DataFrameWriter, "parquet", simulate_failure)
        with pytest.raises(OSError, match="stopped"):
            table.restate(rows(("new", 1, "x")))
        assert collect_rows(table.read()) == [(expected, 1, "x")]


def test_materialize_truncates_lineage_via_shared_dir(spark):
    materialized_df = materialize(spark.range(20).select(rand()))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 20


def test_materialize_limits_file_count_without_aqe_coalescing(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    materialized_df = materialize(
        spark.range(1000).groupBy(col("id") % 500).count().toDF("key", "n")
    )
    assert (
        materialized_df.count() == 500
        and len(materialized_df.inputFiles())
        == 2 * spark.sparkContext.defaultParallelism
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(20)) as materialized_df:
        file, *_ = materialized_df.inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file) and exists(spark, get_shared_dir(spark))


def test_upserted_rows_are_forwarded_to_connector(spark, rows, tmp_path, out_dir):
    table = KeyedTable(spark, out_dir, TABLE_SCHEMA, ["key"])
    table.upsert(rows(("a", 1, "kept here")))
    table.upsert(
        rows(("b", 1, "sent on")),
        Connector("parquet", {"path": str(tmp_path / "outside")}),
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "outside"))) == [
        ("b", 1, "sent on")
    ]


def test_shared_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_tuning_defaults_preserve_explicit_session_config(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "1m"})
    assert (
        apply_tuning_defaults(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"
    )


def test_oversized_config_raises_instead_of_truncating(spark, configure):
    configure({CONFIG_ROWS_SETTING: "3"})
    assert len(collect_config_rows(spark.range(3))) == 3
    with pytest.raises(
        ValueError, match=f"more than 3 rows; raise {CONFIG_ROWS_SETTING}"
    ):
        collect_config_rows(spark.range(4))
