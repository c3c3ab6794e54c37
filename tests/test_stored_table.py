"""Tests for atomic table writes and scratch folders."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kronefolio.ingest.ledger import ledger_table, store_ledger_by_month
from kronefolio.operators.totals import sum_measures
from kronefolio.sinks.files import Folder
from kronefolio.sinks.scratch import materialize, scratch_folder, scratch_scope
from kronefolio.sinks.table import AccumulatingTable, StaleWriteError
from tests.compare import assert_tables_equal
from tests.golden import TRADES, make_nok_trade
from tests.tables import day, make_source_df, write_tables

MAY_TRADE = make_nok_trade("Gone", 1.0, 1, date=day("2025-05-31"))


@pytest.fixture
def ledger(spark, tmp_path):
    table = ledger_table(spark, str(tmp_path / "a ledger"))
    table.overwrite(
        make_source_df(spark, "trades", [*TRADES, MAY_TRADE]), marks={"job": 1}
    )
    return table


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(spark, ledger):
    with pytest.raises(PySparkException, match="null in required column price"):
        ledger.overwrite(
            make_source_df(spark, "trades", [*TRADES, make_nok_trade("Gone", None, 1)]),
            marks={"job": 2},
        )
    assert (ledger.version, ledger.mark("job")) == (1, 1)
    assert_tables_equal(ledger.read(), [*TRADES, MAY_TRADE])


def test_write_rejects_mismatched_column_types(ledger):
    with pytest.raises(ValueError, match="amounts:bigint"):
        ledger.overwrite(ledger.read().withColumn("amounts", F.lit("ten")))


def test_partition_overwrite_preserves_other_partitions(spark, ledger):
    snapshot_df = ledger.read()
    may_folders = ledger.folders(["2025-05-01"])
    ledger.overwrite(make_source_df(spark, "trades", TRADES[:1]), parts=["2025-06-01"])
    assert ledger.folders(["2025-05-01"]) == may_folders
    assert_tables_equal(ledger.read(), [TRADES[0], MAY_TRADE])
    assert_tables_equal(snapshot_df, [*TRADES, MAY_TRADE])


def test_folder_is_obsolete_once_all_its_partitions_are_overwritten(spark, ledger):
    initial_folder = str(Path(ledger.folders()[0]).parent)
    ledger.overwrite(make_source_df(spark, "trades", TRADES), parts=["2025-06-01"])
    assert ledger.obsolete_folders() == []
    ledger.overwrite(make_source_df(spark, "trades", [MAY_TRADE]), parts=["2025-05-01"])
    assert ledger.obsolete_folders() == [initial_folder]


def test_empty_overwrite_clears_partition(spark, ledger):
    ledger.overwrite(make_source_df(spark, "trades", []), parts=["2025-06-01"])
    assert_tables_equal(ledger.read(), [MAY_TRADE])


def test_overwrite_rejects_rows_outside_target_partitions(spark, ledger):
    with pytest.raises(ValueError, match="2025-05-01"):
        ledger.overwrite(
            make_source_df(spark, "trades", [MAY_TRADE]), parts=["2025-06-01"]
        )
    assert ledger.version == 1


def test_write_preserves_commit_metadata_of_other_jobs(spark, ledger):
    ledger.append(make_source_df(spark, "trades", [MAY_TRADE]), marks={"other": "x"})
    assert (ledger.mark("job"), ledger.mark("other"), ledger.mark("none")) == (
        1,
        "x",
        None,
    )
    assert_tables_equal(ledger.read(["2025-05-01"]), [MAY_TRADE] * 2)


def test_new_reader_sees_latest_version(spark, ledger):
    for version in range(2, 7):
        ledger.append(make_source_df(spark, "trades", []), marks={"job": version})
        assert ledger_table(spark, ledger.path).mark("job") == version


def test_seed_is_read_until_first_write_and_never_modified(spark, tmp_path):
    seed_path = Path(
        write_tables(tmp_path / "seed", trades=[*TRADES, MAY_TRADE]), "trades.parquet"
    )
    original_bytes = seed_path.read_bytes()
    ledger = ledger_table(spark, str(tmp_path / "ledger"), seed=str(seed_path))
    assert_tables_equal(ledger.read(["2025-05-01"]), [MAY_TRADE])
    ledger.overwrite(make_source_df(spark, "trades", TRADES[:1]), parts=["2025-06-01"])
    assert_tables_equal(ledger.read(), [TRADES[0], MAY_TRADE])
    assert (
        str(seed_path) not in ledger.folders()
        and seed_path.read_bytes() == original_bytes
    )


def test_store_ledger_by_month_is_idempotent(spark, ledger):
    expected_totals = [
        (day("2025-06-01"), 8, 0, 2, 4, 25, day("2025-06-05"), day("2025-06-09"))
    ]
    for _ in range(2):
        assert_tables_equal(
            store_ledger_by_month(make_source_df(spark, "trades", TRADES), ledger),
            expected_totals,
        )


def test_write_based_on_stale_version_fails(spark, ledger):
    base_version = ledger.version
    snapshot_df = ledger.read()
    ledger_table(spark, ledger.path).append(
        make_source_df(spark, "trades", [MAY_TRADE])
    )
    with pytest.raises(StaleWriteError, match="now at version 2"):
        ledger.overwrite(snapshot_df, based_on=base_version)
    assert_tables_equal(ledger.read(), [*TRADES, MAY_TRADE, MAY_TRADE])


def test_accumulating_table_aggregates_writes_and_compacts_folders(spark, tmp_path):
    batch_df = spark.range(2).withColumn("total", F.lit(1).cast("long"))
    table = AccumulatingTable(
        spark,
        str(tmp_path),
        batch_df.schema,
        lambda df: sum_measures(df, ["id"], ["total"]),
    )
    folder_counts = []
    for _ in range(17):
        table.add(batch_df)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 6, 7, 8, 2, 3]
    assert_tables_equal(table.read(), [(0, 17), (1, 17)])


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "første")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "andre")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "første")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_tables_equal(materialized_df, zip(range(3)))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "numbers")


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_path = write_scratch_file()
    assert [
        path.exists() for path in (unscoped_path, scoped_path, write_scratch_file())
    ] == [True, False, True]


def test_failed_verification_leaves_table_unchanged(spark, tmp_path):
    def fail_verification(df):
        raise ValueError(f"{df.count()} refused")

    ledger = ledger_table(spark, str(tmp_path))
    ledger.overwrite(make_source_df(spark, "trades", TRADES))
    with pytest.raises(ValueError, match="1 refused"):
        ledger.overwrite(
            make_source_df(spark, "trades", [MAY_TRADE]), verify=fail_verification
        )
    assert_tables_equal(ledger.read(), TRADES)
