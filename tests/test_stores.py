"""Tests for file listing, commit logs, journals, keyed tables, scratch space and session options."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lakeward import ConfigurationError, Lakehouse, Settings, scratch
from lakeward.scratch import local_table
from lakeward.session import configure, session_options
from lakeward.sources.commit_log import CommitLog, Journal
from lakeward.sources.keyed_table import KeyedTable, bucket
from lakeward.sources.store_access import s3_arguments
from tests.builders import (
    NOON,
    SimulatedCrash,
    row_multiset,
    keys_on_disk,
    stop,
    read_stored_files,
    write_files,
)


def test_listing_finds_all_files_in_skewed_directory_tree(new_lake):
    files = {
        f"uploads/big/{n}/{'deep/' * (n % 4)}_f": b"x" * (n % 3) for n in range(700)
    }
    lake = new_lake(
        files | {"uploads-old/f": b"", "uploads/hollow/": b""}, on_disk=True
    )
    listing = lake.store.files("uploads/", "absent/").listing().toArrow().to_pylist()
    assert row_multiset(row.values() for row in listing) == row_multiset(
        (key, len(body), NOON) for key, body in files.items()
    )


def test_listing_flat_directory_spans_multiple_batches(new_lake):
    lake = new_lake({f"uploads/flat/{n}": b"" for n in range(2500)}, on_disk=True)
    assert lake.store.files().listing().select("object_key").distinct().count() == 2500


def test_externally_owned_file_is_soft_deleted(new_lake, tmp_path, caplog):
    lake = new_lake({"a/gone": b"1", "a/kept": b"2"}, on_disk=True)
    assert lake.store.purgeable().isEmpty()
    lake.store.delete(lake.store.files().listing().where("object_key = 'a/gone'"))
    assert read_stored_files(lake) == {"a/kept": b"2"}
    assert [row.object_key for row in lake.store.purgeable().collect()] == ["a/gone"]
    assert (tmp_path / "store/a/gone").exists() and "hidden, not removed" in caplog.text

    write_files(tmp_path / "store", {"a/gone": b"longer, within the same instant"})
    assert "a/gone" in read_stored_files(lake) and lake.store.purgeable().isEmpty()


def test_working_copy_hard_deletes_files(new_lake):
    lake = new_lake({"a/first": b"1", "a/second": b"2", "a/kept": b"3"})
    for key, remaining_keys in (
        ("a/first", ["a/kept", "a/second"]),
        ("a/second", ["a/kept"]),
    ):
        lake.store.delete(lake.store.files().listing().where(f"object_key = '{key}'"))
        assert keys_on_disk(lake) == sorted(read_stored_files(lake)) == remaining_keys


def test_store_requires_root_path(spark):
    with pytest.raises(ConfigurationError):
        Lakehouse.at(spark, "")


def test_s3_options_propagate_to_both_filesystems():
    # These are dummy credentials.
    options = {
        "fs.s3a.endpoint.region": "eu-south-2",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "for-any-bucket",
        "fs.s3a.bucket.lake.access.key": "for-this-bucket",
        "fs.s3a.secret.key": "secret",
    }
    assert s3_arguments("lake", options) == {
        "region": "eu-south-2",
        "scheme": "http",
        "endpoint_override": "s3.eu-south-2.amazonaws.com",
        "access_key": "for-this-bucket",
        "secret_key": "secret",
    }
    assert s3_arguments("lake", {"fs.s3a.endpoint": "store.example.org"})[
        "force_virtual_addressing"
    ]
    assert (
        session_options(Settings(store_options=options))[
            "spark.hadoop.fs.s3a.endpoint.region"
        ]
        == "eu-south-2"
    )


def test_accepts_default_credentials_provider_and_rejects_unsupported(folder):
    defaults = folder.hadoop_options("fs.s3a.")
    assert s3_arguments("lake", defaults) == {"force_virtual_addressing": True}
    with pytest.raises(ConfigurationError, match="OwnProvider"):
        s3_arguments(
            "lake",
            defaults | {"fs.s3a.aws.credentials.provider": "org.example.OwnProvider"},
        )


def test_iceberg_catalog_is_opt_in():
    options = session_options(
        Settings(catalog="ice", table_format="iceberg", metastore_uri="thrift://host:1")
    )
    assert (
        options["spark.sql.catalog.ice.type"],
        options["spark.sql.catalog.ice.uri"],
    ) == ("hive", "thrift://host:1")
    assert not any("iceberg" in value for value in session_options().values())


def test_configure_preserves_existing_session_config(spark, spark_options):
    spark_options({"spark.sql.files.openCostInBytes": "9m"})
    assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "9m"


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scope():
        scoped_path = Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and unscoped_df.count() == 1


def test_scratch_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError):
        scratch.shared_root(cluster_session)


def test_commit_log_counts_entries_on_reopen_and_rejects_stale_writer(folder):
    log = CommitLog(folder)
    for index in range(11):
        assert CommitLog(folder).count() == index
        stale_entry = log.latest()
        log.append(stale_entry, value=index)
    with pytest.raises(FileExistsError):
        CommitLog(folder).append(stale_entry, value="late")
    assert [entry["value"] for entry in CommitLog(folder).entries()] == list(range(11))


def test_journal_allows_only_one_pending_operation(folder):
    entry = Journal(folder).begin(work="first")
    with pytest.raises(RuntimeError):
        Journal(folder).begin(work="second")
    assert Journal(folder).unfinished() == entry
    Journal(folder).finish(entry)
    assert Journal(folder).unfinished() is None


@pytest.mark.parametrize("partitioned", [False, True])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, folder, partitioned
):
    partition = bucket("key") if partitioned else None
    table, expected = (
        KeyedTable(folder, "key int, value string", ["key"], partition, fold_after=3),
        {},
    )
    assert table.read().isEmpty()
    for step in range(10):
        changes = [
            (key, None if key == 1 else f"v{step}", (key + step) % 3 == 0)
            for key in range(step % 4, 7, 2)
        ]
        table.upsert(
            local_table(spark, changes, "key int, value string, _deleted boolean"),
            position=step,
        )
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        assert row_multiset(table.read()) == row_multiset(
            (key, value) for key, (value, deleted) in expected.items() if not deleted
        )
        assert table.position() == step
    assert len(folder.children()) < 8


@pytest.mark.parametrize("blocks", [1, 1000])
def test_large_upsert_is_correct_regardless_of_bloom_filter_saturation(
    spark, folder, monkeypatch, blocks
):
    monkeypatch.setattr("lakeward.sources.keyed_table.SMALL_CHANGE_BYTES", 0)
    monkeypatch.setattr("lakeward.operators.bloom.BROADCAST_BLOCKS", blocks)
    table = KeyedTable(folder, "id bigint, words string", ["id"])
    table.upsert(spark.range(900).selectExpr("id", "'old' AS words"))
    table.upsert(
        spark.range(0, 1000, 5).selectExpr(
            "id", "'new' AS words", "id % 10 = 0 AS _deleted"
        )
    )
    expected = [(n, "old") for n in range(900) if n % 5] + [
        (n, "new") for n in range(5, 1000, 10)
    ]
    assert row_multiset(table.read()) == row_multiset(expected)


def test_crash_before_upsert_commit_leaves_table_unchanged(spark, folder, monkeypatch):
    table = KeyedTable(folder, "id bigint", ["id"])
    monkeypatch.setattr(CommitLog, "append", stop)
    with pytest.raises(SimulatedCrash):
        table.upsert(spark.range(3), position=0)
    assert table.read().isEmpty() and table.position() is None
