from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from swellhouse.session import run_concurrently
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import DIRECTION_WINDOWS, SPOT_PROFILES, SURF_SPOTS
from swellhouse.sources.seeds import read_seed, write_seed
from swellhouse.storage import warehouse
from swellhouse.storage.scratch import (
    run_with_scratch_cleanup,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from swellhouse.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import at, make_df, make_raw_df, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table("things", ["k"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k INT, version INT, v STRING", values)


def test_upsert_keeps_latest_version_regardless_of_order(table, rows):
    table.upsert(rows((1, 2, "b"), (1, 1, "a"), (2, 5, "x")), ["version"])
    for _ in range(2):
        table.upsert(rows((1, 3, None), (2, 4, "late"), (3, 1, "new")), ["version"])
        assert collect_tuples(table.read()) == [
            (1, 3, None),
            (2, 5, "x"),
            (3, 1, "new"),
        ]


def test_upsert_writes_only_changed_rows(spark, table, rows):
    table.replace(rows(*((key, 1, "old") for key in range(100))))
    existing_files = set(Path(table.path).rglob("*.parquet"))
    table.upsert(rows((1, 2, "new"), (2, 0, "stale")), ["version"])
    new_files = set(Path(table.path).rglob("*.parquet")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 1
    assert all(path.exists() for path in existing_files)


def test_insert_absent_skips_existing_keys(table, rows):
    table.insert_absent(rows((1, 1, None)))
    table.insert_absent(rows((1, 2, "later"), (2, 1, "new")))
    assert collect_tuples(table.read()) == [(1, 1, None), (2, 1, "new")]


def test_replace_groups_deletes_stale_rows_in_replaced_groups(spark, rows):
    table = Warehouse(spark).table("grouped", ["v", "k"])
    table.replace(rows((1, 1, "a"), (2, 1, "a"), (3, 1, "b"), (4, 1, "c")))
    table.replace_groups(rows((0, 0, "a"), (0, 0, "b")).select("v"), rows((2, 2, "a")))
    assert collect_tuples(table.read()) == [(2, 2, "a"), (4, 1, "c")]
    table.merge(rows((1, 3, "a")))
    assert collect_tuples(table.read()) == [(1, 3, "a"), (2, 2, "a"), (4, 1, "c")]


def test_single_day_batch_reads_and_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_SETS", 2)

    def make_hourly_df(version, *hours):
        return make_df(
            spark,
            "k INT, t TIMESTAMP_NTZ, version INT",
            [(1, at(hour), version) for hour in hours],
        )

    table = Warehouse(spark, str(tmp_path)).table("hours", ["k", "t"])
    table.replace(make_hourly_df(0, -1, 0, 5, 24))
    original_files = {
        path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
    }
    other_partition_files = [
        path for path in original_files if "2025-03-30" not in path.parent.name
    ]
    for path in other_partition_files:
        path.write_text(
            "deliberately corrupted for this test, so that any read of it fails"
        )

    for version in (1, 2, 3):
        table.upsert(make_hourly_df(version, 5, 6), ["version"])
    assert table.read_matching(make_hourly_df(0).drop("version")).isEmpty()
    written_partitions = {
        path.parent.name
        for path in Path(table.path).rglob("*.parquet")
        if path not in original_files
    }
    assert written_partitions == {"_part=2025-03-30"}
    assert (len(other_partition_files), len(table.live_folders())) == (2, 4)

    for path in other_partition_files:
        path.write_bytes(original_files[path])
    assert [version for _, _, version in collect_tuples(table.read())] == [
        0,
        0,
        3,
        3,
        0,
    ]


def test_failed_write_preserves_previous_version(spark, table, rows):
    table.replace(rows((1, 1, "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "IF(id = 8, raise_error('lost'), id) AS k"
            )
        )
    assert collect_tuples(table.read()) == [(1, 1, "kept")]


def test_reads_are_snapshot_isolated(table, rows):
    snapshot_df = table.replace(rows((1, 1, "first")))
    table.replace(rows())
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, 1, "first")],
        [],
    )


def test_change_sets_are_compacted_into_a_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_SETS", 2)
    for version in range(3):
        table.merge(rows((0, version, "same key"), (version + 1, 0, "own key")))
    assert len(table.live_folders()) == 1
    assert collect_tuples(table.read(), "k", "version") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_space_uses_configured_checkpoint_dir():
    assert get_shared_folder(cluster_session("hdfs:///scratch/")) == "hdfs:///scratch"


def test_scratch_space_requires_checkpoint_dir_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session(None))


def test_scratch_cleanup_deletes_only_intermediates_of_completed_job(spark):
    existing_df = materialize(spark.range(1))
    side_output_path = new_scratch_path(spark)
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.extend(
            [
                materialize(spark.range(2)),
                *run_concurrently(spark, lambda: materialize(spark.range(3))),
            ]
        )
        spark.range(4).write.parquet(side_output_path)
        return intermediate_dfs[0].union(intermediate_dfs[1])

    result_df = run_with_scratch_cleanup(spark, run_job, materialize)
    assert [
        df.count()
        for df in (existing_df, spark.read.parquet(side_output_path), result_df)
    ] == [1, 4, 5]
    assert {
        Path(urlparse(file).path).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    } == {False}


def test_seed_files_round_trip_edge_case_strings(spark, tmp_path):
    names = [
        'Ledge, "Outer"',
        " padded ",
        "",
        None,
        "Rééf ø",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        '"',
        '""',
        "#1",
        "null",
        " ",
    ]
    spots_df = make_raw_df(
        spark,
        SURF_SPOTS,
        [
            {"spot_id": n, "region": name, "latitude": n / 7}
            for n, name in enumerate(names)
        ],
    )
    write_seed(spots_df, str(tmp_path / "spots"))
    assert_same_rows(read_seed(spark, SURF_SPOTS, str(tmp_path / "spots")), spots_df)


def test_manually_maintained_tables_load_from_seeds_folder(spark, data_dir, tmp_path):
    source_tables = RawTables(spark, data_dir)
    profiles_df = source_tables.read(SPOT_PROFILES)
    seed_dfs = {
        "surf_spots": source_tables.read(SURF_SPOTS),
        "spot_characteristics": profiles_df.drop("scoring"),
        "spot_scoring": profiles_df.filter("scoring IS NOT NULL").select(
            "spot_id", "scoring.*"
        ),
        "direction_windows": source_tables.read(DIRECTION_WINDOWS),
    }
    for name, df in seed_dfs.items():
        write_seed(df, str(tmp_path / "seeds" / f"{name}.csv"))
    for table in (SURF_SPOTS, SPOT_PROFILES, DIRECTION_WINDOWS):
        seeded_df = RawTables(spark, str(tmp_path)).read(table)
        assert sorted(seeded_df.collect(), key=str) == sorted(
            source_tables.read(table).collect(), key=str
        )
