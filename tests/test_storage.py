from __future__ import annotations

import csv
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gridpanel.schemas import TABLES
from gridpanel.sources.tables import read_csv, read_table
from gridpanel.storage import stored_table
from gridpanel.storage.files import Journal, Location
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize, shared_folder
from gridpanel.storage.stages import StageCache, compute_fingerprint
from gridpanel.storage.stored_table import StoredTable
from tests.support import assert_rows, parse_ts, make_df

TOTALS_SCHEMA = "key int, total bigint"


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        Location(spark, tmp_path / "t[1]"), TOTALS_SCHEMA, F.expr("key DIV 10")
    )


def test_merge_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    assert table.read().isEmpty()
    table.merge(
        "first", make_df(spark, TOTALS_SCHEMA, [(1, 1), (11, 1), (None, 1)]), sum_by_key
    )
    unaffected_files = table.read([1]).inputFiles()
    for _ in range(2):
        open_table().merge(
            "second",
            make_df(spark, TOTALS_SCHEMA, [(1, 5), (21, 5), (None, 5)]),
            sum_by_key,
        )
    assert_rows(open_table().read(), [(None, 6), (1, 6), (11, 1), (21, 5)])
    assert open_table().read([1]).inputFiles() == unaffected_files
    assert open_table().deliveries == ["first", "second"]
    assert [folder.path[-6:] for folder in open_table().superseded()] == ["part=0"]


def test_small_appends_are_compacted(spark, open_table, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_EVERY", 3)
    table = open_table()
    for i in range(6):
        table.append(f"batch-{i}", make_df(spark, TOTALS_SCHEMA, [(1, i)]))
    assert len(table.folders["0"]) == 2
    assert_rows(table.read(), [(1, i) for i in range(6)])
    assert_rows(table.read_last_delivery(), [(1, 5)])


def test_failed_merge_leaves_previous_version_readable(spark, open_table):
    batch_df = make_df(spark, TOTALS_SCHEMA, [(1, 1), (11, 1)])
    open_table().merge("first", batch_df, sum_by_key)
    with pytest.raises(Exception, match="stopped"):
        open_table().merge(
            "second",
            batch_df,
            lambda combined_df: combined_df.filter("raise_error('stopped') IS NULL"),
        )
    assert_rows(open_table().read(), [(1, 1), (11, 1)])
    open_table().merge("second", batch_df, sum_by_key)
    assert_rows(open_table().read(), [(1, 2), (11, 2)])


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(Location(spark, tmp_path))
    second_writer = Journal(Location(spark, tmp_path))
    first_writer.save({"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.save({"by": "other"})
    assert Journal(Location(spark, tmp_path)).state == {"by": "one"}


def test_stage_cache_rebuilds_only_on_new_inputs_or_corrupt_output(spark, tmp_path):
    def run_stage(value):
        fingerprint = compute_fingerprint(
            Location(spark, tmp_path), ["*.csv", "absent/*"]
        )
        cache = StageCache(OutputFolder(spark, str(tmp_path / "out")), fingerprint)
        return cache.table("stage", lambda: spark.range(value, value + 1)).first().id

    (tmp_path / "one.csv").write_text("1")
    assert [run_stage(1), run_stage(2)] == [1, 1]
    (tmp_path / "two.csv").write_text("2")
    assert run_stage(3) == 3
    next((tmp_path / "out/stage").glob("part-*")).write_bytes(b"")
    assert run_stage(4) == 4


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices('a0 ,"\\\n\r\t#é😀', k=rng.randint(1, 6)))
        for _ in range(600)
    ]
    rows = [
        (text, parse_ts("2020-10-04 02:30:07"), next_text)
        for text, next_text in zip(texts, [*texts[1:], "x" * 70_000])
    ]
    df = make_df(
        spark,
        "one string, time timestamp_ntz, other string",
        [*rows, ("null", None, "")],
    )
    output = OutputFolder(spark, str(tmp_path))
    output.write_csv("export", df)
    assert_rows(output.write_csv("export", df), [*rows, ("null", None, None)])


def test_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(Location(spark, tmp_path / "swapped.csv"), "a int, b int").collect()


def test_read_table_accepts_csv_input(spark, tmp_path):
    (tmp_path / "market_regions.csv").write_bytes(
        b"regionid,city,state_name\r\nR1,elm,East Vale\r\n"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "market_regions"), [("R1", "elm", "East Vale")]
    )


@pytest.mark.parametrize("name", ["plain", 'two\r\n"lines", '])
def test_large_csv_file_is_read_into_multiple_partitions(
    spark, tmp_path, configure, name
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(i, name, None, 66) for i in range(4000)]
    with (tmp_path / "substation_gazetteer.csv").open("w", newline="") as file:
        csv.writer(file).writerows([list(TABLES["substation_gazetteer"]), *rows])
    df = read_table(spark, str(tmp_path), "substation_gazetteer")
    assert_rows(df, rows)
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_partition_directory_names_are_unique_and_portable(spark, tmp_path):
    cities = list(zip(["elm", "fjørd", "fjård", "a/b=c", "x" * 400]))
    df = make_df(spark, "city string", cities)
    OutputFolder(spark, str(tmp_path)).write_per_value(
        "cities", df, "series", F.col("city")
    )
    partition_dirs = [path.name for path in (tmp_path / "cities").glob("series=*")]
    assert (
        len(partition_dirs) == 5
        and "series=elm" in partition_dirs
        and "".join(partition_dirs).isascii()
    )
    assert_rows(spark.read.parquet(str(tmp_path / "cities")).select("city"), cities)


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    (tmp_path / "daily/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path)).write("daily", spark.range(1))
    assert (tmp_path / "daily/notes.txt").exists()


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_lookup_size_estimate_uses_uncompressed_size(spark, configure):
    configure("spark.gridpanel.broadcastLimitBytes", 500_000)
    assert Lookup(spark.range(1000)).fits_in_memory
    assert not Lookup(
        spark.range(1000).withColumn("same", F.lit("x" * 1000))
    ).fits_in_memory


def test_narrow_rows_are_not_broadcast_if_their_hash_table_exceeds_the_limit(
    spark, configure
):
    configure("spark.gridpanel.broadcastLimitBytes", 500_000)
    counts_df = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 90) AS shared")
    assert Lookup(counts_df.filter("doc_id < 2000")).fits_in_memory
    assert not Lookup(counts_df).fits_in_memory
