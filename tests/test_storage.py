"""Tests for the raw zone, the Parquet and database tables, and the shared checkpoint directory."""

import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_df, make_snapshot
from tests.comparing import assert_same_rows
from trendlens import schemas, workspace
from trendlens.sources import files
from trendlens.sources.dataset import read_snapshots
from trendlens.sources.parts import BucketedTable
from trendlens.sources.raw_zone import RawZone
from trendlens.sources.tables import VersionedTable


def collect_video_ids_by_key(snapshots) -> dict:
    return dict(snapshots.select("object_key", "videos.video_id").collect())


def video_ids(table) -> list[str]:
    return sorted(row.video_id for row in table.read().collect())


def inject_read_failure(df):
    """Add a ``title`` column that raises an error when evaluated for video ID "bad"."""
    return df.repartition(2).withColumn(
        "title",
        F.when(F.col("video_id") == "bad", F.raise_error("broken row")).cast("string"),
    )


@pytest.fixture(params=["objects", "partitions"])
def raw_zone(request, spark, tmp_path) -> RawZone:
    """Return a local raw zone, accessed directly or through a ViewFs mount that only Spark can open."""
    if request.param == "objects":
        return RawZone(spark, str(tmp_path / "raw zone"))
    mount_id = uuid.uuid4().hex
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.m{mount_id}.link./data", tmp_path.as_uri())
    return RawZone(spark, f"viewfs://m{mount_id}/data/raw")


def test_rerun_overwrites_only_matching_snapshots(spark, raw_zone):
    assert raw_zone.dates() == [] and raw_zone.read().isEmpty()
    initial_snapshots = [
        make_snapshot(0, "IE", ["a"]),
        make_snapshot(0, "NO", ["b"]),
        make_snapshot(1, "IE", []),
    ]
    raw_zone.write(make_df(spark, schemas.SNAPSHOT, initial_snapshots))
    raw_zone.write(
        make_df(spark, schemas.SNAPSHOT, [make_snapshot(0, "IE", ["c", "a"])])
    )
    assert raw_zone.dates() == [day(0), day(1)]
    assert collect_video_ids_by_key(raw_zone.read([day(1), day(9)])) == {
        "2024-01-02/IE.json": []
    }
    assert collect_video_ids_by_key(raw_zone.read([day(0)])) == {
        "2024-01-01/IE.json": ["c", "a"],
        "2024-01-01/NO.json": ["b"],
    }


def test_snapshot_is_written_to_object_key_as_one_json_line_with_nulls(spark, tmp_path):
    video = {"video_id": "a", "title": "two\nlines"}
    RawZone(spark, str(tmp_path)).write(
        make_df(spark, schemas.SNAPSHOT, [make_snapshot(0, "IE", [video])])
    )
    [path] = [path for path in tmp_path.glob("[!_]*/**/*") if path.is_file()]
    [line] = path.read_text().splitlines()
    assert path == tmp_path / "2024-01-01" / "IE.json"
    assert json.loads(line) == {
        "country_code": "IE",
        "extract_date": "2024-01-01",
        "videos": [{**dict.fromkeys(schemas.VIDEO.names), **video}],
    }


def test_edge_case_snapshots_round_trip_without_writing_outside_raw_zone(
    spark, odd_dir, tmp_path
):
    snapshots = read_snapshots(spark, odd_dir)
    zone = RawZone(spark, str(tmp_path / "raw"))
    zone.write(snapshots)
    assert_same_rows(zone.read().drop("written_at"), snapshots.drop("written_at"))
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_reads_external_json_and_fails_on_malformed_documents(spark, tmp_path):
    # Synthetic data: one document with an unquoted numeric counter, and one that is truncated.
    valid_json = (
        '{"country_code": "IE", "extract_date": "2024-01-01", "videos": [{"view": 12}]}'
    )
    for folder, document in {
        "2024-01-01": valid_json,
        "2024-01-02": valid_json[:50],
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "IE.json").write_text(document)
    zone = RawZone(spark, str(tmp_path))
    assert zone.read([day(0)]).first().videos[0].view == "12"
    with pytest.raises(Exception, match="Unreadable snapshot: .*2024-01-02/IE.json"):
        zone.read().collect()


def test_write_error_is_propagated(spark, tmp_path):
    (tmp_path / "2024-01-01").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="2024-01-01"):
        RawZone(spark, str(tmp_path)).write(
            make_df(spark, schemas.SNAPSHOT, [make_snapshot(0, "IE", [])])
        )


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, "video_id string", [("a",), ("bad",)]), {"covers": 1})
    previous_df = table.read()
    with pytest.raises(Exception, match="broken row"):
        table.replace(inject_read_failure(table.read()), {"covers": 2})
    assert (video_ids(table), table.note()) == (["a", "bad"], {"covers": 1})

    table.replace(table.read().where("video_id = 'a'"))
    assert video_ids(table) == ["a"] and previous_df.count() == 2
    assert spark.read.parquet(table.current_folder()).count() == 1
    assert spark.read.parquet(table.superseded_folders()[0]).count() == 2
    assert table.current_folder() not in table.superseded_folders()


def test_latest_version_is_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in range(7):
        table.replace(spark.range(1, numPartitions=1), {"number": version})
        assert (
            table.note() == {"number": version}
            and len(table.superseded_folders()) == version
        )


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), buckets=2)
    schema = "key string, value int"
    table.upsert(
        make_df(spark, schema, [("a", 1), ("a", 2), (None, 3), ("b", 4)]), ["key"]
    )
    for _ in range(2):
        table.upsert(make_df(spark, schema, [("a", 5), (None, 6)]), ["key"])
    assert_same_rows(table.read(), [("a", 5), (None, 6), ("b", 4)])


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path))
    table.upsert(spark.range(500).withColumn("value", F.lit(0)), ["id"])
    files_before = set(table.read().inputFiles())
    BucketedTable(spark, str(tmp_path), buckets=3).upsert(
        spark.range(1).withColumn("value", F.lit(1)), ["id"]
    )
    assert (
        len(files_before) == 16
        and len(files_before & set(table.read().inputFiles())) == 15
    )
    assert (
        table.read().agg(F.count("*"), F.sum("value")).first() == (500, 1)
        and not table.superseded_folders()
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"
    assert files.list_names(spark, str(tmp_path)) == ["note.json"]


def make_session_stub(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        workspace.get_checkpoint_dir(make_session_stub("yarn", "hdfs:///work/"))
        == "hdfs:///work"
    )
    assert (
        Path(workspace.get_checkpoint_dir(make_session_stub("local[2]", None))).parent
        == tmp_path
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
            workspace.get_checkpoint_dir(make_session_stub(master, None))
