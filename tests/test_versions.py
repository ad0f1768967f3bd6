"""Tables that change as a whole, and the archive that is merged that way."""

import pytest
from pyspark.sql import functions as F

from tallystream.plans import delivery
from tallystream.plans.signals_sql import CLASSIFIED_SIGNALS
from tallystream.sinks import versions
from tests.support import assert_same_rows, data_dir, duck

SCHEMA = "day bigint, x string"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_readers_see_a_change_completely_or_not_at_all(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    assert versions.read_current(spark, path, SCHEMA).count() == 0
    versions.replace_parts(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], SCHEMA), path, "day")
    reader = versions.read_current(spark, path, SCHEMA)
    new = spark.createDataFrame([(2, "d"), (3, "e")], SCHEMA)
    with monkeypatch.context() as stops:  # the change breaks off after its data is written
        stops.setattr(versions, "_commit", lambda *change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.replace_parts(new, path, "day")
    assert _rows(versions.read_current(spark, path, SCHEMA)) == [(1, "a"), (2, "b"), (2, "c")]
    versions.replace_parts(new, path, "day")
    assert _rows(versions.read_current(spark, path, SCHEMA)) == [(1, "a"), (2, "d"), (3, "e")]
    assert _rows(versions.read_current(spark, path, SCHEMA, [3, 4])) == [(3, "e")]
    assert _rows(reader) == [(1, "a"), (2, "b"), (2, "c")]  # it began before the change


def test_second_writer_fails(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path / "table"), spark.createDataFrame([(1, "a")], SCHEMA)
    versions.replace_parts(rows, path, "day")
    commit = versions._commit

    def overtaken(*change):
        monkeypatch.setattr(versions, "_commit", commit)
        versions.replace_parts(spark.createDataFrame([(1, "first")], SCHEMA), path, "day")
        commit(*change)

    monkeypatch.setattr(versions, "_commit", overtaken)
    with pytest.raises(RuntimeError, match="another writer"):
        versions.replace_parts(spark.createDataFrame([(1, "second")], SCHEMA), path, "day")
    assert _rows(versions.read_current(spark, path, SCHEMA)) == [(1, "first")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_archive_keeps_every_row(spark, folder):
    d = data_dir(folder)
    days = delivery.archive_compaction(spark, d).cache()
    sql = CLASSIFIED_SIGNALS + """
    SELECT (ts_us // 86400000000) * 86400000 AS day_start_ms, count(*) AS n_rows,
           count(DISTINCT (topic, kafka_partition, kafka_offset)) AS n_records, count(DISTINCT hotel) AS n_hotels
    FROM good GROUP BY 1
    """
    assert assert_same_rows(days.select("day_start_ms", "n_rows", "n_records", "n_hotels"), duck(d), sql) > 0
    assert all(r["n_files"] == 1 <= r["n_files_before"] and r["n_bytes"] > 0 for r in days.collect())
    assert folder == "odd" or all(r["n_files_before"] > 5 for r in days.collect())


def test_merging_moves_whole_files(spark, tmp_path, monkeypatch):
    """The rows of an old file stay together in one new file."""
    rows = spark.range(4000).selectExpr(
        "0L AS day_start_ms", "id % 40 * 3600000 AS batch_start_ms", "'b' AS bucket", "'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset",
        "'view' AS event_type", "uuid() AS hotel", "uuid() AS guid", "'1' AS time_ms",
    )
    path = str(tmp_path / "archive")
    delivery.archive_batches(rows, path)

    def files():
        archive = delivery.read_current(spark, path, delivery.ARCHIVE_SCHEMA)
        return archive.select("batch_start_ms", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct().collect()

    before = files()
    monkeypatch.setattr(delivery, "FILE_BYTES", 3 * max(r["size"] for r in before))
    delivery.compact_archive(spark, path)
    after = files()
    assert len(after) == 40 and 1 < len({r["file"] for r in after}) < len({r["file"] for r in before})
    assert delivery.read_current(spark, path, delivery.ARCHIVE_SCHEMA).count() == 4000


def test_new_archive_computes_its_rows_once(spark, tmp_path):
    """Made-up signals from before and after 1970, one of them twice; then one batch is archived again with fewer rows."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(240).selectExpr(
        "(id % 2 - 1) * 86400000 AS day_start_ms", "(id % 2 - 1) * 86400000 + id % 6 * 3600000 AS batch_start_ms", "'b' AS bucket", "'t' AS topic", "0 AS kafka_partition",
        "greatest(id, 1L) AS kafka_offset", "'view' AS event_type", "if(id % 5 = 0, '', 'Inn') AS hotel", "CAST(null AS string) AS guid", "'1' AS time_ms",
    )
    path = str(tmp_path / "archive")
    delivery.archive_batches(rows.mapInArrow(counted, rows.schema), path)
    assert computed.value == 240
    delivery.archive_batches(rows.where("batch_start_ms = 3600000 AND id < 100"), path)
    archive = delivery.read_current(spark, path, delivery.ARCHIVE_SCHEMA)
    assert _rows(archive) == _rows(rows.where("batch_start_ms <> 3600000 OR id < 100"))
    files = {day: [f for f in (tmp_path / "archive").glob(f"data-*/part={day}/*.parquet") if str(f) in "".join(archive.inputFiles())] for day in (-86400000, 0)}
    assert _rows(delivery.archive_files(spark, path)) == [(day, len(found), sum(f.stat().st_size for f in found)) for day, found in files.items()]
