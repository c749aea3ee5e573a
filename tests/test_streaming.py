"""Streaming jobs end in the same state as their batch counterparts, also when
files arrive in several batches and the job restarts in between."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from compare import rows_of
from regaudit.operators import current as cur
from regaudit.operators import inventory as inv
from regaudit.operators import lineage as ln
from regaudit.sources.landing import Landing
from regaudit.sources.schemas import INVENTORY_NAMES
from regaudit.streaming import artifact_parse, inventory_stream, runs_upsert
from regaudit.streaming.state import BucketedTable

TABLES = ["registered_models", "model_versions", "runs", "experiments", "artifacts",
          "fetch_errors"]


def split_landing(spark, source: str, parts: int, only_first: int | None = None) -> str:
    """Copy the landed tables into a new folder, each table as ``parts`` files
    (only the first ``only_first`` files when given)."""
    target = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    add_parts(spark, source, target, parts, range(only_first or parts))
    return target


def add_parts(spark, source: str, target: str, parts: int, which, tables=TABLES) -> None:
    for t in tables:
        df = spark.read.parquet(f"{source}/{t}.parquet")
        keyed = df.withColumn("_part", F.abs(F.hash(*df.columns[:2])) % parts)
        for i in which:
            keyed.where(F.col("_part") == i).drop("_part").coalesce(1) \
                .write.mode("append").parquet(f"{target}/{t}.parquet")


def test_runs_upsert_survives_restart(spark, tiny):
    landing = split_landing(spark, tiny, 3, only_first=2)
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    runs_upsert.start_runs_upsert(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    add_parts(spark, tiny, landing, 3, [2])
    result = runs_upsert.runs_stream_upsert(spark, landing, state)
    again = runs_upsert.runs_stream_upsert(spark, landing, state)
    expected = cur.latest_runs(Landing(spark, tiny).runs, runs_upsert.COLUMNS[1:]) \
        .select(*runs_upsert.COLUMNS)
    assert rows_of(result.collect()) == rows_of(expected.collect())
    assert rows_of(again.collect()) == rows_of(expected.collect())
    stored = runs_upsert.stored_runs(spark, state).read()
    assert stored.count() == stored.select("run_id").distinct().count() == expected.count()


def test_artifact_stream_equals_batch_parse(spark, tiny):
    landing = split_landing(spark, tiny, 2)
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    got = artifact_parse.artifact_stream_parse(spark, landing, state)
    expected = ln.model_descriptors(Landing(spark, tiny).artifacts).select(*artifact_parse.COLUMNS)
    assert rows_of(got.collect()) == rows_of(expected.collect())


def full_inventory(spark, root):
    cols = [c for c in INVENTORY_NAMES if c != "extracted_at"]
    return rows_of(inv.registry_inventory(*Landing(spark, root).tables()).select(*cols).collect())


def test_inventory_stream_equals_full_inventory(spark, tiny):
    """Errors and experiments land after the rest, and then the second half of all tables."""
    late = ["experiments", "fetch_errors"]
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    add_parts(spark, tiny, landing, 2, [0], [t for t in TABLES if t not in late])
    for t in late:
        spark.read.parquet(f"{tiny}/{t}.parquet").limit(0).write.parquet(f"{landing}/{t}.parquet")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    cols = [c for c in INVENTORY_NAMES if c != "extracted_at"]
    for tables, part in (([], 0), (late, 0), (TABLES, 1)):
        add_parts(spark, tiny, landing, 2, [part], tables)
        got = inventory_stream.inventory_stream(spark, landing, state)
        assert rows_of(got.select(*cols).collect()) == full_inventory(spark, landing)


def one_more(spark, landing: str, table: str, where: str) -> None:
    """Lands the rows ``where`` picks once more, a day later."""
    spark.read.parquet(f"{landing}/{table}.parquet").where(where) \
        .withColumn("fetched_at", F.expr("fetched_at + interval 1 day")).coalesce(1) \
        .write.mode("append").parquet(f"{landing}/{table}.parquet")


def test_changed_run_rewrites_only_the_buckets_of_its_models(spark, tiny):
    landing = split_landing(spark, tiny, 1)
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    inventory_stream.inventory_stream(spark, landing, state)
    table = inventory_stream.stored_inventory(spark, state)
    before = table.copies()
    run, models = table.read().where("version_run_id != '' and run_name is not null") \
        .groupBy("version_run_id").agg(F.collect_set("model_name")).orderBy("version_run_id").first()
    one_more(spark, landing, "runs", f"run_id = '{run}'")
    got = inventory_stream.inventory_stream(spark, landing, state)
    after = table.copies()
    expected = table.touched(spark.createDataFrame([(m,) for m in models], "model_name string"))
    assert before.keys() == after.keys() and len(before) > len(expected)
    assert {b for b in after if after[b] != before[b]} == expected
    cols = [c for c in INVENTORY_NAMES if c != "extracted_at"]
    assert rows_of(got.select(*cols).collect()) == full_inventory(spark, landing)


def new_table(spark, **options) -> BucketedTable:
    folder = tempfile.mkdtemp(prefix="state-", dir="/tmp") + "/t"
    return BucketedTable(spark, folder, "k int, n int", key="k", **options)


def test_replayed_batch_starts_from_the_copies_before_it(spark):
    table = new_table(spark)
    one = spark.createDataFrame([(5, 1)], "k int, n int")
    touched = table.touched(one)
    for batch in (0, 1, 1):
        table.write(table.read(batch, touched).unionByName(one), batch, touched)
    spark.createDataFrame([(5, 9)], "k int, n int").write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{table.folder}/000000000002-unfinished/bucket={min(touched)}")
    assert [tuple(r) for r in table.read().collect()] == [(5, 1), (5, 1)]


def test_emptied_bucket_stays_empty_and_missing_keys_are_kept(spark):
    table = new_table(spark, buckets=4)
    rows = spark.createDataFrame([(k, 0) for k in range(20)] + [(None, 7)], "k int, n int")
    table.write(rows, 0, table.touched(rows))
    assert rows_of(table.read().collect()) == rows_of(rows.collect())
    table.write(table.empty, 1, {2})
    left = rows.where(table.bucket_of("k") != 2)
    assert 0 < left.count() < 21
    assert rows_of(table.read().collect()) == rows_of(left.collect())
    table.write(table.empty, 2, set())
    assert table.read(only={2}).count() == 0 and table.read(before=1).count() == 21


def test_replaced_copies_are_removed(spark):
    table = new_table(spark, buckets=4)
    everything = spark.createDataFrame([(k, 0) for k in range(20)], "k int, n int")
    table.write(everything, 0, table.touched(everything))
    for batch in range(1, 5):
        table.write(table.read(batch, {1}), batch, {1})
    kept = sorted((p.parent.name[:12], p.name) for p in Path(table.folder).glob("*/bucket=*"))
    assert kept == [("000000000000", f"bucket={b}") for b in (0, 2, 3)] + \
        [("000000000003", "bucket=1"), ("000000000004", "bucket=1")]
    assert rows_of(table.read().collect()) == rows_of(everything.collect())
