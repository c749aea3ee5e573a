"""Landing registry records through a registry client, in parallel.

The caller supplies a factory for a client object with four lookups::

    search_model_versions(name) -> list of version records (dicts)
    get_run(run_id)             -> run record (dict)
    get_experiment(exp_id)      -> experiment record (dict)
    download_artifact(run_id, path) -> bytes, or None when absent

Records use the landed tables' field names (tags as key/value lists, times as
epoch milliseconds). Keys are deduplicated and spread over tasks; each task
builds one client and looks up its keys one by one, so one failing lookup
never stops the others: it becomes a ``fetch_errors`` row. Names are passed
to the client as they are; a client that builds a filter string from them must
escape quotes itself. The fetched batch
is written once and the landed tables are split from that copy, so remote
calls are never repeated by later actions. Retried Spark tasks may repeat a
lookup, which is harmless because every landed row carries ``fetched_at`` and
readers keep the latest row per key.
"""

from __future__ import annotations

import json
import sys
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.sources.schemas import (ARTIFACTS, EXPERIMENTS, FETCH_ERRORS, MODEL_VERSIONS,
                                      RUNS)

FETCHED = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("message", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Ship the lookup loop with each task by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lookup(client, entity: str, key: str):
    if entity == "versions":
        return json.dumps(list(client.search_model_versions(key))), None
    if entity == "run":
        return json.dumps(client.get_run(key)), None
    if entity == "experiment":
        return json.dumps(client.get_experiment(key)), None
    run_id, _, path = key.partition("/")
    return None, client.download_artifact(run_id, path)


def fetch_partitions(client_factory):
    """The per-partition lookup function for ``mapInPandas``."""
    def run(batches):
        client = client_factory()
        for batch in batches:
            out = []
            for entity, key in zip(batch["entity"], batch["key"]):
                now = datetime.now(timezone.utc)
                try:
                    record, content = _lookup(client, entity, key)
                    if entity == "artifact" and content is None:
                        out.append((entity, key, None, None, "NOT_FOUND: artifact missing", now))
                    else:
                        out.append((entity, key, record, content, None, now))
                except Exception as exc:
                    out.append((entity, key, None, None, f"{type(exc).__name__}: {exc}", now))
            yield pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])
    return run


def fetch(keys: DataFrame, client_factory, partitions: int | None = None) -> DataFrame:
    """Look up distinct (entity, key) pairs; one output row per lookup."""
    distinct = keys.select("entity", "key").distinct()
    n = partitions or distinct.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(n, "key").mapInPandas(fetch_partitions(client_factory), FETCHED)


def _from_record(df: DataFrame, schema: T.StructType) -> DataFrame:
    body = T.StructType([f for f in schema.fields if f.name != "fetched_at"])
    return df.select(F.from_json("record", body).alias("r"), "fetched_at").select(
        "r.*", "fetched_at")


def land(spark: SparkSession, fetched: DataFrame, out_root: str) -> dict[str, str]:
    """Write a fetch once, then split it into landed tables below ``out_root``.

    Returns the path of each written table. ``out_root`` must not hold them yet.
    """
    base = out_root.rstrip("/")
    fetched.write.mode("errorifexists").parquet(f"{base}/_fetched")
    raw = spark.read.parquet(f"{base}/_fetched")
    ok = raw.where(F.col("message").isNull())
    entry = T.StructType([f for f in MODEL_VERSIONS.fields if f.name not in ("list_pos",
                                                                              "fetched_at")])
    versions = ok.where(F.col("entity") == "versions") \
        .select(F.posexplode(F.from_json("record", T.ArrayType(entry))).alias("list_pos", "v"),
                "fetched_at") \
        .select("v.*", F.col("list_pos").cast("bigint"), "fetched_at")
    tables = {
        "model_versions": versions.select(*[f.name for f in MODEL_VERSIONS.fields]),
        "runs": _from_record(ok.where(F.col("entity") == "run"), RUNS),
        "experiments": _from_record(ok.where(F.col("entity") == "experiment"), EXPERIMENTS),
        "artifacts": ok.where(F.col("entity") == "artifact").select(
            F.split("key", "/", 2)[0].alias("run_id"), F.split("key", "/", 2)[1].alias("path"),
            "content", "fetched_at"),
        "fetch_errors": raw.where(F.col("message").isNotNull()).select(
            "entity", "key", "message", "fetched_at"),
    }
    schemas = {"model_versions": MODEL_VERSIONS, "runs": RUNS, "experiments": EXPERIMENTS,
               "artifacts": ARTIFACTS, "fetch_errors": FETCH_ERRORS}
    paths = {}
    for name, df in tables.items():
        path = f"{base}/{name}.parquet"
        df.select(*[F.col(f.name).cast(f.dataType) for f in schemas[name].fields]) \
            .write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def version_keys(models: DataFrame) -> DataFrame:
    """Lookup keys for the version listing of each model."""
    return models.select(F.lit("versions").alias("entity"), F.col("name").alias("key"))


def run_keys(versions: DataFrame) -> DataFrame:
    """Lookup keys for the runs named by versions."""
    return versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select(F.lit("run").alias("entity"), F.col("run_id").alias("key"))


def artifact_keys(versions: DataFrame, paths: tuple[str, ...]) -> DataFrame:
    """Lookup keys for the given artifact paths of the runs named by versions."""
    ids = versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select("run_id").distinct()
    return ids.select(F.lit("artifact").alias("entity"),
                      F.explode(F.array(*[F.concat(F.col("run_id"), F.lit("/" + p))
                                          for p in paths])).alias("key"))


def experiment_keys(runs: DataFrame) -> DataFrame:
    """Lookup keys for the experiments of landed runs."""
    return runs.select(F.lit("experiment").alias("entity"), F.col("experiment_id").alias("key"))
