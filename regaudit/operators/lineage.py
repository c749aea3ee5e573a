"""Lineage of a run: model flavors, loader, signature, feature tables, datasets.

Lineage belongs to the run, not the version: versions that share a run share
it. Artifact files are parsed once each where they are scanned, and the results
are joined by run id. Feature tables are assembled from the parsed spec with
in-row array functions, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.documents import (DESCRIPTOR_PATH, FEATURE_SPEC_PATH, descriptor_udf,
                                          feature_spec_udf, history_udf)
from regaudit.functions.entries import entry_value
from regaudit.functions.jsontext import KEEP_NULLS, array_json
from regaudit.operators.current import latest_rows, latest_runs
from regaudit.operators.runs import TAG_MODEL_HISTORY
from regaudit.operators.versions import failed_runs

FEATURE_STORE_MARK = "feature_store"


def parse_parallelism(spark) -> int:
    """Partitions for a CPU-bound parsing stage: at least one per core."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def parsed_files(artifacts: DataFrame, path: str, parse, name: str,
                 run_ids: DataFrame | None = None) -> DataFrame:
    """``run_id`` and ``name``, what ``parse`` makes of each run's latest file at exactly ``path``.

    Files are parsed in the tasks that scan them, so that only the small results move. A table
    in fewer splits than there are cores is spread by run id first: parsing is what takes time,
    and then only files of the given ``run_ids`` are parsed. Else other runs may be returned too;
    callers join the result to their own runs.
    """
    files = artifacts.where(F.col("path") == F.lit(path)).select("run_id", "content", "fetched_at")
    if files.rdd.getNumPartitions() < files.sparkSession.sparkContext.defaultParallelism:
        # The explicit number keeps adaptive execution from merging the tasks again.
        files = files.repartition(parse_parallelism(files.sparkSession), "run_id")
        if run_ids is not None:
            files = files.join(run_ids.select("run_id"), "run_id", "left_semi")
        return latest_rows(files, ["run_id"]).select("run_id", parse("content").alias(name))
    return latest_rows(files.select("run_id", parse("content").alias(name), "fetched_at"), ["run_id"]) \
        .drop("fetched_at")


def model_artifact_files(artifacts: DataFrame) -> DataFrame:
    """Per run: its model descriptor and feature-spec file contents."""
    files = artifacts.where(F.col("path").isin(DESCRIPTOR_PATH, FEATURE_SPEC_PATH)) \
        .select("run_id", "path", "content")
    return files.groupBy("run_id").agg(
        F.first(F.when(F.col("path") == DESCRIPTOR_PATH, F.col("content")), True)
        .alias("descriptor"),
        F.first(F.when(F.col("path") == FEATURE_SPEC_PATH, F.col("content")), True)
        .alias("feature_spec"))


def parsed_descriptors(artifacts: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Per run with a descriptor file: ``run_id`` and the parsed struct ``d``."""
    return parsed_files(artifacts, DESCRIPTOR_PATH, descriptor_udf, "d", run_ids)


def model_descriptors(artifacts: DataFrame) -> DataFrame:
    """Signature, flavors and loader of each run's model descriptor."""
    return parsed_descriptors(artifacts).select(
        "run_id", "d.readable", "d.signature_inputs", "d.signature_outputs", "d.flavors",
        "d.loader_ok", "d.loader_module")


def parsed_specs(artifacts: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Per run with a feature-spec file: ``run_id`` and the parsed struct ``s``."""
    return parsed_files(artifacts, FEATURE_SPEC_PATH, feature_spec_udf, "s", run_ids)


def feature_spec_tables(artifacts: DataFrame) -> DataFrame:
    """Declared feature tables of each spec, in declaration order."""
    return parsed_specs(artifacts).select(
        "run_id", F.posexplode("s.tables").alias("pos", "table_name")) \
        .withColumn("pos", F.col("pos").cast("int"))


def feature_spec_columns(artifacts: DataFrame) -> DataFrame:
    """Feature-store columns of each spec with table, feature and lookup keys."""
    return parsed_specs(artifacts).select(
        "run_id", F.posexplode("s.columns").alias("pos", "c")).select(
        "run_id", F.col("pos").cast("int").alias("pos"), "c.column_name", "c.table_name",
        "c.feature_name", "c.lookup_keys")


def feature_tables_json(s) -> F.Column:
    """JSON array of ``{table_name, features, lookup_keys}`` from a parsed spec.

    Each feature-store column goes to the first declared table of its name
    (a repeated table stays, with empty lists); unmatched columns are dropped.
    Lookup keys keep first-seen order without repeats. NULL when the spec is
    missing or unusable, declares no table, or a matched column has NULL keys.
    """
    tables, columns = s["tables"], s["columns"]
    matched = F.filter(columns, lambda c: F.array_contains(tables, c["table_name"]))
    empty = F.array().cast("array<string>")

    def entry(t, i):
        mine = F.filter(matched, lambda c: c["table_name"] == t)
        first = F.array_position(tables, t) == i + 1
        return F.struct(
            t.alias("table_name"),
            F.when(first, F.transform(mine, lambda c: c["feature_name"])).otherwise(empty)
            .alias("features"),
            F.when(first, F.array_distinct(
                F.flatten(F.transform(mine, lambda c: c["lookup_keys"]))))
            .otherwise(empty).alias("lookup_keys"))

    usable = (s.isNotNull() & s["parsed"] & ~s["tables_null"] & ~s["columns_null"]
              & (F.size(tables) > 0)
              & ~F.exists(matched, lambda c: c["lookup_keys"].isNull()))
    return F.when(usable, F.to_json(F.transform(tables, entry), KEEP_NULLS))


def history_latest(runs: DataFrame) -> DataFrame:
    """Flavors and loader from the last entry of each run's model history tag."""
    r = latest_runs(runs, ["tags"]).select(
        "run_id", entry_value("tags", TAG_MODEL_HISTORY).alias("history"))
    return r.where(F.col("history") != "").select(
        "run_id", history_udf("history").alias("h")).select(
        "run_id", F.col("h.flavors").alias("history_flavors"),
        F.col("h.loader").alias("history_loader"))


def referenced_run_ids(versions: DataFrame) -> DataFrame:
    """Distinct non-empty run ids named by model versions."""
    return versions.where(F.col("run_id").isNotNull() & (F.col("run_id") != "")) \
        .select("run_id").distinct()


def resolve_columns(h_flavors, h_loader, d) -> list:
    """Final ``model_flavors`` and ``loader_module``: history first, descriptor
    as fallback, field by field. A ``[]`` history blocks the flavor fallback."""
    d_ok = d.isNotNull() & d["readable"]
    flavors = F.when(h_flavors.isNotNull(), array_json(h_flavors)) \
        .when(d_ok & d["flavors"].isNotNull(), array_json(d["flavors"]))
    loader = F.when(h_loader.isNotNull() & (h_loader != ""), h_loader) \
        .when(d_ok & d["loader_ok"], d["loader_module"]) \
        .otherwise(h_loader)
    return [flavors.alias("model_flavors"), loader.alias("loader_module")]


def lineage_inputs(runs: DataFrame, artifacts: DataFrame, fetch_errors: DataFrame,
                   run_ids: DataFrame) -> DataFrame:
    """Per run id: resolved flag, parsed history ``h`` and descriptor ``d``."""
    resolved = runs.select("run_id").distinct() \
        .join(failed_runs(fetch_errors).select("run_id", F.lit(True).alias("failed")),
              "run_id", "left") \
        .select("run_id", F.col("failed").isNull().alias("resolved"))
    hist = history_latest(runs)
    return (run_ids.join(resolved, "run_id", "left")
            .join(hist, "run_id", "left")
            .join(parsed_descriptors(artifacts, run_ids), "run_id", "left")
            .withColumn("resolved", F.coalesce("resolved", F.lit(False)))
            .withColumn("history_flavors",
                        F.when(F.col("resolved"), F.col("history_flavors")))
            .withColumn("history_loader", F.when(F.col("resolved"), F.col("history_loader"))))


def resolve_flavors_loader(versions: DataFrame, runs: DataFrame, artifacts: DataFrame,
                           fetch_errors: DataFrame) -> DataFrame:
    """Per referenced run id: final flavor list (JSON) and loader module."""
    x = lineage_inputs(runs, artifacts, fetch_errors, referenced_run_ids(versions))
    return x.select("run_id", *resolve_columns(F.col("history_flavors"),
                                               F.col("history_loader"), F.col("d")))


def gated_feature_tables(resolved: DataFrame, artifacts: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Adds ``feature_tables_json`` to rows with ``loader_module``: the spec is
    used only when the loader contains 'feature_store' (case-sensitive)."""
    gate = F.coalesce(F.col("loader_module").contains(FEATURE_STORE_MARK), F.lit(False))
    return resolved.join(parsed_specs(artifacts, run_ids), "run_id", "left") \
        .withColumn("feature_tables_json", F.when(gate, feature_tables_json(F.col("s")))) \
        .drop("s")


def feature_tables(versions: DataFrame, runs: DataFrame, artifacts: DataFrame,
                   fetch_errors: DataFrame) -> DataFrame:
    """Per referenced run whose loader goes through the feature store: the
    feature tables it reads, as JSON."""
    res = resolve_flavors_loader(versions, runs, artifacts, fetch_errors)
    gated = res.where(F.coalesce(F.col("loader_module").contains(FEATURE_STORE_MARK),
                                 F.lit(False)))
    return gated_feature_tables(gated, artifacts, referenced_run_ids(versions)).select("run_id", "feature_tables_json")


LINEAGE_COLUMNS = ["model_signature_inputs", "model_signature_outputs", "model_flavors",
                   "feature_tables_json", "dataset_inputs_json", "datasets_tag_json",
                   "loader_module"]


PARSE_FAILURE_REASONS = ("empty", "not_yaml", "not_mapping", "bad_signature", "bad_flavors",
                         "bad_tables")


def artifact_parse_failures(artifacts: DataFrame) -> DataFrame:
    """Descriptor and feature-spec files that cannot be used, first reason."""
    n = parse_parallelism(artifacts.sparkSession)
    files = artifacts.where(F.col("path").isin(DESCRIPTOR_PATH, FEATURE_SPEC_PATH)) \
        .select("run_id", "path", "content").repartition(n, "run_id")
    desc = files.where(F.col("path") == DESCRIPTOR_PATH).select(
        "run_id", "path", descriptor_udf("content")["reason"].alias("reason"))
    spec = files.where(F.col("path") == FEATURE_SPEC_PATH).select(
        "run_id", "path", feature_spec_udf("content")["reason"].alias("reason"))
    return desc.unionByName(spec).where(F.col("reason").isNotNull()).distinct()
