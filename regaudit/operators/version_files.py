"""What the files behind model versions say about using a model: its inputs and its packages."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.operators.current import latest_rows
from regaudit.operators.lineage import parsed_descriptors
from regaudit.operators.ordered import previous_in_group
from regaudit.operators.versions import usable_versions

REQUIREMENTS_PATH = "model/requirements.txt"
INPUTS = "array<struct<name: string, type: string>>"


def input_columns(signature: str | None) -> list[dict] | None:
    """Names and types, as JSON, of a signature's input columns; None if it isn't a list of them.

    Of a repeated name the last entry counts. A missing type is like null.
    """
    try:
        columns = json.loads(signature or "")
        types = {c["name"]: c.get("type") for c in columns} if isinstance(columns, list) else None
    except (ValueError, TypeError, KeyError, AttributeError, RecursionError):
        return None
    if types is None or not all(isinstance(name, str) for name in types):
        return None
    return [{"name": name, "type": None if kind is None else json.dumps(kind, sort_keys=True)}
            for name, kind in types.items()]


def signature_changes(models: DataFrame, versions: DataFrame, artifacts: DataFrame,
                      fetch_errors: DataFrame) -> DataFrame:
    """Input columns that a version adds, removes or retypes against its model's previous one.

    Only versions with a readable list of input columns are compared, each with the one of next
    smaller number among them. Versions without a difference have no row, and the order of
    columns makes none.
    """
    read = F.udf(input_columns, INPUTS, useArrow=True)
    used = usable_versions(models, versions, fetch_errors, ["run_id"]) \
        .where("run_id != ''").select("name", "version_number", "run_id")
    inputs = parsed_descriptors(artifacts, used.select("run_id").distinct()) \
        .select("run_id", read("d.signature_inputs").alias("inputs")).where("inputs is not null")
    both = previous_in_group(used.join(inputs, "run_id").drop("run_id"), ["name"], "version_number",
                             {"version_number": "previous_version", "inputs": "before"}) \
        .where("previous_version is not null")
    names = lambda columns: F.transform(columns, lambda c: c["name"])
    listed = lambda found: F.array_sort(F.array_distinct(found))
    old = F.map_from_entries("before")
    retyped = F.filter("inputs", lambda c: F.map_contains_key(old, c["name"])
                       & ~F.try_element_at(old, c["name"]).eqNullSafe(c["type"]))
    return both.select(
        F.col("name").alias("model_name"), "version_number", "previous_version",
        listed(F.array_except(names("inputs"), names("before"))).alias("added"),
        listed(F.array_except(names("before"), names("inputs"))).alias("removed"),
        listed(names(retyped)).alias("retyped")) \
        .where("size(added) + size(removed) + size(retyped) > 0")


def requirements(content: Column) -> Column:
    """The distinct packages of a requirements file with their pinned releases (null: not pinned).

    Comments, options and lines without a package are skipped; package names are written in
    lower case with single hyphens.
    """
    line = lambda x: F.regexp_replace(F.regexp_replace(x, r"(?sU)(^|\s)#.*", ""), r"(?U)^\s+|\s+$", "")
    lines = F.transform(F.split(content.cast("string"), "\n"), line)

    def entry(x: Column) -> Column:
        package = F.regexp_replace(F.lower(F.regexp_extract(x, r"^[A-Za-z0-9._-]+", 0)), r"[._-]+", "-")
        pin = F.when(F.regexp_extract(x, "^[^;]*", 0).contains("=="),
                     F.regexp_extract(x, r"(?U)^[^;]*?==\s*([^\s,;]*)", 1))
        return F.struct(package.alias("package"), pin.alias("pinned_version"))

    kept = F.filter(lines, lambda x: x.rlike(r"^[A-Za-z0-9._]"))
    return F.array_distinct(F.transform(kept, entry))


def requirement_usage(models: DataFrame, versions: DataFrame, artifacts: DataFrame,
                      fetch_errors: DataFrame) -> DataFrame:
    """How many versions and models need each package release, and how many serve production.

    Files are reduced to their packages before anything is joined. Counts are made per model
    first, so a package that all versions need is no hot key.
    """
    files = artifacts.where(F.col("path") == REQUIREMENTS_PATH) \
        .select("run_id", requirements(F.col("content")).alias("needs"), "fetched_at")
    used = usable_versions(models, versions, fetch_errors, ["run_id", "current_stage"]).where("run_id != ''")
    per_model = used.join(latest_rows(files, ["run_id"]), "run_id") \
        .select("name", "current_stage", F.explode("needs").alias("need")) \
        .groupBy("name", "need.package", "need.pinned_version").agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("current_stage") == "Production").alias("serving"))
    return per_model.groupBy("package", "pinned_version").agg(
        F.sum("versions").alias("version_count"), F.count(F.lit(1)).alias("model_count"),
        F.sum("serving").alias("production_count"))
