"""Plan shape and invariants: no pair-producing joins, filters and column
pruning reach the scan, results do not depend on partitioning, every listed
model has a row and joins never multiply versions."""

from __future__ import annotations

import re
import tempfile
from itertools import takewhile

import pytest

from compare import rows_of
from regaudit.operators.inventory import registry_inventory
from regaudit.plans import inventory_jobs, lineage_jobs, registry_jobs, run_jobs
from regaudit.sources.landing import Landing
from regaudit.sources.schemas import LANDED

PLANNED = [inventory_jobs.registry_inventory, inventory_jobs.extraction_stats,
           lineage_jobs.feature_table_consumers, lineage_jobs.model_metric_trend,
           lineage_jobs.version_cadence, run_jobs.top_runs_by_metric,
           run_jobs.param_sweep_summary, registry_jobs.model_summary,
           lineage_jobs.dataset_consumers]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_pair_joins_or_row_udfs(spark, tiny, job):
    plan = physical(job(spark, tiny))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, node


def test_filters_and_pruning_reach_the_scan(spark, tiny):
    plan = physical(registry_jobs.versions_by_model_name(spark, tiny, "it's \"x\""))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(name,", plan)
    plan = physical(lineage_jobs.model_descriptors(spark, tiny))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(path,model/MLmodel\)", plan)
    plan = physical(registry_jobs.stage_counts(spark, tiny))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("tags" not in s and "aliases" not in s for s in schemas)


def test_each_descriptor_parsed_in_one_python_stage(spark, tiny):
    plan = physical(inventory_jobs.registry_inventory(spark, tiny))
    assert plan.count("ArrowEvalPython") <= 4


def test_file_contents_stay_where_they_are_scanned(spark, tiny):
    landed = Landing(spark, tiny)
    folder = tempfile.mkdtemp(prefix="regaudit-files-") + "/artifacts"
    landed.artifacts.repartition(8).write.parquet(folder)
    tables = dict(zip(("models", "versions", "runs", "experiments", "artifacts", "fetch_errors"), landed.tables()))
    tables["artifacts"] = spark.read.schema(LANDED["artifacts"]).parquet(folder)
    rows = registry_inventory(**tables, extracted_at="t")
    plan = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any("content#" in columns for columns in moved)
    assert "content#" in plan
    same = inventory_jobs.registry_inventory(spark, tiny, extracted_at="t").collect()
    assert rows_of(rows.collect()) == rows_of(same)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = inventory_jobs.registry_inventory(spark, sf001, extracted_at="t").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = inventory_jobs.registry_inventory(spark, sf001, extracted_at="t").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_of(a) == rows_of(b)


def test_every_model_has_a_row_and_versions_are_not_multiplied(spark, sf001):
    inv = inventory_jobs.registry_inventory(spark, sf001, extracted_at="t")
    L = Landing(spark, sf001)
    names = {r[0] for r in L.registered_models.select("name").distinct().collect()}
    assert {r[0] for r in inv.select("model_name").distinct().collect()} == names
    per_version = inv.where("version_run_id IS NOT NULL").groupBy("model_name", "version_number").count()
    assert per_version.where("count > 1").count() == 0
    usable = registry_jobs.version_details(spark, sf001).count()
    assert inv.where("version_run_id IS NOT NULL").count() == usable


def test_reason_vocabularies(spark, sf001):
    from regaudit.operators.lineage import PARSE_FAILURE_REASONS
    from regaudit.operators.registry_reports import VALIDATION_RULES
    from regaudit.operators.versions import QUARANTINE_REASONS
    rules = {(r["table_name"], r["rule"])
             for r in registry_jobs.source_validation(spark, sf001).collect()}
    assert rules == set(VALIDATION_RULES)
    reasons = {r[0] for r in registry_jobs.quarantine_versions(spark, sf001)
               .select("reason").distinct().collect()}
    assert reasons <= set(QUARANTINE_REASONS)
    reasons = {r[0] for r in lineage_jobs.artifact_parse_failures(spark, sf001)
               .select("reason").distinct().collect()}
    assert reasons <= set(PARSE_FAILURE_REASONS)


def test_joined_rows_do_not_pass_python(spark, tiny):
    """Python would make Spark forget how they are partitioned, and move wide rows once more."""
    plan = inventory_jobs.version_metadata(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    steps = [(re.search("[A-Za-z*]", line).start(), line) for line in plan.splitlines() if re.search("[A-Za-z]", line)]
    python = [i for i, (_, line) in enumerate(steps) if "ArrowEvalPython" in line]
    assert python
    for i in python:
        below = takewhile(lambda step: step[0] > steps[i][0], steps[i + 1:])
        assert not any("LeftOuter" in line for _, line in below)
