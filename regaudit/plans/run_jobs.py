"""Run-level jobs over the tracking-server tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.operators import graphs
from regaudit.operators import run_reports as rp
from regaudit.operators import runs as rn
from regaudit.sources.landing import Landing


def run_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its source path, source type and git commit, branch and repository."""
    return rn.run_provenance(Landing(spark, root).runs)


def run_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the user, notebook, job, job run and cluster from its tags."""
    return rn.run_attribution(Landing(spark, root).runs)


def run_payloads(spark: SparkSession, root: str, include_run_params: bool = True,
                 include_run_metrics: bool = True) -> DataFrame:
    """Per run, params, metrics and tags as JSON objects (params or metrics switchable)."""
    return rn.run_payloads(Landing(spark, root).runs, include_run_params, include_run_metrics)


def experiment_context(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its experiment's name, owner and AutoML tags."""
    L = Landing(spark, root)
    return rn.experiment_context(L.runs, L.experiments)


def datasets_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the raw datasets tag when it is non-empty."""
    return rn.run_datasets_tag(Landing(spark, root).runs)


def dataset_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its logged dataset inputs as JSON."""
    return rn.run_dataset_inputs(Landing(spark, root).runs)


def run_params_long(spark: SparkSession, root: str) -> DataFrame:
    """Params of every run in long form, one row per run and key."""
    return rp.run_params_long(Landing(spark, root).runs)


def run_metrics_long(spark: SparkSession, root: str) -> DataFrame:
    """Latest metrics of every run in long form, one row per run and key."""
    return rp.run_metrics_long(Landing(spark, root).runs)


def top_runs_by_metric(spark: SparkSession, root: str, metric: str = "auc", k: int = 5,
                       higher_is_better: bool = True) -> DataFrame:
    """Per experiment, the ``k`` best active runs on ``metric``."""
    return rp.top_runs_by_metric(Landing(spark, root).runs, metric, k, higher_is_better)


def param_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and param: runs setting it, distinct values, most common."""
    return rp.param_sweep_summary(Landing(spark, root).runs)


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, count, min, max and mean duration of finished runs."""
    return rp.run_duration_stats(Landing(spark, root).runs)


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, approximate p50, p90 and p99 duration of finished runs."""
    return rp.run_duration_quantiles(Landing(spark, root).runs)


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, runs and distinct launching users."""
    return rp.approx_distinct_users(Landing(spark, root).runs)


def run_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Runs started per UTC day and status, with a daily total."""
    return rp.run_status_daily(Landing(spark, root).runs)


def runs_by_tag(spark: SparkSession, root: str, key: str = "mlflow.source.type",
                value: str = "NOTEBOOK") -> DataFrame:
    """Runs whose tag ``key`` has exactly ``value``."""
    return rp.runs_by_tag(Landing(spark, root).runs, key, value)


def run_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Runs landed more than once, with first and last landed status."""
    return rp.run_state_changes(Landing(spark, root).runs)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user, runs launched and finished and the versions and models from them."""
    L = Landing(spark, root)
    return rp.user_activity(L.runs, L.model_versions)


def job_produced_models(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled job, its runs and the models and versions they produced."""
    L = Landing(spark, root)
    return rp.job_produced_models(L.runs, L.model_versions)


def notebook_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per source notebook or path, its runs and the versions they produced."""
    L = Landing(spark, root)
    return rp.notebook_lineage(L.runs, L.model_versions)


def git_commit_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and commit, its runs and the versions they produced."""
    L = Landing(spark, root)
    return rp.git_commit_lineage(L.runs, L.model_versions)


def runs_without_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose experiment is missing, with the versions depending on them."""
    L = Landing(spark, root)
    return rp.runs_without_experiment(L.runs, L.experiments, L.model_versions)


def run_ancestry_roots(spark: SparkSession, root: str) -> DataFrame:
    """Top-level ancestor, depth and broken-chain flag of every run."""
    return graphs.run_ancestry_roots(Landing(spark, root).runs)


def scan_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run snapshots as landed, with tags, params, metrics and inputs."""
    return Landing(spark, root, verify=True).runs


def run_details(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the eight info fields of its latest snapshot."""
    return rn.run_details(Landing(spark, root).runs)
