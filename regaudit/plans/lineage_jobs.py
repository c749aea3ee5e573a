"""Lineage jobs: parsed artifacts, resolved flavors and loaders, and the
lineage, ownership and quality reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regaudit.operators import lineage as ln
from regaudit.operators import graphs
from regaudit.operators import inventory as inv
from regaudit.operators import lineage_reports as lr
from regaudit.operators import version_files as vf
from regaudit.operators.views import RegistryViews
from regaudit.session import fresh_dir
from regaudit.sources.landing import Landing


def history_latest(spark: SparkSession, root: str) -> DataFrame:
    """Flavor names and loader from the last entry of each run's model history tag."""
    return ln.history_latest(Landing(spark, root).runs)


def model_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Signature, flavors and loader of each run's model descriptor, partial results kept."""
    return ln.model_descriptors(Landing(spark, root).artifacts)


def model_artifact_files(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the contents of its model descriptor and feature-spec files."""
    return ln.model_artifact_files(Landing(spark, root).artifacts)


def feature_spec_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the feature tables its feature spec declares, in order."""
    return ln.feature_spec_tables(Landing(spark, root).artifacts)


def feature_spec_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the feature-store columns of its feature spec with table and keys."""
    return ln.feature_spec_columns(Landing(spark, root).artifacts)


def resolve_flavors_loader(spark: SparkSession, root: str) -> DataFrame:
    """Per referenced run, the final flavor list and loader (history, then descriptor)."""
    L = Landing(spark, root)
    return ln.resolve_flavors_loader(L.model_versions, L.runs, L.artifacts, L.fetch_errors)


def feature_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per feature-store run, the feature tables it reads with features and keys, as JSON."""
    L = Landing(spark, root)
    return ln.feature_tables(L.model_versions, L.runs, L.artifacts, L.fetch_errors)


def run_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The seven lineage columns for every run id named by a model version."""
    L = Landing(spark, root)
    views = RegistryViews(L.registered_models, L.model_versions, L.runs, L.experiments,
                          L.artifacts, L.fetch_errors)
    return inv.lineage_of(ln.referenced_run_ids(L.model_versions), views)


def artifact_parse_failures(spark: SparkSession, root: str,
                            quarantine_table: str | None = None) -> DataFrame:
    """Unusable descriptor and spec files, written to a quarantine table
    (``quarantine_table``, which must not exist yet, or a new folder below the
    shared checkpoint folder) and read back."""
    failures = ln.artifact_parse_failures(Landing(spark, root).artifacts)
    target = quarantine_table or fresh_dir(spark, "artifact_parse_failures")
    failures.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("run_id", "path", "reason")


def flavor_mix(spark: SparkSession, root: str) -> DataFrame:
    """Versions and models per model flavor, to see which frameworks are in use."""
    L = Landing(spark, root)
    return lr.flavor_mix(L.registered_models, L.model_versions, L.runs, L.artifacts,
                         L.fetch_errors)


def loader_module_usage(spark: SparkSession, root: str) -> DataFrame:
    """Versions and models per loader module, flagging feature-store loaders."""
    L = Landing(spark, root)
    return lr.loader_module_usage(L.registered_models, L.model_versions, L.runs, L.artifacts,
                                  L.fetch_errors)


def signature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the share of usable versions whose descriptor declares inputs."""
    L = Landing(spark, root)
    return lr.signature_coverage(L.registered_models, L.model_versions, L.artifacts,
                                 L.fetch_errors)


def feature_table_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Reverse lineage: models and versions consuming each feature table."""
    L = Landing(spark, root)
    return lr.feature_table_consumers(L.registered_models, L.model_versions, L.runs,
                                      L.artifacts, L.fetch_errors)


def dataset_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Reverse lineage: runs, versions and models trained on each logged dataset."""
    L = Landing(spark, root)
    return lr.dataset_consumers(L.registered_models, L.model_versions, L.runs, L.fetch_errors)


def dataset_digest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Models whose versions were trained on differing contents of one dataset."""
    L = Landing(spark, root)
    return lr.dataset_digest_changes(L.registered_models, L.model_versions, L.runs,
                                     L.fetch_errors)


def production_lineage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Production versions with incomplete provenance, one flag per missing piece."""
    L = Landing(spark, root)
    return lr.production_lineage_gaps(L.registered_models, L.model_versions, L.runs,
                                      L.artifacts, L.fetch_errors)


def automl_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Versions trained by AutoML experiments, with training table and target."""
    L = Landing(spark, root)
    return lr.automl_lineage(L.registered_models, L.model_versions, L.runs, L.experiments,
                             L.fetch_errors)


def deleted_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose training run or experiment is deleted or missing."""
    L = Landing(spark, root)
    return lr.deleted_lineage(L.registered_models, L.model_versions, L.runs, L.experiments)


def failed_run_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions registered from runs that did not finish successfully."""
    L = Landing(spark, root)
    return lr.failed_run_versions(L.registered_models, L.model_versions, L.runs)


def experiment_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Versions trained by someone other than their experiment's owner."""
    L = Landing(spark, root)
    return lr.experiment_owner_mismatch(L.registered_models, L.model_versions, L.runs,
                                        L.experiments, L.fetch_errors)


def owner_directory(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the users who trained it and the owners of their experiments."""
    L = Landing(spark, root)
    return lr.owner_directory(L.registered_models, L.model_versions, L.runs, L.experiments,
                              L.fetch_errors)


def best_version_per_model(spark: SparkSession, root: str, metric: str = "auc",
                           higher_is_better: bool = True) -> DataFrame:
    """Per model, the version whose training run scored best on ``metric``."""
    L = Landing(spark, root)
    return lr.best_version_per_model(L.registered_models, L.model_versions, L.runs,
                                     L.fetch_errors, metric, higher_is_better)


def model_metric_trend(spark: SparkSession, root: str, metric: str = "auc") -> DataFrame:
    """Per valued version, ``metric`` against the model's previous valued version."""
    L = Landing(spark, root)
    return lr.model_metric_trend(L.registered_models, L.model_versions, L.runs,
                                 L.fetch_errors, metric)


def version_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Per model, first and last registration and the median gap between them."""
    L = Landing(spark, root)
    return lr.version_cadence(L.registered_models, L.model_versions, L.fetch_errors)


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    """Models connected through shared datasets or feature tables."""
    L = Landing(spark, root)
    datasets, tables = lr.lineage_links(L.registered_models, L.model_versions, L.runs,
                                        L.artifacts, L.fetch_errors)
    return graphs.lineage_components(L.registered_models.select("name"), datasets, tables)


def scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The landed artifact files, one row per (run, path)."""
    return Landing(spark, root, verify=True).artifacts


def signature_changes(spark: SparkSession, root: str) -> DataFrame:
    """Input columns that each version adds, removes or retypes against the one before."""
    L = Landing(spark, root)
    return vf.signature_changes(L.registered_models, L.model_versions, L.artifacts, L.fetch_errors)


def requirement_usage(spark: SparkSession, root: str) -> DataFrame:
    """Versions and models that need each Python package release."""
    L = Landing(spark, root)
    return vf.requirement_usage(L.registered_models, L.model_versions, L.artifacts, L.fetch_errors)
