"""Shared intermediate views of one registry snapshot.

Jobs that touch the same tables several times (the inventory, its counters,
its placeholders) build each intermediate once here, so that every use shares
one scan, one deduplicating shuffle and one parse of each artifact file, and
Spark can reuse the exchange instead of repeating it per use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.documents import history_udf
from regaudit.functions.entries import entry_value
from regaudit.functions.versions import py_int
from regaudit.operators.current import latest_rows, listed_models
from regaudit.operators.lineage import parsed_descriptors, parsed_specs
from regaudit.operators.runs import TAG_MODEL_HISTORY
from regaudit.operators.versions import failed_listings, failed_runs, first_invalid
from regaudit.session import ensure_checkpoint_dir

VERSION_COLUMNS = ["name", "version", "list_pos", "status", "description", "source", "run_id",
                   "run_link", "creation_timestamp", "last_updated_timestamp", "current_stage",
                   "tags", "fetched_at"]
RUN_INFO = ["run_id", "experiment_id", "artifact_uri", "run_name", "status", "user_id",
            "start_time", "end_time", "lifecycle_stage", "tags", "dataset_inputs", "fetched_at"]


class RegistryViews:
    """Intermediates of one snapshot of the six landed tables (tables a job
    does not read may be ``None``).

    With ``materialize`` the version-side views that many steps read (the
    deduplicated listing and the usable versions) are checkpointed once to the
    shared checkpoint folder: each later use scans those files instead of
    repeating the deduplicating shuffle, and a lost executor recomputes
    nothing before the checkpoint.
    """

    def __init__(self, models: DataFrame, versions: DataFrame, runs: DataFrame,
                 experiments: DataFrame | None, artifacts: DataFrame | None,
                 fetch_errors: DataFrame,
                 include_run_params: bool = True, include_run_metrics: bool = True,
                 materialize: bool = False):
        self.models, self.versions, self.runs = models, versions, runs
        self.experiments, self.artifacts, self.fetch_errors = experiments, artifacts, fetch_errors
        self.include_run_params = include_run_params
        self.include_run_metrics = include_run_metrics
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def listed_models(self) -> DataFrame:
        """Model name and description of its latest listing row."""
        return listed_models(self.models)

    @cached_property
    def listing_failures(self) -> DataFrame:
        """Models whose version listing failed, with the latest message."""
        return failed_listings(self.fetch_errors)

    @cached_property
    def listed_versions(self) -> DataFrame:
        """Latest row per (name, version) of listed models, with
        ``model_description`` and ``version_number``."""
        cur = latest_rows(self.versions.select(*VERSION_COLUMNS), ["name", "version"])
        models = self.listed_models.withColumnRenamed("description", "model_description")
        return self._keep(cur.join(models, "name")
                          .withColumn("version_number", py_int("version")))

    @cached_property
    def first_invalid(self) -> DataFrame:
        return first_invalid(self.listed_versions)

    @cached_property
    def usable_versions(self) -> DataFrame:
        """Versions the inventory emits, in the shape of :attr:`listed_versions`."""
        failed = self.listing_failures.select("name")
        bad = self.first_invalid.select("name", "first_invalid_pos")
        return self._keep(
            self.listed_versions.join(failed, "name", "left_anti")
            .join(bad, "name", "left")
            .where(F.col("version_number").isNotNull()
                   & (F.col("first_invalid_pos").isNull()
                      | (F.col("list_pos") < F.col("first_invalid_pos"))))
            .drop("first_invalid_pos"))

    def latest_runs_of(self, run_ids: DataFrame) -> DataFrame:
        """Latest snapshot of each given run with every column the inventory reads.

        Snapshots of other runs are dropped before any is compared or moved further. ``_h`` is
        the parsed model history. It is parsed where runs are scanned, because Spark forgets
        how rows are partitioned when they pass Python, and would move the wide rows again.
        """
        cols = list(RUN_INFO)
        if self.include_run_params:
            cols.append("params")
        if self.include_run_metrics:
            cols.append("metrics")
        history = history_udf(F.nullif(entry_value("tags", TAG_MODEL_HISTORY), F.lit("")))
        return latest_rows(self.runs.select(*cols, history.alias("_h"))
                           .join(run_ids, "run_id", "left_semi"), ["run_id"])

    @cached_property
    def landed_run_ids(self) -> DataFrame:
        return self.runs.select("run_id").distinct()

    @cached_property
    def run_failures(self) -> DataFrame:
        """Runs whose lookup failed, with the latest message."""
        return failed_runs(self.fetch_errors)

    @cached_property
    def descriptors(self) -> DataFrame:
        """Each run's parsed model descriptor (``run_id``, ``d``)."""
        return parsed_descriptors(self.artifacts)

    @cached_property
    def specs(self) -> DataFrame:
        """Each run's parsed feature spec (``run_id``, ``s``)."""
        return parsed_specs(self.artifacts)
