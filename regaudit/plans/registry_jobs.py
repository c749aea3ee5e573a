"""Registry jobs: each reads the landed tables below ``root`` and returns the
report as a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.operators import current as cur
from regaudit.operators import listings
from regaudit.operators import registry_reports as rr
from regaudit.operators import versions as ver
from regaudit.session import fresh_dir, saved
from regaudit.sources import page_table
from regaudit.sources.landing import Landing, table_path
from regaudit.sources.schemas import LISTING_PAGES


def current_models(spark: SparkSession, root: str) -> DataFrame:
    """One current row per registered model name, tags as a map."""
    return cur.current_models(Landing(spark, root, verify=True).registered_models)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (model name, version text)."""
    return cur.current_versions(Landing(spark, root).model_versions)


def current_runs(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per run with tags, params and metrics as maps."""
    return cur.current_runs(Landing(spark, root).runs)


def current_experiments(spark: SparkSession, root: str) -> DataFrame:
    """One row per experiment with owner and AutoML tags pulled out."""
    return cur.current_experiments(Landing(spark, root).experiments)


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag maps of every current model, version, run and experiment."""
    L = Landing(spark, root)
    return cur.normalize_tags(L.registered_models, L.model_versions, L.runs, L.experiments)


def join_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every listed version of every listed model."""
    L = Landing(spark, root)
    return ver.join_model_versions(L.registered_models, L.model_versions)


def version_details(spark: SparkSession, root: str) -> DataFrame:
    """Inventory columns 1-12 per usable version."""
    L = Landing(spark, root)
    return ver.version_details(L.registered_models, L.model_versions, L.fetch_errors)


def models_without_versions(spark: SparkSession, root: str) -> DataFrame:
    """NO_VERSIONS placeholder rows."""
    L = Landing(spark, root)
    return ver.models_without_versions(L.registered_models, L.model_versions, L.fetch_errors)


def model_errors(spark: SparkSession, root: str) -> DataFrame:
    """ERROR placeholder rows."""
    L = Landing(spark, root)
    return ver.model_errors(L.registered_models, L.model_versions, L.fetch_errors)


def quarantine_versions(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    """Version rows the inventory cannot use, written to a side table.

    The side table is parquet at ``side_table`` (which must not exist yet) or
    in a new folder below the shared checkpoint folder; the returned DataFrame
    reads it back.
    """
    L = Landing(spark, root)
    q = ver.quarantine_versions(L.registered_models, L.model_versions, L.fetch_errors)
    target = side_table or fresh_dir(spark, "quarantine_versions")
    q.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("name", "version", "list_pos", "fetched_at",
                                             "reason")


def run_errors(spark: SparkSession, root: str) -> DataFrame:
    """Usable versions whose run lookup failed."""
    L = Landing(spark, root)
    return rr.run_errors(L.registered_models, L.model_versions, L.runs, L.fetch_errors)


def latest_versions_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per model and stage, the newest version in that stage."""
    L = Landing(spark, root)
    return rr.latest_versions_by_stage(L.registered_models, L.model_versions)


def alias_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each model alias with the version holding it, flagging contested aliases."""
    L = Landing(spark, root)
    return rr.alias_assignments(L.registered_models, L.model_versions)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per listed model, how many versions sit in each stage."""
    L = Landing(spark, root)
    return rr.stage_counts(L.registered_models, L.model_versions)


def orphan_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of unlisted models, with a listed name that differs only in case."""
    L = Landing(spark, root)
    return rr.orphan_versions(L.registered_models, L.model_versions)


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per model: latest and production version, counts, errors."""
    L = Landing(spark, root)
    return rr.model_summary(L.registered_models, L.model_versions, L.fetch_errors)


def version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per model, version numbers missing below its highest version."""
    L = Landing(spark, root)
    return rr.version_gaps(L.registered_models, L.model_versions)


def stale_models(spark: SparkSession, root: str, as_of_ms: int | None = None,
                 days: int = 365) -> DataFrame:
    """Production models with no new version for ``days`` days before ``as_of_ms``
    (default: the latest landing time of the version listing)."""
    L = Landing(spark, root)
    if as_of_ms is None:
        as_of_ms = L.model_versions.agg(F.unix_millis(F.max("fetched_at"))).first()[0]
    return rr.stale_models(L.registered_models, L.model_versions, int(as_of_ms or 0), days)


def shared_run_versions(spark: SparkSession, root: str) -> DataFrame:
    """Runs registered as two or more model versions."""
    return rr.shared_run_versions(Landing(spark, root).model_versions)


def name_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Model names that collide once case, Unicode form and edge spaces are folded."""
    return rr.name_case_collisions(Landing(spark, root).registered_models)


def versions_by_model_name(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """All versions of one model by exact name (default: the first listed name)."""
    L = Landing(spark, root)
    if name is None:
        name = L.registered_models.agg(F.min("name")).first()[0]
    return rr.versions_by_model_name(L.model_versions, name)


def registry_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Versions registered per month and stage with subtotals and a total."""
    L = Landing(spark, root)
    return rr.registry_growth_monthly(L.registered_models, L.model_versions)


def pending_run_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Run ids versions need that are neither landed nor recorded as failed."""
    L = Landing(spark, root)
    return rr.pending_run_fetches(L.model_versions, L.runs, L.fetch_errors)


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Recorded lookup failures by entity and error code."""
    return rr.error_summary(Landing(spark, root).fetch_errors)


def source_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per landed table; fails first on a schema mismatch."""
    L = Landing(spark, root, verify=True)
    return rr.source_validation(L.registered_models, L.model_versions, L.runs, L.experiments,
                                L.artifacts, L.fetch_errors)


def version_stage_history(spark: SparkSession, root: str) -> DataFrame:
    """Stage changes of every model version across its landed snapshots."""
    return rr.version_stage_history(Landing(spark, root).model_versions)


def scan_models(spark: SparkSession, root: str) -> DataFrame:
    """The model listing as landed: every page's rows, repeats kept."""
    return Landing(spark, root, verify=True).registered_models


def scan_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version listings as landed, in listing order per model."""
    return Landing(spark, root, verify=True).model_versions


def scan_experiments(spark: SparkSession, root: str) -> DataFrame:
    """The experiments as landed."""
    return Landing(spark, root, verify=True).experiments


def normalize_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Per current model version, its aliases as a list (empty when absent)."""
    return cur.current_versions(Landing(spark, root).model_versions) \
        .select("name", "version", "aliases")


def read_pages(spark: SparkSession, root: str, unreadable_dir: str | None = None) -> DataFrame:
    """The landed listing pages, parsed once; unreadable ones are written to ``unreadable_dir``."""
    pages = page_table.parsed_pages(
        spark.read.schema(LISTING_PAGES).parquet(table_path(root, "listing_pages")))
    page_table.unreadable_pages(pages).write.parquet(
        unreadable_dir or fresh_dir(spark, "unreadable_pages"))
    return pages


def landed_pages(spark: SparkSession, root: str, unreadable_dir: str | None = None) -> DataFrame:
    """Entries of all landed listing pages, as model and version rows.

    Unreadable pages are written with their bodies to ``unreadable_dir`` (default: a new
    folder below the shared checkpoint folder), so that they can be fetched again.
    """
    return page_table.listed_entries(read_pages(spark, root, unreadable_dir))


def incomplete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that lack pages or stop early: what they don't name may still exist."""
    return listings.incomplete_listings(read_pages(spark, root))


def listing_sync(spark: SparkSession, root: str, synced_dir: str | None = None) -> DataFrame:
    """Stored model versions brought up to date from complete listings, with each row's action.

    The versions that remain are written to ``synced_dir`` (default: a new folder below the
    shared checkpoint folder) in the form of the table ``model_versions``.
    """
    synced = saved(listings.listing_sync(read_pages(spark, root), Landing(spark, root).model_versions), "sync")
    listings.as_landed(synced.where("action != 'deleted'").drop("action")) \
        .write.parquet(synced_dir or fresh_dir(spark, "synced_versions"))
    return synced
