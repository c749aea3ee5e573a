"""Inventory jobs: build, count, export and publish the registry inventory."""

from __future__ import annotations

from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regaudit.operators import inventory as inv
from regaudit.operators import inventory_diff as diff
from regaudit.operators import inventory_history as history
from regaudit.operators import listings
from regaudit.plans.registry_jobs import read_pages
from regaudit.sources import page_table
from regaudit.sources.landing import Landing, table_path
from regaudit.sources.schemas import INVENTORY, INVENTORY_NAMES, REGISTERED_MODELS
from regaudit.session import folder_exists, fresh_dir, job_dir, saved

# CSV options under which every inventory cell reads back exactly: quotes,
# commas, line breaks and edge spaces survive, and NULL is told apart from ''.
CSV_NULL_MARK = "\\N"
LIKE_NULL_MARK = r"\A\\+N\z"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": CSV_NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _inputs(spark: SparkSession, root: str, verify: bool = False):
    return Landing(spark, root, verify=verify).tables()


def registry_inventory(spark: SparkSession, root: str, workspace_host: str = "",
                       extracted_at: str | None = None, include_run_params: bool = True,
                       include_run_metrics: bool = True) -> DataFrame:
    """The full 47-column inventory."""
    return inv.registry_inventory(*_inputs(spark, root), workspace_host=workspace_host,
                                  extracted_at=extracted_at,
                                  include_run_params=include_run_params,
                                  include_run_metrics=include_run_metrics)


def version_metadata(spark: SparkSession, root: str, workspace_host: str = "",
                     include_run_params: bool = True,
                     include_run_metrics: bool = True) -> DataFrame:
    """Inventory columns 1-46 for each usable version."""
    return inv.version_metadata(*_inputs(spark, root), workspace_host=workspace_host,
                                include_run_params=include_run_params,
                                include_run_metrics=include_run_metrics)


def recently_landed_models(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Names of models with a version row that landed within ``days`` of the newest one."""
    versions = Landing(spark, root).model_versions
    newest = versions.agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return versions.select("name").limit(0)
    return versions.where(F.col("fetched_at") >= F.lit(newest - timedelta(days=days))) \
        .select("name").distinct()


def inventory_for_models(spark: SparkSession, root: str, names: list[str] | None = None,
                         workspace_host: str = "", extracted_at: str | None = None) -> DataFrame:
    """Inventory rows of the given models only, equal to the full inventory's rows for them.

    Without ``names``, the models whose versions landed within the last day are refreshed.
    """
    wanted = recently_landed_models(spark, root) if names is None else \
        spark.createDataFrame([(name,) for name in names], "name string")
    return inv.inventory_of_models(wanted, *_inputs(spark, root), workspace_host=workspace_host,
                                   extracted_at=extracted_at)


def inventory_diff(spark: SparkSession, root: str, old: str | None = None,
                   new: str | None = None) -> DataFrame:
    """Versions added, removed and changed between two extractions in the table ``inventory``.

    By default the last two extractions; if there is only one, all its rows are new.
    """
    table = spark.read.schema(INVENTORY).parquet(table_path(root, "inventory"))
    if old is None or new is None:
        last = [r[0] for r in table.select("extracted_at").distinct()
                .orderBy(F.desc_nulls_last("extracted_at")).limit(2).collect()] + [None, None]
        old, new = old or last[1], new or last[0]
    return diff.inventory_diff(table, old, new)


def extraction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Models listed, inventory rows and rows carrying an error."""
    models, versions, runs, _, _, errors = _inputs(spark, root)
    return inv.extraction_stats(models, versions, runs, errors)


def csv_file_name(extracted_at: str) -> str:
    """``mlflow_registry_metadata_<yyyyMMdd_HHmmss>.csv`` for an ISO time."""
    stamp = datetime.fromisoformat(extracted_at).strftime("%Y%m%d_%H%M%S")
    return f"mlflow_registry_metadata_{stamp}.csv"


def _text_cells(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType()
                       else F.col(f.name) for f in df.schema.fields])


def write_csv(rows: DataFrame, models: int, path: str) -> dict[str, int]:
    """Writes inventory rows as CSV with a header and returns the three extraction counters.

    Rows and errors are counted by an observation during the write, so the inventory is
    computed once. The counters are also stored as JSON, in a folder beside the CSV. NULL is
    written as ``\\N``; a text that reads like that mark gets one more backslash, which
    :func:`read_inventory_csv` takes away.
    """
    seen = Observation()
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col("extraction_error") != "").alias("errors"))
    _text_cells(counted, lambda c: F.when(c.rlike(LIKE_NULL_MARK), F.concat(F.lit("\\"), c))
                .otherwise(c)) \
        .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    counters = {"total_models": models, "total_rows": int(seen.get["rows"]), "errors": int(seen.get["errors"])}
    _counters(rows.sparkSession, counters).write.json(f"{path.removesuffix('.csv')}_counters.json")
    return counters


def _counters(spark: SparkSession, counters: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([tuple(counters.values())], ", ".join(f"{c} bigint" for c in counters))


def inventory_csv_export(spark: SparkSession, root: str, out_dir: str | None = None,
                         workspace_host: str = "", extracted_at: str | None = None) -> DataFrame:
    """Write the inventory as CSV with a header and report name and counts.

    The CSV is a folder of part files named after the extraction time, below
    ``out_dir`` (default: a new folder below the shared checkpoint folder). See
    :func:`write_csv` for its format and the counters beside it.
    """
    stamp = extracted_at or inv.extraction_time()
    inputs = _inputs(spark, root, verify=True)
    rows = inv.registry_inventory(*inputs, workspace_host=workspace_host, extracted_at=stamp)
    path = f"{(out_dir or fresh_dir(spark, 'exports')).rstrip('/')}/{csv_file_name(stamp)}"
    counters = write_csv(rows, inputs[0].select("name").distinct().count(), path)
    return spark.createDataFrame(
        [(path, counters["total_rows"], len(INVENTORY_NAMES))],
        "csv_path string, row_count bigint, column_count int")


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported inventory CSV back with its declared schema."""
    cells = spark.read.schema(INVENTORY).options(**CSV_READ_OPTIONS).csv(path)
    return _text_cells(cells, lambda c: F.when(c.rlike(LIKE_NULL_MARK), F.substr(c, F.lit(2)))
                       .otherwise(c))


def publish(rows: DataFrame, target: str, stamp: str) -> str:
    """Replaces the partition of one extraction time in the inventory table; returns its folder."""
    partition = f"{target.rstrip('/')}/extracted_at={quote(stamp, safe=' +')}"
    rows.drop("extracted_at").write.mode("overwrite").parquet(partition)
    return partition


def inventory_table_write(spark: SparkSession, root: str, table_path: str | None = None,
                          extracted_at: str | None = None,
                          workspace_host: str = "") -> DataFrame:
    """Publish one extraction into a parquet table partitioned by ``extracted_at``.

    The partition of this extraction time is replaced as a whole, also by an extraction
    without rows, so rerunning or restarting the same extraction never doubles or keeps rows
    and other extractions stay untouched.
    """
    stamp = extracted_at or inv.extraction_time()
    target = table_path or job_dir(spark, "inventory_table")
    rows = inv.registry_inventory(*_inputs(spark, root), workspace_host=workspace_host,
                                  extracted_at=stamp)
    partition = publish(rows, target, stamp)
    written = spark.read.parquet(partition).count()
    return spark.createDataFrame([(target, stamp, int(written))],
                                 "table_name string, extracted_at string, rows_written bigint")


def inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Each model version's periods without change over all extractions in the table ``inventory``."""
    return history.inventory_history(spark.read.schema(INVENTORY).parquet(table_path(root, "inventory")))


def registry_extraction(spark: SparkSession, root: str, table_path: str | None = None,
                        out_dir: str | None = None, workspace_host: str = "",
                        extracted_at: str | None = None) -> DataFrame:
    """The whole extraction from landed listing pages on: sync, build, publish, count.

    Models are those that the pages list; their versions are the stored ones brought up to
    date from complete listings. The inventory goes to the inventory table and to a CSV
    (defaults below the shared checkpoint folder), unless a listing of models is incomplete:
    then models would be missing, so nothing is published and only the counters are returned.
    Running again for the same ``extracted_at`` replaces what the table holds for it.
    """
    stamp = extracted_at or inv.extraction_time()
    pages = read_pages(spark, root)
    landed = Landing(spark, root)
    entries = page_table.listed_entries(pages).where("entity = 'model'")
    models = listings.as_landed(entries.select(*[c for c in REGISTERED_MODELS.names]))
    versions = saved(listings.as_landed(listings.listing_sync(pages, landed.model_versions)
                                        .where("action != 'deleted'").drop("action")), "sync")
    rows = inv.registry_inventory(
        models, versions, landed.runs, landed.experiments, landed.artifacts, landed.fetch_errors,
        workspace_host=workspace_host, extracted_at=stamp)
    count = models.select("name").distinct().count()
    if listings.incomplete_listings(pages).where("model_name is null").isEmpty():
        path = f"{(out_dir or fresh_dir(spark, 'exports')).rstrip('/')}/{csv_file_name(stamp)}"
        if folder_exists(spark, path):  # before the table changes
            raise FileExistsError(path)
        partition = publish(rows, table_path or job_dir(spark, "inventory_table"), stamp)
        published = spark.read.schema(rows.drop("extracted_at").schema).parquet(partition)
        return _counters(spark, write_csv(
            published.withColumn("extracted_at", F.lit(stamp)).select(*rows.columns), count, path))
    return rows.agg(F.lit(count).cast("bigint").alias("total_models"), F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(F.col("extraction_error") != "").alias("errors"))
