"""Reading the landed registry tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regaudit.sources.schemas import LANDED


class SchemaMismatch(ValueError):
    """A landed table's stored schema differs from its declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(dtype: T.DataType):
    """A comparable form of a type that ignores nullability."""
    if isinstance(dtype, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp_ntz"
    return dtype.typeName()


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored schema of a landed table differs from the declared one.

    Only file footers are read, so the check costs one metadata read.
    """
    declared = LANDED[name]
    stored = spark.read.parquet(table_path(root, name)).schema
    stored_fields = {f.name: f for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_fields.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif _shape(found.dataType) != _shape(field.dataType):
            problems.append(
                f"column {field.name}: stored {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_landed(spark: SparkSession, root: str, name: str, *, verify: bool = False) -> DataFrame:
    """One landed table, read with its declared schema (no inference)."""
    if verify:
        check_schema(spark, root, name)
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


class Landing:
    """The six landed tables below one root folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str, *, verify: bool = False):
        self.spark = spark
        self.root = root
        self.verify = verify

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name, verify=self.verify)

    def tables(self) -> tuple[DataFrame, ...]:
        """All six, in the order in which the inventory operators take them."""
        return (self.registered_models, self.model_versions, self.runs, self.experiments,
                self.artifacts, self.fetch_errors)

    @cached_property
    def registered_models(self) -> DataFrame:
        return self.table("registered_models")

    @cached_property
    def model_versions(self) -> DataFrame:
        return self.table("model_versions")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @cached_property
    def experiments(self) -> DataFrame:
        return self.table("experiments")

    @cached_property
    def artifacts(self) -> DataFrame:
        return self.table("artifacts")

    @cached_property
    def fetch_errors(self) -> DataFrame:
        return self.table("fetch_errors")


def stream_landed(spark: SparkSession, root: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of newly arriving parquet files.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from its parent folder, keeping
    only files of that name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return reader.parquet(path)
