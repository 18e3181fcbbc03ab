"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.sources.folder import Folder


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from `data_dir` using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, validating and selecting the columns in `schema`."""
    return schemas.require_columns(spark.read.parquet(path), schema)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from complete files as they land under `folder`, oldest first. The directory need not exist yet."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(Folder(spark, folder).pattern)
