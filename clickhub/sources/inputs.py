"""Readers for the input tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickhub.sources.schemas import INPUT_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def stream_source_path(data_dir: str, table_name: str) -> str:
    """Return the table path as a glob, the only way ``readStream`` accepts a single file."""
    return f"{data_dir}/{{{table_name}.parquet}}"
