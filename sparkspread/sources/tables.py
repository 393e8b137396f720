"""Input tables: Parquet files or folders named `<table>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkspread.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """A declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table `name` exists in `data_dir`."""
    return path_exists(spark, table_path(data_dir, name))


def check_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: " + "; ".join(mismatches))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its schema and select the declared columns."""
    expected_schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, expected_schema)
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )
