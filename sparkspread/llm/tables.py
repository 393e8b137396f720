"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string"},
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the columns in the schema of `table` and cast them to their declared types."""
    return df.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in TABLE_SCHEMAS[table].items()
        )
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` and conform it to the declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)
