"""Schemas and reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS`, including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, table))
