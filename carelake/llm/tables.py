"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
# Minimum split size that Spark uses when planning scan tasks.
MIN_SPLIT_BYTES = 4 * 2**20
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_for_text_processing(_read(spark, data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_for_text_processing(_read(spark, data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "benchmark")


def tune_for_text_processing(df: DataFrame) -> DataFrame:
    """Tune a table scan for CPU- and memory-intensive text processing.

    Repartition tables that are too small to give each core a task. If the session has no Arrow
    batch size configured for Python workers, set one that suits large rows.
    """
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, BATCH_SIZE)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(n_cores) if size_bytes < n_cores * MIN_SPLIT_BYTES else df


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
