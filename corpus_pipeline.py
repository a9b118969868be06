"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read by the next,
so losing an executor recomputes only part of the current stage, never earlier stages.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All but the last pass extra columns through, regardless of their names or null values.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from carelake.llm.decontamination import drop_contaminated
from carelake.llm.line_dedup import drop_repeated_blocks
from carelake.llm.quality_rules import drop_low_quality
from carelake.llm.queries import compute_token_digests
from carelake.llm.simhash import drop_near_duplicates
from carelake.llm.tables import tune_for_text_processing, read_benchmark
from carelake.session import new_scratch_path
from carelake.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The rules depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(tune_for_text_processing(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents this leaves empty.

    Documents are ordered by ascending ID, nulls last, with ties broken by a hash of the text.
    Duplicate rows get the same result. Null and empty input texts are kept, and ``n_chars`` is
    recomputed.
    """
    deduplicated_df = drop_repeated_blocks(tune_for_text_processing(docs))
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row for the first document in each SimHash group.

    Documents are ordered as in ``dedup_lines``. Null texts and texts with no words share one group.
    """
    return drop_near_duplicates(tune_for_text_processing(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        tune_for_text_processing(docs), read_benchmark(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and their decoded bytes.

    Emits one row per input row, even for null or duplicate IDs. Null or empty text has no tokens.
    """
    return compute_token_digests(tune_for_text_processing(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    checkpoint_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean and tokenize the documents of a data folder."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    folders = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), folders.data).write.parquet(folders.output)
