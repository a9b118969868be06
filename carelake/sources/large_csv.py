"""Read CSV extracts that are too large for a single row, using Spark's built-in CSV reader.

The output has the same structure as that of ``csv_records``, so the same loaders accept both. All
files in a read must have the same header, and the position of a malformed record is not reported.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from carelake.operators.reshape import align_to_schema
from carelake.schemas import RawLayout

CORRUPT_RECORD_COLUMN = "_malformed_text"


@dataclass(frozen=True)
class LargeCsv:
    """Reader for a CSV file with a header, or a directory of them. A missing path is an error.

    If ``has_quoted_line_breaks`` is false, a single file can be split across multiple tasks.
    """

    spark: SparkSession
    path: str
    encoding: str = "UTF-8"
    has_quoted_line_breaks: bool = True

    def records_by_name(self, layout: RawLayout) -> DataFrame:
        """Map fields to layout columns by header name, ignoring case and surrounding whitespace.

        A file with a mismatched header fails the read rather than having its values swapped.
        """
        header = self._reader().csv(self.path).columns
        records = self._read(header, enforceSchema=False)
        normalized = records.toDF(*[name.strip().lower() for name in records.columns])
        renames = {
            header_name: column for column, header_name in layout.header_names.items()
        }
        return _conform_to_layout(normalized.withColumnsRenamed(renames), layout)

    def records_by_position(self, layout: RawLayout) -> DataFrame:
        """Map fields to layout columns by position. The first record is always skipped."""
        return _conform_to_layout(
            self._read(list(layout.columns), enforceSchema=True), layout
        )

    def _reader(self) -> DataFrameReader:
        # Disable column pruning so Spark detects records with too many or too few fields.
        return self.spark.read.options(
            header=True,
            escape='"',
            charToEscapeQuoteEscaping='"',
            encoding=self.encoding,
            multiLine=self.has_quoted_line_breaks,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            columnPruning=False,
        )

    def _read(self, columns: list[str], **options: bool) -> DataFrame:
        records = self._reader().csv(
            self.path, _string_schema([*columns, CORRUPT_RECORD_COLUMN]), **options
        )
        return records.withColumn("_path", col("_metadata.file_path"))


def _conform_to_layout(df: DataFrame, layout: RawLayout) -> DataFrame:
    conformed = align_to_schema(
        df, _string_schema([*layout.columns, CORRUPT_RECORD_COLUMN, "_path"])
    )
    rejection = struct(
        lit("malformed").alias("reason"),
        col(CORRUPT_RECORD_COLUMN).alias("record_text"),
    )
    return conformed.select(
        col("_path").alias("path"),
        *layout.columns,
        when(col(CORRUPT_RECORD_COLUMN).isNotNull(), rejection).alias("rejection"),
    )


def _string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
