"""Read source files as ``(path, arrived_at, content)`` rows, the input schema of every loader.

Files can come from a table of file contents or directly from a directory. A row is limited to
2 GB; use ``split_csv`` or ``large_csv`` for larger files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, make_valid_utf8

from carelake.sources.tables import STREAM_OPTIONS

EXPORT_ENCODING = "ISO-8859-1"


def select_landed_files(landed_csv: DataFrame, folder: str | None = None) -> DataFrame:
    """Select the CSV files from one or all landing folders, keeping the ``folder`` column."""
    files = landed_csv if folder is None else landed_csv.filter(col("folder") == folder)
    return files.selectExpr(
        "file_path AS path", "landed_at AS arrived_at", "content", "folder"
    )


def select_page_files(pages: DataFrame) -> DataFrame:
    """Select the fetched report API responses as file rows."""
    return pages.selectExpr(
        "page_path AS path", "fetched_at AS arrived_at", "body AS content"
    )


def select_export_files(exports: DataFrame) -> DataFrame:
    """Select the downloaded payment exports as file rows with binary content."""
    return exports.selectExpr(
        "download_url AS path", "published_at AS arrived_at", "content"
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files under ``folder`` as binary, along with their ``length``.

    Files are opened only if ``content`` is used.
    """
    return _select_file_columns(spark.read.load(folder, **_folder_options(pattern)))


def stream_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Streaming version of ``read_folder``. Each file is ingested once and left in place."""
    return _select_file_columns(
        spark.readStream.load(folder, **_folder_options(pattern), **STREAM_OPTIONS)
    )


def decoded(files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode ``content`` to a string. Invalid UTF-8 is replaced instead of failing the job."""
    if encoding.upper() == "UTF-8":
        return files.withColumn(
            "content", make_valid_utf8(col("content").cast("string"))
        )
    return files.withColumn("content", decode("content", encoding))


def _folder_options(pattern: str) -> dict[str, object]:
    return {
        "format": "binaryFile",
        "schema": "path string, modificationTime timestamp, length bigint, content binary",
        "recursiveFileLookup": True,
        "pathGlobFilter": pattern,
    }


def _select_file_columns(binary_files: DataFrame) -> DataFrame:
    modified_at_utc = "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz))"
    return binary_files.selectExpr(
        "path",
        f"{modified_at_utc} AS arrived_at",
        "content",
        "length",
        "_metadata.file_path AS uri",
    )
