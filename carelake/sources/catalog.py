"""Resolve payment export URLs from the dataset catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    replace,
    struct,
    transform,
)

from carelake.functions.json_text import STRICT_JSON_OPTIONS, parse_json_object

DOWNLOAD_HOST = "https://downloads.payments.example"
CSV_MEDIA_TYPE = "text/csv"


def csv_download_url(record_column: str) -> Column:
    """Return the URL of a catalog record's first CSV distribution, or null if there is none."""
    entries = transform(
        parse_json_object(record_column, "distribution: array<string>")["distribution"],
        lambda text: from_json(
            text, "mediaType string, downloadURL string", STRICT_JSON_OPTIONS
        ),
    )
    csv_entries = F.filter(entries, lambda entry: entry["mediaType"] == CSV_MEDIA_TYPE)
    return get(csv_entries, 0)["downloadURL"]


def resolve_download_urls(
    catalog: DataFrame, exports: DataFrame, host: str = DOWNLOAD_HOST
) -> DataFrame:
    """Return each dataset's current CSV URL, its relative path and whether it has been fetched.

    URLs change with every publication, so they are resolved on each load.
    """
    datasets = catalog.select(
        "dataset_id", csv_download_url("record_json").alias("download_url")
    )
    # Salt null URLs with the dataset ID to avoid skewing the join into a single partition.
    join_key = struct(isnull("download_url"), coalesce("download_url", "dataset_id"))
    fetched = exports.select("path")
    return datasets.join(
        fetched, join_key == struct(lit(False), "path"), "left"
    ).select(
        "dataset_id",
        "download_url",
        replace("download_url", lit(host)).alias("relative_path"),
        col("path").isNotNull().alias("is_fetched"),
    )
