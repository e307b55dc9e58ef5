"""Download archives from the publisher's site on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from forecourt.sources.manifest import list_archives, template_manifest
from forecourt.sources.tasks.transfer import FETCHED, UNCHANGED, fetch
from forecourt.storage.files import Folder
from forecourt.storage.scratch import materialize, scratch_path


@dataclass(frozen=True)
class DownloadPolicy:
    """Concurrency, timeout and retry settings for downloads. Retries use exponential backoff."""

    connections: int = 8
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 2


def download(
    manifest: DataFrame, folder: str, policy: DownloadPolicy = DownloadPolicy()
) -> DataFrame:
    """Download the manifest's URLs to a shared folder and return a manifest of the downloads.

    Adds an ``outcome`` of 'fetched', 'unchanged', 'unpublished' or 'unreachable' to each row, with
    its ``cause`` or ``n_bytes``; ``location`` is null for the last two. Files are moved to their
    final path only when complete. Existing files are kept unless replaced by a newer version.
    """
    root = Folder(manifest.sparkSession, folder).root
    retry_args = (policy.timeout_seconds, policy.attempts, policy.pause_seconds)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [
                fetch(url, f"{root}/{file_name}", *retry_args)
                for url, file_name in zip(batch["location"], batch["file_name"])
            ]
            yield batch.join(
                pd.DataFrame(results, columns=["outcome", "cause", "n_bytes"])
            )

    schema = f"{manifest.schema.toDDL()}, outcome string, cause string, n_bytes bigint"
    results_df = manifest.repartition(policy.connections, "file_name").mapInPandas(
        fetch_partition, schema
    )
    is_current = col("outcome").isin(FETCHED, UNCHANGED)
    download_path = when(is_current, concat(lit(f"{root}/"), "file_name"))
    return materialize(
        results_df.withColumn("location", download_path), "downloads"
    ).frame


def open_archives(
    spark: SparkSession, location: str, first_year: int, last_year: int
) -> DataFrame:
    """Return the manifest for a template, folder or table, downloading remote URLs first."""
    if "{year}" not in location:
        return list_archives(spark, location)
    manifest = template_manifest(spark, location, first_year, last_year)
    if location.startswith(("http:", "https:", "ftp:")):
        return download(manifest, scratch_path(spark, "archives"))
    return manifest
