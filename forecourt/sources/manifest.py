"""Build archive manifests from a URL or path template, a folder of ZIP files or a Parquet table.

A manifest has one row per archive: ``archive_id``, ``ano_ref``, ``semestre_ref`` and ``file_name``,
optionally ``reissue_id``, ``published_at`` and ``n_bytes``, and either the file content as
``zip_bytes`` or its ``location`` on shared storage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    lit,
    regexp_extract,
    replace,
    sequence,
    substr,
    xxhash64,
    zeroifnull,
)

from forecourt.errors import JobAbortedError
from forecourt.operators.cleaning import tag_period
from forecourt.session import estimated_bytes
from forecourt.storage.files import Folder

# Schema and options for listing archives with the binaryFile source. Content is not read here.
FOLDER_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FOLDER_OPTIONS = {"pathGlobFilter": "*.zip", "recursiveFileLookup": "true"}

_FILE_PERIOD_PATTERN = r"([0-9]{4})-0?([12])\.zip\z"


def require_year_range(first_year: int, last_year: int) -> None:
    if first_year > last_year:
        raise JobAbortedError(f"The year range {first_year} to {last_year} is reversed")


def filter_by_years(archives: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Filter archives to an inclusive year range."""
    require_year_range(first_year, last_year)
    return archives.filter(col("ano_ref").between(first_year, last_year))


def as_reissues(archives: DataFrame) -> DataFrame:
    """Add any missing reissue columns, defaulting ``reissue_id`` to 0 and ``published_at`` to now."""
    defaults = {"reissue_id": lit(0), "published_at": current_timestamp()}
    return archives.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in archives.columns
        }
    )


def archive_size(archives: DataFrame) -> Column:
    """Estimate each archive's size in bytes, or return null if only its location is known.

    Archives stored in a table use the mean size, which avoids reading their content.
    """
    if "zip_bytes" in archives.columns:
        return lit(estimated_bytes(archives) / max(archives.count(), 1))
    return zeroifnull("n_bytes") if "n_bytes" in archives.columns else lit(None)


def expand_periods(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Explode each row into one row per half-year in an inclusive year range."""
    require_year_range(first_year, last_year)
    years = sequence(lit(first_year), lit(last_year))
    return df.withColumn("ano_ref", explode(years)).withColumn(
        "semestre_ref", explode(array(lit(1), lit(2)))
    )


def periods(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return ``ano_ref`` and ``semestre_ref`` for every half-year in an inclusive year range."""
    return expand_periods(spark.range(1, numPartitions=1), first_year, last_year).drop(
        "id"
    )


def template_manifest(
    spark: SparkSession,
    template: str,
    first_year: int,
    last_year: int,
    volumes: DataFrame | None = None,
) -> DataFrame:
    """The manifest of a template such as ``.../ca-{year}-0{half}.zip``, published or not.

    Where a period comes in several files, the template has a ``{volume}`` and ``volumes`` lists
    its values in a column of that name.
    """
    if volumes is None:
        volumes = spark.range(1, numPartitions=1).select(lit("").alias("volume"))
    if ":" not in template:
        template = Folder(spark, template).root
    base_path = template[: template.rfind("/", 0, template.find("{")) + 1]
    file_name = lit(template.removeprefix(base_path))
    for placeholder, column in (
        ("volume", "volume"),
        ("year", "ano_ref"),
        ("half", "semestre_ref"),
    ):
        file_name = replace(
            file_name, lit(f"{{{placeholder}}}"), col(column).cast("string")
        )
    return expand_periods(volumes, first_year, last_year).select(
        *_file_identity_columns(file_name),
        "ano_ref",
        "semestre_ref",
        concat(lit(base_path), file_name).alias("location"),
    )


def folder_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Build a manifest from a batch or streaming ``binaryFile`` listing of ZIP files.

    Only files with a year and half-year suffix, like ``ca-2024-01.zip``, are included.
    """
    root = Folder(files.sparkSession, folder).root
    archives = files.select(
        *_file_identity_columns(substr("path", lit(len(root) + 2))),
        col("modificationTime").alias("published_at"),
        col("path").alias("location"),
        col("length").alias("n_bytes"),
    )
    return tag_period_from_name(archives).filter(col("ano_ref").isNotNull())


def tag_period_from_name(archives: DataFrame) -> DataFrame:
    """Add period columns parsed from the ``file_name`` suffix, or nulls if it does not match."""
    year, half = (
        regexp_extract("file_name", _FILE_PERIOD_PATTERN, group) for group in (1, 2)
    )
    return tag_period(archives, year, half)


def is_archive_table(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a Parquet archive table rather than a folder of ZIP files."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"There is nothing at {location}")
    return folder.root.endswith(".parquet") or folder.last("*.parquet") is not None


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the manifest for a Parquet archive table or a folder of ZIP files."""
    if is_archive_table(spark, location):
        return spark.read.parquet(location)
    files = spark.read.load(location, "binaryFile", FOLDER_SCHEMA, **FOLDER_OPTIONS)
    return folder_manifest(files, location)


def _file_identity_columns(file_name: Column) -> list[Column]:
    """Build the ID and name columns from the relative path, so they are independent of the root."""
    return [xxhash64(file_name).alias("archive_id"), file_name.alias("file_name")]
