"""Publish a table as plain Parquet at a fixed path, for readers that do not support commit files.

Each new version is fully written under the sibling directory ``<path>.versions``, then swapped in
with two renames. The previous version is moved to that directory; nothing is deleted.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from forecourt.errors import ConcurrentWriteError, JobAbortedError
from forecourt.storage.files import Folder

# Parquet readers ignore files whose names start with an underscore.
_MARKER_FILE = "_PUBLISHED"


@dataclass(frozen=True)
class Publication:
    """The result of publishing a table. ``previous`` is the prior version's backup path, if any."""

    n_rows: int
    n_columns: int
    previous: str | None


def publish_parquet(df: DataFrame, path: str) -> Publication:
    """Replace the table published at ``path`` with ``df``, keeping the old version on failure.

    Raises ``JobAbortedError`` if the path contains anything other than a published table.
    """
    target = Folder(df.sparkSession, path)
    if target.holds_data() and not target.exists(_MARKER_FILE):
        raise JobAbortedError(f"{path} holds something other than a publication")
    parent_path, _, name = target.root.rpartition("/")
    parent = Folder(df.sparkSession, f"{parent_path}/")
    run_id = uuid4().hex
    staging_dir, backup_dir = (
        f"{name}.versions/{prefix}-{run_id}" for prefix in ("draft", "previous")
    )

    observation = Observation()
    df.observe(observation, count("*").alias("n_rows")).write.parquet(
        f"{parent.root}/{staging_dir}"
    )
    parent.create_text(f"{staging_dir}/{_MARKER_FILE}", "")
    has_backup = target.exists() and parent.rename_if_free(name, backup_dir)
    try:
        if not parent.rename_if_free(staging_dir, name):
            raise ConcurrentWriteError(f"Another job has published at {path} meanwhile")
    except BaseException:
        if has_backup:
            parent.rename_if_free(backup_dir, name)
        raise
    backup_path = f"{parent.root}/{backup_dir}" if has_backup else None
    return Publication(observation.get["n_rows"], len(df.columns), backup_path)
