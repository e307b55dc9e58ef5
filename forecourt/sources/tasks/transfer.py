"""Executor-side file access for shared storage and the publisher's site."""

import http.client
import re
import shutil
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from uuid import uuid4

import pyarrow.fs

FETCHED, UNCHANGED = "fetched", "unchanged"


def filesystem_of(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    uri = urllib.parse.quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    return pyarrow.fs.FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)


def fetch(
    url: str, target: str, timeout: float, attempts: int, pause: float
) -> tuple[str, str | None, int | None]:
    """Download ``url`` to ``target`` on shared storage and return ``(outcome, cause, n_bytes)``.

    A hidden sidecar file records the cached version. A request is always sent, but the download is
    skipped if the version and size reported by the server match the cached file.
    """
    filesystem, path = filesystem_of(target)
    folder, _, file_name = path.rpartition("/")
    temp_path = f"{path}.{uuid4().hex}.part"
    version_path = f"{folder}/.{file_name}.version"
    file_info = filesystem.get_file_info(path)
    cached_version = None
    if file_info.is_file and filesystem.get_file_info(version_path).is_file:
        with filesystem.open_input_stream(version_path) as stream:
            cached_version = stream.read()
    cause = None
    for attempt in range(attempts):
        time.sleep(pause * (2**attempt - 1))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                remote_size = int(
                    response.headers.get("Content-Length", file_info.size or 0)
                )
                if cached_version and (cached_version, file_info.size) == (
                    _version(response.headers),
                    remote_size,
                ):
                    return UNCHANGED, None, file_info.size
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as temp_file:
                    shutil.copyfileobj(response, temp_file)
                    n_bytes = temp_file.tell()
                if n_bytes != int(response.headers.get("Content-Length", n_bytes)):
                    raise ConnectionError(f"the download ended after {n_bytes} bytes")
        except (OSError, http.client.HTTPException) as error:
            if _is_not_found(error):
                return "unpublished", "not found", None
            cause = getattr(getattr(error, "reason", None), "strerror", None) or str(
                error
            )
        else:
            filesystem.move(temp_path, path)
            with filesystem.open_output_stream(version_path) as stream:
                stream.write(_version(response.headers))
            return FETCHED, None, n_bytes
    return "unreachable", cause, None


def _version(headers: Mapping[str, str]) -> bytes:
    """Build a version token from the ETag and Last-Modified headers; empty if both are missing."""
    return " ".join(filter(None, map(headers.get, ("ETag", "Last-Modified")))).encode()


def _is_not_found(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code in (http.client.NOT_FOUND, http.client.GONE)
    return isinstance(getattr(error, "reason", None), FileNotFoundError)
