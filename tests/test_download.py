"""Tests for archive downloads, using fake URLs and responses with no network access."""

import io
import os
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from forecourt.sources.archives import validate_archives
from forecourt.sources.download import DownloadPolicy, download
from forecourt.sources.manifest import list_archives, template_manifest
from forecourt.sources.tasks.transfer import fetch
from tests.helpers import column, collect_sorted_rows, make_zip

URL = "https://publisher.example/ca-2024-01.zip"


def response(body: bytes, length: int | None = None) -> io.BytesIO:
    stream = io.BytesIO(body)
    stream.headers = {"Content-Length": str(length or len(body))}
    return stream


def http_error(code: int) -> HTTPError:
    return HTTPError(URL, code, "made up", {}, None)


@pytest.mark.parametrize(
    "answers, outcome",
    [
        ([http_error(404)], "unpublished"),
        ([http_error(503), TimeoutError("timed out"), http_error(500)], "unreachable"),
        ([response(b"who", length=5) for _ in range(3)], "unreachable"),
        ([http_error(503), response(b"who", length=5), response(b"whole")], "fetched"),
    ],
)
def test_fetch_retries_and_discards_partial_downloads(tmp_path, answers, outcome):
    target = tmp_path / "v1" / "ca-2024-01.zip"
    with patch("urllib.request.urlopen", side_effect=answers) as mock_urlopen:
        assert fetch(URL, str(target), timeout=1, attempts=3, pause=0)[0] == outcome
    assert mock_urlopen.call_count == len(answers)
    assert (
        target.read_bytes() == b"whole" if outcome == "fetched" else not target.exists()
    )


def test_template_lists_both_halves_of_every_year(spark):
    manifest = template_manifest(
        spark, "https://publisher.example/ca-{year}-0{half}.zip", 2024, 2025
    )
    assert column(manifest, "location")[0] == URL
    assert column(manifest, "file_name") == [
        f"ca-{year}-0{half}.zip" for year in (2024, 2025) for half in (1, 2)
    ]


def test_download_reports_each_period_and_can_be_ingested(spark, tmp_path):
    source_dir = tmp_path / "site"
    target_dir = str(tmp_path / "copies")
    (source_dir / "ca-2025-01.zip").mkdir(parents=True)
    content = make_zip("Revenda\nPOSTO A")
    (source_dir / "ca-2024-01.zip").write_bytes(content)
    manifest = template_manifest(
        spark, source_dir.as_uri() + "/ca-{year}-0{half}.zip", 2024, 2025
    )

    fetched_df = download(
        manifest, target_dir, DownloadPolicy(connections=2, pause_seconds=0)
    )
    assert collect_sorted_rows(
        fetched_df.select("ano_ref", "semestre_ref", "outcome", "n_bytes")
    ) == [
        (2024, 1, "fetched", len(content)),
        (2024, 2, "unpublished", None),
        (2025, 1, "unreachable", None),
        (2025, 2, "unpublished", None),
    ]
    loaded_df = validate_archives(fetched_df).filter("status = 'loaded'")
    assert column(loaded_df, "archive_id") == column(
        list_archives(spark, target_dir), "archive_id"
    )


def test_rerun_checks_source_for_changes(tmp_path):
    source = tmp_path / "ca-2024-01.zip"
    target = tmp_path / "copies" / "ca-2024-01.zip"

    def run_fetch() -> str:
        return fetch(source.as_uri(), str(target), timeout=1, attempts=1, pause=0)[0]

    source.write_bytes(b"<html>try later</html>")
    assert [run_fetch(), run_fetch()] == ["fetched", "unchanged"]
    source.write_bytes(b"issue 1")
    assert [run_fetch(), run_fetch()] == ["fetched", "unchanged"]
    source.write_bytes(b"issue 2")
    os.utime(source, (0, 0))
    assert run_fetch() == "fetched"
    source.unlink()
    assert run_fetch() == "unpublished" and target.read_bytes() == b"issue 2"


def test_unversioned_file_is_always_downloaded(tmp_path):
    target = tmp_path / "ca-2024-01.zip"
    with patch(
        "urllib.request.urlopen", side_effect=[response(b"old"), response(b"new")]
    ):
        assert [fetch(URL, str(target), 1, 1, 0)[0] for _ in range(2)] == [
            "fetched",
            "fetched",
        ]
    assert target.read_bytes() == b"new"
