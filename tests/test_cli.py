import pytest

from forecourt.cli import main
from forecourt.storage.store import TableStore
from tests.helpers import HEADER, make_zip

RECORD = (
    "POSTO A;123;SE;SP;SANTOS;{};11000-000;GASOLINA;5/1/2024;5,49;R$ / litro;BRANCA"
)


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args) -> tuple[int, str]:
        exit_code = main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return invoke_cli


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "archives"
    archive_dir.mkdir()
    records = [HEADER, RECORD.format("CENTRO"), RECORD.format("")]
    (archive_dir / "ca-2024-01.zip").write_bytes(make_zip("\n".join(records)))
    # Simulate a failed download.
    (archive_dir / "ca-2024-02.zip").write_bytes(b"<html>")
    return archive_dir


@pytest.mark.parametrize(
    "options, message",
    [
        (["--years", 2024, 2024, "--strict"], "2024-02"),
        (["--years", 2025, 2024], "reversed"),
    ],
)
def test_aborted_job_exits_with_error(run, archives, tmp_path, options, message):
    snapshot = tmp_path / "snapshot"
    exit_code, output = run(
        "ingest", "--archives", archives, "--snapshot", snapshot, *options
    )
    assert exit_code == 1 and message in output
    assert not snapshot.exists()


def test_publish_sync_and_mart_commands(spark, run, archives, tmp_path):
    snapshot, published, serving = (
        tmp_path / name for name in ("snapshot", "public", "served")
    )
    assert run("ingest", "--archives", archives, "--snapshot", snapshot)[0] == 0
    assert run("publish", "--snapshot", snapshot, "--to", published)[0] == 0
    assert spark.read.parquet(str(published)).count() == 2
    assert "n_inserted: 1" in run("sync", "--archives", archives, "--to", serving)[1]
    assert (
        "n_kept: 1"
        in run("sync", "--archives", archives, "--to", serving, "--reissues")[1]
    )
    assert (
        "n_facts: 1" in run("mart", "--target", serving, "--to", tmp_path / "mart")[1]
    )


def test_missing_input_is_reported(run, tmp_path):
    exit_code, output = run("clean", "--snapshot", tmp_path / "nowhere")
    assert exit_code == 1 and "No ingest" in output


def test_aborted_query_does_not_overwrite_saved_result(
    spark, run, small_data, odd_data, tmp_path
):
    assert (
        run("query", "clean_snapshot", "--data", small_data, "--save", tmp_path)[0] == 0
    )
    exit_code, output = run(
        "query", "clean_snapshot", "--data", odd_data, "--save", tmp_path
    )
    assert exit_code == 1 and "Malformed value" in output
    assert not TableStore(spark, str(tmp_path)).read().isEmpty()


def test_queries_are_listed_with_descriptions(run):
    exit_code, output = run("queries")
    assert exit_code == 0 and "The three cheapest stations" in output
