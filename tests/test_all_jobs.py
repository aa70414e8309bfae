"""Tests for behavior shared by all built-in jobs."""

import pytest

from sluiceway.__main__ import main, get_available_jobs
from sluiceway.schemas import LOG_SCHEMA
from tests.support import (
    add_parquet_file,
    make_data_dir,
    message,
    read_rows,
    collect_tuples,
    with_key,
)

JOBS = [
    *get_available_jobs().values(),
    *map(with_key, get_available_jobs("key").values()),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("empty"))


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "poison_classification: For every letter" in capsys.readouterr().out
    main(
        [
            "run",
            "poison_classification",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_rows(sample_dir, "dead_letters")
    )


def test_job_with_state_directory_resumes_from_previous_run(spark, tmp_path):
    data_dir = make_data_dir(tmp_path / "tables")
    for run_index, offsets in enumerate([(1, 2), (2, 3), ()]):
        add_parquet_file(
            tmp_path / "tables/log_messages.parquet",
            LOG_SCHEMA,
            [message(offset, f"v{offset}") for offset in offsets],
        )
        output_dir = str(tmp_path / f"run{run_index}")
        main(
            [
                "run",
                "log_to_keyed_store",
                data_dir,
                "--state",
                str(tmp_path / "state"),
                "--output",
                output_dir,
            ]
        )
    assert collect_tuples(
        spark.read.parquet(output_dir), "store_value", "accepted"
    ) == [("v3", 3)]
    written_df = spark.read.parquet(
        str(tmp_path / "state/log_to_keyed_store/store/data/*")
    )
    assert collect_tuples(written_df, "store_value", "writes") == [("v2", 2), ("v3", 1)]


def test_cli_requires_explicit_encryption_key(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "dlq_encrypted_store", sample_dir])
    assert "missing a required argument: 'key'" in capsys.readouterr().err
