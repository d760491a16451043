"""Test the CLI and the cluster runtime requirements of jobs."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from foldwise import cli, runtime
from foldwise.jobs import JOBS
from foldwise.plans.issues.scorer_search import SCORERS
from foldwise.sources.journal import compute_fingerprint
from tests.made_up import TABLES
from tests.support import get_modification_times, read_csv, write_tables


def test_cli_passes_options_to_job_and_writes_result(spark, built, output):
    options = ["--input", built, "--output", output, "--thresholds", "0.25", "3"]
    cli.main(["search_rerank_backtest", *options])
    result_df = spark.read.parquet(f"{output}/result")
    assert sorted(row.threshold for row in result_df.collect()) == [0.25, 3]


def test_cli_passes_named_choices_to_job(spark, output):
    def judged(spark, inputs, *, scorers=SCORERS):
        """Record the scorers passed by the CLI."""
        received_scorers.update(scorers)
        return spark.range(1)

    received_scorers = {}
    cli.main(["judged", "--output", output, "--scorers", "f1,mae"], {"judged": judged})
    assert received_scorers == {"f1": SCORERS["f1"], "mae": SCORERS["mae"]}
    with pytest.raises(SystemExit):
        cli.main(
            ["judged", "--output", output, "--scorers", "luck"], {"judged": judged}
        )


def test_path_option_overrides_input_table(spark, built, empty, output):
    path = f"issues={built}/issues.parquet"
    cli.main(
        ["issue_zero_baseline", "--input", empty, "--path", path, "--output", output]
    )
    assert read_csv(f"{output}/predictions")


def test_executors_import_package_without_installation(spark, built, output, tmp_path):
    script = Path(__file__).parents[1] / "run_job.py"
    job_args = ["vector_whitened_pca", "--input", built, "--output", output]
    subprocess.run(
        [sys.executable, script, *job_args], cwd=tmp_path, check=True, timeout=300
    )
    assert not spark.read.parquet(f"{output}/result").isEmpty()


def test_every_job_prints_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_job_does_not_overwrite_externally_written_data(spark, tmp_path):
    folder = write_tables(tmp_path, **TABLES)
    mtimes_before = get_modification_times(folder, "passengers.parquet")
    with pytest.raises(FileExistsError):
        JOBS["passenger_csv_ingest"](spark, folder, folder)
    assert get_modification_times(folder, "passengers.parquet") == mtimes_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 5 codes"):
        runtime.collect_bounded(spark.range(6), "codes", limit=5)


def test_fingerprint_ignores_row_order_but_not_duplicates_or_settings(spark):
    df = spark.range(50)
    assert (
        compute_fingerprint(df, 1)
        == compute_fingerprint(df.repartition(3), 1)
        != compute_fingerprint(df, 2)
    )
    assert compute_fingerprint(df) != compute_fingerprint(
        df.union(df.limit(2)).union(df.limit(2))
    )
