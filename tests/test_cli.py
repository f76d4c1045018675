"""Tests for the command-line interface."""

import pytest

from storepulse import cli
from tests.support import MIDNIGHT, assert_rows


@pytest.fixture(autouse=True)
def keep_the_time_zone(spark):
    """Restore the session time zone so the CLI's switch to UTC does not leak into other tests."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.mark.parametrize(
    ("command", "jobs"), [("live", cli.STREAMING_JOBS), ("batch", cli.BATCH_JOBS)]
)
def test_help_lists_options_for_every_job(capsys, command, jobs):
    parser = cli.build_parser()
    for job in jobs:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([command, job.__name__, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_streaming_job_processes_text_file(spark, tmp_path, capsys):
    # Synthetic login events.
    (tmp_path / "logins.csv").write_text(
        "".join(
            f"7,192.0.2.7,fail,{MIDNIGHT + offset_s}\n" for offset_s in (0, 1, 2, 9)
        )
    )
    options = f"--source {tmp_path}/logins.csv --format text --output {tmp_path}/out --min-fails 3 --delay-s none"
    cli.main(
        f"live login_fail_bursts {options} --until finished --print alerts".split()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/alerts").drop("batch"),
        [(7, 0, 2, 3)],
        MIDNIGHT,
    )
    assert capsys.readouterr().out.startswith(
        'alerts> {"user_id":7,"first_fail_ts":"2024-02-29T00:00:00.000Z"'
    )


def test_batch_job_accepts_date_arguments(spark, tmp_path, odd_dir, capsys):
    options = f"--source {odd_dir}/user_behavior.parquet --output {tmp_path} --through 2024-02-28"
    cli.main(f"batch merge_item_daily_views {options}".split())
    assert "late_views" in capsys.readouterr().out
    assert [path.name for path in tmp_path.glob("item_daily_views/version=*")] == [
        "version=1"
    ]


def test_query_writes_result_to_output_directory(spark, tmp_path, odd_dir):
    cli.main(f"query page_views --data-dir {odd_dir} --output {tmp_path}/views".split())
    assert spark.read.parquet(f"{tmp_path}/views").columns == ["window_end", "views"]
