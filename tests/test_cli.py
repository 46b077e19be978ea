import json

import pytest

from clickwake.cli import main
from tests.samples import SAMPLE_LINES, write_delivery_file


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path / name`` and returns the captured stdout."""
    write_delivery_file(tmp_path, [*SAMPLE_LINES, "torn"])

    def run_command(command):
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_load_invalidates_cached_searches(run):
    assert (
        run("load @in @store --mode replace --journal @j")
        == "clicks in the store: 9\nlines in quarantine: 1\n"
    )
    search_command = "search @store +17001 --cache @cache --journal @j"
    assert (
        run(search_command)
        == "[00:00:01, 17001, [spark+sql], 10, 1, blog.sample.org/x|y]\ntotal: 1\n"
    )
    run("load @in @store --mode append --rule tab --journal @j")
    assert run(search_command).endswith("total: 2\n")


def test_search_applies_filter_options(run):
    run("load @in @store --mode replace --journal @j")
    search_command = "search @store ++SPARK --cache @cache --journal @j"
    assert run(search_command) == "total: 0\n"
    assert run(
        f"{search_command} --ignore-case --max-rank 9 --last-day 2024-03-10"
    ).endswith("Spark]\ntotal: 1\n")
    assert run(f"{search_command} --ignore-case --first-day 2024-03-11") == "total: 0\n"


@pytest.mark.parametrize(
    "mode", ["resume", "validate", "if-absent", "reload-days", "missing-rows"]
)
def test_load_mode_populates_empty_store(run, mode):
    assert run(f"load @in @store --mode {mode} --journal @j").startswith(
        "clicks in the store: 9\n"
    )


def test_single_file_search_duplicate_load_audit_and_repair(run, tmp_path):
    (tmp_path / "day.log").write_text("\n".join(SAMPLE_LINES), encoding="utf-8")
    assert run(
        "search-raw @day.log ++天气 --min-rank 2 --max-ordinal 1 --journal @j"
    ).endswith("/b]\ntotal: 1\n")
    assert json.loads(run("users @day.log @out --journal @j"))["42"] == 2
    for _ in range(2):
        run("load @day.log @store --mode append --log-date 2024-03-10 --journal @j")
    audit = run("analyse stored_log.double_load_audit @store").replace(" ", "")
    assert "|9|0|8|0.0|" in audit and "|9|9|0|1.0|" in audit
    assert "|demo.com.cn|4|" in run(
        "analyse traffic.traffic_report_top @store"
    ).replace(" ", "")
    assert run("repair @store --journal @j").endswith(
        "9\nlines in quarantine: 0\nclicks removed by repairs: 9\n"
    )
    assert run("expired @store") == ""


def test_export_after_streaming_ingest(run):
    run("follow @in @store")
    assert run("export @store @out --journal @j") == "exported rows: 6\n"


def test_script_reports_status_per_line(run, tmp_path):
    run("load @in @store --mode replace --journal @j")
    (tmp_path / "script").write_text("2 ++天气\n5\nhelp\n", encoding="utf-8")
    output = run("script @store @script --journal @j").replace(" ", "")
    assert "|1|ok|4|\n|2|ok|5|\n|3|skipped|NULL|" in output


def test_track_updates_running_totals_from_new_files(run, log, tmp_path):
    log.write.parquet(str(tmp_path / "arrivals" / "first"))
    assert "|900|2|2024-03-10|2024-03-10|1|" in run(
        "track users @arrivals @totals"
    ).replace(" ", "")


def test_searches_and_reports_on_raw_files(run):
    assert run("search-raw @in ++nothing --journal @j") == "total: 0\n"
    assert json.loads(run("users @in @out --journal @j"))["900"] == 2
    assert json.loads(run("ranks @in @out --journal @j"))["[火车票]=>3"] == 2
    assert "ccdemo.com" in run(
        "traffic @in 00:00:03| @out --site-rule suffix --journal @j"
    )
    assert "rejected" in run("publish @in @out --journal @j")


def test_failed_command_is_listed_and_can_be_retried(run, capsys, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run("users @nowhere @out --journal @j")
    assert exc_info.value.code == 2 and "does not exist" in capsys.readouterr().err
    assert "user_report" in run("unfinished @out --journal @j")
    (tmp_path / "nowhere").write_text(SAMPLE_LINES[0], encoding="utf-8")
    assert "redone" in run("redo @in @store @out --journal @j")


def test_analysis_is_selected_by_name(spark, run, data_dirs, tmp_path):
    run(f"analyse traffic.total_searches {data_dirs['sf0.001']} --save @result")
    assert spark.read.parquet(str(tmp_path / "result")).first().cnt > 0
    with pytest.raises(SystemExit):
        run(f"analyse traffic.unheard_of {data_dirs['sf0.001']}")
