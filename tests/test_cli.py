"""Tests for CLI job dispatch and single-line error reporting."""

import pytest

from lendlens import cli


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_end_to_end_scoring_and_explanation(spark, tiny_dir, tmp_path, capsys):
    silver, gold, output = (
        str(tmp_path / name) for name in ("silver", "gold", "output")
    )
    file_count_args = ["--train-files", "2", "--test-files", "1"]
    assert (
        cli.main(["silver", "--raw", tiny_dir, "--silver", silver, *file_count_args])
        == 0
    )
    assert cli.main(["gold", "--silver", silver, "--gold", gold, *file_count_args]) == 0
    assert (
        cli.main(["score", "--gold", gold, "--models", tiny_dir, "--output", output])
        == 0
    )
    applicant_id = str(spark.read.parquet(f"{output}/scores").first().sk_id_curr)
    assert (
        cli.main(
            [
                "explain",
                "--gold",
                gold,
                "--models",
                tiny_dir,
                "--features",
                "3",
                applicant_id,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(f"|{applicant_id}") == 3
    assert (
        cli.main(
            [
                "reasons",
                "--gold",
                gold,
                "--models",
                tiny_dir,
                "--output",
                output,
                "--threshold",
                "0",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/reason_codes").select(
        "decision"
    ).distinct().collect() == [("reject",)]
    assert spark.read.parquet(f"{output}/scores").count() == 40


def test_saves_named_query_result(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "class_distribution",
                "--tables",
                tiny_dir,
                "--save",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "class_distribution")).count() == 2


def test_output_option_requires_table_writing_query_and_preserves_other_files(
    tiny_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    assert (
        cli.main(
            ["query", "category_codes", "--tables", tiny_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "query",
                "class_distribution",
                "--tables",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "notes.txt",
        "category_codes",
    }


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    assert (
        cli.main(
            [
                "train",
                "--gold",
                str(tmp_path / "gold"),
                "--models",
                str(tmp_path / "models"),
            ]
        )
        == 1
    )
    assert (
        "gold is missing; run the job that writes it first" in capsys.readouterr().err
    )
