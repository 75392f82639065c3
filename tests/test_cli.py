import pytest

from coverloom.cli import parse_job_options, discover_jobs, main
from coverloom.operators.scenes import SceneCriteria
from tests.support import image_pixel


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_options_set_job_parameters_and_nested_fields():
    options = ["rules.max_cloudy_pct=10", "rules.min_clear_score=0.8", "method=bicubic"]
    assert parse_job_options(discover_jobs()["composite_resample_10m"], options) == {
        "rules": SceneCriteria(max_cloudy_pct=10, min_clear_score=0.8),
        "method": "bicubic",
    }
    with pytest.raises(ValueError, match="rules.colour"):
        parse_job_options(discover_jobs()["median_composite"], ["rules.colour=1"])


def test_job_writes_output_and_result(spark, tables, tmp_path, output_dir):
    input_dir = tables(image_pixels=[image_pixel(0, 0)])
    result_path = str(tmp_path / "result")
    main(
        [
            "image_block_export",
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--result",
            result_path,
            "--set",
            "block_size=2",
        ]
    )
    assert spark.read.parquet(result_path).first().cells == pytest.approx(
        [0.1, -9999, -9999, -9999]
    )


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["valid_pixel_mask", "--input", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "image_pixels not found" in capsys.readouterr().err
