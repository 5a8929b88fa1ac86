from __future__ import annotations

from datetime import date

import pytest

from gridpanel.cli import main
from tests.support import assert_rows, write_tables


def test_passes_options_to_job_and_writes_result(spark, tmp_path, capsys):
    readings = [
        (f"elm_{measure}.csv", day, 1, 2030, 1, day, 31.0)
        for measure in ("minTemp", "maxTemp", "rainfall")
        for day in (1, 2)
    ]
    data_dir = write_tables(tmp_path, weather_readings=readings)
    options = [
        "--last",
        "2030-12-31",
        "--hot-above-celsius",
        "30",
        "--heatwave-days",
        "2",
    ]
    main(["city_heatwave_spells", data_dir, "--output", data_dir, *options])
    expected_heatwave = ("elm", date(2030, 1, 1), date(2030, 1, 2), 2, 31.0)
    assert_rows(spark.read.parquet(f"{data_dir}/result"), [expected_heatwave])
    assert "2030-01-02" in capsys.readouterr().out


def test_reversed_date_range_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["clean_outages", "anywhere", "--first", "2030-01-01"])
    assert "before it starts" in capsys.readouterr().err
