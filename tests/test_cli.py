from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetledger.cli import main


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "double_bookings             Clashes for the rental desk"
        in capsys.readouterr().out
    )


def test_as_of_option_is_applied_if_supported_and_rejected_otherwise(
    spark, awkward_dir, tmp_path
):
    options = [
        "--inputs",
        awkward_dir,
        "--as-of",
        "2025-03-01",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["run", "car_rate_monthly", *options])
    rates = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {row.month_start for row in rates} == {date(2025, 2, 1)}
    with pytest.raises(SystemExit):
        main(["run", "double_bookings", *options])
