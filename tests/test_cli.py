"""The command-line runner."""

import os
import tempfile

from storelens.__main__ import main
from tests.conftest import data_dir


def test_runs_a_report_into_a_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="storelens-cli-"), "type_metrics")
    assert main(["type_metrics", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == [
        "Type", "Listings", "Average_Rating", "Priced_Listings", "Average_Price_EUR"
    ]


def test_export_jobs_write_their_own_format(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="storelens-cli-"), "genre_metrics")
    assert main(["genre_metrics", data_dir("sf0.001"), "--output", out]) == 0
    assert any(name.endswith(".gz.parquet") for name in os.listdir(out))


def test_existing_output_is_replaced_only_on_request(spark):
    import pytest

    out = os.path.join(tempfile.mkdtemp(prefix="storelens-cli-"), "type_metrics")
    assert main(["type_metrics", data_dir("sf0.001"), "--output", out]) == 0
    with pytest.raises(Exception):
        main(["type_metrics", data_dir("sf0.001"), "--output", out])
    assert main(["type_metrics", data_dir("sf0.001"), "--output", out, "--replace"]) == 0
    assert spark.read.parquet(out).count() > 0
