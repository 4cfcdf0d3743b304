"""Tests for CLI and streaming scoring with a saved model."""

import re

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables
from tillwatch import cli
from tillwatch.features.names import BATCH_COLUMNS, SELECTED_INPUTS
from tillwatch.plans.scoring import impute_batch_features, select_model_features
from tillwatch.plans.training import batch_scoring
from tillwatch.sources.columns import MissingColumnsError


def test_cli_runs_and_lists_jobs_and_rejects_unknown_options(
    spark, small_dir, tmp_path, capsys
):
    cli.main(["run", "first_rows", small_dir, "size=3", "--save", f"{tmp_path}/rows"])
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 3
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs())
    with pytest.raises(SystemExit):
        cli.main(["run", "first_rows", small_dir, "rows=3"])
    assert "no option rows; it has: size" in capsys.readouterr().err


@pytest.mark.parametrize("job", [batch_scoring, select_model_features])
def test_jobs_raise_error_listing_missing_features(spark, tmp_path, job):
    write_edge_case_tables(tmp_path)
    catalog_rows = [
        (name, "", "", "", "flag", "ativa", True)
        for name in ("tx_amount", "card_age_days", "tx_period_day")
    ]
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, write_tables(tmp_path, feature_catalog=catalog_rows))
    assert exc_info.value.names == ["card_age_days", "tx_period_day"]
