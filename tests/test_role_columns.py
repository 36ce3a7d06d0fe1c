"""Verify that job results do not depend on the role column names configured in the spec."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollscore.jobs import JOBS
from rollscore.sources.warehouse import ROLL
from tests.compare import assert_same_rows, collect_dicts
from tests.made_up import COLUMNS

COLUMN_MAPPING = {
    "voter_id": "the.id",
    "party": "side",
    "dob": "born",
    "reg_date": "voter since",
}
RENAMED_SPEC = replace(
    ROLL,
    id_column="the.id",
    party_column="side",
    dob_column="born",
    reg_date_column="voter since",
)


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory, odd_dir):
    data_dir = tmp_path_factory.mktemp("renamed")
    for table_name in COLUMNS:
        table = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
        column_mapping = (
            COLUMN_MAPPING if table_name in ("voter_file", "roll_updates") else {}
        )
        pq.write_table(
            table.rename_columns(column_mapping), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "conflicting_voter_ids",
        "date_quality_by_county",
        "duplicate_voter_rows",
        "merge_roll_updates",
        "party_filter_report",
        "turnout_by_party_and_birth_decade",
    ],
)
def test_renaming_role_columns_preserves_results(spark, odd_dir, renamed_dir, name):
    baseline_df = JOBS[name](spark, odd_dir)
    renamed_df = JOBS[name](spark, renamed_dir, spec=RENAMED_SPEC)
    assert_same_rows(
        *(
            collect_dicts(df.drop("differing_columns"))
            for df in (renamed_df, baseline_df)
        )
    )
