"""Tests that the README example runs as written and that every job is documented."""

from __future__ import annotations

import re
from pathlib import Path

from tallylake.jobs import all_jobs
from tallylake.session import create_small_dataframe
from tests.support import assert_rows, read_documented_columns


def test_branch_example_publishes_merged_accounts(spark, root):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    (example,) = (
        block
        for block in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "nightly" in block
    )
    schema = "id long, updated_at long, closed boolean"
    namespace = {
        "accounts": create_small_dataframe(
            spark, [(1, 0, False), (2, 0, False)], schema
        ),
        "updates": create_small_dataframe(
            spark, [(2, 1, False), (2, 2, True), (3, 1, None)], schema
        ),
    }
    exec(example.replace("/lake", root), namespace)
    assert_rows(namespace["table"].read(), [(1, 0, False), (3, 1, None)])
    assert_rows(namespace["before"], [(1, 0, False), (2, 0, False)])


def test_every_job_is_documented():
    assert sorted(read_documented_columns()) == list(all_jobs())
