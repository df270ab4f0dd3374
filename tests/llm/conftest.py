"""Fixtures for the corpus operators."""

import re

import pytest

from tests.support import get_physical_plan
from zonemetrics.sources.folders import Folder


@pytest.fixture
def assert_native(monkeypatch):
    """Return a check that the plans of a result and its intermediate writes use no Python UDFs or cross joins."""
    plans, original_write_part = [], Folder.write_part

    def write_part_spy(folder, df, *args):
        plans.append(get_physical_plan(df))
        original_write_part(folder, df, *args)

    def assert_native_plans(result_df):
        for plan in [*plans, get_physical_plan(result_df)]:
            assert not re.search(
                "EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin",
                plan,
            )

    monkeypatch.setattr(Folder, "write_part", write_part_spy)
    return assert_native_plans
