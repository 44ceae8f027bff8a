"""Physical plans: built-in expressions only, filters in the scan, one scan of the pool."""

import re

import pytest

from leadlake import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", [
    "plan_audience_counts", "validate_messages", "decode_celue", "key_update_counts",
    "upload_batch_prepare", "stale_resend_winners", "approx_top_updated_keys",
])
def test_no_python_in_plans(spark, name):
    text = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PYTHON_NODES)


def test_single_plan_filters_reach_the_scan(spark):
    d = data_dir("sf0.01")
    plans = spark.read.parquet(f"{d}/dp_down_plan.parquet")
    code = plans.where("comcode IS NOT NULL").orderBy("downplancode").first().downplancode
    comcode = plans.where(f"downplancode = '{code}'").first().comcode
    text = _plan(jobs.plan_audience_count(spark, d, code))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "EqualTo(isblack,N)" in pushed and "IsNull(zyoutdate)" in pushed
    assert f"EqualTo(comcode,{comcode})" in pushed


@pytest.mark.parametrize("name", [
    "plan_audience_counts", "plan_audience_phone_counts", "plan_overlap_counts", "lead_plan_match_counts",
    "unmatched_eligible_leads",
])
def test_all_plans_scan_the_pool_once(spark, name):
    text = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Location: [^\n]*dp_list_cust", text)) == 1
    assert "BroadcastHashJoin" in text and "NestedLoopJoin" not in text


@pytest.mark.parametrize("name", [
    "xiaoshou_as_of", "xiaoshou_changes_between", "xiaoshou_current_by_source", "stale_resend_winners",
])
def test_merges_read_the_log_once(spark, name):
    text = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Location: [^\n]*lead_messages", text)) == 1
