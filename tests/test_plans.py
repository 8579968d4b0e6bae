"""Physical plans stay JVM-side, never pair rows, and prune the scans."""

import pytest

from ledgerwork import jobs
from test_oracle_jobs import CASES

WRITES = {"load_warehouse", "load_fact_with_quarantine", "incremental_fact_merge",
          "export_extracts_csv"}
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in CASES if n not in WRITES
                                        and not n.startswith("streaming_")))
def test_no_python_and_no_pairs(spark, sf0001, name):
    job, _ = CASES[name]
    plan = plan_of(job(spark, sf0001))
    for word in BANNED:
        assert word not in plan, f"{name} plans {word}"


def test_report_on_warehouse_reads_only_needed_columns(spark, sf0001, scratch):
    jobs.load_warehouse(spark, sf0001, scratch)
    plan = plan_of(jobs.top_branch_per_region(spark, scratch))
    scan = [line for line in plan.splitlines() if "fact_transactions" in line and "Scan" in line]
    assert scan
    assert "reference_no" not in scan[0] and "transaction_code" not in scan[0]


def test_reports_agree_on_extracts_and_on_the_warehouse(spark, sf0001, scratch):
    jobs.load_warehouse(spark, sf0001, scratch)
    for job in (jobs.segment_distribution, jobs.account_running_balance, jobs.velocity_alerts):
        a = sorted(tuple(r) for r in job(spark, sf0001).collect())
        b = sorted(tuple(r) for r in job(spark, scratch).collect())
        assert a == b


@pytest.mark.parametrize("name", ["account_running_balance", "velocity_alerts",
                                  "digital_sessions", "load_fact_transactions"])
def test_timelines_and_loads_have_no_single_task_exchange(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "SinglePartition" not in plan


def test_scale_settings_size_partitions_by_input():
    from ledgerwork.settings import scale_settings
    conf = scale_settings(100 * (1 << 40), 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_settings(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 24
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
