"""Physical-plan properties that matter at scale."""
from carelane.plans import dashboard, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panels_prune_columns(spark, sf_small):
    plan = _plan(dashboard.count_by_race(spark, sf_small))
    assert "ReadSchema: struct<race:string>" in plan
    plan = _plan(dashboard.recent_positives(spark, sf_small))
    assert "TakeOrderedAndProject" in plan and "PushedFilters: [IsNotNull(prediction), EqualTo(prediction,1)]" in plan


def test_message_scan_reads_only_the_value(spark, sf_small):
    plan = _plan(messages.clean_encounters(spark, sf_small))
    assert "ReadSchema: struct<message_id:bigint,value:binary>" in plan
