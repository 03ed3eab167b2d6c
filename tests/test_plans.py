"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from daybook.cohorts import curves, intervals
from daybook.history import daily
from daybook.history.stretches import daily_payments
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.risk import ecl
from daybook.risk.repossession import RepossessionAssumptions
from daybook.session import default_settings

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explained(spark, capsys):
    """Return a function that captures a query plan with automatic broadcast joins and AQE disabled."""

    def explain(df, mode: str = "simple") -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
        with default_settings(spark, settings):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def compute_booked_ecl(timeline, day_selector=spans.every_day):
    return ecl.LossModel.bookable(timeline).score(
        ecl.get_exposures(timeline, day_selector)
    )


def test_account_days_are_never_shuffled_sorted_or_windowed(awkward, explained):
    plan = explained(daily.full_history(Timeline.of(awkward)))
    after_explode, before_explode = plan.split("Generate explode(sequence(")
    assert not re.search("Exchange|Sort|Window|Join", after_explode)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", before_explode)


def test_timeline_windows_share_one_shuffle(awkward, explained):
    plan = explained(Timeline.of(awkward).stretches)
    assert plan.rindex("Window") < plan.index("Exchange")


def test_daily_payments_prunes_free_text_columns(awkward, explained):
    plan = explained(daily_payments(awkward.payments), "formatted")
    assert (
        "struct<account_id:bigint,down_payment:string,payment_effective_date:string,amount:string>"
        in plan
    )


def test_scoring_uses_only_two_broadcast_joins(timeline, explained):
    plan = explained(
        ecl.LossModel.bookable(timeline).staged().score(ecl.get_exposures(timeline))
    )
    assert re.findall(r"\w*Join|\w*Exchange", plan) == 2 * ["BroadcastHashJoin"] + 2 * [
        "BroadcastExchange"
    ]


def test_score_by_day_has_no_shuffle_or_sort_after_explode(timeline, explained):
    scored_df = ecl.score_by_day(
        ecl.LossModel.bookable(timeline).staged(),
        timeline,
        ecl.BOOKING_COLUMNS,
        RepossessionAssumptions(),
    )
    after_explode, _ = explained(scored_df).split("Generate explode", 1)
    assert not re.search("Exchange|Sort", after_explode)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(scored_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_fitting_avoids_cartesian_and_nested_loop_joins(timeline, explained):
    assert not re.search(
        "Cartesian|NestedLoop", explained(compute_booked_ecl(timeline))
    )


def test_fitting_adds_one_timeline_scan_and_does_not_shuffle_spells(
    timeline, explained
):
    model = ecl.LossModel.bookable(timeline)
    assert (
        sum(
            "start_day" in line
            for line in explained(model.lifetime_risk).splitlines()
            if "FileScan" in line
        )
        == 1
    )
    assert "hashpartitioning(account_id" not in explained(model.lateness_risk)


def test_bootstrap_samples_per_account_and_reuses_timeline_shuffle(awkward, explained):
    points_df = curves.sample_age_points(Timeline.of_payments(awkward))
    plan = explained(intervals.bootstrap_repayment_intervals(points_df))
    per_point_plan, per_account_plan = plan.split("Generate inline(curve")
    assert "xxhash64" in per_account_plan and "xxhash64" not in per_point_plan
    assert plan.count("hashpartitioning(account_id") == explained(points_df).count(
        "hashpartitioning(account_id"
    )


def test_daily_stage_checks_only_credit_for_overflow(spark, timeline, explained):
    stages = explained(daily.full_history(timeline), "codegen").split("== Subtree")
    (daily_stage,) = (stage for stage in stages if "bitmapCount" in stage)
    assert len(re.findall(r"MathUtils\.\w+Exact", daily_stage)) == 5
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
