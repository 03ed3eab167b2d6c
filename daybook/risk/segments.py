"""Account risk segments at each 10% repayment threshold."""

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.numbers import clamp, safe_divide
from daybook.history import rules
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.risk.defaults import row_in_default_sql

# Repayment is split into ten equal chunks. A threshold is the start of a chunk, indexed from 0.
NUM_CHUNKS = 10

# Below the first threshold there is too little history to segment accounts.
AT_REGISTRATION = "0. At registration"


def chunk_start_sql(chunk_index: str) -> str:
    """Return SQL for the repaid fraction at which a chunk starts."""
    return f"(({chunk_index}) / {NUM_CHUNKS})"


def chunk_index_sql(perc_paid: str) -> str:
    """Return SQL for the chunk index of a repaid fraction: 0 if negative, `NUM_CHUNKS` once fully repaid."""
    return clamp(f"floor({perc_paid} * {NUM_CHUNKS})", 0, NUM_CHUNKS)


def get_threshold_segments(timeline: Timeline) -> DataFrame:
    """Return one row per account and `threshold` reached, with the segment when it was first reached.

    Threshold 0 is repeated for each history row on reporting day 1.
    """
    return (
        _build_segment_histories(timeline)
        .selectExpr("*", "posexplode(segments) AS (threshold, account_segmentation)")
        .where("account_segmentation IS NOT NULL")
        .select(
            "*",
            *named_exprs(
                repeat="explode(array_repeat(0, IF(threshold = 0, int(day_one_rows), 1)))"
            ),
        )
        .select("account_id", "threshold", "account_segmentation")
    )


def format_segments(segments: DataFrame) -> DataFrame:
    return segments.select(
        "account_id",
        *named_exprs(perc_paid_current=chunk_start_sql("threshold")),
        "account_segmentation",
    )


def compute_segment_migration(timeline: Timeline) -> DataFrame:
    """Compute segment transitions to the next threshold. Accounts that do not reach it are DEFAULTED or OPEN."""
    to_segment_sql = (
        "coalesce(segments[threshold + 1], IF(has_defaulted, 'DEFAULTED', 'OPEN'))"
    )
    share_sql = (
        "accounts / sum(accounts) OVER (PARTITION BY perc_paid_current, from_segment)"
    )
    return (
        _build_segment_histories(timeline)
        .selectExpr("*", "posexplode(segments) AS (threshold, from_segment)")
        .where(f"from_segment IS NOT NULL AND threshold < {NUM_CHUNKS - 1}")
        .groupBy(
            *named_exprs(
                perc_paid_current=chunk_start_sql("threshold"),
                from_segment="from_segment",
                to_segment=to_segment_sql,
            )
        )
        .agg(*named_exprs(accounts="count(*)"))
        .select("*", *named_exprs(account_share=share_sql))
    )


def _build_segment_histories(timeline: Timeline) -> DataFrame:
    """Return each account's `segments` by threshold (null if not reached) and whether it ends in default.

    Only the first day, the last day and days on which a payment crosses a threshold are evaluated.
    """
    last_day = timeline.calendar.last_day
    chunk_before = f"floor({safe_divide('repaid_cents - start_instalment_cents', rules.FINANCED_CENTS)} * {NUM_CHUNKS})"
    chunk_after = (
        f"floor({safe_divide('repaid_cents', rules.FINANCED_CENTS)} * {NUM_CHUNKS})"
    )
    usage_rate_exprs = {
        f"usage_at_{threshold}": f"min_by(usage_rate_last_180d, IF(chunk >= {threshold}, day, NULL))"
        for threshold in range(1, NUM_CHUNKS)
    }
    segment_exprs = [
        f"IF(day_one_rows > 0, '{AT_REGISTRATION}', NULL)",
        *map(rules.segment, usage_rate_exprs),
    ]
    return (
        timeline.where(
            f"{chunk_after} > {chunk_before} OR start_day = day_one OR end_day >= {last_day}"
        )
        .rows(spans.on_days("start_day", f"{last_day}L"))
        .select(
            "*",
            *named_exprs(chunk=f"IF(place = 0, {chunk_index_sql('perc_paid')}, NULL)"),
        )
        .groupBy("account_id")
        .agg(
            *named_exprs(
                day_one_rows="count_if(reporting_day = 1)",
                has_defaulted=f"bool_or(day = {last_day} AND {row_in_default_sql()})",
                **usage_rate_exprs,
            )
        )
        .select("*", *named_exprs(segments=f"array({sql_list(segment_exprs)})"))
    )
