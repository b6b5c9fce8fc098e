"""Resolve scores to win/loss outcomes from the score and bar streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.operators.bars import latest_per_key
from closebook.operators.picks import (
    SCORE_KEY,
    filter_scored_stocks,
    settle_scores,
    filter_valid_scores,
)
from closebook.runtime import materialize
from closebook.sources.partitioned import PartitionedTable, collect_distinct_values
from closebook.streaming.batches import BarLog, process_available

_SCORE_COLUMNS = (*SCORE_KEY, "score_id", "score", "expected_return")
_SCHEMA = (
    "score_date date, stock string, score_id bigint, score double, expected_return double, "
    "actual_date date, actual_return double, outcome string, month date"
)


def maintain_outcomes(
    scores: DataFrame, bars: DataFrame, table_location: str, state_location: str
) -> DataFrame:
    """Maintain a table of scores and next-bar returns. Scores with no next bar remain open.

    Both streams run in one query, so the table has a single writer. Each micro-batch settles its
    new scores and recomputes the stored outcomes that its bars could affect. The table is
    partitioned by settlement month, which is null for open scores. Outcomes settled before a
    batch's earliest date cannot change, so older partitions are pruned.
    """
    spark = bars.sparkSession
    bar_log = BarLog(spark, f"{state_location}/bars", ["prev_close"])
    table = PartitionedTable(spark, table_location, _SCHEMA, "month")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bars = bar_log.add(batch, batch_id)
        new_scores = filter_valid_scores(batch).select(*_SCORE_COLUMNS)
        months = new_bars.select("month").union(
            new_scores.select(month_start_date("score_date"))
        )
        earliest_month = min(collect_distinct_values(months, "month"), default=None)
        if earliest_month is None:
            return
        recent_months = [
            month for month in bar_log.partitions() if month >= earliest_month
        ]

        table.recover()
        affected = materialize(
            _find_affected_outcomes(
                table.read([None, *recent_months]), new_scores, new_bars
            )
        )
        score_versions = affected.select(*_SCORE_COLUMNS).union(new_scores)
        latest_scores = latest_per_key(score_versions, SCORE_KEY, "score_id")
        settled = settle_scores(
            latest_scores,
            filter_scored_stocks(bar_log.read(recent_months), score_versions),
        )
        settled = materialize(
            settled.withColumn("month", month_start_date("actual_date"))
        )
        table.upsert(
            settled, SCORE_KEY, moved_from=collect_distinct_values(affected, "month")
        )

    process_available(
        scores.unionByName(bars, allowMissingColumns=True),
        state_location,
        process_batch,
    )
    outcomes = table.read().withColumnRenamed("expected_return", "predicted_return")
    return outcomes.drop("score_id", "month")


def _find_affected_outcomes(
    outcomes: DataFrame, new_scores: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Return outcomes that were rescored or may have a new bar between scoring and settlement."""
    rescored = outcomes.join(new_scores, list(SCORE_KEY), "left_semi")
    date_ranges = new_bars.groupBy(F.col("symbol").alias("stock")).agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    has_later_bar = F.col("score_date") < F.col("last")
    settlement_may_change = F.col("actual_date").isNull() | (
        F.col("actual_date") >= F.col("first")
    )
    affected_by_bars = outcomes.join(date_ranges, "stock").where(
        has_later_bar & settlement_may_change
    )
    return rescored.unionByName(affected_by_bars.select(outcomes.columns))
