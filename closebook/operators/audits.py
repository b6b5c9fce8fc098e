"""Warehouse audits: row counts, ledger reconciliation, calendar coverage and data quality."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import is_weekday, month_start_date
from closebook.functions.file_names import file_date
from closebook.functions.logic import all_not_null, any_of, first_matching_label
from closebook.operators.bars import find_duplicate_keys
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize
from closebook.schema import AMOUNT_COLUMNS, BAR_KEY, NUMERIC_COLUMNS, TABLE_PREFIX

# HyperLogLog with 2**14 buckets has a standard error of 0.8 percent.
SKETCH_BITS = 14


def table_counts(df: DataFrame, prefix: str = TABLE_PREFIX) -> DataFrame:
    """Compute row, symbol and file counts and the date range, per numbered table and overall."""
    # Grouping sets pre-aggregate by (table, symbol) and (table, file) in a single scan.
    summary = materialize(
        df.where(F.col("table_name").startswith(prefix))
        .groupingSets(
            [["table_name", "symbol"], ["table_name", "file_name"]],
            "table_name",
            "symbol",
            "file_name",
        )
        .agg(
            (F.count("*") * F.grouping("symbol")).alias("rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    agg_exprs = [
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.count_distinct("symbol").alias("stock_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    per_table = summary.groupBy("table_name").agg(
        F.lit(False).alias("is_total"), *agg_exprs
    )
    total = summary.agg(F.lit(True).alias("is_total"), *agg_exprs)
    return per_table.unionByName(total, allowMissingColumns=True)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and symbol-days per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    monthly_sketches = (
        df.where(all_not_null(*BAR_KEY))
        .groupBy(month_start_date("trade_date").alias("start"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), SKETCH_BITS).alias("symbol_days"),
        )
    )
    month = F.date_format("start", "yyyy-MM")
    year = F.date_format("start", "yyyy")
    labels = F.array(month, year, F.lit("all"))
    return (
        monthly_sketches.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("symbol_days")).alias(
                "approx_symbol_days"
            ),
        )
    )


def reconcile_ledger(ledger: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Reconcile the warehouse contents against the ledger for each file."""
    load_counts = warehouse_rows.groupBy("file_name", "loaded_at", "trade_date").agg(
        F.count("*").alias("rows")
    )
    misdated_count = F.when(
        ~F.col("trade_date").eqNullSafe(F.col("file_date")), F.col("rows")
    )
    file_stats = (
        load_counts.join(ledger, "file_name", "full")
        .groupBy("file_name", "file_date")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count_distinct("loaded_at").alias("load_count"),
            F.when(
                all_not_null("file_date"), F.zeroifnull(F.sum(misdated_count))
            ).alias("misdated_rows"),
        )
    )
    findings = {
        "not_in_ledger": F.col("file_date").isNull(),
        "no_rows": F.col("row_count") == 0,
        "loaded_again": F.col("load_count") > 1,
    }
    return file_stats.withColumn("finding", first_matching_label(findings, "ok"))


def calendar_coverage(
    archives: DataFrame,
    raw_files: DataFrame,
    processed: DataFrame,
    ledger: DataFrame,
    warehouse_rows: DataFrame,
) -> DataFrame:
    """Report the pipeline stage reached for each day in the archive and warehouse date range."""

    def count_by_day(df: DataFrame, column: str, name: str) -> DataFrame:
        day = file_date(F.col(column)) if column == "file_name" else F.col(column)
        counts = df.groupBy(column).agg(F.count("*").alias(name))
        return counts.select(day.alias("calendar_date"), name)

    sources = {
        "archive_count": (archives, "archive_date"),
        "raw_count": (raw_files, "file_name"),
        "processed_count": (processed, "file_name"),
        "ledger_count": (ledger, "file_name"),
        "warehouse_count": (warehouse_rows, "trade_date"),
    }
    source_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [count_by_day(df, column, name) for name, (df, column) in sources.items()],
    )
    daily_counts = materialize(
        source_counts.groupBy("calendar_date").agg(
            *[F.sum(n).alias(n) for n in sources]
        )
    )
    date_range = daily_counts.where(
        all_not_null("archive_count") | all_not_null("warehouse_count")
    ).agg(F.sequence(F.min("calendar_date"), F.max("calendar_date")).alias("dates"))
    calendar = date_range.select(F.explode("dates").alias("calendar_date"))
    stages = {
        "loaded": all_not_null("warehouse_count"),
        "processed": all_not_null("processed_count"),
        "raw": all_not_null("raw_count"),
        "archived": all_not_null("archive_count"),
        "weekend": ~is_weekday(F.col("calendar_date")),
    }
    return calendar.join(daily_counts, "calendar_date", "left").select(
        "calendar_date",
        F.zeroifnull("archive_count").alias("archive_count"),
        all_not_null("raw_count").alias("has_raw_file"),
        F.zeroifnull("processed_count").alias("processed_count"),
        all_not_null("ledger_count").alias("in_ledger"),
        F.zeroifnull("warehouse_count").alias("warehouse_count"),
        first_matching_label(stages, "missing").alias("stage"),
    )


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Check stored rows against the daily bar quality rules and return one row per violation."""
    high = F.col("high_price")
    low = F.col("low_price")
    close = F.col("close_price")
    rules = {
        "missing_key": ~all_not_null(*BAR_KEY),
        "missing_number": ~all_not_null(*NUMERIC_COLUMNS),
        "price_not_positive": F.least(F.col("open_price"), high, low, close) <= 0,
        "high_below_low": high < low,
        "close_outside_range": (close > high) | (close < low),
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
    }
    violated_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    invalid_rows = df.where(any_of(rules.values()))
    row_violations = invalid_rows.select(
        "row_id", F.explode(violated_rules).alias("rule_name"), *BAR_KEY
    )

    row_keys = df.where(all_not_null(*BAR_KEY)).select("row_id", *BAR_KEY)
    duplicates = lookup_join(
        row_keys, find_duplicate_keys(row_keys), BAR_KEY, "inner", spread_by="row_id"
    )
    superseded = duplicates.where(F.col("row_id") < F.col("last_row_id")).select(
        row_keys.columns
    )
    return row_violations.unionByName(
        superseded.withColumn("rule_name", F.lit("superseded"))
    )
