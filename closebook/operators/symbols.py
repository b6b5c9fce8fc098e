"""Symbol history: missed trading sessions, company name changes and symbol lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.operators.bars import recency_key
from closebook.operators.components import connected_components
from closebook.operators.days import day_order_window, join_per_day
from closebook.operators.indicators import symbol_date_window
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize
from closebook.schema import BAR_KEY


def missed_sessions(bars: DataFrame) -> DataFrame:
    """Find gaps between a symbol's consecutive bars during which other symbols traded."""
    sessions = bars.select("trade_date").distinct()
    sessions = sessions.withColumn(
        "session_no", F.row_number().over(day_order_window("trade_date"))
    )
    missed_count = (
        F.col("session_no") - F.lag("session_no").over(symbol_date_window()) - 1
    )
    intervals = join_per_day(bars.select(*BAR_KEY), sessions, "trade_date").select(
        "symbol",
        F.lag("trade_date").over(symbol_date_window()).alias("last_seen"),
        F.col("trade_date").alias("next_seen"),
        missed_count.cast("bigint").alias("missed_sessions"),
    )
    gaps = intervals.where(F.col("missed_sessions") > 0)
    return gaps.withColumn("calendar_days", F.datediff("next_seen", "last_seen"))


def build_company_name_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of company names per symbol; ``valid_to`` is exclusive.

    A company name equal to the symbol is a placeholder and neither starts nor ends a version.
    """
    named_bars = bars.where(F.col("company") != F.col("symbol"))
    name_changed = ~F.col("company").eqNullSafe(
        F.lag("company").over(symbol_date_window())
    )
    versioned_bars = named_bars.withColumn("renamed", name_changed).withColumn(
        "spell", F.count_if("renamed").over(symbol_date_window())
    )
    versions = versioned_bars.groupBy("symbol", "spell", "company").agg(
        F.min("trade_date").alias("valid_from"), F.count("*").alias("bar_count")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("spell"))
    return versions.select(
        "symbol", "valid_from", valid_to.alias("valid_to"), "company", "bar_count"
    )


def build_symbol_lineage(df: DataFrame) -> DataFrame:
    """Group the symbols in stored rows into connected components linked by shared company names."""
    df = df.where(all_not_null("symbol"))
    symbol_companies = materialize(df.select("symbol", "company").distinct())
    edges = symbol_companies.where(F.col("company") != "").toDF("node", "link")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "symbol")
    )
    linked_rows = lookup_join(df, components, ["symbol"], "inner", spread_by="row_id")
    latest_per_symbol = linked_rows.groupBy("symbol", "component").agg(
        F.max(recency_key()).alias("last_row")
    )
    lineages = latest_per_symbol.groupBy("component").agg(
        F.min("symbol").alias("lineage_id"),
        F.count("*").alias("lineage_size"),
        F.max_by("symbol", "last_row").alias("current_symbol"),
    )
    symbols = (
        symbol_companies.select("symbol").distinct().join(components, "symbol", "left")
    )
    return lookup_join(
        symbols, lineages, ["component"], "left", spread_by="symbol"
    ).select(
        "symbol",
        F.coalesce("lineage_id", "symbol").alias("lineage_id"),
        F.coalesce("lineage_size", F.lit(1)).alias("lineage_size"),
        F.coalesce("current_symbol", "symbol").alias("current_symbol"),
    )
