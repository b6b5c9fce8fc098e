"""Skew-aware joins and join types that Spark does not provide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from closebook.runtime import materialize

BROADCAST_BYTES_SETTING = "spark.closebook.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.closebook.rowsPerSalt"

_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 * 1024 * 1024, ROWS_PER_SALT_SETTING: 500_000}
_BYTES_PER_VALUE = 16
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per join key.

    The lookup table is broadcast if its estimated size fits the threshold. Otherwise hot keys are
    salted: their rows are distributed across tasks by hashing the ``spread_by`` column, and their
    lookup row is replicated for each salt. ``how`` must be inner or any kind of left join.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(
        df, lookup_df, keys, how, spread_by, _estimate_hot_keys(df, keys)
    )


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    key: str,
    count_col: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its own materialized per-key summary, which may be of any size.

    The summary's ``count_col`` holds the row count per key, so hot keys are salted as in
    ``lookup_join`` without rescanning ``df``.
    """
    rows_per_salt = _get_int_setting(df, ROWS_PER_SALT_SETTING)
    skewed_groups = summary_df.where(F.col(count_col) > rows_per_salt).orderBy(
        F.desc(count_col), key
    )
    hot_keys = skewed_groups.limit(_MAX_HOT_KEYS).select(
        F.struct(key).alias("_key"),
        F.ceil(F.col(count_col) / rows_per_salt).alias("_salts"),
    )
    return _salted_join(df, summary_df, [key], how, spread_by, hot_keys)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_keys: DataFrame,
) -> DataFrame:
    salt_count = F.nvl("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left"
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), salt_count))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold.

    This scans ``df``, so it should already be materialized.
    """
    byte_lengths = [
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType | DateType)
    ]
    row_bytes = sum(byte_lengths, F.lit(_BYTES_PER_VALUE * len(df.columns)))
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes <= _get_int_setting(df, BROADCAST_BYTES_SETTING)


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``_MAX_HOT_KEYS`` skewed keys, with the number of ``_salts`` for each.

    Frequencies are estimated from a sample. This affects only partitioning, never the join result.
    """
    rows_per_salt = _get_int_setting(df, ROWS_PER_SALT_SETTING)
    sample_fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    salt_count = F.ceil(F.count("*") / (sample_fraction * rows_per_salt)).alias(
        "_salts"
    )
    salts_per_key = (
        df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).agg(salt_count)
    )
    hot_keys = (
        salts_per_key.where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return materialize(hot_keys.select(F.struct(*keys).alias("_key"), "_salts"))


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, forward: bool = False
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` row with the same key, or to nulls.

    A backward join matches the latest row at or before the left row's ``time_col``; a forward join
    matches the first row strictly after it. Both sides are unioned into one timeline per key, so
    the join costs one shuffle and each left row has at most one match. Each side must be unique on
    ``key`` and ``time_col``.
    """
    value_cols = [name for name in right.columns if name not in (key, time_col)]
    timeline = left.unionByName(
        right.select(key, time_col, F.struct(*value_cols).alias("_row")),
        allowMissingColumns=True,
    ).withColumn("_is_probe", F.col("_row").isNull())
    direction = F.desc if forward else F.asc
    fill_window = (
        Window.partitionBy(key)
        .orderBy(direction(time_col), direction("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "_row", F.last("_row", ignorenulls=True).over(fill_window)
    )
    return matched.where("_is_probe").select(*left.columns, "_row.*")
