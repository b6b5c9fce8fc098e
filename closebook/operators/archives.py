"""Validate landed ZIP archives and read their contents.

Spark cannot read ZIP files, so Python extracts the first member once, on the executors. Python only
handles extraction: the text is split, cast and filtered by the same Spark expressions as any other
price file.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.functions.dates import is_weekday
from closebook.functions.fields import WHITESPACE
from closebook.functions.file_names import daily_file_name
from closebook.functions.headers import has_columns
from closebook.functions.logic import first_matching_label
from closebook.functions.universe import FUND_KEYWORDS
from closebook.operators.price_files import (
    find_files_missing_columns,
    is_equity,
    is_well_formed,
    parse_lines,
    with_header_layout,
)
from closebook.operators.ranking import volume_sort_order
from closebook.runtime import materialize, materialize_as_table

LIST_COLUMNS = ("symbol", "volume", "close_price")
BLOCK_CHARACTERS = 1 << 20

_SEGMENT = ["archive_date", "segment_id"]
_FILLED_LINE = re.compile(f"[^{WHITESPACE}].*")
# Each archive yields a row per text block, then a metadata row with null ``first_line``/``text``.
_UNPACKED = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_date": pa.date32(),
        "segment_id": pa.int64(),
        "first_line": pa.int64(),
        "text": pa.string(),
        "member_count": pa.int32(),
        "first_member": pa.string(),
        "header_line": pa.string(),
        "line_count": pa.int64(),
        "last_line": pa.int64(),
    }
)
# Standard library exceptions for truncated, encrypted, corrupt or incorrectly encoded archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnpackedArchives(NamedTuple):
    """Per-archive metadata with a ``verdict`` (``inspected``) and extracted text (``blocks``)."""

    inspected: DataFrame
    blocks: DataFrame


def _read_archive(zip_bytes: bytes | None, with_text: bool) -> Iterator[dict]:
    """Yield the first member's text blocks, then a metadata dict that is empty on read failure."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = archive.infolist()
            metadata = {"member_count": len(members)}
            if members:
                reader = io.TextIOWrapper(
                    archive.open(members[0]), encoding="utf-8", newline="\n"
                )
                header_line = reader.readline().removesuffix("\n").removesuffix("\r")
                metadata |= {
                    "first_member": members[0].filename,
                    "header_line": header_line,
                }
                last_line, line_count = 1, 0
                while lines := reader.readlines(BLOCK_CHARACTERS):
                    text = "".join(lines).replace("\r\n", "\n")
                    if with_text:
                        yield {"first_line": last_line + 1, "text": text}
                    last_line += len(lines)
                    line_count += len(_FILLED_LINE.findall(text))
                metadata |= {"line_count": line_count, "last_line": last_line}
    except _DAMAGE:
        metadata = {}
    yield metadata


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            for row in _read_archive(
                archive.pop("zip_bytes"), archive.pop("with_text")
            ):
                rows.append(archive | row)
                buffered_chars += len(row.get("text", ""))
                if buffered_chars >= BLOCK_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _UNPACKED)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _UNPACKED)
        rows, buffered_chars = [], 0


def unpack_archives(
    archives: DataFrame, with_text: Column | bool = True
) -> UnpackedArchives:
    """Validate all archives, keeping the extracted text where ``with_text`` is true."""
    with_text_column = F.lit(with_text).alias("with_text")
    compressed = archives.select("archive_id", *_SEGMENT, "zip_bytes", with_text_column)
    unpacked = materialize_as_table(
        compressed.mapInArrow(_unpack_batches, from_arrow_schema(_UNPACKED))
    )
    is_block = F.col("first_line").isNotNull()
    metadata = unpacked.where(~is_block).drop("first_line", "text")
    verdict = first_matching_label(
        {
            "unreadable": F.col("member_count").isNull(),
            "no_member": F.col("member_count") == 0,
            "missing_columns": ~has_columns(F.col("layout"), LIST_COLUMNS),
        },
        "usable",
    )
    inspected = with_header_layout(metadata).select(
        *metadata.columns, verdict.alias("verdict")
    )
    blocks = unpacked.where(is_block).select(
        "archive_id", "archive_date", "first_line", "text"
    )
    return UnpackedArchives(materialize(inspected), blocks)


def get_usable_archives(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("verdict") == "usable")


def unusable_archives(inspected: DataFrame) -> DataFrame:
    """Return the archives that failed validation, with the daily ``file_name`` for their date."""
    return inspected.where(F.col("verdict") != "usable").select(
        daily_file_name(F.col("archive_date")).alias("file_name"),
        "archive_id",
        *_SEGMENT,
        "verdict",
    )


def get_latest_archives(inspected: DataFrame) -> DataFrame:
    """Return the latest usable archive's id, header and last line number per day and segment."""
    return (
        get_usable_archives(inspected)
        .groupBy(_SEGMENT)
        .agg(
            F.max("archive_id").alias("archive_id"),
            F.max_by("header_line", "archive_id").alias("header_line"),
            F.max_by("last_line", "archive_id").alias("last_line"),
        )
    )


def get_invalid_archives(inspected: DataFrame) -> DataFrame:
    """Return unusable archives, plus latest archives missing columns required for a clean bar."""
    verdict = F.concat(
        F.lit("incomplete_header: "), F.array_join("missing_columns", ", ")
    )
    incomplete = find_files_missing_columns(get_latest_archives(inspected)).withColumn(
        "verdict", verdict
    )
    return unusable_archives(
        inspected.unionByName(incomplete, allowMissingColumns=True)
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Classify every download to distinguish failed fetches from market holidays."""
    inspected = unpack_archives(archives, with_text=False).inspected
    latest = get_latest_archives(inspected).select(
        "archive_id", F.lit(True).alias("is_current")
    )
    return inspected.join(latest, "archive_id", "left").select(
        "archive_id",
        "archive_date",
        "verdict",
        "member_count",
        "first_member",
        "line_count",
        F.col("is_current").isNotNull().alias("is_current"),
    )


def read_archive_rows(blocks: DataFrame, selected_archives: DataFrame) -> DataFrame:
    """Parse the lines of the usable archives whose id and header are in ``selected_archives``.

    In addition to the ``parse_lines`` columns, each row has its archive's id and date, the daily
    ``file_name``, and ``line_id``, its line number in the member. Blocks are repartitioned so that
    a very large member is parsed in parallel.
    """
    blocks_with_header = blocks.join(
        selected_archives.select("archive_id", "header_line"), "archive_id"
    )
    repartitioned = with_header_layout(
        blocks_with_header.repartition("archive_id", "first_line")
    )
    lines = repartitioned.select("*", F.posexplode(F.split("text", "\n"))).select(
        "archive_id",
        "archive_date",
        daily_file_name(F.col("archive_date")).alias("file_name"),
        "header_line",
        "layout",
        (F.col("first_line") + F.col("pos")).alias("line_id"),
        F.col("col").alias("line_text"),
    )
    return parse_lines(lines)


def price_list_sort_order() -> list[Column]:
    """Return the sort order for a day's archive lines: highest volume first."""
    return volume_sort_order("symbol", "close_price", "archive_id", "line_id")


def read_listed_equities(
    blocks: DataFrame,
    selected_archives: DataFrame,
    keywords: Sequence[str] = FUND_KEYWORDS,
) -> DataFrame:
    """Read the price list columns for the ordinary equities in ``selected_archives``."""
    equities = read_archive_rows(blocks, selected_archives).where(
        is_well_formed() & is_equity(keywords)
    )
    return equities.select("archive_date", "archive_id", "line_id", *LIST_COLUMNS)


def find_latest_trading_day(
    archives: DataFrame, keywords: Sequence[str] = FUND_KEYWORDS
) -> tuple[date, DataFrame] | None:
    """Return the last weekday whose latest archives contain ordinary equities, and those rows.

    Days are checked newest first, so usually only one is unpacked.
    """
    weekdays = archives.where(is_weekday(F.col("archive_date"))).select("archive_date")
    for (day,) in sorted(weekdays.distinct().collect(), reverse=True):
        inspected, blocks = unpack_archives(
            archives.where(F.col("archive_date") == day)
        )
        equities = materialize(
            read_listed_equities(blocks, get_latest_archives(inspected), keywords)
        )
        if not equities.isEmpty():
            return day, equities
    return None
