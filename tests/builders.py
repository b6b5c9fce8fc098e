"""Builders for small test inputs. All symbols, companies and prices in the tests are synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebook.operators.price_files import PriceFiles
from closebook.schema import TABLE_SCHEMAS

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
HEADER = "Date,Symbol,Company,Open,High,Low,Close,PrevClose,Volume,TradedValue,Trades"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(10**15)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(offset)


def day_file_name(trade_date: date | None) -> str:
    return f"nse_{trade_date}.csv"


def make_bar(
    symbol: str | None, trade_date: date | None, close: float = 10.0, **overrides
) -> dict:
    """Build a valid warehouse or processed row with a monotonically increasing id."""
    return {
        "row_id": next(_ids),
        "table_name": "stock_table_1",
        "file_name": day_file_name(trade_date),
        "loaded_at": NOON,
        "trade_date": trade_date,
        "symbol": symbol,
        "company": f"{symbol} LTD",
        "open_price": close,
        "high_price": round(close + 1, 2),
        "low_price": round(close - 1, 2),
        "close_price": close,
        "prev_close": 10.0,
        "volume": 100,
        "traded_value": 1000.0,
        "trades": 5,
        **overrides,
    }


def make_random_walk_bars(
    symbol: str, trade_dates: Iterable[date], seed: int, **overrides
) -> list[dict]:
    """Build bars whose close price follows a random walk with momentum."""
    rng = random.Random(seed)
    close = 100.0
    daily_return = 0.0
    bars = []
    for trade_date in trade_dates:
        daily_return = 0.4 * daily_return + rng.gauss(0, 0.02)
        prev_close = close
        close = max(round(close * (1 + daily_return), 2), 2.0)
        values = {
            "prev_close": prev_close,
            "open_price": round(prev_close * rng.uniform(0.99, 1.01), 2),
            "volume": int(rng.lognormvariate(8, 0.8)),
        }
        bars.append(make_bar(symbol, trade_date, close, **(values | overrides)))
    return bars


def score(
    stock: str | None, score_date: date | None, value: float | None, **overrides
) -> dict:
    return {
        "score_id": next(_ids),
        "score_date": score_date,
        "stock": stock,
        "score": value,
        "expected_return": 1.0,
        "scored_at": NOON,
        **overrides,
    }


def line(symbol: str, trade_date: date | str, volume: int | str = 100) -> str:
    """Build a valid price file CSV line matching ``HEADER``."""
    return f"{trade_date},{symbol},{symbol} LTD,10,11,9,10.5,10,{volume},1000,5"


def make_zip(*members: str | bytes) -> bytes:
    """Build a ZIP with descending member names, so archive order differs from name order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(members):
            archive.writestr(f"member_{9 - index}.csv", content)
    return buffer.getvalue()


def make_download(archive_date: date, content: bytes | None, segment: int = 1) -> dict:
    return {
        "archive_id": next(_ids),
        "archive_date": archive_date,
        "segment_id": segment,
        "fetched_at": NOON,
        "zip_bytes": content,
    }


def make_day_download(archive_date: date, *symbols: str, segment: int = 1) -> dict:
    text = "\n".join([HEADER, *(line(symbol, archive_date) for symbol in symbols)])
    return make_download(archive_date, make_zip(text), segment)


def make_raw_tables(files: Mapping[str, list[str | None]]) -> dict[str, list[dict]]:
    """Build ``raw_files`` and ``raw_lines`` rows from each file's lines, header first."""
    return {
        "raw_files": [
            {"file_name": name, "header_line": lines[0], "arrived_at": NOON}
            for name, lines in files.items()
        ],
        "raw_lines": [
            {"line_id": next(_ids), "file_name": name, "line_text": text}
            for name, lines in files.items()
            for text in lines[1:]
        ],
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_price_files(
    spark: SparkSession, files: Mapping[str, list[str | None]]
) -> PriceFiles:
    return PriceFiles(
        *(
            make_dataframe(spark, name, rows)
            for name, rows in make_raw_tables(files).items()
        )
    )


def add_rows(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file and return the table path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{next(_ids)}.parquet"
    )
    return str(table_dir)


def table_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
