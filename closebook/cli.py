"""Command-line interface: ``python -m closebook COMMAND --option value ...``.

Each command's options come from its function's parameters, and its help text from the docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from closebook import commands
from closebook.plans import acquire, clean, history, indicators, models, reports
from closebook.runtime import build_session

COMMANDS = {
    "acquire": acquire.acquire_days,
    "snapshot": acquire.publish_snapshot,
    "clean": clean.clean_folder,
    "quarantine": commands.quarantine,
    "load": commands.load_warehouse,
    "load-sql": commands.load_database,
    "daily": commands.daily_run,
    "backfill": commands.backfill,
    "end-of-day": commands.run_end_of_day,
    "rebuild": commands.rebuild_from_csv,
    "resume": commands.resume,
    "reload": commands.reload,
    "upsert": commands.upsert,
    "assemble": history.assemble,
    "compact": history.compact,
    "check": history.check_quality,
    "export": history.export_csv,
    "split-tables": history.split_into_tables,
    "count-tables": history.count_tables,
    "build-indicators": indicators.build,
    "refresh-indicators": indicators.refresh,
    "recommendations": reports.store_recommendations,
    "prediction-history": reports.store_prediction_history,
    "reports": reports.publish_reports,
    "model-reports": reports.publish_model_reports,
    "features": models.store_features,
    "predict-returns": models.score_returns,
    "predict-wins": models.score_wins,
    "walk-forward": models.score_month_by_month,
    "select-model": models.select_model,
    "score": models.score_with_saved_model,
    "recommend": models.recommend,
    "explain": models.explain_picks,
    "stream-ingest": commands.stream_ingest,
    "stream-snapshot": commands.stream_snapshot,
    "stream-quotes": commands.stream_quotes,
    "stream-totals": commands.stream_totals,
    "stream-indicators": commands.stream_indicators,
    "stream-outcomes": commands.stream_outcomes,
    "query": commands.query,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime | None: {"type": instant},
    Sequence[str]: {"nargs": "*"},
}


def _add_command(subparsers, name: str, handler: Callable) -> None:
    description = inspect.getdoc(handler).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, *parameters = inspect.signature(handler).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.removesuffix("_location").replace("_", "-")
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        parser.add_argument(flag, dest=parameter.name, **option_kwargs, **type_kwargs)
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print; 0 for none"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="End-of-day equity data jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMANDS.items():
        _add_command(subparsers, name, handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    result_df = handler(build_session(), **options)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)
