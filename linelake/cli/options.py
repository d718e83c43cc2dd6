"""Shared CLI options and helpers for declaring commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linelake.windows import DEFAULT_SINCE, TimeWindow, as_utc

Option = Callable[[ArgumentParser], object]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def settings_option(name: str, help_text: str) -> Option:
    """Define a repeatable KEY=VALUE option that parses to a list of (key, value) pairs."""
    return option(
        name,
        help_text,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )


@dataclass(frozen=True)
class Command:
    """A subcommand whose handler takes a SparkSession and parsed arguments. The handler's docstring is the help text."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option] = ()

    @property
    def summary(self) -> str:
        return self.run.__doc__

    def configure(self, parser: ArgumentParser) -> None:
        for add_option in (*self.options, CONFIG, SPARK_SETTINGS):
            add_option(parser)
        parser.set_defaults(run=self.run)


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet to `--out` if set; otherwise show its first rows."""
    if args.out:
        df.write.parquet(args.out, compression="zstd")
    else:
        df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _validate_since(text: str) -> str:
    try:
        TimeWindow.since(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None
    return text


CONFIG = option("--config", "a settings file like conf/curation.yaml", metavar="FILE")
SPARK_SETTINGS = settings_option(
    "--conf", "a Spark setting, which overrides the settings file"
)
BRONZE = option(
    "--bronze",
    "the root of the Bronze table, which overrides the settings file",
    metavar="PATH",
)
SILVER = option(
    "--silver",
    "the root of the Silver table, which overrides the settings file",
    metavar="PATH",
)
SINCE = option(
    "--since",
    "hour-N, day-N or an ISO-8601 instant (default: hour-1)",
    type=_validate_since,
    default=DEFAULT_SINCE,
)
NOW = option(
    "--now",
    "the ISO-8601 instant to take as the present (default: the clock)",
    type=as_utc,
)
OUT = option(
    "--out",
    "a new folder for the result as Parquet (default: show its first rows)",
    metavar="PATH",
)
