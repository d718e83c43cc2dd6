"""Reporting commands: ad hoc SQL on Silver and named queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from linelake.cli.options import OUT, SILVER, Command, deliver, option
from linelake.plans.corrections import create_latest_view
from linelake.registry import discover_queries
from linelake.sources.catalog import SILVER_TABLE, register_external_table


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on Silver via the odds_silver_ext external table or the odds_silver_latest view (one row per ID)."""
    silver = args.config.silver_table(spark, args.silver)
    register_external_table(spark, silver.root, SILVER_TABLE, silver.folder_columns)
    create_latest_view(spark.table(SILVER_TABLE))
    deliver(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of tables."""
    deliver(discover_queries()[args.name](spark, args.tables), args)


def _add_queries_epilog(parser: ArgumentParser) -> None:
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:29}{query_fn.__doc__}"
        for name, query_fn in discover_queries().items()
    )


_QUERY_OPTIONS = (
    option(
        "name", "one of the queries below", choices=discover_queries(), metavar="NAME"
    ),
    option(
        "--tables",
        "a folder of tables named like silver_odds.parquet",
        required=True,
        metavar="PATH",
    ),
)

COMMANDS = (
    Command("sql", sql, (option("statement", "the SQL text"), SILVER, OUT)),
    Command("query", query, (*_QUERY_OPTIONS, OUT, _add_queries_epilog)),
)
