"""Register Parquet directories as external tables so that SQL can query them in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linelake.schemas import SILVER, STRING, table_schema
from linelake.sources import storage
from linelake.sources.silver import SILVER_PARTITION_COLUMNS

SILVER_TABLE = "odds_silver_ext"


def infer_schema(
    spark: SparkSession,
    paths: Sequence[str],
    partition_cols: Sequence[str],
    fallback: StructType,
    **options: object,
) -> StructType:
    """Infer the schema from the files, or use `fallback` if there are none. Partition columns are typed as strings.

    Partition type inference would otherwise read dt as a date and hour=05 as the integer 5.
    """
    try:
        file_schema = (
            spark.read.options(**options)
            .parquet(*map(storage.literal_glob, paths))
            .schema
            if paths
            else fallback
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        file_schema = fallback
    logical_schema = StructType(
        [field for field in file_schema if not field.name.endswith("_in_full")]
    )
    return table_schema(logical_schema, **dict.fromkeys(partition_cols, STRING))


def register_external_table(
    spark: SparkSession,
    root: str,
    table_name: str = SILVER_TABLE,
    partition_cols: Sequence[str] = SILVER_PARTITION_COLUMNS,
) -> None:
    """Create or replace an external table over `root`. Creating or dropping the table does not modify any files.

    A league that is not a valid partition value appears as its surrogate, with the original in `league_in_full`.
    """
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and is not an external table; replacing it could destroy data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    storage.make_folder(spark, root)
    columns_ddl = storage.stored_schema(
        infer_schema(spark, [root], partition_cols, SILVER), partition_cols
    ).toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION :root",
        args={"name": table_name, "root": storage.qualify_path(spark, root)},
    )
    refresh_external_table(spark, table_name)


def refresh_external_table(spark: SparkSession, table_name: str = SILVER_TABLE) -> None:
    """Discover partitions and files written since the last refresh."""
    if any(column.isPartition for column in spark.catalog.listColumns(table_name)):
        spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)


def query_external_table(
    spark: SparkSession, sql: str, table_name: str = SILVER_TABLE
) -> DataFrame:
    """Refresh the external table `table_name`, then run an arbitrary SQL statement."""
    refresh_external_table(spark, table_name)
    return spark.sql(sql)
