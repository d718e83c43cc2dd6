"""Read an extract of flat `<name>.parquet` tables and convert it to the layouts that jobs expect.

The `queries` modules run each job on such an extract. For a job that reads partitioned tables or a
stream, the rows are first written in that layout to the shared directory, with their values unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    pmod,
    row_number,
    unix_micros,
    when,
)

from linelake.functions.times import HOUR, slot_index
from linelake.operators.joins import null_safe_join
from linelake.sources.bronze import TEXT_LAYOUT, BronzeLayout
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.silver import silver_table, nullify_empty_league
from linelake.sources.storage import (
    ScratchFolder,
    new_scratch_path,
    staged,
    encode_partition_values,
)
from linelake.sources.topics import FolderTopics
from linelake.windows import TimeWindow

# The extract's Bronze data covers three days of arrivals, and its topics cover the following two days.
BRONZE_SINCE = "2025-09-08T12:00:00Z"
BRONZE_UNTIL = "2025-09-11T12:00:00Z"
TOPICS_UNTIL = "2025-09-13T12:00:00Z"
BRONZE_WINDOW = TimeWindow.between(BRONZE_SINCE, BRONZE_UNTIL)
TOPICS_WINDOW = TimeWindow.between(BRONZE_UNTIL, TOPICS_UNTIL)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, folder, name))


def repartition_for_parsing(records: DataFrame) -> DataFrame:
    """Repartition if most cores would otherwise be idle, since parsing costs far more than reading."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return (
        records.repartition(parallelism)
        if records.rdd.getNumPartitions() <= parallelism // 4
        else records
    )


def read_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the vendor and internal records, each partitioned for parsing."""
    return [
        read_for_parsing(spark, folder, name)
        for name in ("vendor_records", "internal_records")
    ]


def read_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the vendor and internal topic records."""
    return DataFrame.unionByName(
        *read_tables(spark, folder, "vendor_records", "internal_records")
    )


def write_bronze_layout(
    rows: DataFrame, layout: BronzeLayout = TEXT_LAYOUT, root: str | None = None
) -> str:
    """Write rows in a Bronze partition layout and return the root path."""
    root = root or new_scratch_path(rows.sparkSession, "bronze")
    encoded = encode_partition_values(rows, layout.folder_columns)
    encoded.hint("rebalance", *layout.folder_columns).write.parquet(
        root, partitionBy=list(layout.folder_columns)
    )
    return root


@contextmanager
def bronze_folders(
    rows: DataFrame, layout: BronzeLayout = TEXT_LAYOUT
) -> Iterator[str]:
    """Write rows to a temporary Bronze table and yield its root path. The table is removed on exit."""
    with ScratchFolder(rows.sparkSession, "bronze") as root:
        yield write_bronze_layout(rows, layout, root)


def write_silver_layout(rows: DataFrame) -> PartitionedTable:
    table = silver_table(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "silver")
    )
    table.append(nullify_empty_league(rows))
    return table


def write_small_files_layout(rows: DataFrame) -> PartitionedTable:
    """Write a Silver table with one file per event hour in each partition, simulating hourly appends."""
    spark = rows.sparkSession
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    partition_cols = table.folder_columns
    hour = slot_index("event_ts", HOUR).alias("hour")
    hourly = nullify_empty_league(rows).select("*", hour)
    # Hours in the same partition share a file only if they share a task, so assign each to a different task.
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("hour"))
    with staged(
        hourly.select(*partition_cols, "hour").distinct().withColumn("rank", rank)
    ) as hours:
        num_tasks = max(
            hours.agg(F.max("rank")).first()[0] or 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        task_id = pmod(
            F.hash(*partition_cols).cast("bigint") + col("rank"), lit(num_tasks)
        ).cast("int")
        repartitioned = null_safe_join(
            hourly, hours, [*partition_cols, "hour"]
        ).repartitionById(num_tasks, task_id)
        encode_partition_values(
            repartitioned.select(rows.columns), partition_cols
        ).write.parquet(table.root, partitionBy=list(partition_cols))
    return table


def split_into_arrival_batches(
    rows: DataFrame, ts_col: str, count: int
) -> list[DataFrame]:
    """Split a table, read directly from its files, into simulated arrival batches of similar size.

    Batches are mostly in time order. Rows from every eighth hour are hashed across all batches by
    their row index in the file, so some arrive early or late and duplicates can land in different batches.
    """
    quantiles = [i / count for i in range(1, count)]
    bounds = rows.agg(percentile_approx(unix_micros(ts_col), quantiles, 100)).first()[
        0
    ] or [0] * len(quantiles)
    time_bucket = sum((unix_micros(ts_col) > bound).cast("int") for bound in bounds)
    hash_bucket = pmod(F.hash("_metadata.row_index"), lit(count))
    batch_index = when(slot_index(ts_col, HOUR) % 8 == 1, hash_bucket).otherwise(
        time_bucket
    )
    return [rows.filter(batch_index == i) for i in range(count)]


@dataclass(frozen=True)
class Delivery:
    """Topics that have just received a batch of records, and the checkpoint of the consuming job."""

    topics: FolderTopics
    checkpoint: str
    is_last: bool


def simulate_deliveries(
    *tables: DataFrame,
    count: int = 2,
    upstream: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[Delivery]:
    """Publish all records to their topics one batch at a time. The topics exist until iteration ends.

    Running a job after each delivery makes it stop and resume from its checkpoint between batches.
    `upstream` is a transformation applied to the records before they are published to the job's topics.
    """
    spark = tables[0].sparkSession
    checkpoint = new_scratch_path(spark, "checkpoint")
    with ScratchFolder(spark, "topics") as root:
        topics = FolderTopics(root)
        for batch_num, splits in enumerate(
            zip(*[split_into_arrival_batches(df, "record_ts", count) for df in tables]),
            start=1,
        ):
            batch_df = reduce(DataFrame.unionByName, splits)
            topics.publish(
                upstream(batch_df) if upstream else batch_df, f"delivery-{batch_num}"
            )
            yield Delivery(topics, checkpoint, is_last=batch_num == count)
