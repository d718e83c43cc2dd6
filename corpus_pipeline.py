"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Intermediate results are written to shared storage before the next stage reads them, so losing an
executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linelake.llm.decontamination import drop_contaminated
from linelake.llm.language_id import filter_known_languages, fit_language_filters
from linelake.llm.mixing import assign_cyclic_weights, build_mixed_corpus
from linelake.llm.near_dedup import drop_near_duplicates
from linelake.llm.queries import (
    END_ID,
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_token_checksums,
    resolve_tokenizer_path,
)
from linelake.llm.token_files import write_token_files
from linelake.sources.storage import new_scratch_path, scratch_tables
from linelake.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from the `lang` column."""
    return filter_known_languages(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% five-word shingle overlap), with one row per ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from the `benchmark` table cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Each document is dropped, kept once, or kept twice."""
    return build_mixed_corpus(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and return each row's position, length, checksum and output `folder`."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID)
    return read_token_checksums(spark, output_dir).withColumn("folder", lit(output_dir))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Intermediate tables are deleted; only the token files persist."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "stages") as save:
        for _, stage in STAGES[:-1]:
            docs = save(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)
