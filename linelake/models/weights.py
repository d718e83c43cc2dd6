"""The weights of a linear model, stored as JSON and applied as a column expression."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_entries,
    map_from_arrays,
    try_element_at,
)

from linelake.sources import storage


@dataclass(frozen=True)
class Weights:
    by_term: Mapping[str, float]

    def of(self, term: Column) -> Column:
        """Look up a term's weight, defaulting to 0 for terms not seen in training."""
        names = lit(list(self.by_term))
        values = lit(list(self.by_term.values()))
        weight_map = map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        return coalesce(try_element_at(weight_map, term), lit(0.0))

    def score(self, terms: Column) -> Column:
        """Compute the weighted sum of a term-to-value map."""
        entries = map_entries(terms)
        return aggregate(
            entries,
            lit(0.0),
            lambda acc, entry: acc + self.of(entry["key"]) * entry["value"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        storage.write_text(
            spark, f"{folder}/weights.json", json.dumps(self.by_term, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Weights:
        return cls(json.loads(storage.read_text(spark, f"{folder}/weights.json")))
