"""Resumable evaluation of a single recommender."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from reviewrank.operators.results import ResultsTable
from reviewrank.operators.statistics import compute_mean_errors
from reviewrank.schemas import error_column
from reviewrank.sources.scratch import stage, stage_and_count

log = logging.getLogger(__name__)


class Recommender(Protocol):
    """Interface for models that can be evaluated, such as ``Bm25`` and ``TfIdf``."""

    def recommend(self, queries: DataFrame) -> DataFrame:
        """Return at most one row per query, with its ``row_id``, ``offering_id`` and ``mse``."""


@dataclass(frozen=True)
class Evaluation:
    """Populates one model's column of a results table. Stored errors are never recomputed.

    ``build`` is the recommender factory, and is called only if there are pending queries.
    """

    results: ResultsTable
    model: str
    build: Callable[[], Recommender]

    def run(self, queries: DataFrame) -> DataFrame:
        """Score the pending queries, store their errors and return the full results table."""
        return self.store(self.score(queries))

    def score(self, queries: DataFrame) -> DataFrame | None:
        """Return the staged errors of the pending queries, or None if none are pending."""
        pending, n_pending = stage_and_count(self.results.pending(queries, self.model))
        log.info("%d queries are pending for %s", n_pending, self.model)
        if not n_pending:
            return None
        errors = self.build().recommend(pending).select("row_id", "offering_id", "mse")
        return stage(errors.withColumnRenamed("mse", error_column(self.model)))

    def store(self, errors: DataFrame | None) -> DataFrame:
        """Merge the output of ``score``, log the model's mean error and return the full table."""
        if errors is None:
            self.results.create([self.model])
        else:
            self.results.merge(errors)
        stored = self.results.read([self.model])
        summary = compute_mean_errors(stored, [self.model]).first()
        if summary.n:
            log.info(
                "Mean %s error over %d queries: %f",
                self.model,
                summary.n,
                summary.mean_mse,
            )
        else:
            log.info("No %s errors are stored", self.model)
        return stored
