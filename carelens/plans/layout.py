"""Folder layout of one store: where each job writes its tables and files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from carelens.session import new_run_dir, use_utc


@dataclass(frozen=True)
class Store:
    """Root folder of the tables, staging files, stores and logs of one deployment."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # Loaded tables.
    @property
    def visits(self) -> str:
        return self.path("tables", "visits")

    @property
    def customers(self) -> str:
        return self.path("tables", "customers")

    @property
    def app_events(self) -> str:
        return self.path("tables", "app_events")

    # Tables that each export updates.
    @property
    def current_visits(self) -> str:
        return self.path("tables", "current_visits")

    @property
    def daily_revenue(self) -> str:
        return self.path("tables", "daily_revenue")

    # Cleaned staging files.
    @property
    def visits_staging(self) -> str:
        return self.path("staging", "visits_csv")

    @property
    def customers_staging(self) -> str:
        return self.path("staging", "customers_csv")

    # Knowledge base.
    @property
    def kb_chunks(self) -> str:
        return self.path("kb", "chunks_json")

    @property
    def kb_vectors(self) -> str:
        return self.path("kb", "vector_store")

    @property
    def corpus_vectors(self) -> str:
        return self.path("corpus", "vector_store")

    # Question answering.
    @property
    def answers(self) -> str:
        return self.path("answers")

    @property
    def rejected_questions(self) -> str:
        return self.path("rejected_questions")

    @property
    def audit_log(self) -> str:
        return self.path("audit", "ask")

    @property
    def graphs(self) -> str:
        return self.path("graphs")

    # Training preparation.
    @property
    def vocabulary(self) -> str:
        return self.path("training", "vocabulary")

    @property
    def encoded(self) -> str:
        return self.path("training", "encoded")

    # Snapshots.
    @property
    def recurrence_snapshot(self) -> str:
        return self.path("snapshots", "kpi_recurrence_30d")


def run_store(spark: SparkSession, job_name: str) -> Store:
    """A fresh store for one run of ``job_name`` under the shared output folder."""
    use_utc(spark)
    return Store(new_run_dir(spark, job_name))
