"""Run multiple loads over the same deliveries in dependency order, with support for resuming interrupted runs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F

from tracklake.plans.ingest.loading import Loader
from tracklake.session import run_in_parallel
from tracklake.sources.extracts import Extracts
from tracklake.sources.store import Changes, Store

log = logging.getLogger(__name__)

_LAST_STEP = "assembly"


@dataclass(frozen=True)
class LoadStep:
    """A load into ``table``. Depends on all steps in earlier stages that write that table or its ``parents``."""

    name: str
    table: str
    loader: Loader
    parents: tuple[str, ...] = ()


class StagedRun(ABC):
    """A resumable run over a store. Each step commits its tables with a marker holding the input fingerprint."""

    NAME: str

    def __init__(self, store: Store, stages: Sequence[Sequence[LoadStep]]):
        self.store = store
        self.stages = stages
        self.records = store.read("extract_records")
        count, digest = self.records.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*self.records.columns))
        ).first()
        self.input = f"{count}:{digest}"

    @abstractmethod
    def step_changes(self, step: LoadStep, extracts: Extracts) -> Changes:
        """Return the changes to commit for one step."""

    @abstractmethod
    def final_changes(self, extracts: Extracts) -> Changes:
        """Return the changes to commit after all steps complete."""

    def run(self) -> None:
        """Run all pending steps. A failure blocks only downstream steps and is raised at the end."""
        if self._done(_LAST_STEP):
            return
        extracts = Extracts(self.records, reused=True)
        failures, incomplete_tables = [], set()
        for stage in self.stages:
            tasks = [
                partial(self._attempt, step, extracts, incomplete_tables)
                for step in self._waiting(stage)
            ]
            failures += [
                error
                for error in run_in_parallel(self.store.spark, tasks)
                if error is not None
            ]
            incomplete_tables |= {step.table for step in self._waiting(stage)}
        if failures:
            raise ExceptionGroup(
                "Some tables were not built; run again to resume.", failures
            )
        self._finish(_LAST_STEP, self.final_changes(extracts))

    def _attempt(
        self, step: LoadStep, extracts: Extracts, incomplete_tables: set[str]
    ) -> Exception | None:
        if unmet_dependencies := incomplete_tables.intersection(
            [step.table, *step.parents]
        ):
            log.warning(
                "Skipping %s: %s could not be built",
                step.name,
                ", ".join(sorted(unmet_dependencies)),
            )
            return None
        try:
            self._finish(step.name, self.step_changes(step, extracts))
        except Exception as error:
            error.add_note(f"While building {step.name}.")
            return error
        return None

    def _waiting(self, stage: Sequence[LoadStep]) -> list[LoadStep]:
        return [step for step in stage if not self._done(step.name)]

    def _done(self, step_name: str) -> bool:
        return self.store.mark(f"{self.NAME}:{step_name}") == self.input

    def _finish(self, step_name: str, changes: Changes) -> None:
        self.store.commit(
            changes,
            marks={
                f"{self.NAME}:{_LAST_STEP}": None,
                f"{self.NAME}:{step_name}": self.input,
            },
        )
