"""Track run attempts to resume interrupted jobs and log the status of completed ones."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from balcao.operators.checks import FAILED, PASSED
from balcao.operators.frames import create_literal_df
from balcao.sources.warehouse import Table, TableVersion, Warehouse

RUN_LOG_TABLE = "metrics.execucoes"

_RUN_LOG_SCHEMA = (
    "execucao string, tentativa int, concluida_em timestamp_ntz, status string, "
    "testes_falhos array<int>"
)


@dataclass(frozen=True)
class RunAttempt:
    """A single attempt of a run. Every table version records the attempt that wrote it."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1

    @classmethod
    def resume(
        cls, warehouse: Warehouse, run_id: str | None, table_names: Iterable[str]
    ) -> RunAttempt:
        """Return the next attempt based on table metadata, or a new run if `run_id` is None."""
        if run_id is None:
            return cls()
        versions = filter(
            None, (cls(run_id).written(warehouse[name]) for name in table_names)
        )
        return cls(
            run_id,
            1 + max((version.notes["attempt"] for version in versions), default=0),
        )

    @property
    def notes(self) -> dict[str, str | int]:
        return {"run": self.id, "attempt": self.attempt}

    def written(self, table: Table) -> TableVersion | None:
        """Return the table's current version if any attempt of this run published it."""
        version = table.current()
        return version if version and version.notes.get("run") == self.id else None

    def record_end(self, warehouse: Warehouse, failed_checks: Collection[int]) -> None:
        """Append a completion record to the run log. Any failed check marks the run as failed."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        log_row = (
            self.id,
            self.attempt,
            now,
            FAILED if failed_checks else PASSED,
            [*failed_checks],
        )
        warehouse[RUN_LOG_TABLE].append(
            create_literal_df(warehouse.spark, _RUN_LOG_SCHEMA, [log_row])
        )
