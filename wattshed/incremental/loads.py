"""Plan incremental loads: numbered runs that each cover a ``received_at`` range.

A table commits its load checkpoint together with the loaded rows, so a restarted job resumes where it left
off. This assumes that rows arrive in non-decreasing ``received_at`` order. More rows can still arrive with a
timestamp equal to a load's upper bound, so the boundary rows it processed are saved in
``audit.<table>_last_arrivals``, and the next load picks up the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wattshed.functions.sql import literal
from wattshed.operators.shaping import union_by_name
from wattshed.storage import Batch, Layout, Table, Warehouse

_WRITER = "loads"


@dataclass(frozen=True)
class Load:
    """A numbered run covering the rows received from ``after`` to ``through`` that no earlier run processed."""

    number: int
    after: datetime | None
    through: datetime | None
    last_arrivals: Table | None = field(default=None, compare=False)
    has_stragglers: bool = False

    @property
    def batch(self) -> Batch:
        """The checkpoint that a table records when it commits this load."""
        return Batch(_WRITER, self.number, self.through and self.through.isoformat())

    def seen(self, source_df: DataFrame) -> DataFrame:
        """Return all source rows up to and including this load's upper bound, leaving later rows to the next load."""
        return source_df.where(_received_at_predicate("<=", self.through))

    def delivered(self, source_df: DataFrame) -> DataFrame:
        """Return only the rows new to this load. ``source_df`` must be the source the load was planned for."""
        dfs = [
            source_df.where(_received_at_predicate(">", self.after, "true")).where(
                _received_at_predicate("<", self.through)
            )
        ]
        if self.through != self.after:
            dfs.append(self._last_rows_of(self.number))
        if self.has_stragglers:
            lower_boundary_df = (
                source_df.where(_received_at_predicate("=", self.after))
                if len(dfs) > 1
                else self._last_rows_of(self.number)
            )
            dfs.append(lower_boundary_df.exceptAll(self._last_rows_of(self.number - 1)))
        return union_by_name(dfs)

    def _last_rows_of(self, load_number: int) -> DataFrame:
        return self.last_arrivals.read([load_number]).drop("load_no")


def get_last_load(target: Table) -> Batch:
    """Return the last load committed to ``target``, or a batch numbered 0 if there is none."""
    return target.last_batch(_WRITER) or Batch(_WRITER, 0)


def get_pending_loads(
    warehouse: Warehouse,
    target: Table,
    source_df: DataFrame,
    cutoffs: Sequence[datetime] = (),
) -> list[Load]:
    """Return the loads needed to bring ``target`` up to date with ``source_df``, if any.

    For backfills, a load ends just before each of the ``cutoffs`` not yet reached. A final load covers the rest.
    """
    last_load = get_last_load(target)
    high_water_mark = last_load.position and datetime.fromisoformat(last_load.position)
    end_times = sorted(cutoff - timedelta.resolution for cutoff in cutoffs)
    end_times = [
        end_time
        for end_time in end_times
        if high_water_mark is None or end_time > high_water_mark
    ]

    last_arrivals = warehouse.table(
        "audit", f"{target.name}_last_arrivals", Layout("load_no")
    )
    pending_df = source_df.where(_received_at_predicate(">=", high_water_mark, "true"))
    max_received_at, boundary_count = pending_df.selectExpr(
        "max(received_at)", f"count_if({_received_at_predicate('=', high_water_mark)})"
    ).first()
    has_late_rows = (
        boundary_count > 0
        and last_arrivals.exists()
        and boundary_count > last_arrivals.read([last_load.number]).count()
    )
    if (
        max_received_at in (None, high_water_mark)
        and target.exists()
        and not (end_times or has_late_rows)
    ):
        return []

    end_times.append(
        max(filter(None, [max_received_at, high_water_mark, *end_times]), default=None)
    )
    loads = [
        Load(
            load_number,
            *bounds,
            last_arrivals,
            has_late_rows and load_number == last_load.number + 1,
        )
        for load_number, bounds in enumerate(
            pairwise([high_water_mark, *end_times]), last_load.number + 1
        )
    ]
    boundary_dfs = [
        source_df.where(_received_at_predicate("=", load.through)).withColumn(
            "load_no", lit(load.number)
        )
        for load in loads
    ]
    stale_partitions = (
        last_arrivals.partitions().keys() - {last_load.number}
        if last_arrivals.exists()
        else ()
    )
    last_arrivals.replace_partitions(union_by_name(boundary_dfs), stale_partitions)
    return loads


def _received_at_predicate(
    operator: str, timestamp: datetime | None, default: str = "false"
) -> str:
    return f"received_at {operator} {literal(timestamp)}" if timestamp else default
