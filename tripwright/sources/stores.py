"""Loading items into external key-value stores.

The caller brings the store: an object that tasks can receive, with the three
methods of ``ItemStore``. A store keeps one item for each run date and member
(a vendor or a zone), so writing an item again replaces it. That makes every
step safe to repeat: a batch that failed half-way, a task that runs again on
another machine, or a whole load.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripwright.session import ship_library

BATCH_ITEMS = 25
ATTEMPTS = 5
FIRST_PAUSE = 0.2


class ItemStore(Protocol):
    """What a store must offer. Each method may raise; it is then called again."""

    def put(self, items: list[dict[str, Any]]) -> list[dict[str, Any]] | None:
        """Add or replace items; those that the store did not take, if any, are sent again."""

    def members(self, run_date: dt.date) -> Iterable[int]:
        """Members that have an item for a run date."""

    def delete(self, run_date: dt.date, members: list[int]) -> None:
        """Remove items; those that are not there are no error."""


class StoreUnavailable(RuntimeError):
    """A store still refused items after the last attempt."""


def _persist(step, pause: float = FIRST_PAUSE):
    """Call ``step`` until it succeeds, with longer and longer pauses between attempts."""
    for attempt in range(1, ATTEMPTS + 1):
        try:
            return step()
        except Exception:
            if attempt == ATTEMPTS:
                raise
            time.sleep(pause * 2 ** (attempt - 1))


def put_all(store: ItemStore, items: list[dict[str, Any]], pause: float = FIRST_PAUSE) -> None:
    """Put one batch, sending again what the store leaves over."""
    left = items
    for attempt in range(ATTEMPTS):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        left = _persist(lambda: store.put(left), pause) or []
        if not left:
            return
    raise StoreUnavailable(f"{len(left)} items were not taken after {ATTEMPTS} attempts")


def load_items(
    items: DataFrame, store: ItemStore, member: str, dates: list[dt.date], batch_items: int = BATCH_ITEMS, pause: float = FIRST_PAUSE
) -> None:
    """Make ``store`` hold exactly ``items`` for ``dates``, and leave its other dates alone.

    ``items`` has one row for each ``run_date`` and ``member``. Each date is
    loaded by one task: new items are put first, then those that are no longer
    due are deleted, so readers never miss an item that stays. A date without
    items loses all it had.
    """
    spark = items.sparkSession
    ship_library(spark)
    columns = items.columns
    calendar = spark.createDataFrame([(d,) for d in dates], "run_date date")
    dealt = calendar.join(items, "run_date", "left").select(*columns)

    def load(rows: Iterator[Row]) -> None:
        for run_date, own in groupby(rows, key=lambda row: row["run_date"]):
            due = set()
            fresh = (row.asDict() for row in own if row[member] is not None)
            while batch := list(islice(fresh, batch_items)):
                put_all(store, batch, pause)
                due.update(item[member] for item in batch)
            stale = sorted(set(_persist(lambda: store.members(run_date), pause)) - due)
            if stale:
                _persist(lambda: store.delete(run_date, stale), pause)

    parts = min(len(dates), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt.repartition(max(parts, 1), F.col("run_date")).sortWithinPartitions("run_date", member).foreachPartition(load)
