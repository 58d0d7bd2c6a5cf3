"""Earlier versions of the stored history, kept for a retention time.

Every merge replaces a version of the whole history. Only the date folders that it rewrites are
put aside, under the moment of the merge, so a version costs what its merge touched. A version is
read from the folders put aside since, each date from the earliest of them, and from the current
history for all other dates. What one merge put aside is used by no version younger than itself,
so it can go as soon as the version it replaced has expired.

Few rows that arrive late for many dates would rewrite all of them. Such rows are stored by
themselves, and reading a version merges those that arrived up to it. When many have gathered, the
next merge takes them into their dates. Merging a row twice changes nothing, so a version may
hold late rows in both places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators.latest import latest_per_key
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA
from quotehouse.session import list_children, make_folder, new_run_id, remove_own, timestamp_literal
from quotehouse.tables import history as limits
from quotehouse.tables.history import (
    dates_filter,
    folder_names,
    late_dates,
    merge_late,
    new_attempt,
    publish_folders,
    read_partitions,
    recover,
    replaced_root,
    rows_by_date,
    touched_dates,
    upsert,
    write_history,
)

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROSECOND = dt.timedelta(microseconds=1)


def late_root(target: str) -> str:
    """Where late rows are stored by themselves: beside the target, never inside it."""
    return f"{target.rstrip('/')}__late"


@dataclass(frozen=True)
class Version:
    """One version: when its merge made it (None for the original) and when it was replaced
    (None for the current one)."""

    made_at: dt.datetime | None
    replaced_at: dt.datetime | None


class VersionedHistory:
    """A stored history whose merges keep what they replace.

    Merges are given the moment they happen at, each later than the one before. The current
    history is read as the last version; its date folders alone may lack late rows until a
    merge with `settle`.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self.made: set[str] = set()
        self.late_made: set[str] = set()

    def _kept(self) -> list[str]:
        """Names of the folders put aside by finished merges, oldest first."""
        return [n for n in list_children(self.spark, replaced_root(self.target)) if n.startswith("at-")]

    @staticmethod
    def _name(moment: dt.datetime) -> str:
        return f"at-{(moment - _EPOCH) // _MICROSECOND:020d}"

    @staticmethod
    def _moment(name: str) -> dt.datetime:
        return _EPOCH + int(name[3:]) * _MICROSECOND

    def _settled(self, until: str) -> str:
        """The last merge up to the given one that took all late rows into their dates; empty without one."""
        found = [n.replace("settled", "at") for n in list_children(self.spark, late_root(self.target)) if n.startswith("settled-")]
        return max([n for n in found if n <= until], default="")

    def _late_rows(self, until: str) -> DataFrame | None:
        """Rows that finished merges up to the given one stored by themselves, if any are left to merge."""
        finished = {n.replace("gone", "at") for n in list_children(self.spark, replaced_root(self.target))}
        root, settled = late_root(self.target), self._settled(until)
        places = [f"{root}/{n}" for n in list_children(self.spark, root)
                  if (merge := n.rpartition("-")[0]) in finished and settled < merge <= until]
        return self.spark.read.schema(DETAIL_SCHEMA).parquet(*places).select(*DETAIL_COLUMNS) if places else None

    def merge(self, batch: DataFrame, moment: dt.datetime, dates: Mapping[dt.date | None, int] | None = None,
              settle: bool = False) -> None:
        """Merge a batch and keep the version that it replaces.

        With `settle`, all late rows stored by themselves are taken into their dates too.
        """
        name = self._name(moment)
        if self._kept()[-1:] >= [name]:
            raise ValueError(f"a merge at {moment} must follow the merges before it")
        recover(self.spark, self.target)
        if dates is None:
            dates = rows_by_date(batch)
        late = late_dates(self.spark, self.target, dates)
        waiting = self._late_rows(name) if late or settle else None
        gathered = waiting.count() if waiting is not None else 0
        settle = settle or gathered + sum(dates[d] for d in late) > limits.LATE_ROWS
        if settle and waiting is not None:
            batch, dates = waiting.unionByName(batch.select(*DETAIL_COLUMNS)), None
        elif late and not settle:
            place = f"{late_root(self.target)}/{name}-{new_run_id()}"
            batch.select(*DETAIL_COLUMNS).where(dates_filter(late)).repartition(1).write.parquet(place)
            self.late_made.add(place)
            dates = {d: n for d, n in dates.items() if d not in late}
            batch = batch.where(dates_filter(list(dates)))
        upsert(self.spark, batch, self.target, dates=dates, keep_as=name)
        # A merge without rows makes a version too.
        make_folder(self.spark, f"{replaced_root(self.target)}/{name}")
        self.made.add(name)
        if settle:
            make_folder(self.spark, f"{late_root(self.target)}/{name.replace('at', 'settled')}")

    def versions(self) -> list[Version]:
        """The readable versions, oldest first; the last is the current one."""
        moments = [self._moment(n) for n in self._kept()]
        gone = [n for n in list_children(self.spark, replaced_root(self.target)) if n.startswith("gone-")]
        first = self._moment(gone[-1].replace("gone", "at")) if gone else None
        return [Version(a, b) for a, b in zip([first, *moments], [*moments, None])]

    def folders(self, version: Version) -> list[str]:
        """The date folders that make up a version."""
        root, found, seen = replaced_root(self.target), [], set()
        places = [f"{root}/{n}" for n in self._kept()
                  if version.replaced_at is not None and n >= self._name(version.replaced_at)]
        for place in [*places, self.target]:
            for name in list_children(self.spark, place):
                if "=" in name and name not in seen:
                    seen.add(name)
                    found.append(f"{place}/{name}")
        return found

    def read(self, version: Version) -> DataFrame:
        """All rows of a version."""
        places: dict[str, list[str]] = {}
        for folder in self.folders(version):
            places.setdefault(folder.rpartition("/")[0], []).append(folder)
        rows = self.spark.createDataFrame([], DETAIL_SCHEMA)
        for place, folders in places.items():
            part = self.spark.read.schema(DETAIL_SCHEMA).option("basePath", place).parquet(*folders)
            rows = rows.unionByName(part.select(*DETAIL_COLUMNS))
        late = self._late_rows(self._name(version.made_at)) if version.made_at else None
        return rows if late is None else merge_late(rows, late)

    def expire(self, now: dt.datetime, keep_for: dt.timedelta) -> list[str]:
        """Drop the versions replaced longer than `keep_for` ago.

        Folders that this object put aside are deleted. Those of earlier processes are only
        returned, for the storage's own clean-up; newer ones wait until they are gone.
        """
        left = []
        for name in self._kept():
            if now - self._moment(name) <= keep_for:
                break
            folder = f"{replaced_root(self.target)}/{name}"
            if name not in self.made or left:
                left.append(folder)
                continue
            remove_own(self.spark, folder)
            # An empty folder notes when the oldest remaining version was made.
            make_folder(self.spark, f"{replaced_root(self.target)}/{name.replace('at', 'gone')}")
        oldest = self.versions()[0].made_at
        settled = self._settled(self._name(oldest)) if oldest else ""
        for place in [p for p in self.late_made if p.rpartition("/")[2] < settled]:
            remove_own(self.spark, place)
            self.late_made.remove(place)
        return left


def withdraw_run(spark: SparkSession, target: str, originals: str, arrivals: str, run: dt.datetime | None) -> list[dt.date | None]:
    """Take one run's rows out of the history; returns the dates rewritten.

    `arrivals` holds the rows of all runs merged so far, partitioned by date, and `originals` the
    date folders from before the first of them. Each date that the run carried is merged again
    from its original rows and the other runs' rows. A date that no other run carried gets its
    original rows back as they were, and one that had none leaves the table. Withdrawing a run
    again changes nothing.
    """
    recover(spark, target)
    of_run = F.col("update").eqNullSafe(timestamp_literal(run)) if run else F.col("update").isNull()
    stored = spark.read.schema(DETAIL_SCHEMA).parquet(arrivals)
    dates = touched_dates(stored.where(of_run))
    if not dates:
        return []
    others = read_partitions(spark, arrivals, dates).where(~of_run)
    shared = touched_dates(others)
    alone = [d for d in dates if d not in shared]
    rows = latest_per_key(read_partitions(spark, originals, shared).unionByName(others)).unionByName(
        read_partitions(spark, originals, alone))
    staging = new_attempt(target, new_run_id())
    write_history(rows, staging)
    publish_folders(spark, staging, target, sorted({*folder_names(spark, target, dates), *folder_names(spark, staging, dates)}))
    remove_own(spark, staging)
    return dates
