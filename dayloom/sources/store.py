"""Day-partitioned Parquet tables that jobs replace one day (or a day range) at a time.

A table is a folder ``root`` holding ``<day_col>=<value>`` partitions plus a ``_commits``
folder (ignored by Parquet partition discovery) with one marker per day a job finished.

Writes use dynamic partition overwrite by path: only the days present in the written
frame are swapped in, and only after the whole job succeeded, so a failed computation
keeps the old day.  A day whose new result is empty is cleared explicitly, because
dynamic overwrite alone would leave the stale rows in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


class GapError(RuntimeError):
    """The previous day's state is missing while older days exist."""


def _day_text(day) -> str:
    return day.isoformat() if isinstance(day, (dt.date, dt.datetime)) else str(day)


class DayTable:
    """A day-partitioned table at ``root`` with a declared schema."""

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, day_col: str, cluster_by: tuple[str, ...] = ()
    ):
        self.cluster_by = tuple(cluster_by)
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_col = day_col
        self.day_type = schema[day_col].dataType
        self.columns = schema.names

    # ---- reads -------------------------------------------------------------------

    def _lit(self, day) -> F.Column:
        if isinstance(self.day_type, T.DateType):
            return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)))
        return F.lit(_day_text(day))

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read(self) -> DataFrame:
        """All rows; a table that was never written reads as empty (it is created lazily)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root).select(*self.columns)

    def scan_day(self, day) -> DataFrame:
        """One day, pruned to its partition."""
        return self.read().where(F.col(self.day_col) == self._lit(day))

    def scan_days(self, first, last) -> DataFrame:
        return self.read().where(F.col(self.day_col).between(self._lit(first), self._lit(last)))

    def scan_where_equal(self, col: str, first, last) -> DataFrame:
        """Rows of days ``first``..``last`` whose ``col`` equals their own day.

        Written as one (day, value) equality pair per day, so the partition filter prunes
        days and the value filter reaches the Parquet reader, where files clustered by
        ``col`` skip most row groups.
        """
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        cond = None
        for d in days:
            this = (F.col(self.day_col) == self._lit(d)) & (F.col(col) == F.lit(d))
            cond = this if cond is None else cond | this
        return self.read().where(cond)

    def day_exists(self, day) -> bool:
        return not self.scan_day(day).isEmpty()

    def last_day_before(self, day):
        """Greatest finished day before ``day``, or None.

        Answered from the commit markers (a folder listing, no Spark job); a table
        written by other tools, without markers, is asked for its greatest day instead.
        """
        limit = day
        if isinstance(self.day_type, T.DateType) and not isinstance(day, dt.date):
            limit = dt.date.fromisoformat(str(day))
        committed = self.committed_days()
        if committed:
            earlier = [d for d in committed if d < limit]
            return earlier[-1] if earlier else None
        row = self.read().where(F.col(self.day_col) < self._lit(day)).agg(F.max(self.day_col)).first()
        return row[0] if row else None

    def is_finished(self, day) -> bool:
        """Whether ``day`` is complete; a table without commit markers is asked for rows instead."""
        committed = self.committed_days()
        return day in committed if committed else self.day_exists(day)

    def first_unfinished_day(self):
        """The first day missing after the oldest finished one, or None if no day is finished."""
        committed = self.committed_days()
        day = committed[0] if committed else None
        while day in committed:
            day = day + dt.timedelta(days=1)
        return day

    def row_count(self, day) -> int:
        return self.scan_day(day).count()

    # ---- commit log --------------------------------------------------------------

    def committed_days(self) -> list:
        """Days whose last write finished, oldest first.

        Each change of a day adds a marker with the next number; the last one tells its state.
        """
        names = [day for day, (_, state) in self._marks().items() if state == "done"]
        if isinstance(self.day_type, T.DateType):
            return sorted(dt.date.fromisoformat(n) for n in names)
        return sorted(names)

    def _marks(self) -> dict[str, tuple[int, str]]:
        """The last marker of each day: its number and state."""
        last: dict[str, tuple[int, str]] = {}
        for name in list_names(self.spark, f"{self.root}/{COMMITS}"):
            day, _, mark = name.partition("@")
            number, _, state = (mark or "0.done").partition(".")
            last[day] = max(last.get(day, (-1, "")), (int(number), state))
        return last

    def _mark(self, days: Iterable, state: str) -> None:
        marks = self._marks()
        for text in {_day_text(d) for d in days if d is not None}:
            touch(self.spark, f"{self.root}/{COMMITS}/{text}@{marks.get(text, (0, ''))[0] + 1}.{state}")

    def _commit(self, days: Iterable) -> None:
        """Record finished days, after their data is in place."""
        self._mark(days, "done")

    # ---- writes ------------------------------------------------------------------

    def clear_day(self, day) -> None:
        """Leave ``day`` without rows, and no longer finished: its partition becomes an empty file."""
        self._mark([day], "open")
        empty = self.spark.createDataFrame([], self.schema).drop(self.day_col)
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else _day_text(day)
        empty.write.mode("overwrite").parquet(f"{self.root}/{self.day_col}={name}")

    def replace_days(self, df: DataFrame, days: Iterable, grouped: bool = False) -> int:
        """Replace each listed day with the rows of ``df`` for it; return rows written.

        A row of ``df`` outside ``days`` fails the job and leaves the table as it was; None in
        ``days`` stands for rows without a day.  Columns are selected by name, never by
        position.  Listed days without rows end up empty.  A day counts as unfinished while
        it is replaced, so a crash on the way leaves it to be built again.

        ``grouped`` says that each task of ``df`` holds rows of few days already, so that they
        are written as they lie, without a shuffle.
        """
        days = [d for d in days]
        out = df.select(*self.columns)
        if days:
            col = F.col(self.day_col)
            listed = F.coalesce(col.isin([self._lit(d) for d in days if d is not None]), F.lit(None in days))
            stray = F.raise_error(F.concat(F.lit("row outside the days to replace: "), F.coalesce(col.cast("string"), F.lit("no day"))))
            out = out.withColumn(self.day_col, F.when(listed, col).otherwise(stray.cast(self.day_type)))
        if days and not grouped:
            # Else each task would write a file for each day.  Large days are split, small ones merged.
            out = out.hint("rebalance", F.col(self.day_col))
        obs = Observation("written")
        out = out.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(self.day_col).alias("days"),
            F.count_if(F.col(self.day_col).isNull()).alias("without_day"),
        )
        if self.cluster_by:
            # The partitioned writer sorts by the day anyway; adding the cluster columns
            # to that sort keeps them clustered in each file at no extra shuffle.
            out = out.sortWithinPartitions(self.day_col, *self.cluster_by)
        finished = {_day_text(d) for d in self.committed_days()}
        replaced = [d for d in days if d is not None and _day_text(d) in finished]
        self._mark(replaced, "open")
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.day_col)
        # Each day repeats most of the day before, so stored bytes outweigh all others.
        writer = writer.option("compression", "zstd")
        before = {d: self._files(d) for d in replaced}
        try:
            writer.parquet(self.root)
        except Exception:
            # Partitions are swapped one after the other once all tasks have ended well.  Days
            # that still hold their old files stand; any other stays unfinished.
            self._commit(d for d, files in before.items() if files == self._files(d))
            raise
        metrics = obs.get
        written_days = {_day_text(d) for d in (metrics.get("days") or [])}
        for d in days:
            if not metrics.get("without_day") if d is None else _day_text(d) not in written_days:
                self.clear_day(d)
        self._commit(days)
        return int(metrics.get("rows") or 0)

    def _files(self, day) -> list[str]:
        return sorted(list_names(self.spark, f"{self.root}/{self.day_col}={_day_text(day)}"))

    def replace_day(self, df: DataFrame, day) -> int:
        return self.replace_days(df, [day])

    def append(self, df: DataFrame) -> int:
        """Append rows (no day is replaced); commits the days the rows touch."""
        obs = Observation("appended")
        out = df.select(*self.columns).observe(
            obs, F.count(F.lit(1)).alias("rows"), F.collect_set(self.day_col).alias("days")
        )
        out.write.mode("append").partitionBy(self.day_col).parquet(self.root)
        metrics = obs.get
        self._commit(sorted(_day_text(d) for d in (metrics.get("days") or [])))
        return int(metrics.get("rows") or 0)

    def import_state(self, df: DataFrame) -> int:
        """Load an existing table's rows (for example a warehouse being migrated) as-is."""
        return self.append(df)

    # ---- guards ------------------------------------------------------------------

    def check_gap(self, day, allow_gap: bool = False):
        """Refuse to build ``day`` when ``day - 1`` is missing but older days exist."""
        last = self.last_day_before(day)
        ok = gap_ok(last, day)
        if not ok and not allow_gap:
            raise GapError(
                f"{self.root}: previous day {_day_text(previous_day(day))} is missing; last stored day is "
                f"{_day_text(last)}. Rebuild the missing days or pass allow_gap=True."
            )
        return last


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (replacing an earlier one)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def previous_day(day):
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d - dt.timedelta(days=1)


def gap_ok(last, day) -> bool:
    """True when there is no earlier day at all, or the last one is the day before."""
    if last is None:
        return True
    last_d = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    return last_d == previous_day(day)
