"""A tick store: the log, the baseline, the board and quarantine tables in one folder.

Layout under ``root``::

    rate_event/g000000/appends/event_date=.../   appended ticks, partitioned by UTC date
    rate_event/g000000/corrections/<name>/       ticks that take the place of those with their ids
    rate_event/g000001/base/event_date=.../      a rewritten log (compaction), and so on
    comparable_rate/v000001/                     baseline snapshots, newest wins
    display_rate/v000001/                        board snapshots, newest wins
    archive/ticks/v000001/event_date=.../        ticks retired from the log, one version a run
    archive/ids/v000001/                         their ids, sorted, which later ingests look up
    rate_bars/v000001/event_date=.../            bars of pairs and minutes; a day's newest version wins
    quarantine/<name>/                           rejected input, appended
    staging/<name>/s000001/                      a derived input written once and read back

The log is append-only: generation 0 reads an optional seed log (a table the
store never writes) plus its appends. Rewriting the log writes a new generation
instead of overwriting files that a running plan may read. Snapshots are
replaced the same way: a new version folder, visible once its ``_SUCCESS``
marker exists, so readers never see a half-written table and a failed write
leaves the previous version in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import utc_date
from tickboard.operators.rate_series import BAR_SCHEMA, merged_bars, rate_bars
from tickboard.schemas import BOARD_COLUMNS, BOARD_SCHEMA, TICK_COLUMNS, TICK_SCHEMA, WRITTEN_TICK_SCHEMA

CORRECTION_SCHEMA = "event_id bigint, event_time bigint, ccy_couple string, rate double, version bigint"


class _Files:
    """Existence checks and listings through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._sc = spark.sparkContext

    def _fs(self, path: str):
        p = self._sc._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._sc._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


class TickStore:
    """The tables one deployment of the jobs reads and writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_log: str | None = None,
        seed_baseline: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_log = seed_log
        self.seed_baseline = seed_baseline
        self._files = _Files(spark)

    # ---- paths -------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _committed_versions(self, table: str) -> list[str]:
        return [
            v
            for v in self._files.children(self._path(table))
            if self._files.exists(self._path(table, v, "_SUCCESS"))
        ]

    def _next_version(self, table: str, prefix: str = "v") -> str:
        names = [n for n in self._files.children(self._path(table)) if n.startswith(prefix)]
        last = max((int(n[len(prefix) :]) for n in names), default=0)
        return f"{prefix}{last + 1:06d}"

    def _generation(self) -> str:
        gens = [
            g
            for g in self._files.children(self._path("rate_event"))
            if g == "g000000" or self._files.exists(self._path("rate_event", g, "base", "_SUCCESS"))
        ]
        return gens[-1] if gens else "g000000"

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _read_parquet(self, path: str, columns: list[str]) -> DataFrame:
        return self.spark.read.parquet(path).select(*columns)

    def _read_written_ticks(self, path: str, since_ms: int | None = None) -> DataFrame:
        """Ticks this store wrote, those since the UTC day of ``since_ms``; only the folders of those days are read.

        The schema is given, since a write of no rows leaves no file to take it from. Ticks
        whose time is no date are always read.
        """
        ticks = self.spark.read.schema(WRITTEN_TICK_SCHEMA).parquet(path)
        if since_ms is not None:
            ticks = ticks.where(F.col("event_date").isNull() | (F.col("event_date") >= utc_date(F.lit(since_ms))))
        return ticks.select(*TICK_COLUMNS)

    # ---- the log -----------------------------------------------------------
    def log(self, since_ms: int | None = None) -> DataFrame:
        """The stored log: its base (seed or rewritten) plus every append since, corrected.

        With ``since_ms``, ticks of earlier UTC days may be left out, and their files unread.
        """
        rows, path = self._logged(since_ms), self._path("rate_event", self._generation(), "corrections")
        if not self._files.exists(path):
            return rows
        newest = F.max_by(F.struct("event_time", "ccy_couple", "rate"), "version").alias("tick")
        versions = self.spark.read.schema(CORRECTION_SCHEMA).parquet(f"{path}/*")
        corrected = versions.groupBy("event_id").agg(newest).select("event_id", "tick.*")
        recent = corrected if since_ms is None else corrected.where(F.col("event_time") >= since_ms)
        return rows.join(corrected.select("event_id"), "event_id", "left_anti").unionByName(recent).select(*TICK_COLUMNS)

    def _logged(self, since_ms: int | None = None) -> DataFrame:
        """The log's rows as they were first written."""
        gen = self._generation()
        if gen == "g000000":
            base = self._read_parquet(self.seed_log, TICK_COLUMNS) if self.seed_log else self._empty(TICK_SCHEMA)
            if since_ms is not None:
                base = base.where(F.col("event_time") >= since_ms)
        else:
            base = self._read_written_ticks(self._path("rate_event", gen, "base"), since_ms)
        appends = self._path("rate_event", gen, "appends")
        if self._files.exists(appends):
            base = base.unionByName(self._read_written_ticks(appends, since_ms))
        return base

    def appended(self) -> DataFrame:
        """Every tick this store appended, over all generations."""
        parts = [
            self._path("rate_event", g, "appends")
            for g in self._files.children(self._path("rate_event"))
            if self._files.exists(self._path("rate_event", g, "appends"))
        ]
        if not parts:
            return self._empty(TICK_SCHEMA)
        return reduce(DataFrame.unionByName, [self._read_written_ticks(p) for p in parts])

    def known_ids(self) -> DataFrame:
        """The ids of all ticks in the log, and of those retired from it."""
        return self._logged().select("event_id").unionAll(self._retired_ids())

    def _unfilled(self) -> bool:
        """Whether nothing was ever put into the log, so that no id can be stored or retired."""
        return self.seed_log is None and not self._files.children(self._path("rate_event")) and not self._files.exists(self._path("archive"))

    def correct_rows(self, ticks: DataFrame, name: str, version: int) -> None:
        """Let ``ticks``, one row per id, take the place of the log's ticks with these ids; ids that the log lacks are passed over.

        Corrections are kept beside the log until it is next rewritten, so their cost doesn't grow
        with the log's files. Of several for one id the largest ``version`` holds. Writing ``name``
        again replaces what it held, so a retried batch is harmless.
        """
        batch = self.stage("corrected", ticks.select(*TICK_COLUMNS))
        low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
        if low is None:
            return
        held = self._logged().select("event_id").where(F.col("event_id").between(low, high)).join(batch.select("event_id"), "event_id", "left_semi")
        rows = batch.join(held.distinct(), "event_id", "left_semi").withColumn("version", F.lit(version).cast("bigint"))
        rows.write.mode("overwrite").parquet(self._path("rate_event", self._generation(), "corrections", name))

    def append_new(self, ticks: DataFrame) -> None:
        """Append the ticks whose id the log does not hold yet; stored rows always win.

        Insert-or-ignore: the batch is written to a staging table first, so the
        size of its ids is known when the join is planned. A batch under the
        broadcast threshold is sent to the log's scan, and the stored ids are not
        shuffled; the scan reads only the range of ids the batch spans. Id 0, which
        messages without an id get, doesn't widen that range. Ids of retired ticks
        count as stored. Rerunning with the same input appends nothing, so a retried
        batch is harmless. ``ticks`` must hold one row per id.

        A store that holds no ticks yet has nothing to compare with: it takes the batch as it is.
        """
        batch = self.stage("batch", ticks.select(*TICK_COLUMNS))
        if self._unfilled():
            self.append_rows(batch)
            return
        ids = self.stage("batch_ids", batch.select("event_id"))
        own = F.when(F.col("event_id") != 0, F.col("event_id"))
        low, high, zero = ids.agg(F.min(own), F.max(own), F.max(F.col("event_id") == 0)).first()
        if zero is None:
            return
        wanted = F.lit(False) if low is None else F.col("event_id").between(low, high)
        wanted = wanted | (F.col("event_id") == 0) if zero else wanted
        stored = self.known_ids().where(wanted)
        hits = stored.join(ids, "event_id", "left_semi").distinct()
        self.append_rows(batch.join(hits, "event_id", "left_anti"))

    def append_rows(self, ticks: DataFrame) -> None:
        """Append ticks as they are, partitioned by UTC event date."""
        out = ticks.select(*TICK_COLUMNS, utc_date("event_time").alias("event_date"))
        out.write.mode("append").partitionBy("event_date").parquet(
            self._path("rate_event", self._generation(), "appends")
        )

    def rewrite_log(self, ticks: DataFrame) -> None:
        """Replace the log with ``ticks`` as a new generation; the old files stay untouched."""
        gen = self._next_version("rate_event", prefix="g")
        out = ticks.select(*TICK_COLUMNS, utc_date("event_time").alias("event_date"))
        out.write.mode("errorifexists").partitionBy("event_date").parquet(self._path("rate_event", gen, "base"))

    # ---- the archive -------------------------------------------------------
    def _archived(self, table: str, schema) -> DataFrame:
        versions = self._committed_versions(f"archive/{table}")
        if not versions:
            return self._empty(schema)
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(self._path("archive", table, v)) for v in versions])

    def _retired_ids(self) -> DataFrame:
        return self._archived("ids", "event_id bigint")

    def archive(self) -> DataFrame:
        """Every tick retired from the log."""
        return self._archived("ticks", WRITTEN_TICK_SCHEMA).select(*TICK_COLUMNS)

    def retire(self, cutoff_ms: int) -> None:
        """Move the ticks up to ``cutoff_ms`` from the log to the archive; their ids stay refused by :meth:`append_new`.

        Run it between ingests. First the ids are written, then the ticks, then the log without them, each
        visible only when complete. A run that stops on the way leaves every tick in the log, the archive or
        both, and the next run finishes its work: it archives only what the archive lacks. A
        second run finds nothing to do.

        Ids are kept apart from the ticks, sorted, so that an ingest reads only the files with
        ids near its own, and the archived ticks can be moved elsewhere.
        """
        stays = F.coalesce(F.col("event_time") > cutoff_ms, F.lit(True))
        log = self.log()
        old = log.where(~stays)
        if old.isEmpty():
            return
        missing = self.stage("retired", old.join(self.archive().select("event_id"), "event_id", "left_anti").select(*TICK_COLUMNS))
        if not missing.isEmpty():
            ids = missing.select("event_id").distinct()
            ids.sort("event_id").write.parquet(self._path("archive", "ids", self._next_version("archive/ids")))
            dated = missing.withColumn("event_date", utc_date("event_time"))
            dated.write.partitionBy("event_date").parquet(self._path("archive", "ticks", self._next_version("archive/ticks")))
        self.rewrite_log(log.where(stays))

    # ---- bars --------------------------------------------------------------
    def bars(self, dates: list | None = None) -> DataFrame:
        """The stored bars (see ``operators.rate_series``), of all days or of ``dates``; None stands for times that are no date."""
        newest = {}
        for version in self._committed_versions("rate_bars"):
            for day in self._files.children(self._path("rate_bars", version)):
                newest[day] = self._path("rate_bars", version, day)
        names = None if dates is None else {f"event_date={d or '__HIVE_DEFAULT_PARTITION__'}" for d in dates}
        paths = [path for day, path in newest.items() if names is None or day in names]
        return self.spark.read.schema(BAR_SCHEMA).parquet(*paths) if paths else self._empty(BAR_SCHEMA)

    def add_to_bars(self, ticks: DataFrame) -> None:
        """Bring the bars up to date with ``ticks`` just appended to the log; only days that these touch are read and written."""
        fresh = self.stage("bars", rate_bars(ticks).withColumn("event_date", utc_date("bar_ms")))
        dates = [r.event_date for r in fresh.select("event_date").distinct().collect()]
        if dates:
            merged = merged_bars(fresh.drop("event_date").unionByName(self.bars(dates)))
            dated = merged.withColumn("event_date", utc_date("bar_ms"))
            dated.write.partitionBy("event_date").parquet(self._path("rate_bars", self._next_version("rate_bars")))

    # ---- snapshots ---------------------------------------------------------
    def _latest_snapshot(self, table: str, columns: list[str], seed: str | None, schema) -> DataFrame:
        newest_first = reversed(self._files.children(self._path(table)))
        newest = next((v for v in newest_first if self._files.exists(self._path(table, v, "_SUCCESS"))), None)
        if newest:
            return self._read_parquet(self._path(table, newest), columns)
        if seed:
            return self._read_parquet(seed, columns)
        return self._empty(schema)

    def _replace_snapshot(self, table: str, df: DataFrame) -> str:
        path = self._path(table, self._next_version(table))
        df.write.mode("errorifexists").parquet(path)
        return path

    def baseline(self) -> DataFrame:
        """The baseline in force: the newest written snapshot, else the seed."""
        return self._latest_snapshot("comparable_rate", TICK_COLUMNS, self.seed_baseline, TICK_SCHEMA)

    def replace_baseline(self, baseline: DataFrame) -> None:
        """Replace the whole baseline; a pair absent from ``baseline`` loses its row."""
        self._replace_snapshot("comparable_rate", baseline.select(*TICK_COLUMNS))

    def board(self) -> DataFrame:
        """The published board; empty before the first publication."""
        return self._latest_snapshot("display_rate", BOARD_COLUMNS, None, BOARD_SCHEMA)

    def replace_board(self, board: DataFrame) -> None:
        """Publish a board, replacing the previous one whole; an empty board clears it."""
        self._replace_snapshot("display_rate", board.select(*BOARD_COLUMNS))

    def board_history(self) -> DataFrame:
        """Every board published so far, with its version number."""
        versions = self._committed_versions("display_rate")
        if not versions:
            return self._empty(BOARD_SCHEMA).withColumn("version", F.lit(0))
        return (
            self.spark.read.option("basePath", self._path("display_rate"))
            .parquet(*[self._path("display_rate", v) for v in versions])
            .withColumn("version", F.regexp_extract(F.input_file_name(), r"/v(\d+)/", 1).cast("int"))
            .select(*BOARD_COLUMNS, "version")
        )

    # ---- staging -----------------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a new staging version and return it read back.

        A job that needs one derived input several times (parsed files feed
        both the quarantine and the appends) parses it once, and the written
        table cuts the lineage: a lost executor recomputes from these files,
        not from the raw text.
        """
        path = self._path("staging", name, self._next_version(f"staging/{name}", prefix="s"))
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # ---- quarantine --------------------------------------------------------
    def quarantine(self, name: str, rows: DataFrame, keys: list[str] | None = None) -> None:
        """Append rejected input to the side table ``name``.

        With ``keys``, rows whose keys the table already holds are skipped, so
        quarantining the same input twice leaves the table unchanged.
        """
        path = self._path("quarantine", name)
        if keys and self._files.exists(path):
            rows = rows.join(self.spark.read.parquet(path).select(*keys), keys, "left_anti")
        rows.write.mode("append").parquet(path)

    def quarantined(self, name: str) -> DataFrame | None:
        """Rows set aside under ``name``, or None when nothing was."""
        path = self._path("quarantine", name)
        return self.spark.read.parquet(path) if self._files.exists(path) else None

    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists, on the cluster's file system."""
        return self._files.exists(path)

    def children(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path``, sorted; empty when it does not exist."""
        return self._files.children(path)

    def path(self, *parts: str) -> str:
        """A path inside the store, for checkpoints and side outputs."""
        return self._path(*parts)
