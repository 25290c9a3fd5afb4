"""The stored warehouse, built delivery by delivery.

Each run takes one delivery and

1. appends its rows to the three bronze tables, keeping rows strictly above the table's high-water mark (the first
   run takes every row);
2. upserts the newest appended version of each key into the silver tables, rewriting only the buckets it falls into;
3. replaces the one big table and the fact table;
4. merges what changed into the three type-2 histories, again by bucket.

Tables are plain Parquet, which has no merge, so a run writes new folders and changes none that exist.  It ends by
writing a run record, a JSON line under ``_runs`` that lists the folders of every table.  Readers see the tables of
the newest record; a run that was stopped left none, and repeating it writes its folders anew.  There is one writer.
"""

from __future__ import annotations

import json
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import buckets as B
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.history import DERIVED, versions_from_feed, with_derived
from lodgeflow.operators.incremental import incremental_append, replay_loads
from lodgeflow.plans import models
from lodgeflow.plans.backlog import STILL_THERE, closed_versions, named_listings, reached_versions, silver_versions
from lodgeflow.session import shuffles_removed
from lodgeflow.sources.publish import CODEC
from lodgeflow.sources.schemas import FACT_COLUMNS, HISTORY_FEEDS, HISTORY_SCHEMAS, KEYS, OBT_SCHEMA, SILVER_SCHEMAS, STAGING_SCHEMAS

ENTITIES = ("bookings", "listings", "hosts")
DIMENSIONS = tuple(models.DIMENSION_FEEDS)
SCHEMAS = ({f"bronze_{e}": STAGING_SCHEMAS[e] for e in ENTITIES} | {f"silver_{e}": SILVER_SCHEMAS[e] for e in ENTITIES}
           | {"obt": OBT_SCHEMA, "fact": type(OBT_SCHEMA)([OBT_SCHEMA[c] for c in FACT_COLUMNS])} | HISTORY_SCHEMAS)
#: Columns as stored.  What follows from the other columns of a history is added when it is read.
STORED = {t: type(s)([f for f in s if t not in DIMENSIONS or f.name not in DERIVED]) for t, s in SCHEMAS.items()}
#: Tables of the build report, in layer order.
BUILT_TABLES = [t for t in SCHEMAS if t not in DIMENSIONS]


@dataclass
class Run:
    """State of the warehouse after a run.

    ``folders`` maps each table to its folders by part: the run for bronze tables and closed versions, the bucket for
    silver tables and open versions.  ``rows`` counts the rows of each table (open versions of histories), ``replaced`` the rows that this run's
    upserts replaced, and ``buckets`` the buckets of each table that has them.
    """

    run: int
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    replaced: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    #: The last delivery that was staged when this run began.
    offered: int = 0
    #: The last batch of landing files that was taken.
    landed: int = -1


class Warehouse:
    """Bronze, silver, gold and history tables under one root folder.

    ``staging`` has the staged rows of all deliveries by entity, for `run_all`.
    """

    def __init__(self, spark: SparkSession, root: str, staging: dict[str, DataFrame] | None = None, cast_mode: str = "round",
                 rows_per_bucket: int = B.ROWS_PER_BUCKET):
        self.spark, self.root, self.staging = spark, root.rstrip("/"), staging
        self.cast_mode, self.rows_per_bucket = cast_mode, rows_per_bucket
        self._records: list[Run] | None = None
        # Folders that this object wrote and may remove, and those that the last run superseded.
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    # ----------------------------------------------------------------- run records
    def records(self) -> list[Run]:
        """Finished runs in order."""
        if self._records is None:
            try:
                lines = self.spark.read.option("recursiveFileLookup", True).text(f"{self.root}/_runs").collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                lines = []
            self._records = sorted((Run(**json.loads(r.value)) for r in lines), key=lambda r: r.run)
        return self._records

    def current(self) -> Run | None:
        return self.records()[-1] if self.records() else None

    def _finish(self, state: Run) -> None:
        """Write the run record, then remove what the run before had superseded."""
        (self.spark.range(1).select(F.lit(json.dumps(asdict(state))).alias("value")).coalesce(1)
         .write.mode("overwrite").text(f"{self.root}/_runs/{state.run:06d}"))
        before = {f for parts in (self.current() or Run(0)).folders.values() for f in parts.values()}
        self.records().append(state)
        for folder in self._superseded:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._superseded = (before - {f for parts in state.folders.values() for f in parts.values()}) & self._written
        self._written -= self._superseded

    def fork(self, root: str) -> Warehouse:
        """A warehouse at ``root`` that starts from the present tables of this one and shares their folders.

        Runs on either leave the other as it is.  If ``root`` holds a warehouse already, that is opened instead.
        """
        own = Warehouse(self.spark, root, self.staging, self.cast_mode, self.rows_per_bucket)
        if own.current() is None:
            self._written.clear()
            own._finish(deepcopy(self.current()))
        return own

    # ----------------------------------------------------------------- reading tables
    def table(self, name: str) -> DataFrame:
        """A table as the last finished run left it; without rows if there is none."""
        return self._read(self.current() or Run(0), name)

    def _read(self, state: Run, name: str, parts: list[str] | None = None) -> DataFrame:
        folders = [f for part, f in state.folders.get(name, {}).items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        stored = self.spark.read.schema(STORED[name]).parquet(*folders)
        if name not in DIMENSIONS:
            return stored
        return with_derived(stored, models.DIMENSION_FEEDS[name]["key"], models.DIMENSION_FEEDS[name]["updated_at"])

    def bronze(self, entity: str) -> DataFrame:
        return self.table(f"bronze_{entity}")

    def silver(self, entity: str) -> DataFrame:
        return self.table(f"silver_{entity}")

    def obt(self) -> DataFrame:
        return self.table("obt")

    def fact(self) -> DataFrame:
        return self.table("fact")

    def dimension(self, name: str) -> DataFrame:
        """A history: open versions and those closed by any run."""
        return self.table(name)

    # ----------------------------------------------------------------- one run
    def run_delivery(self, run: int, offered: dict[str, DataFrame], last: int | None = None, landed: int = -1) -> Run:
        """Load the rows of one delivery, by entity, through every layer.

        ``last`` is the last delivery staged, and ``landed`` the last batch of landing files that the rows come from.
        """
        before = self.current()
        state = Run(run) if before is None else Run(run, deepcopy(before.folders), dict(before.rows), {}, dict(before.buckets))
        state.offered, state.landed = last or run, max(landed, before.landed if before else -1)
        changed = self._load_silver(state, offered, first=before is None)
        if changed:
            silver = {e: self._read(state, f"silver_{e}") for e in ENTITIES}
            reached = models.reached_listings(silver, changed)
            reached = self._set_aside(reached, state, "reached")
            feeds = {name: models.dimension_feed(reached, name) for name in ("dim_listings", "dim_hosts")}
            if "bookings" in changed:
                feeds["dim_bookings"] = models.dimension_feed(changed["bookings"], "dim_bookings")
            self._replace_gold(state)
            touched = self._touched(state, feeds)
            for name, feed in feeds.items():
                self._merge_history(state, name, feed, touched[name])
        self._finish(state)
        return state

    def _set_aside(self, df: DataFrame, state: Run, name: str) -> DataFrame:
        """Keep an interim result that several tables need until the run ends."""
        folder = self._write(df, state, name)
        self._superseded.update(folder.values())
        return self.spark.read.schema(df.schema).parquet(*folder.values())

    def _write(self, df: DataFrame, state: Run, table: str, bucketed: bool = False) -> dict[str, str]:
        """Write the run's folder of a table; returns its folders by bucket, or the one folder by run."""
        folder = f"{self.root}/{table}/run-{state.run:06d}"
        df = df.drop(*DERIVED) if table in DIMENSIONS else df
        writer = df.write.mode("overwrite").option("compression", CODEC)
        with shuffles_removed(self.spark):
            (writer.partitionBy("bucket") if bucketed else writer).parquet(folder)
        if not bucketed:
            written = {str(state.run): folder}
        else:
            files = self.spark.read.schema(STORED[table]).parquet(folder).inputFiles()
            names = {f.rsplit("/", 2)[1] for f in files if "bucket=" in f.rsplit("/", 2)[1]}
            written = {n.removeprefix("bucket="): f"{folder}/{n}" for n in names}
        self._written.update(written.values())
        return written

    def _append_bronze(self, state: Run, entity: str, offered: DataFrame, first: bool) -> DataFrame | None:
        """Append the rows above the mark; returns them as stored, or None if there were none.

        Every run appends rows above all earlier ones, so the mark is the largest timestamp of the newest part.
        """
        table = f"bronze_{entity}"
        newest = list(state.folders.get(table, {}))[-1:]
        rows = incremental_append(offered, None if first else self._read(state, table, newest))
        counted = Observation()
        folders = self._write(rows.observe(counted, F.count(F.lit(1)).alias("n")), state, table)
        appended = counted.get["n"]
        state.rows[table] = state.rows.get(table, 0) + appended
        if not appended:
            return None
        state.folders.setdefault(table, {}).update(folders)
        return self._read(state, table, list(folders))

    def _touched(self, state: Run, keys: dict[str, DataFrame]) -> dict[str, list[str]]:
        """Buckets of each table that the keys in the frames' first columns fall into; all, if their number has to grow."""
        touched, several = {}, {}
        for table, df in keys.items():
            # A silver table that is still to be filled gets buckets for all rows of its bronze table.
            rows = state.rows.get(table) or state.rows.get(table.replace("silver", "bronze"), 0)
            has, wanted = state.buckets.get(table, 1), B.bucket_count(rows, self.rows_per_bucket)
            state.buckets[table] = max(has, wanted)
            if has == 1 or wanted > has:
                touched[table] = [part for part in state.folders.get(table, {}) if not part.startswith("closed")]
            else:
                several[table] = df.select(F.lit(table).alias("table"), B.bucket_of(df.columns[0], has).alias("bucket")).distinct()
        found = reduce(DataFrame.unionByName, several.values()).collect() if several else []
        return touched | {table: [str(r.bucket) for r in found if r.table == table] for table in several}

    def _rewrite(self, state: Run, table: str, touched: list[str], rows: DataFrame) -> None:
        """Put the buckets in ``rows`` in place of the touched ones."""
        folders = state.folders.setdefault(table, {})
        written = self._write(rows, state, table, bucketed=True)
        for part in touched:
            folders.pop(part, None)
        closed = written.pop(str(B.CLOSED_BUCKET), None)
        folders.update(written | ({f"closed-{state.run}": closed} if closed else {}))

    def _load_silver(self, state: Run, offered: dict[str, DataFrame], first: bool) -> dict[str, DataFrame]:
        """Append the offered rows to bronze and upsert the newest of each key into silver; returns these by entity."""
        appended = {e: self._append_bronze(state, e, offered[e], first) for e in ENTITIES}
        changed = {e: latest_per_key(df, KEYS[e]) for e, df in appended.items() if df is not None}
        touched = self._touched(state, {f"silver_{e}": df.select(KEYS[e]) for e, df in changed.items()})
        for entity, newest in changed.items():
            self._upsert_silver(state, entity, newest, touched[f"silver_{entity}"])
        return changed

    def _upsert_silver(self, state: Run, entity: str, newest: DataFrame, touched: list[str]) -> None:
        table, counted = f"silver_{entity}", Observation()
        rows = B.upserted(self._read(state, table, touched), models.silver_rows(entity, newest, self.cast_mode), KEYS[entity],
                          state.buckets[table])
        rows = rows.observe(counted, *[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "replaced")])
        self._rewrite(state, table, touched, rows.drop("change"))
        state.rows[table] = state.rows.get(table, 0) + counted.get["inserted"]
        state.replaced[table] = counted.get["replaced"]

    def _replace_gold(self, state: Run, counts: DataFrame | None = None) -> None:
        """Build the one big table and the fact table from silver, given the bookings of each listing if they are counted.

        The join leaves rows of a listing side by side, so its attributes take hardly any space in the files.
        """
        obt = models.obt(*[self._read(state, f"silver_{e}") for e in ENTITIES], counts=counts)
        state.folders["obt"] = self._write(obt, state, "obt")
        state.folders["fact"] = self._write(models.fact(self._read(state, "obt")), state, "fact")
        state.rows["obt"] = state.rows["fact"] = state.rows.get("silver_bookings", 0)

    def _merge_history(self, state: Run, name: str, feed: DataFrame, touched: list[str]) -> None:
        """Merge a feed of changed keys into the open versions of a history."""
        spec, counted = models.DIMENSION_FEEDS[name], Observation()
        old, fresh = (df.drop("scd_id", "valid_from") for df in (
            self._read(state, name, touched), versions_from_feed(feed, spec["key"], spec["updated_at"])))
        rows = B.merged_versions(old, fresh, spec["key"], state.buckets[name])
        self._rewrite(state, name, touched, rows.observe(counted, F.count_if("added").alias("added")).drop("added"))
        state.rows[name] = state.rows.get(name, 0) + counted.get["added"]

    # ----------------------------------------------------------------- entry points
    def last_offered(self) -> int:
        """The highest delivery number in any staged table; 0 without rows."""
        numbers = reduce(DataFrame.unionByName, [df.select("delivery_no") for df in self.staging.values()])
        return numbers.agg(F.max("delivery_no")).first()[0] or 0

    def run_all(self, upto: int | None = None) -> Warehouse:
        """Load every delivery after the last finished run, in order.  Deliveries are numbered from 1.

        A warehouse without tables takes all of them in one run.
        """
        last = self.last_offered()
        end = last if upto is None else upto
        if self.current() is None and end > 1:
            self._run_backlog(end, last)
        for run in range(self.current().run + 1 if self.current() else 1, end + 1):
            self.run_delivery(run, {e: df.where(F.col("delivery_no") == run) for e, df in self.staging.items()}, last)
        return self

    def _run_backlog(self, upto: int, last: int) -> None:
        """Fill the tables with the deliveries up to a number, as their runs in order would.

        The mark that each delivery meets is known beforehand, so every table is written once and not per delivery.
        """
        state = Run(upto, offered=last)
        offered = {e: replay_loads(df.where(F.col("delivery_no") <= upto)) for e, df in self.staging.items()}
        versions = {e: self._fill_silver(state, e, rows) for e, rows in offered.items()}
        named = self._set_aside(named_listings(versions["bookings"]), state, "named")
        self._replace_gold(state, named.where(F.col("until") == STILL_THERE).select(F.col("to").alias("listing_id"), "n"))
        self._store_histories(state, reached_versions(versions, named))
        self._finish(state)

    def _fill_silver(self, state: Run, entity: str, offered: DataFrame, one_load: bool = False) -> DataFrame:
        """Fill the bronze and silver tables of an entity; returns all versions that silver held after any delivery.

        With ``one_load`` all rows count as one delivery, so only the newest version of each key was ever in silver.
        Versions that later deliveries replaced are written beside the table and removed when the run ends.
        """
        self._append_bronze(state, entity, offered, first=True)
        table, bronze, counted = f"silver_{entity}", f"bronze_{entity}", Observation()
        state.buckets[table] = B.bucket_count(state.rows[bronze], self.rows_per_bucket)
        rows = self._read(state, bronze)
        rows = rows.withColumn("delivery_no", F.lit(1)) if one_load else rows
        versions = silver_versions(rows, entity, self.cast_mode, state.buckets[table])
        current = F.col("until") == STILL_THERE
        placed = versions.withColumn("bucket", F.when(current, F.col("bucket")).otherwise(B.CLOSED_BUCKET))
        written = self._write(placed.observe(counted, F.count_if(current).alias("n")), state, table, bucketed=True)
        state.rows[table] = counted.get["n"]
        state.folders[table] = {part: f for part, f in written.items() if part != str(B.CLOSED_BUCKET)}
        self._superseded.update(set(written.values()) - set(state.folders[table].values()))
        versions = versions.drop("bucket")
        return self.spark.read.schema(versions.schema).parquet(*written.values()) if written else versions

    def _history_buckets(self, state: Run, name: str) -> int:
        return B.bucket_count(state.rows.get(f"silver_{name.removeprefix('dim_')}", 0), self.rows_per_bucket)

    def history_buckets(self) -> dict[str, int]:
        """Buckets that a whole history of the present silver tables is stored in."""
        return {name: self._history_buckets(self.current(), name) for name in DIMENSIONS}

    def _store_histories(self, state: Run, found: dict[str, DataFrame]) -> None:
        """Write whole histories, from the silver rows of their versions, in place of those of the state."""
        for name, rows in found.items():
            state.folders[name] = {}
            state.buckets[name] = self._history_buckets(state, name)
            counted, is_open = Observation(), F.col("bucket") != B.CLOSED_BUCKET
            versions = closed_versions(rows, HISTORY_FEEDS[name], state.buckets[name])
            self._rewrite(state, name, [], versions.observe(counted, F.count_if(is_open).alias("open")))
            state.rows[name] = counted.get["open"]

    def replace_histories(self, found: dict[str, DataFrame]) -> Warehouse:
        """Replace the dimension histories, by name, by those of the given silver rows, and keep all other tables."""
        state = deepcopy(self.current())
        state.run += 1
        self._store_histories(state, found)
        self._finish(state)
        return self

    def built(self) -> bool:
        """Whether the last build has loaded all deliveries that were staged when it ran."""
        return self.current() is not None and self.current().run >= self.current().offered

    def refresh(self) -> Warehouse:
        """Replace bronze, silver, one big table and fact by those of all staged rows, loaded as by a first run.

        The old tables stay readable until the last one is written.  Histories are kept.
        """
        before = self.current() or Run(0)
        state = Run(before.run + 1, {k: v for k, v in before.folders.items() if k in DIMENSIONS},
                    {k: v for k, v in before.rows.items() if k in DIMENSIONS}, {},
                    {k: v for k, v in before.buckets.items() if k in DIMENSIONS})
        for entity, rows in self.staging.items():
            self._fill_silver(state, entity, rows, one_load=True)
        self._replace_gold(state)
        self._finish(state)
        return self

    # ----------------------------------------------------------------- reports of the build
    def row_counts(self) -> DataFrame:
        """Rows of every stored table but the histories."""
        return reduce(DataFrame.unionByName, [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in BUILT_TABLES])

    def last_changes(self) -> DataFrame:
        """What the last run changed: rows of every table before and after it, and rows that its upserts replaced.

        The one big table and the fact table are replaced whole, so they have NULL there.
        """
        before, after = (self.records()[-2:] if len(self.records()) > 1 else [Run(0), self.current() or Run(0)])
        return self.spark.createDataFrame(
            [(t, before.rows.get(t, 0), after.rows.get(t, 0), None if t in ("obt", "fact") else after.replaced.get(t, 0))
             for t in BUILT_TABLES], "table_name string, rows_before long, rows_after long, rows_replaced long")
