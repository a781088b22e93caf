"""Parquet tables under one base folder.

Every write goes to a folder of its own and changes nothing that readers see.
The folder ``changes`` says which write holds each partition now. One small file
there, put in place by a rename, switches any number of partitions, of several
tables if need be. A job that stops before the rename has changed nothing.

* ``good/write=<w>/dataset=<d>/event_date=<day>/`` - validated rows. A load
  replaces exactly the days it delivers.
* ``bad/write=<w>/part=<load id>/`` - rejected rows, one partition per load, or
  ``part=all`` once they are compacted.
* ``station_day_counts/write=<w>/dataset=<d>/event_date=<day>/`` - per-station
  partial counts of each stored day, kept beside the facts for replay-safe metrics.
* ``<keyed table>/run=<n>/`` - keyed tables (metrics, state) are written whole,
  or, while loads are stored, with the keys that each load changed.

There is one writer at a time. Every write is safe to repeat. Folders that no
partition uses any more stay until maintenance removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from gaugeflow.schemas import BAD_COLUMNS, GOOD, GOOD_COLUMNS, METRICS, METRICS_COLUMNS, STATE, nullable_schema

BAD_STORED = nullable_schema(
    ("date", StringType()),
    ("datatype", StringType()),
    ("station", StringType()),
    ("attributes", StringType()),
    ("value", IntegerType()),
    ("bad_reason", StringType()),
    ("ingestion_ts", LongType()),
    ("load_id", LongType()),
)

# As its files are laid out: ``part`` is the load's id, or 'all'.
BAD_FILES = StructType(BAD_STORED.fields + nullable_schema(("part", StringType())).fields)

DAY_COUNTS = nullable_schema(
    ("station", StringType()),
    ("total", LongType()),
    ("missing", LongType()),
    ("updated_at_ms", LongType()),
    ("dataset", StringType()),
    ("event_date", DateType()),
)

# Metrics runs carry the load they cover: its stamp and id (for tied stamps).
METRICS_RUN = StructType(
    METRICS.fields
    + nullable_schema(("covered_ingestion_ts", LongType()), ("covered_load_id", LongType())).fields
)

LOAD_REPORT = nullable_schema(
    ("load_id", LongType()),
    ("ingestion_ts", LongType()),
    ("status", StringType()),
    ("good_rows", LongType()),
    ("bad_rows", LongType()),
    ("days_replaced", IntegerType()),
    ("watermark_after", LongType()),
    ("pages_expected", LongType()),
    ("pages_fetched", LongType()),
)

CHANGES = "changes"
# What a line of a change says: the partition, its column values, and the folder that holds it from then on (null: none).
CHANGE = "change LONG, name STRING, part STRING, folder STRING, keys MAP<STRING, STRING>"


class TableStore:
    """The stored tables of one deployment, rooted at ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        # Folders written through this object, the only ones it may expire.
        self.written: set[str] = set()
        self._live: dict[str, dict[str, str]] = {}
        self._parts_of: dict[tuple[str, str], int] = {}
        self._last_change = 0

    # Paths ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _hpath(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._hpath(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._hpath(p)))

    # Init ------------------------------------------------------------------

    def init(self) -> None:
        """Create any missing table: a folder with one empty file that shows its columns."""
        empty = {
            "good": (GOOD, "dataset=/event_date=1970-01-01"),
            "bad": (BAD_STORED, "part=0"),
            "station_day_counts": (DAY_COUNTS, "dataset=/event_date=1970-01-01"),
        }
        for name, (schema, part) in empty.items():
            if not self.exists(self.path(name)):
                fields = [f for f in schema.fields if f"{f.name}=" not in part]
                part = part.replace("dataset=/", "dataset=none/")
                self.spark.createDataFrame([], StructType(fields)).write.parquet(f"{self.path(name)}/write=none/{part}")

    # Which files are live ---------------------------------------------------

    def live(self, name: str) -> dict[str, str]:
        """Each partition of a table, and the folder that holds its rows."""
        # Changes are numbered without gaps, so the next one is found without a listing.
        while self.exists(path := f"{self.path(CHANGES)}/{self._last_change + 1:012d}.json"):
            stream = self._fs(path).open(self._hpath(path))
            lines = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
            stream.close()
            self._apply(list(map(json.loads, lines)))
        return self._live.setdefault(name, {})

    def _apply(self, lines: list[dict]) -> None:
        for line in lines:
            parts, folder = self._live.setdefault(line["name"], {}), line["folder"]
            parts.pop(line["part"], None)
            if folder is not None:
                parts[line["part"]] = folder
                self._parts_of[line["name"], folder] = self._parts_of.get((line["name"], folder), 0) + 1
            self._last_change = line["change"]

    def switch(self, changes: dict[str, dict[str, str | None]]) -> None:
        """Make the given folders hold the given partitions (None: the partition goes), all at once."""
        if not any(changes.values()):
            return
        self.live(next(iter(changes)))
        n = self._last_change + 1
        lines = [
            {"change": n, "name": name, "part": part, "folder": folder, "keys": {k: unquote(v) for k, v in (p.split("=", 1) for p in part.split("/") if p)}}
            for name, parts in changes.items()
            for part, folder in parts.items()
        ]
        folder = self.path(CHANGES)
        fs, new, final = self._fs(folder), self._hpath(f"{folder}/_{uuid.uuid4().hex}"), self._hpath(f"{folder}/{n:012d}.json")
        out = fs.create(new)
        out.write("\n".join(map(json.dumps, lines)).encode())
        out.close()
        if fs.exists(final) or not fs.rename(new, final):
            raise RuntimeError(f"another writer has changed the tables in {self.base}")
        self._apply(lines)

    def partition_values(self, name: str) -> DataFrame:
        """Per live day partition: its folder, dataset and day."""
        rows = [(part, *(unquote(p.split("=", 1)[1]) for p in part.split("/"))) for part in self.live(name)]
        return self.spark.createDataFrame(rows, "part string, dataset string, day string").select("part", "dataset", F.to_date("day").alias("event_date"))

    def remove_written(self, path: str) -> None:
        """Delete a folder if this object wrote it."""
        if path in self.written:
            self._fs(path).delete(self._hpath(path), True)
            self.written.discard(path)

    # Partitioned tables ------------------------------------------------------

    def put(self, df: DataFrame, name: str, *parts: str, spread: bool = True) -> dict[str, str]:
        """Write ``df`` beside the live files; returns what ``switch`` takes to make its partitions live."""
        folder = f"write=w{uuid.uuid4().hex[:12]}"
        path = f"{self.path(name)}/{folder}"
        (df.hint("rebalance", *parts) if spread else df).write.partitionBy(*parts).parquet(path)
        self.written.add(path)
        return dict.fromkeys(self._parts_in(path, len(parts)), folder)

    def _parts_in(self, path: str, depth: int) -> list[str]:
        """The partitions in a folder that was written by ``depth`` columns."""
        fs, found = self._fs(path), [""]
        for _ in range(depth):
            inside = [(p, s) for p in found for s in fs.listStatus(self._hpath(f"{path}/{p}")) if s.isDirectory()]
            found = [f"{p}/{s.getPath().getName()}".lstrip("/") for p, s in inside]
        return found

    def put_loads(self, df: DataFrame, name: str, *parts: str, keep_id: bool = True, spread: bool = False) -> str:
        """Write the rows of many loads in one pass beside the live files, each load's in a folder of its own.

        Returns what ``parts_of_loads`` takes. ``load_id`` says whose a row is; it
        is stored as a column if ``keep_id``. Rows that do not come load by load
        need ``spread``, or else every task writes a file for every partition.
        """
        write = f"w{uuid.uuid4().hex[:12]}"
        df = df.withColumn("write", F.concat(F.lit(f"{write}-"), F.col("load_id")))
        df = df if keep_id else df.drop("load_id")
        (df.hint("rebalance", "write", *parts) if spread else df).write.mode("append").partitionBy("write", *parts).parquet(self.path(name))
        return write

    def parts_of_loads(self, name: str, write: str, *parts: str) -> dict[int, dict[str, str]]:
        """Per load of one ``put_loads``: what ``switch`` takes to make its partitions live."""
        root, found = self.path(name), {}
        for status in self._fs(root).listStatus(self._hpath(root)):
            folder = status.getPath().getName()
            if folder.startswith(f"write={write}-"):
                self.written.add(f"{root}/{folder}")
                found[int(folder.split("-", 1)[1])] = dict.fromkeys(self._parts_in(f"{root}/{folder}", len(parts)), folder)
        return found

    def read(self, name: str, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The live rows of a table, or of some of its partitions."""
        live = self.live(name)
        live = live if parts is None else {p: live[p] for p in parts if p in live}
        used: dict[str, list[str]] = {}
        for part, folder in live.items():
            used.setdefault(folder, []).append(part)
        paths = []
        for folder, inside in used.items():
            whole = len(inside) == self._parts_of[name, folder]
            paths += [f"{self.path(name)}/{folder}"] if whole else [f"{self.path(name)}/{folder}/{part}" for part in inside]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths).select(*schema.fieldNames())

    def read_put(self, name: str, schema: StructType, parts: dict[str, str]) -> DataFrame:
        """The rows that one ``put`` wrote, which need not be live yet."""
        paths = {f"{self.path(name)}/{folder}" for folder in parts.values()}
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths).select(*schema.fieldNames())

    def good(self) -> DataFrame:
        return self.read("good", GOOD)

    def bad(self) -> DataFrame:
        return self.read("bad", BAD_STORED)

    def day_counts(self) -> DataFrame:
        return self.read("station_day_counts", DAY_COUNTS)

    def overwrite_partitions(self, df: DataFrame, name: str, *parts: str) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        self.switch({name: self.put(df, name, *parts)})

    def replace_rejects(self, rows: DataFrame) -> None:
        """Store rejected rows (with ``load_id``) in place of all that their loads had before."""
        self.switch({"bad": self.put_rejects(rows)})

    def put_rejects(self, rows: DataFrame) -> dict[str, str | None]:
        """Write rejected rows beside the live files; returns what ``switch`` takes to replace those of their loads."""
        changes = self.put(rows.select(*BAD_STORED.fieldNames(), F.col("load_id").cast("string").alias("part")), "bad", "part")
        if "part=all" in self.live("bad"):
            loads = [int(part.split("=")[1]) for part in changes]
            old = self.read("bad", BAD_FILES, ["part=all"])
            if loads and not old.where(F.col("load_id").isin(loads)).isEmpty():
                changes |= {"part=all": None} | self.put(old.where(~F.col("load_id").isin(loads)), "bad", "part")
        return changes

    # Keyed tables written as runs ----------------------------------------------

    def runs(self, name: str) -> list[int]:
        """Committed run numbers of a keyed table, oldest first."""
        return [run for run in self._run_folders(name) if self._complete(name, run)]

    def _complete(self, name: str, run: int) -> bool:
        return self.exists(f"{self.path(name)}/run={run}/_SUCCESS")

    def latest(self, name: str, schema: StructType, before: int | None = None) -> DataFrame | None:
        """The live run, or the newest one older than ``before``; None if there is none.

        While loads are being stored, runs with the keys that they changed are live
        beside the whole one, and streams keep such runs only. Each key then has the
        row of its newest run.
        """
        if before is None:
            folders = self.live(name)
            if len(folders) > 1 or (folders and "" not in folders):
                key, *others = schema.fieldNames()
                paths = [f"{self.path(name)}/{folder}" for folder in folders.values()]
                rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
                newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "run").alias("r")).select(key, "r.*")
                return newest.where("total_observations > 0") if "total_observations" in others else newest
            folder = folders.get("")
        else:
            # From the newest back, as the first one looked at is nearly always complete.
            older = (run for run in reversed(self._run_folders(name)) if run < before)
            folder = next((f"run={run}" for run in older if self._complete(name, run)), None)
        return None if folder is None else self.spark.read.schema(schema).parquet(f"{self.path(name)}/{folder}")

    def write_run(self, df: DataFrame, name: str, run: int) -> None:
        """Write a whole keyed table as run ``run`` and make it live; repeating a run rewrites it."""
        self.switch({name: self.put_run(df, name, run)})

    def put_run(self, df: DataFrame, name: str, run: int) -> dict[str, str]:
        """Write a run without making it live; returns what ``switch`` takes to do so."""
        path = f"{self.path(name)}/run={run}"
        df.hint("rebalance").write.mode("overwrite").parquet(path)
        self.written.add(path)
        return {"": f"run={run}"}

    def put_runs(self, df: DataFrame, name: str, first: int) -> list[int]:
        """Write the runs from ``first`` on that the column ``run`` tells apart, in one pass; returns those with rows."""
        root = self.path(name)
        df.hint("rebalance", "run").write.mode("append").partitionBy("run").parquet(root)
        runs = [run for run in self._run_folders(name) if run >= first]
        for run in runs:
            self._fs(root).create(self._hpath(f"{root}/run={run}/_SUCCESS")).close()
            self.written.add(f"{root}/run={run}")
        return runs

    def _run_folders(self, name: str) -> list[int]:
        root = self.path(name)
        if not self.exists(root):
            return []
        leaves = [s.getPath().getName() for s in self._fs(root).listStatus(self._hpath(root)) if s.isDirectory()]
        return sorted(int(leaf[4:]) for leaf in leaves if leaf.startswith("run="))

    def next_run(self, name: str) -> int:
        """A number above those of all runs, unfinished ones included."""
        return max(self._run_folders(name), default=0) + 1

    # Views ------------------------------------------------------------------

    def state(self) -> DataFrame:
        df = self.latest("pipeline_state", STATE)
        return df if df is not None else self.spark.createDataFrame([], STATE)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the stored tables as temporary views for ad hoc SQL."""
        views = {
            "good": self.good().select(*GOOD_COLUMNS),
            "bad": self.bad().select(*BAD_COLUMNS),
            "pipeline_state": self.state(),
        }
        metrics = self.latest("missing_metrics", METRICS_RUN)
        views["missing_metrics"] = (
            metrics.select(*METRICS_COLUMNS) if metrics is not None else self.spark.createDataFrame([], METRICS)
        )
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in views]

    def register_tables(self, schema: str) -> list[str]:
        """Make the four stored tables readable as ``<schema>.<table>``; returns those names.

        The names stand for views that look up the live files whenever they are
        read, so they show every later load without being registered again.
        """
        self.init()
        for name, fields in (("missing_metrics", METRICS_RUN), ("pipeline_state", STATE)):
            if not self.live(name):
                self.write_run(self.spark.createDataFrame([], fields), name, 0)
        dataset, day = "l.keys['dataset']", "CAST(l.keys['event_date'] AS DATE)"
        tables = {
            "good": ([*GOOD_COLUMNS[:-2], f"{dataset} AS dataset", f"{day} AS event_date"], "write", f"AND f.dataset = {dataset} AND f.event_date = {day}"),
            "bad": (BAD_COLUMNS, "write", "AND CAST(f.part AS STRING) = l.keys['part']"),
            "missing_metrics": (METRICS_COLUMNS, "run", ""),
            "pipeline_state": (STATE.fieldNames(), "run", ""),
        }
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for name, (columns, folder, partition) in tables.items():
            rows = f"{', '.join(columns)} FROM parquet.`{self.path(name)}` AS f JOIN l ON l.folder = concat('{folder}=', f.{folder}) {partition}"
            if name == "missing_metrics":  # of the runs that are live while loads are stored, the newest has a station's row
                newest = f"SELECT max_by(struct({', '.join(columns)}), run) AS r FROM (SELECT f.run, {rows}) GROUP BY station"
                rows = f"r.* FROM ({newest}) WHERE r.total_observations > 0"
            self.spark.sql(
                f"""
                CREATE OR REPLACE VIEW {schema}.{name} AS
                WITH lines AS (SELECT from_json(value, '{CHANGE}') AS line FROM text.`{self.path(CHANGES)}`),
                l AS (SELECT max_by(line.folder, line.change) AS folder, max_by(line.keys, line.change) AS keys
                      FROM lines WHERE line.name = '{name}' GROUP BY line.part)
                SELECT {rows}
                """
            )
        return [f"{schema}.{name}" for name in tables]
