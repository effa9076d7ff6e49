"""Where builds, reports and streaming state are written, and how tables are replaced.

Locations come from the session: ``spark.rollbook.warehouse`` if set, else a
``rollbook`` folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``).  Only a local-mode session with neither setting
gets a fresh temporary folder, which is then also set as its checkpoint dir.

Every run writes into new folders of its own, so a plan never overwrites a
path it is reading and a failed run leaves earlier output intact.  What readers
get is decided by a manifest: each published build names, for each table, the
partition folders that hold its rows.  A build that changes one school year
refers to the old folders for all others, so it costs no copy of them.  One
writer at a time may publish.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.rollbook.warehouse"
# A table version lists its partition folders, so their number must stay small.
MAX_PARTITION_FOLDERS = 10_000


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder all rollbook output goes under (see module docstring)."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/rollbook"
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        scratch = tempfile.mkdtemp(prefix="rollbook-")
        sc.setCheckpointDir(scratch + "/checkpoints")
        return scratch + "/warehouse"
    raise RuntimeError(
        f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (warehouse_root(spark) + "/checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """Sortable, unique name for one run's folder."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, kind: str, root: str | None = None) -> str:
    """A new, not yet existing folder for one run of ``kind`` (e.g. 'reports')."""
    return f"{warehouse_root(spark, root)}/{kind}/{new_run_id()}"


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its schema (JSON) and the rows in each of its partition folders."""

    schema: str
    folders: dict[str, int]

    @property
    def row_count(self) -> int:
        return sum(self.folders.values())

    def split(self, partitions: Sequence[str]) -> tuple[TableVersion, TableVersion]:
        """The partitions named, such as 'school_year_id=2016', and all others."""
        named = {f: n for f, n in self.folders.items() if f.rsplit("/", 1)[-1] in partitions}
        others = {f: n for f, n in self.folders.items() if f not in named}
        return replace(self, folders=named), replace(self, folders=others)

    def plus(self, other: TableVersion) -> TableVersion:
        """The rows of both versions, which share one schema."""
        return replace(self, folders=self.folders | other.folders)


@dataclass(frozen=True)
class Build:
    """A published set of table versions.

    ``high_mark`` is the latest staff extraction that it holds, in microseconds since 1970 (None:
    not known).  ``warnings`` are rules that the tables break but that did not stop the build.
    """

    name: str
    kind: str
    tables: dict[str, TableVersion]
    high_mark: int | None = None
    warnings: tuple[str, ...] = ()

    def row_counts(self) -> dict[str, int]:
        return {name: version.row_count for name, version in self.tables.items()}


class Warehouse:
    """Tables stored as parquet, in builds that an append-only manifest publishes."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "star"):
        self.spark = spark
        self.root = f"{warehouse_root(spark, root)}/{name}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def write(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> TableVersion:
        """Write rows of a table into a new folder; nothing reads them until they are published."""
        run = new_run_id()
        path = f"{self.root}/{table}/run={run}"
        df.write.partitionBy(*partition_by).parquet(path)
        # Spark stores every column as nullable; the rows of each folder are counted from file footers.
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
        # The folder is taken from each file's path once, not for every row.
        files = (self.spark.read.schema(schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
                 .agg(F.count("*").alias("n")))
        counts = (files.groupBy(F.regexp_extract("file", f"/(run={run}.*)/[^/]*$", 1).alias("folder"))
                  .agg(F.sum("n").alias("n")).limit(MAX_PARTITION_FOLDERS + 1).collect())
        if len(counts) > MAX_PARTITION_FOLDERS:
            raise ValueError(f"{table}: more than {MAX_PARTITION_FOLDERS} partition folders")
        return TableVersion(schema.json(), {unquote(r["folder"]): r["n"] for r in counts})

    def read_version(self, table: str, version: TableVersion) -> DataFrame:
        """The rows of one table version."""
        schema = T.StructType.fromJson(json.loads(version.schema))
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        return (self.spark.read.schema(schema).option("basePath", base)
                .parquet(*[f"{base}/{f}" for f in sorted(version.folders)]).select(schema.names))

    def read(self, build: Build, table: str) -> DataFrame:
        """One table as a build has it."""
        return self.read_version(table, build.tables[table])

    def publish(self, tables: Mapping[str, TableVersion], kind: str, high_mark: int | None = None,
                warnings: Sequence[str] = ()) -> Build:
        """Make these table versions the current ones, all at once, by one line of the manifest."""
        build = Build(new_run_id(), kind, dict(tables), high_mark, tuple(warnings))
        (self.spark.range(1).coalesce(1).select(F.lit(json.dumps(asdict(build))).alias("value"))
             .write.mode("append").text(self.manifest_path))
        return build

    def builds(self) -> list[Build]:
        """All published builds, the current one last."""
        try:
            lines = self.spark.read.text(self.manifest_path).collect()
        except AnalysisException as exc:  # nothing was published yet
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        found = [json.loads(r["value"]) for r in lines]
        return sorted((Build(b["name"], b["kind"], {t: TableVersion(**v) for t, v in b["tables"].items()},
                             b["high_mark"], tuple(b["warnings"])) for b in found), key=lambda b: b.name)

    def current(self) -> Build | None:
        """The build published last, or None."""
        return next(reversed(self.builds()), None)

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
                **beside: DataFrame) -> DataFrame:
        """Replace a table, and those ``beside`` it, by new rows; returns the table as stored."""
        versions = {name: self.write(rows, name) for name, rows in beside.items()}
        versions[table] = self.write(df, table, partition_by)
        return self.read(self.publish(versions, "replace"), table)
