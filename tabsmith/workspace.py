"""Where a job keeps what it makes: tables, views, models and checkpoints.

A :class:`Workspace` binds one source folder of raw tables to

* a catalog database holding the tables the jobs write (external Parquet
  tables under the warehouse, so they survive a new session);
* a model store, one folder per model name;
* a checkpoint area for lineage cuts and streaming progress.

All locations derive from the session: ``spark.sql.warehouse.dir`` for data
and models, and ``spark.checkpoint.dir`` for checkpoints (falling back to a
folder under the warehouse only when the cluster names none).  On a cluster
both settings point at shared storage, so nothing lands on a machine-local
disk.  Jobs over different source folders get different databases, so their
tables and models never mix.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Seconds that a replaced version stays for jobs that still read it.
KEEP_OUTDATED = 24 * 3600.0
#: Folders of versions that this process made, and since when each is known to be outdated.
_made: dict[str, float | None] = {}


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def database_for(source_dir: str) -> str:
    """A catalog-safe database name for a source folder (letters, digits, underscores)."""
    base = re.sub(r"[^0-9a-zA-Z]+", "_", source_dir.rstrip("/").split("/")[-1]).strip("_").lower()
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"ws_{base or 'root'}_{digest}"


class Workspace:
    """Tables, models and checkpoints of the jobs over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, database: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.database = database or database_for(self.source_dir)
        self.warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self._db_ready = False

    # ----------------------------------------------------------------- sources
    def source_path(self, table: str) -> str:
        return f"{self.source_dir}/{table}.parquet"

    def read_source(self, table: str) -> DataFrame:
        """A raw table of the source folder, as delivered."""
        return self.spark.read.parquet(self.source_path(table))

    # ------------------------------------------------------------------ tables
    def _ensure_db(self) -> None:
        if not self._db_ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            self._db_ready = True

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return _join(self.warehouse, f"{self.database}.db", name)

    def _storage(self, root: str):
        """The folder ``root`` as a Hadoop path, and the file system it is on."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(root)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, root: str, complete: str = "_SUCCESS") -> list[str]:
        """Folders below ``root`` that hold the file ``complete``, oldest first. Unreadable storage raises."""
        path, store = self._storage(root)
        return [_join(root, n) for n in self.names_in(root) if n.startswith("v") and store.exists(path.suffix(f"/{n}/{complete}"))]

    def names_in(self, root: str) -> list[str]:
        """The names of the files and folders in a folder, in order; none if there is no such folder."""
        path, store = self._storage(root)
        return sorted(f.getPath().getName() for f in store.listStatus(path)) if store.exists(path) else []

    def make_folder(self, root: str) -> None:
        path, store = self._storage(root)
        store.mkdirs(path)

    def size_of(self, root: str) -> int:
        """The bytes of all files in a folder."""
        path, store = self._storage(root)
        return store.getContentSummary(path).getLength()

    @staticmethod
    def new_version(root: str) -> str:
        path = _join(root, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        _made[path] = None
        return path

    def remove_outdated(self, root: str, current: list[str], complete: str = "_SUCCESS", keep: float = KEEP_OUTDATED) -> None:
        """Remove versions below ``root`` that are no longer ``current`` and have been so for ``keep`` seconds.

        Only those that this process made are removed, so a stream or service
        tidies up after itself; those of earlier runs are left to the warehouse's
        retention. Jobs that began to read a version before can finish in time.
        """
        for version in self.versions(root, complete):
            if version in _made and version not in current:
                _made[version] = _made[version] or time.time()
                if time.time() - _made[version] >= keep:
                    path, store = self._storage(version)
                    store.delete(path, True)
                    del _made[version]

    def _point(self, name: str, path: str) -> DataFrame:
        """Make table ``name`` show the stored version at ``path``, and return that version."""
        full, stored = self.table_name(name), self.spark.read.parquet(path)
        if self.spark.catalog.tableExists(full) and self.spark.table(full).schema != stored.schema:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(full)
        return stored

    def save_table(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return what was stored.

        Each call writes a new folder and only then points the table to it, so
        a failed write changes nothing, ``df`` may read the table it replaces,
        and frames over earlier versions stay readable for a day (see
        :meth:`remove_outdated`). Of two calls at the same time the one that began
        later wins; a table that several jobs add to is a
        :class:`~tabsmith.sources.current_rows.CurrentRows`.
        """
        self._ensure_db()
        path = self.new_version(self.table_path(name))
        df.write.parquet(path)
        self.remove_outdated(self.table_path(name), self.versions(self.table_path(name))[-1:])
        return self._point(name, path)

    def table(self, name: str) -> DataFrame:
        """The latest version that :meth:`save_table` stored, registering the table if needed."""
        self._ensure_db()
        versions = self.versions(self.table_path(name))
        if not versions:
            raise LookupError(f"table {name} has not been stored in {self.database}")
        return self._point(name, versions[-1])

    def has_table(self, name: str) -> bool:
        return bool(self.versions(self.table_path(name)))

    def create_parted_table(self, name: str, schema: StructType, by: list[str]) -> None:
        """Make sure table ``name``, partitioned by the columns ``by``, is registered with all stored partitions."""
        self._ensure_db()
        full = self.table_name(name)
        if not self.spark.catalog.tableExists(full):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(by)}) LOCATION '{self.table_path(name)}'"
            )
            path, store = self._storage(self.table_path(name))
            store.mkdirs(path)
            self.spark.sql(f"MSCK REPAIR TABLE {full}")

    def replace_parts(self, df: DataFrame, name: str) -> None:
        """Store ``df`` in a partitioned table, replacing only the partitions that ``df`` has rows for."""
        full = self.table_name(name)
        df.select(*self.spark.table(full).columns).write.insertInto(full, overwrite=True)
        self.spark.catalog.refreshTable(full)

    def parted_table(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """A partitioned table as it is now, read in ``session`` (by default the workspace's own)."""
        session = session or self.spark
        session.catalog.refreshTable(self.table_name(name))
        return session.table(self.table_name(name))

    def create_view(self, query: str, name: str) -> DataFrame:
        """Define or replace a lasting view of the SQL ``query``; later sessions find it by name in the database."""
        self._ensure_db()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {query}")
        return self.spark.table(self.table_name(name))

    # ------------------------------------------------------------------ models
    def model_path(self, name: str) -> str:
        return _join(self.warehouse, f"{self.database}.db", "_models", name)

    def new_model_path(self, name: str) -> str:
        """A folder for a new version of model ``name``; it counts once its card is written."""
        return self.new_version(self.model_path(name))

    def latest_model_path(self, name: str) -> str | None:
        """The latest complete version of model ``name``, None if there is none."""
        return next(reversed(self.versions(self.model_path(name), "card/_SUCCESS")), None)

    def remove_outdated_models(self, name: str) -> None:
        """Remove versions of model ``name`` that a later one replaced long enough ago."""
        root = self.model_path(name)
        self.remove_outdated(root, self.versions(root, "card/_SUCCESS")[-1:], "card/_SUCCESS")

    # ------------------------------------------------------------- checkpoints
    def checkpoint_root(self) -> str:
        """The shared checkpoint folder; set on the context when it is not yet set."""
        return ensure_checkpoint_dir(self.spark).rstrip("/")

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the checkpoint folder and cut its lineage (fault tolerant)."""
        self.checkpoint_root()
        return df.checkpoint(eager=True)

    def stream_checkpoint(self, name: str) -> str:
        """Progress folder of streaming job ``name`` (stable across restarts)."""
        return _join(self.checkpoint_root(), "streams", self.database, name)

    def scratch(self, label: str) -> str:
        """A new, unique folder under the checkpoint area for one run's intermediate files."""
        return _join(self.checkpoint_root(), "scratch", self.database, f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint folder: the cluster's, else one under the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or _join(
        spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"
    )
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root
