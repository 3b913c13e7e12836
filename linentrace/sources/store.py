"""Transactional storage for the tables that jobs modify.

Parquet supports neither updates nor transactions, but a single job step modifies several tables. Each step
therefore writes all its outputs to a new directory and then commits a small manifest that lists every
table's directories. Readers use the latest manifest, so steps are atomic and a step that fails midway
can simply be retried. Nothing is overwritten or deleted.
"""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linentrace.sources import files
from linentrace.sources.tables import Table

# Sentinel in a manifest's directory list that refers to the table's initial data in ``data_dir``.
_GIVEN = "(given)"


class ConcurrentStepError(RuntimeError):
    """Raised when a concurrent run commits first. The failed step changed nothing and is safe to retry."""


@dataclass(frozen=True)
class CommitManifest:
    """A snapshot of the store after a commit.

    Holds the last commit number of each step, the directories of each modified table, and the bookmarks
    (``marks``) that jobs use to track their progress.
    """

    number: int = 0
    steps: dict[str, int] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    def folders_of(self, table: Table) -> list[str]:
        """Return the directories that make up ``table``."""
        return self.folders.get(table.name, [_GIVEN])


class Store:
    """A table store with read-only initial data in ``data_dir`` and all changes in ``state_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.state_dir = state_dir

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Create a store with no commits, with its state in the cluster's shared directory."""
        return cls(spark, data_dir, files.new_shared_path(spark, "store"))

    def read(self, table: Table, manifest: CommitManifest | None = None) -> DataFrame:
        """Read ``table`` as of ``manifest``, which defaults to the latest commit."""
        return self._read_paths(table, self.paths(table, manifest))

    def given(self, table: Table) -> DataFrame:
        """Read the initial data of ``table`` from ``data_dir``."""
        return self.read(table, CommitManifest())

    def written(self, table: Table) -> DataFrame:
        """Read only the rows of ``table`` that jobs have written."""
        initial_path = table.path_in(self.data_dir)
        return self._read_paths(
            table, [path for path in self.paths(table) if path != initial_path]
        )

    def paths(self, table: Table, manifest: CommitManifest | None = None) -> list[str]:
        """Return the data paths of ``table``, for use by external tools."""
        initial_path = table.path_in(self.data_dir)
        table_dirs = (manifest or self.latest_receipt()).folders_of(table)
        paths = [
            f"{self.state_dir}/{table_dir}"
            for table_dir in table_dirs
            if table_dir != _GIVEN
        ]
        if _GIVEN in table_dirs and (
            not table.starts_empty or files.exists(self.spark, initial_path)
        ):
            return [initial_path, *paths]
        return paths

    def latest_receipt(self) -> CommitManifest:
        """Return the manifest of the latest commit."""
        path = files.find_last_glob_match(
            self.spark, f"{self.state_dir}/receipts/*.json"
        )
        return (
            CommitManifest(**json.loads(files.read_text(self.spark, path)))
            if path
            else CommitManifest()
        )

    @contextmanager
    def step(self, name: str) -> Iterator["Step"]:
        """Stage table changes and commit them atomically if the block exits without an error."""
        with ExitStack() as exit_stack:
            step = Step(self, name, self.latest_receipt(), exit_stack)
            yield step
            if step.changes or step.marks != step.base.marks:
                self._publish(step)

    def write(self, table: Table, rows: DataFrame, path: str) -> None:
        """Write one output of a step."""
        table.write(rows, path)

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        return table.read(self.spark, *paths) if paths else table.empty(self.spark)

    def _publish(self, step: "Step") -> None:
        version = step.base.number + 1
        attempt_dir = f"{version:010d}-{step.name}-{uuid4().hex[:8]}"

        def write_table(table: Table) -> list[str]:
            df, is_append = step.changes[table]
            table_dir = f"{attempt_dir}/{table.name}"
            self.write(table, df, f"{self.state_dir}/{table_dir}")
            return (
                [*step.base.folders_of(table), table_dir] if is_append else [table_dir]
            )

        # The outputs are independent, so run their Spark jobs concurrently.
        inherit_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                table.name: pool.submit(inherit_session(write_table), table)
                for table in step.changes
            }
        dirs_by_table = step.base.folders | {
            table_name: future.result() for table_name, future in futures.items()
        }
        manifest = CommitManifest(
            version, step.base.steps | {step.name: version}, dirs_by_table, step.marks
        )
        path = f"{self.state_dir}/receipts/{version:010d}.json"
        try:
            files.write_text_atomically(
                self.spark, path, json.dumps(asdict(manifest), indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentStepError(
                f"another run has published step {version} meanwhile"
            ) from exc


class Step:
    """An atomic transaction that reads from a snapshot taken when it began.

    Its bookmarks (``marks``) are copied from the latest manifest and committed together with its tables.
    """

    def __init__(
        self, store: Store, name: str, base: CommitManifest, exit_stack: ExitStack
    ):
        self.store = store
        self.name = name
        self.base = base
        self.marks = dict(base.marks)
        self.changes: dict[Table, tuple[DataFrame, bool]] = {}
        self._cleanup = exit_stack

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as of the start of this step."""
        return self.store.read(table, self.base)

    def take_new(self, table: Table, bookmark: str) -> DataFrame:
        """Read the rows appended to ``table`` since ``bookmark`` was last committed, and advance the bookmark.

        Returns all rows on the first call and after the table has been replaced.
        """
        table_dirs = self.base.folders_of(table)
        self.marks[bookmark] = table_dirs[-1]
        new_dirs = (
            table_dirs[table_dirs.index(self.base.marks[bookmark]) + 1 :]
            if self.continues(table, bookmark)
            else table_dirs
        )
        return self.store.read(table, CommitManifest(folders={table.name: new_dirs}))

    def continues(self, table: Table, bookmark: str) -> bool:
        """Return whether ``take_new`` resumes from ``bookmark`` instead of reading the full table."""
        return self.base.marks.get(bookmark) in self.base.folders_of(table)

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists, either as initial data or as job output."""
        return any(
            files.exists(self.store.spark, path)
            for path in self.store.paths(table, self.base)
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` for reuse across outputs until the step ends. Lost blocks are recomputed."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``."""
        self._change(table, rows, appends=True)

    def append_if_any(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``, unless ``rows`` is empty and the step has no other changes to write."""
        if self.changes or not self.cache(rows).isEmpty():
            self.append(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the contents of ``table`` with ``rows``."""
        self._change(table, rows, appends=False)

    def _change(self, table: Table, rows: DataFrame, appends: bool) -> None:
        if any(table.name == changed_table.name for changed_table in self.changes):
            raise ValueError(f"this step already changes {table.name}")
        self.changes[table] = (rows, appends)
