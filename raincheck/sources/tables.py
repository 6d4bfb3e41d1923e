"""File-based tables with atomic commits.

Each write goes to a new numbered directory and is committed once Spark adds the ``_SUCCESS`` marker. As a result,
readers always see a consistent snapshot, partial writes are ignored, and a job can read the table it is about to
modify. Files are never overwritten or deleted. Concurrent writers to one table are not supported.
"""

import logging
import re
from dataclasses import dataclass
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raincheck.sources.folders import Folder, literal_path

UPSERTS_BEFORE_REWRITE = 16
APPENDS_BEFORE_MERGE = 64

# Tag prefix for streaming commits, and the streaming checkpoint directory within the target table.
BATCH_TAG = "batch-"
PROGRESS_FOLDER = "_progress"

log = logging.getLogger(__name__)

# A replace supersedes all earlier commits. A merge (compaction) supersedes all earlier appends.
_Kind = Literal["replace", "append", "merge", "upsert"]


class _Commit(NamedTuple):
    number: int
    kind: _Kind
    tag: str

    @classmethod
    def of(cls, path: str) -> "_Commit":
        number, kind, tag = path.split("/")[0].removeprefix("commit=").split(".", 2)
        return cls(int(number), kind, tag)

    @property
    def folder(self) -> str:
        return f"commit={self.number:09}.{self.kind}.{self.tag}"


@dataclass(frozen=True)
class Table:
    """A table stored as a sequence of commits.

    Each write takes an optional ``tag`` identifying the run or batch. Writes with an already committed tag are
    skipped, so a job can restart without duplicating rows. Small appends are compacted periodically to limit the
    number of files a stream produces; set ``bulk`` to disable compaction for tables with large appends.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    bulk: bool = False

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._finished())

    def tags(self) -> list[str]:
        """Return the tags of all completed commits except compactions, oldest first."""
        return [commit.tag for commit in self._finished() if commit.kind != "merge"]

    def superseded_folders(self) -> list[str]:
        """Return the directories of commits superseded by later ones."""
        completed_commits = self._finished()
        active_commits = set(self._live())
        return [
            f"{self.path}/{commit.folder}"
            for commit in completed_commits
            if commit not in active_commits
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        active_commits = self._live()
        base_df = self._rows(
            [commit for commit in active_commits if commit.kind != "upsert"]
        )
        upserts = [commit for commit in active_commits if commit.kind == "upsert"]
        if not upserts:
            return base_df
        updates = self._load(upserts)
        latest_updates = self._latest(updates) if len(upserts) > 1 else updates
        return self._unchanged(base_df, updates).unionByName(
            latest_updates.drop("commit")
        )

    def written_by(self, *tags: str) -> DataFrame:
        """Return the rows committed under the given tags."""
        return self._rows([commit for commit in self._finished() if commit.tag in tags])

    def last_added(self) -> DataFrame:
        """Read the latest non-empty commit, excluding upserts. It holds the max id if ids increase across appends."""
        commit_dfs = (
            self._rows([commit])
            for commit in reversed(self._live())
            if commit.kind != "upsert"
        )
        return next((df for df in commit_dfs if not df.isEmpty()), None) or self._rows(
            []
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self._write(df, "replace", "seed")

    def replace(self, df: DataFrame, tag: str | None = None) -> str:
        """Replace the table's contents with ``df`` and return the commit tag."""
        return self._write(df, "replace", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Append ``df`` and return the commit tag."""
        appends = [commit for commit in self._live() if commit.kind == "append"]
        if len(appends) >= APPENDS_BEFORE_MERGE and not self.bulk:
            self._write(self._rows(appends).hint("rebalance"), "merge", None)
        return self._write(df, "append", tag)

    def append_missing(self, df: DataFrame, tag: str | None = None) -> None:
        """Append the distinct rows not already in the table. Useful for rejects that recur on every run."""
        self.append(df.subtract(self.read()), tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Only the updates are written (merge-on-read). The full table is rewritten periodically, with each file
        sorted by key so that key filters benefit from data skipping.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        if (
            sum(commit.kind == "upsert" for commit in self._live())
            < UPSERTS_BEFORE_REWRITE
        ):
            self._write(df, "upsert", tag)
        else:
            merged_df = (
                self._unchanged(self.read(), df)
                .unionByName(df)
                .sortWithinPartitions(*self.key)
            )
            self._write(merged_df, "replace", tag)

    def _latest(self, updates: DataFrame) -> DataFrame:
        """Return the rows of each key's latest commit. Unlike a window, a join can split a skewed key across tasks."""
        keyed_df = updates.withColumn("_key", F.struct(*self.key))
        latest_commits = keyed_df.groupBy("_key").agg(F.max("commit").alias("commit"))
        return keyed_df.join(latest_commits, ["_key", "commit"], "left_semi").select(
            updates.columns
        )

    def _unchanged(self, df: DataFrame, updates: DataFrame) -> DataFrame:
        return df.join(updates, list(self.key), "left_anti").select(df.columns)

    def _finished(self) -> list[_Commit]:
        return [
            _Commit.of(marker)
            for marker in Folder(self.spark, self.path).find("commit=*/_SUCCESS")
        ]

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._finished():
            if commit.kind == "replace":
                active_commits = []
            elif commit.kind == "merge":
                active_commits = [
                    previous for previous in active_commits if previous.kind != "append"
                ]
            active_commits.append(commit)
        return active_commits

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        return self._load(commits).drop("commit")

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        if self.file_format == "text":
            # The text reader rejects partition columns that have no partition directories.
            paths = [path for path in paths if Folder(self.spark, path).find("[^_]*")]
        if not paths:
            # limit(0) marks the relation as empty so the optimizer can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.load(
            list(map(literal_path, paths)), self.file_format, schema, basePath=self.path
        )
        return df.select(StructType.fromDDL(schema).names) if self.partition_by else df

    def _write(self, df: DataFrame, kind: _Kind, tag: str | None) -> str:
        tag = tag or uuid4().hex
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"a tag may hold letters, digits, dots and dashes only: {tag!r}"
            )
        if tag in self.tags():
            log.info("%s already holds the write %s", self.path, tag)
            return tag
        commit_numbers = [
            _Commit.of(path).number
            for path in Folder(self.spark, self.path).find("commit=*")
        ]
        commit_path = f"{self.path}/{_Commit(max(commit_numbers, default=0) + 1, kind, tag).folder}"
        # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
        writer = (
            df.hint("rebalance", self.partition_by).write
            if self.partition_by
            else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(commit_path, format=self.file_format, partitionBy=self.partition_by)
        log.info("wrote %s", commit_path)
        return tag
