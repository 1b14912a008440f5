"""Archive of extract runs: the documents of the latest runs, each stored once.

Documents change rarely, so a run stores only its new and changed ones. Next to
them lies a narrow table with each person's digest and the run that stored their
document. When a run expires, the documents it stored that later runs still show
are merged into a base. The archive holds at most two versions of the base and
one slot more than it keeps runs, however many runs it has seen.

A run is written into free places first, and counts from the moment the state
names it. Whatever an interrupted run leaves behind is overwritten by the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.plans.extract import document_digest
from payweave.session import fresh_output_dir

STATE = "number bigint, base int, runs array<struct<run_ts: timestamp, slot: int, stored: bigint, removed: bigint>>"
DIGESTS = "person_id bigint, digest string, stored_ts timestamp"


class DocumentArchive:
    """The latest ``keep`` runs in one folder. Runs are archived in the order of their run times."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep

    def state(self) -> tuple[int, int, list]:
        """How many runs were archived, the current version of the base, and the kept runs, oldest first.

        Two files take turns, so one is whole at any time.
        """
        found = []
        for turn in (0, 1):
            try:
                found += self.spark.read.schema(STATE).parquet(f"{self.path}/state/{turn}").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return tuple(max(found, key=lambda row: row["number"])) if found else (0, 0, [])

    def add(self, run_ts: dt.datetime, documents: DataFrame,
            deliver: Callable[[DataFrame], object] = lambda documents: None) -> None:
        """Deliver a run's ``documents``, one for each person_id, and archive them.

        If the delivery fails, its error is raised and the archive stays as it was.
        """
        number, base, runs = self.state()
        if runs and run_ts <= runs[-1]["run_ts"]:
            raise ValueError(f"the archive already holds a run at {runs[-1]['run_ts']}, not before {run_ts}")
        slot = min(set(range(self.keep + 1)) - {run["slot"] for run in runs})
        store = fresh_output_dir(self.spark, "archived")
        documents.write.parquet(store)
        whole = self.spark.read.schema(documents.schema).parquet(store)
        deliver(whole)

        before = self._table("digests", runs[-1]["slot"]) if runs else self.spark.createDataFrame([], DIGESTS)
        now = whole.select("person_id", document_digest(whole).alias("digest")).alias("now").join(
            before.alias("before"), "person_id", "full")
        same = F.col("now.digest") == F.col("before.digest")
        self._write(now.where("now.digest is not null").select(
            "person_id", "now.digest", F.when(same, F.col("before.stored_ts")).otherwise(F.lit(run_ts)).alias("stored_ts")),
            "digests", slot)
        changed = self._table("digests", slot).where(F.col("stored_ts") == F.lit(run_ts))
        self._write(whole.join(changed, "person_id", "left_semi"), "documents", slot)
        removed = now.where("now.digest is null").count()
        runs = [*runs, (run_ts, slot, self._table("documents", slot).count(), removed)]

        expired = runs[:-self.keep]
        if expired:
            base = self._merged_base(base, expired[0], runs[1:])
        self.spark.createDataFrame([(number + 1, base, runs[-self.keep:])], STATE).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/state/{(number + 1) % 2}")
        for _, free, *_ in expired:
            for kind in ("digests", "documents"):
                self._write(self._table(kind, free).limit(0), kind, free)

    def _merged_base(self, base: int, expired: tuple, kept: list) -> int:
        """The version of the base without the expired run: what it or the base stored and the next run still shows."""
        (oldest_ts, slot, stored, removed) = kept[0]
        if base and not (expired[2] or stored or removed):
            return base
        earlier = self._table("documents", expired[1])
        if base:
            earlier = earlier.unionByName(self._table("base", base).join(
                self._table("documents", expired[1]), "person_id", "left_anti"))
        needed = self._table("digests", slot).where(F.col("stored_ts") < F.lit(oldest_ts))
        self._write(earlier.join(needed, "person_id", "left_semi"), "base", 3 - (base or 2))
        return 3 - (base or 2)

    def _folder(self, kind: str, slot: int) -> str:
        return f"{self.path}/{kind}/{slot}"

    def _table(self, kind: str, slot: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(kind, slot))

    def _write(self, rows: DataFrame, kind: str, slot: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(kind, slot))

    def read(self) -> DataFrame:
        """Every kept run's documents, whole, with the run's ``run_ts``.

        A document is found by its person and the run that stored it. Those stored
        before the oldest kept run are in the base.
        """
        _, base, runs = self.state()
        if not runs:
            raise ValueError(f"no run is archived in {self.path}")
        oldest = F.lit(runs[0]["run_ts"])
        parts = [self._table("documents", run["slot"]).withColumn("_stored", F.lit(run["run_ts"])) for run in runs]
        if base:
            parts.append(self._table("base", base).withColumn("_stored", oldest))
        shown = [self._table("digests", run["slot"]).select(
            F.lit(run["run_ts"]).alias("run_ts"), "person_id", F.greatest("stored_ts", oldest).alias("_stored"))
            for run in runs]
        stored, wanted = parts[0], shown[0]
        for more in parts[1:]:
            stored = stored.unionByName(more)
        for more in shown[1:]:
            wanted = wanted.unionByName(more)
        return wanted.join(stored, ["person_id", "_stored"]).drop("_stored").select(
            "run_ts", *[c for c in stored.columns if c != "_stored"])
