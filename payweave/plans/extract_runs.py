"""Extract runs: deliveries, the run store and changes-only processing.

A run store is a folder with three tables:

* ``runs``: an append-only log of (run_id, run_ts, as_of, status) records.
  A run is successful once it has a ``SUCCESS`` record, written only after
  every delivery finished; a run that stops earlier keeps just its
  ``STARTED`` (or ``FAILED``) record and never becomes a baseline.
* ``snapshots/run_id=<id>``: the run's full set of person documents.
* ``digests/run_id=<id>``: a digest of each of them. Runs are compared by these
  narrow tables, so a changes-only run never reads earlier documents.

The snapshot is written first and deliveries read it back, which cuts the
lineage (a lost executor recomputes from the written table, not from the
sources) and guarantees the files and the snapshot hold the same documents.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.plans import params
from payweave.plans.extract import (DOC_COLUMNS, FLAT_FIELDS, PERSON_FIELDS, diff_digests, document_digest,
                                    documents_to_columns, flatten_documents, person_documents_nested)
from payweave.session import fresh_output_dir
from payweave.sources.sinks import read_xml, write_delimited
from payweave.sources.tables import Tables

XML_ROOT_TAG = "Extract"
XML_ROW_TAG = "Person"
LISTS = ("Asg", "Postal", "Email", "Person_type")
# Documents are split across buckets by a hash of the person id, so every
# person's output lies whole in one file and file sizes stay even; by default
# there are as many buckets as the session's shuffle partitions.
BURST_BUCKETS_CONF = "spark.sql.shuffle.partitions"
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("run_ts", T.TimestampType()),
    T.StructField("as_of", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def run_file_name(run_ts: dt.datetime, kind: str) -> str:
    """Delivery name stamped ``day_month_yy_hour_minute_second``."""
    return f"person_extract_{run_ts:%d_%m_%y_%H_%M_%S}.{kind}"


class RunStore:
    """Runs log and per-run snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    def snapshot_path(self, run_id: str) -> str:
        return f"{self.path}/snapshots/run_id={run_id}"

    def log(self, run_id: str, run_ts: dt.datetime, as_of: dt.date, status: str) -> None:
        rec = self.spark.createDataFrame([(run_id, run_ts, as_of, status, dt.datetime.now())], RUN_SCHEMA)
        rec.coalesce(1).write.mode("append").parquet(self.runs_path)

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)
        except AnalysisException as error:
            # Only a store without runs is empty; an unreadable one must not pass for it.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUN_SCHEMA)

    def last_successful(self, until: dt.datetime | None = None) -> str | None:
        """Id of the latest successful run, or None; with ``until``, of those with no later run time.

        Of runs with equal run times, the one that finished last counts.
        """
        ok = self.runs().where(F.col("status") == "SUCCESS")
        if until is not None:
            ok = ok.where(F.col("run_ts") <= F.lit(until))
        row = ok.agg(F.max_by("run_id", F.struct("run_ts", "logged_at")).alias("id")).first()
        return row["id"] if row is not None else None

    def write_snapshot(self, run_id: str, docs: DataFrame) -> DataFrame:
        docs.write.mode("overwrite").parquet(self.snapshot_path(run_id))
        snap = self.read_snapshot(run_id)
        snap.select("person_id", document_digest(snap).alias("digest")).write.mode("overwrite").parquet(
            self.digests_path(run_id))
        return snap

    def digests_path(self, run_id: str) -> str:
        return f"{self.path}/digests/run_id={run_id}"

    def read_digests(self, run_id: str) -> DataFrame:
        return self.spark.read.schema("person_id bigint, digest string").parquet(self.digests_path(run_id))

    def read_snapshot(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(run_id))


def new_run_id(run_ts: dt.datetime) -> str:
    return f"{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def _xml_columns() -> list[Column]:
    """The documents' elements as delivered: the person's id stands among the details, after the middle name."""
    at = PERSON_FIELDS.index("Middle_Name") + 1
    details = [F.col(f"Person_Details.{c}").alias(c) for c in PERSON_FIELDS]
    details.insert(at, F.col("person_id").alias("Person_Id"))
    return [F.struct(*details).alias("Person_Details"), *map(F.col, LISTS)]


def read_documents(spark: SparkSession, xml_path: str, schema: T.StructType) -> DataFrame:
    """Documents of the given ``schema`` read back from delivered XML, where empty lists leave no element."""
    details = T.StructType([*schema["Person_Details"].dataType.fields, T.StructField("Person_Id", T.LongType())])
    delivered = T.StructType([T.StructField("Person_Details", details), *(schema[c] for c in LISTS)])
    back = read_xml(spark, xml_path, XML_ROW_TAG, delivered)
    return back.select(
        F.col("Person_Details.Person_Id").alias("person_id"),
        F.struct(*[F.col(f"Person_Details.{c}").alias(c) for c in PERSON_FIELDS]).alias("Person_Details"),
        *[F.coalesce(F.col(c), F.array().cast(schema[c].dataType)).alias(c) for c in LISTS])


def deliver(nested: DataFrame, out_dir: str, run_ts: dt.datetime, buckets: int | None = None,
            compression: str | None = None) -> dict[str, str]:
    """Write documents as XML (one element per person) and as stamped flat text, both split by person bucket."""
    configured = nested.sparkSession.conf.get(BURST_BUCKETS_CONF, "200")
    n = buckets or (int(configured) if str(configured).isdigit() else 200)
    bucket = F.pmod(F.xxhash64("person_id"), F.lit(n)).alias("burst")
    xml_path = f"{out_dir.rstrip('/')}/xml/{run_file_name(run_ts, 'xml')}"
    text_path = f"{out_dir.rstrip('/')}/text/{run_file_name(run_ts, 'csv')}"
    docs = nested.select(*_xml_columns(), bucket)
    (docs.repartition(n, "burst").write.mode("overwrite").format("xml")
     .option("rootTag", XML_ROOT_TAG).option("rowTag", XML_ROW_TAG).option("nullValue", "")
     .option("compression", compression or "none").partitionBy("burst").save(xml_path))
    flat = flatten_documents(nested)
    write_delimited(flat.withColumn("burst", F.pmod(F.xxhash64(F.col("Person_Id").cast("bigint")), F.lit(n))),
                    text_path, compression=compression, split_by="burst")
    return {"xml": xml_path, "text": text_path}


def _default_dir(spark: SparkSession, kind: str) -> str:
    return fresh_output_dir(spark, kind)


def run_full(t: Tables, store: RunStore, out_dir: str, as_of: dt.date, lang: str,
             run_ts: dt.datetime) -> DataFrame:
    """Full extract run: snapshot, both deliveries, then mark the run successful."""
    run_id = new_run_id(run_ts)
    store.log(run_id, run_ts, as_of, "STARTED")
    try:
        snap = store.write_snapshot(run_id, person_documents_nested(t, as_of, lang))
        deliver(snap, out_dir, run_ts)
    except Exception:
        store.log(run_id, run_ts, as_of, "FAILED")
        raise
    store.log(run_id, run_ts, as_of, "SUCCESS")
    return documents_to_columns(store.read_snapshot(run_id))


def run_baseline_only(t: Tables, store: RunStore, as_of: dt.date, lang: str, run_ts: dt.datetime) -> DataFrame:
    """Record the current documents as a successful snapshot; deliver nothing."""
    run_id = new_run_id(run_ts)
    store.log(run_id, run_ts, as_of, "STARTED")
    snap = store.write_snapshot(run_id, person_documents_nested(t, as_of, lang))
    store.log(run_id, run_ts, as_of, "SUCCESS")
    return documents_to_columns(snap).select(F.lit(run_ts).cast("timestamp").alias("run_ts"), *DOC_COLUMNS)


def run_changes(t: Tables, store: RunStore, out_dir: str, as_of: dt.date, lang: str, run_ts: dt.datetime,
                emit_removed: bool = False) -> DataFrame:
    """Changes-only run against the last successful snapshot.

    This run's full snapshot is stored under a new run id; it becomes the
    next baseline only if every delivery of the changed documents succeeds.
    """
    baseline_id = store.last_successful(run_ts)
    run_id = new_run_id(run_ts)
    store.log(run_id, run_ts, as_of, "STARTED")
    try:
        snap = store.write_snapshot(run_id, person_documents_nested(t, as_of, lang))
        now = store.read_digests(run_id)
        diff = diff_digests(now.limit(0) if baseline_id is None else store.read_digests(baseline_id), now)
        if not emit_removed:
            diff = diff.where(F.col("change") != "REMOVED")
        # What changed is stored once, for both deliveries and the caller.
        changed_path = fresh_output_dir(store.spark, "changes")
        snap.join(diff.where(F.col("change") != "REMOVED"), "person_id").write.parquet(changed_path)
        changed = store.spark.read.parquet(changed_path)
        deliver(changed.drop("change"), out_dir, run_ts)
    except Exception:
        store.log(run_id, run_ts, as_of, "FAILED")
        raise
    store.log(run_id, run_ts, as_of, "SUCCESS")
    return diff.join(documents_to_columns(changed), "person_id", "left").select(
        "person_id", "change", *[c for c in DOC_COLUMNS if c != "person_id"])


def person_extract_full_job(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                            lang: str = params.LANG, run_ts: dt.datetime | None = None,
                            store_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Full person extract as of today or another day, delivered as XML and flat text, recorded as a baseline."""
    as_of, run_ts = as_of or dt.date.today(), run_ts or dt.datetime.now().replace(microsecond=0)
    store = RunStore(spark, store_path or _default_dir(spark, "runs"))
    return run_full(Tables(spark, base_dir), store, out_dir or _default_dir(spark, "out"), as_of, lang, run_ts)


def person_extract_baseline_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                                lang: str = params.LANG, run_ts: dt.datetime = params.RUN_TS,
                                store_path: str | None = None) -> DataFrame:
    """Baseline-only run: store the current documents as a successful snapshot."""
    store = RunStore(spark, store_path or _default_dir(spark, "runs"))
    return run_baseline_only(Tables(spark, base_dir), store, as_of, lang, run_ts)


def person_extract_changes_job(spark: SparkSession, base_dir: str, store_path: str, as_of: dt.date = params.AS_OF,
                               lang: str = params.LANG, run_ts: dt.datetime = params.RUN_TS,
                               emit_removed: bool = False, out_dir: str | None = None) -> DataFrame:
    """Changes-only extract against the run store's last successful snapshot."""
    store = RunStore(spark, store_path)
    return run_changes(Tables(spark, base_dir), store, out_dir or _default_dir(spark, "out"), as_of, lang, run_ts,
                       emit_removed)


def person_bursts(nested: DataFrame) -> DataFrame:
    """Each person's own delivery: a complete delimited text with a header, and their XML element.

    Text values are always quoted, so that line breaks and spaces at their ends survive.
    """
    flat = flatten_documents(nested)
    line = F.to_csv(F.struct(*FLAT_FIELDS), {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                                             "ignoreTrailingWhiteSpace": "false"})
    texts = flat.groupBy(F.col("Person_Id").cast("bigint").alias("person_id")).agg(
        F.sort_array(F.collect_list(line)).alias("lines"))
    xml = F.to_xml(F.struct(*_xml_columns()), {"rowTag": XML_ROW_TAG, "nullValue": ""})
    return nested.select("person_id", xml.alias("xml_document")).join(texts, "person_id").select(
        "person_id", F.array_join(F.concat(F.array(F.lit(",".join(FLAT_FIELDS))), "lines"), "\n").alias("text_document"),
        "xml_document", F.size("lines").cast("bigint").alias("flat_rows"))


def person_extract_bursts_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                              lang: str = params.LANG, run_ts: dt.datetime = params.RUN_TS, compress: bool = True,
                              out_dir: str | None = None) -> DataFrame:
    """Person extract split by person: everyone's own text and XML document, also stored as compressed files.

    The stored files hold the people of one bucket each.
    """
    target = (out_dir or _default_dir(spark, "bursts")).rstrip("/")
    person_documents_nested(Tables(spark, base_dir), as_of, lang).write.mode("overwrite").parquet(f"{target}/documents")
    stored = spark.read.parquet(f"{target}/documents")
    deliver(stored, target, run_ts, compression="gzip" if compress else None)
    return person_bursts(stored)
