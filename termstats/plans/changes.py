"""What each day's arrivals change in the current text of the corpus.

``apply_to_snapshot`` keeps a stored snapshot up to date and logs every line inserted, updated
or deleted; ``changes_by_day`` derives the same log of a whole history at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstats.functions.dates import utc_day
from termstats.plans import catalog as C
from termstats.plans.versions import SNAPSHOT_COLUMNS, of_versions, snapshot_rows
from termstats.sinks.buckets import BucketTable, bucket_of, touched_buckets

BUCKETS = 64
FEED_COLUMNS = ["arrival_day", "path", "byte_pos", "change", "mtime", "arrived_at", "line"]


def _change(was: Column, now: Column) -> Column:
    """How a line differs between two states (structs of ``mtime`` and ``line``, null where absent); null if it does not."""
    same = (was["mtime"] == now["mtime"]) & was["line"].eqNullSafe(now["line"])
    return (
        F.when(was.isNull() & now.isNotNull(), "insert")
        .when(was.isNotNull() & now.isNull(), "delete")
        .when(was.isNotNull() & ~same, "update")
    )


def changes_by_day(lines: DataFrame) -> DataFrame:
    """The change log of all arrivals, with ``old_line``, the text before the change.

    A file version is current from the day of its first arrival, unless a newer one is there, until the day
    a newer one arrives. Its lines come in on its own days and go out when it is replaced, so the work is
    split by line, whatever the length of a file or of the history. Stretches of files are laid out once, and
    all steps group within them.
    """
    dated = lines.withColumn("day", utc_day("arrived_at"))
    arrivals = dated.groupBy("path", "mtime").agg(F.min("day").alias("day"))
    so_far, in_turn = Window.partitionBy("path").orderBy("day"), Window.partitionBy("path").orderBy("day")
    current = (
        arrivals.withColumn("newest", F.max("mtime").over(so_far)).where("mtime = newest")
        .select("path", "mtime", F.lead("day").over(in_turn).alias("replaced"))
    )
    seen = of_versions(dated, current).where("replaced is null or day < replaced")
    laid_out = seen.withColumn("_stretch", F.floor(F.col("byte_pos") / C.STRETCH)).repartition("path", "_stretch")
    daily = laid_out.groupBy("path", "_stretch", "mtime", "byte_pos", "day", "replaced").agg(
        F.min("arrived_at").alias("arrived_at"), F.max(F.struct("arrived_at", F.col("line").isNotNull().alias("has_line"), "line")).alias("latest")
    )
    until = Window.partitionBy("path", "_stretch", "mtime", "byte_pos").orderBy("day")
    states = daily.select(
        "path", "_stretch", "byte_pos", "day", "replaced", "mtime",
        F.min("arrived_at").over(until).alias("arrived_at"), F.max("latest").over(until)["line"].alias("line"),
    )
    # A replaced version's line goes out on the day on which the new version's comes in, if that has one there.
    steps = states.select("path", "_stretch", "byte_pos", F.explode(F.array(
        F.struct("day", F.struct("mtime", "arrived_at", "line").alias("state")),
        F.struct(F.col("replaced").alias("day"), F.lit(None).cast("struct<mtime:timestamp,arrived_at:timestamp,line:string>").alias("state")),
    )).alias("step")).select("path", "_stretch", "byte_pos", "step.*").where("day is not null")
    by_day = steps.groupBy("path", "_stretch", "byte_pos", "day").agg(F.max("state").alias("now"))
    moved = by_day.withColumn("was", F.lag("now").over(Window.partitionBy("path", "_stretch", "byte_pos").orderBy("day")))
    return moved.select(
        F.col("day").alias("arrival_day"), "path", "byte_pos", _change(F.col("was"), F.col("now")).alias("change"),
        "now.mtime", "now.arrived_at", "now.line", F.col("was.line").alias("old_line"),
    ).where("change is not null")


def _apply_day(table: BucketTable, batch: DataFrame) -> None:
    """Merge one day's arrivals, rewriting only the buckets of their paths, and log the changes."""
    done = table.versions()
    version = done[-1] + 1 if done else 0
    touched = touched_buckets(batch)
    old = table.read(touched)
    rows = batch if old is None else old.unionByName(batch)
    table.write(snapshot_rows(rows).withColumn("bucket", bucket_of(["path"], BUCKETS)), version)
    state = F.struct("mtime", "arrived_at", "line")
    now = table.written(version).select("path", "byte_pos", state.alias("now"))
    was = (now.limit(0) if old is None else old.select("path", "byte_pos", state)).toDF("path", "byte_pos", "was")
    changes = now.join(was, ["path", "byte_pos"], "full").select(
        "path", "byte_pos", _change(F.col("was"), F.col("now")).alias("change"), "now.mtime", "now.arrived_at", "now.line"
    )
    day = batch.select(utc_day("last_arrived_at").alias("arrival_day")).first()["arrival_day"]
    log = changes.where("change is not null").withColumn("arrival_day", F.lit(day))
    log.write.mode("overwrite").parquet(f"{table.root}/changes/version={version}")
    table.commit(touched, version)


def apply_to_snapshot(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Merge arriving lines into the snapshot stored at ``target``, day by day, and return it.

    A run that stops can be repeated with the same lines: what is applied already changes nothing
    and is not logged again.
    """
    table = BucketTable(spark, target)
    rows = batch.select("path", "mtime", "byte_pos", "line", "arrived_at").withColumns(
        {"last_arrived_at": F.col("arrived_at"), "bucket": bucket_of(["path"], BUCKETS)}
    )
    for (day,) in sorted(rows.select(utc_day("arrived_at")).distinct().collect()):
        _apply_day(table, rows.where(utc_day("arrived_at") == F.lit(day)))
    return read_snapshot(spark, target)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current text of every file after the last complete day."""
    rows = BucketTable(spark, target).read()
    if rows is None:
        raise FileNotFoundError(f"no snapshot under {target}")
    return rows.select(*SNAPSHOT_COLUMNS)


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """The log of all changes that were applied to the snapshot at ``target``."""
    versions = BucketTable(spark, target).versions()
    if not versions:
        raise FileNotFoundError(f"no snapshot under {target}")
    return spark.read.parquet(*[f"{target.rstrip('/')}/changes/version={v}" for v in versions]).select(*FEED_COLUMNS)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that a day's arrivals inserted, updated or deleted in the current corpus."""
    return changes_by_day(C.corpus_lines(spark, data_dir, spread_scan=False)).select(*FEED_COLUMNS)
