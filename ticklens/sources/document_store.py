"""Score documents in versions: every merge adds one, and readers see all of it or nothing.

A version is a small table, ``versions/number=N``, that lists the folders its documents lie in, one for each
collection and hour, and the batches merged so far with the folders of what they changed. Merging
writes only the folders whose documents change and lists the others again. Spark marks the table when all
its files are in place, and readers take the highest marked number, so a version appears in one step. Nothing
is overwritten or removed: earlier versions stay readable, and a merge that failed halfway is repeated under
the same number, in new folders.

One job at a time may merge into a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.operators.documents import IDENTITY, upsert_documents
from ticklens.sources.sinks import epoch_hour, exists

FOLDERS = "collection string, hour long, batch string, version long, folder string"
DOCUMENTS = "collection string, symbol string, timestamp timestamp, window string, zscore_price double"
LOADED = "log_time timestamp, msg_offset long, pos int"
#: What a merge did: the score that each added or changed document had before and has now.
CHANGES = "collection string, symbol string, timestamp timestamp, window string, change string, old_score double, new_score double"


def latest_version(spark: SparkSession, store: str) -> int:
    """The number of the newest whole version, 0 for an empty store."""
    number = 0
    while exists(spark, f"{store}/versions/number={number + 1}/_SUCCESS"):
        number += 1
    return number


def _folders(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.schema(FOLDERS).parquet(f"{store}/versions/number={version}") if version else spark.createDataFrame([], FOLDERS)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(*folders) if folders else spark.createDataFrame([], DOCUMENTS)


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The documents as of a version, by default the newest; each identity has one."""
    listed = _folders(spark, store, latest_version(spark, store) if version is None else version)
    return _read(spark, [row.folder for row in listed.where("batch is null").select("folder").collect()])


def read_changes(spark: SparkSession, store: str, version: int) -> DataFrame:
    """What a version added or changed."""
    row = _folders(spark, store, version).where(F.col("version") == version).first()
    return spark.read.schema(CHANGES).parquet(row.folder)


def start(spark: SparkSession, store: str, stored: DataFrame) -> None:
    """Take documents from elsewhere as the first version, one for each identity: that with the least id."""
    if not latest_version(spark, store):
        _commit(spark, store, upsert_documents(stored, _loads(spark)), "start")


def _loads(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], f"{DOCUMENTS}, {LOADED}")


def merge(spark: SparkSession, store: str, loaded: DataFrame, batch: str) -> bool:
    """Merge loaded documents into the newest version, the latest load of each identity winning.

    ``batch`` names the load. One that was merged before changes nothing, and the answer is False.
    """
    listed = _folders(spark, store, latest_version(spark, store))
    if listed.where(F.col("batch") == batch).head(1):
        return False
    _commit(spark, store, upsert_documents(spark.createDataFrame([], f"{DOCUMENTS}, doc_id string"), loaded), batch)
    return True


def _commit(spark: SparkSession, store: str, new: DataFrame, batch: str) -> None:
    """Write the collections and hours that ``new`` reaches, with its documents in place of their own, as the next version."""
    version, mark = latest_version(spark, store), uuid.uuid4().hex[:12]
    listed = _folders(spark, store, version)
    new = new.select(*IDENTITY, F.col("zscore_price").alias("new_score"), epoch_hour("timestamp").alias("hour")).persist()
    reached = new.select("collection", "hour").distinct()
    touched = listed.join(reached, ["collection", "hour"], "left_semi")
    old = _read(spark, [row.folder for row in touched.select("folder").collect()]).withColumnRenamed("zscore_price", "old_score")
    both = old.withColumn("held", F.lit(True)).join(new.drop("hour").withColumn("given", F.lit(True)), list(IDENTITY), "full_outer").persist()
    score = F.when(F.col("given"), F.col("new_score")).otherwise(F.col("old_score")).alias("zscore_price")
    data, changed = f"{store}/documents/{mark}", f"{store}/changes/{mark}"
    placed = both.select(*IDENTITY, score, F.col("collection").alias("in"), epoch_hour("timestamp").alias("hour"))
    placed.repartition("in", "hour").write.partitionBy("in", "hour").parquet(data)
    change = F.when(F.col("held").isNull(), "added").when(~F.col("old_score").eqNullSafe(F.col("new_score")), "changed")
    changes = both.where("given").select(*IDENTITY, change.alias("change"), "old_score", "new_score").where("change is not null")
    changes.write.parquet(changed)
    folder = F.concat(F.lit(f"{data}/in="), F.col("collection"), F.lit("/hour="), F.col("hour").cast("string")).alias("folder")
    kept = listed.join(reached, ["collection", "hour"], "left_anti")
    own = spark.createDataFrame([(None, None, batch, version + 1, changed)], FOLDERS)
    entries = kept.unionByName(reached.select("collection", "hour", folder), allowMissingColumns=True).unionByName(own)
    entries.coalesce(1).write.mode("append").parquet(f"{store}/versions/number={version + 1}")
    both.unpersist()
    new.unpersist()
