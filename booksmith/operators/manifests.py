"""Sync decisions between a cloud folder listing and a local folder listing.

No file is moved: the result is a plan that a transfer tool can carry out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booksmith.functions.times import parse_modified_time
from booksmith.settings import SyncSettings

DEFAULT_SYNC = SyncSettings()


def parse_drive_times(drive: DataFrame) -> DataFrame:
    remote = parse_modified_time(F.col("modified_date"))
    return drive.select("file_id", "modified_date", remote.alias("remote_modified"),
                        remote.isNotNull().alias("readable"))


def match_manifests(drive: DataFrame, local: DataFrame) -> DataFrame:
    """Untrashed cloud files paired with local files of the same folder and exact name."""
    remote = drive.where(~F.col("trashed")).select(
        "file_id", "folder_id", F.col("title").alias("name"),
        parse_modified_time(F.col("modified_date")).alias("remote_modified"))
    files = local.select("folder_id", "name", F.col("modified").alias("local_modified"))
    return remote.join(files, ["folder_id", "name"], "inner") \
        .select("file_id", "folder_id", "name", "remote_modified", "local_modified")


def plan_sync(pairs: DataFrame, settings: SyncSettings = DEFAULT_SYNC) -> DataFrame:
    """Upload pinned names and strictly newer local copies; download everything else."""
    action = (F.when(F.col("name").isin(*settings.pinned_names), F.lit("upload"))
              .when(F.col("local_modified") > F.col("remote_modified"), F.lit("upload"))
              .otherwise(F.lit("download")))
    return pairs.withColumn("action", action)


def unmatched_files(drive: DataFrame, local: DataFrame) -> DataFrame:
    """Files on one side only, per folder and exact name, with how many files are behind each."""
    remote = drive.where(~F.col("trashed")).select("folder_id", F.col("title").alias("name"))
    files = local.select("folder_id", "name")
    cloud_only = remote.join(files, ["folder_id", "name"], "left_anti") \
        .groupBy("folder_id", "name").agg(F.count(F.lit(1)).alias("n_files")) \
        .withColumn("side", F.lit("cloud_only"))
    local_only = files.join(remote, ["folder_id", "name"], "left_anti") \
        .groupBy("folder_id", "name").agg(F.count(F.lit(1)).alias("n_files")) \
        .withColumn("side", F.lit("local_only"))
    return cloud_only.unionByName(local_only).select("folder_id", "name", "side", "n_files")


def sync_summary(plan: DataFrame, unmatched: DataFrame, drive: DataFrame) -> DataFrame:
    """Per folder: uploads, downloads, skipped one-sided files and trashed cloud files."""
    actions = plan.groupBy("folder_id").agg(
        F.sum((F.col("action") == "upload").cast("long")).alias("n_upload"),
        F.sum((F.col("action") == "download").cast("long")).alias("n_download"))
    skipped = unmatched.groupBy("folder_id").agg(F.count(F.lit(1)).alias("n_skipped"))
    trashed = drive.groupBy("folder_id").agg(F.sum(F.col("trashed").cast("long")).alias("n_trashed"))
    folders = actions.select("folder_id").unionByName(skipped.select("folder_id")).distinct()
    out = folders.join(actions, "folder_id", "left").join(skipped, "folder_id", "left") \
        .join(trashed, "folder_id", "left")
    return out.select("folder_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("n_upload", "n_download", "n_skipped", "n_trashed")])
