"""Sync planning jobs over the cloud and local folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booksmith.operators import manifests
from booksmith.sources import tables

DRIVE_COLUMNS = ["file_id", "folder_id", "title", "modified_date", "trashed"]
LOCAL_COLUMNS = ["folder_id", "name", "modified"]


def _drive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "drive_files", DRIVE_COLUMNS)


def _local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "local_files", LOCAL_COLUMNS)


def parse_drive_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud modification times as UTC timestamps, flagged when unreadable."""
    return manifests.parse_drive_times(_drive(spark, tables_dir))


def match_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untrashed cloud files paired with local files of the same folder and name."""
    return manifests.match_manifests(_drive(spark, tables_dir), _local(spark, tables_dir))


def plan_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared file: upload the local copy or download the cloud copy."""
    return manifests.plan_sync(manifests.match_manifests(_drive(spark, tables_dir), _local(spark, tables_dir)))


def unmatched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files on one side only, which the sync skips."""
    return manifests.unmatched_files(_drive(spark, tables_dir), _local(spark, tables_dir))


def sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync actions per folder, for review before files move."""
    drive, local = _drive(spark, tables_dir), _local(spark, tables_dir)
    plan = manifests.plan_sync(manifests.match_manifests(drive, local))
    return manifests.sync_summary(plan, manifests.unmatched_files(drive, local), drive)
