"""Versioned folders: a destination holds one sub-folder per write, the newest published one current.

Writing a new version never deletes the previous one, so a destination passed in by a caller is
only ever added to.  A version becomes visible when its marker file is written after the data,
so readers never see a half-written version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from encore.sources.workspace import list_dirs, path_exists, write_text

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_PREFIX = "version="


def new_version_path(root: str) -> str:
    """A new, not yet existing version folder under ``root`` that sorts after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, path: str) -> None:
    write_text(spark, f"{path}/{PUBLISHED_MARKER}", "")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder under ``root``, or None."""
    versions = [d for d in list_dirs(spark, root) if d.startswith(VERSION_PREFIX)]
    for name in reversed(versions):
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/{PUBLISHED_MARKER}"):
            return path
    return None
