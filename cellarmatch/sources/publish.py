"""Publish results so that readers never see half of one, and a failed run changes nothing.

A published folder holds each result in a part of its own, under ``parts``, and an empty
file of the same name in ``committed`` once the part is complete and checked. Readers
look at committed parts only:

* a result that replaces the one before is read with ``current``, the latest part;
* results that add up, such as one part a day, are read with ``committed``.

A part that was never committed is as good as absent. Earlier versions stay on disk for
readers that still use them; remove old ones with the tools of your store. One run at a
time may publish to a folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from cellarmatch.session import delete_tree, is_folder


def committed(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each committed part by name, in name order."""
    markers = os.path.join(path, "committed")
    if not is_folder(spark, markers):
        return {}
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(markers)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in store.listStatus(target))
    return {name.split("~")[0]: os.path.join(path, "parts", name) for name in names}


def commit(spark: SparkSession, path: str, name: str, write: Callable[[str], None],
           check: Callable[[str], None] | None = None) -> str:
    """Add the part ``name``: ``write`` gets its folder, then ``check`` may read it back
    and raise. An error in either removes the part and is passed on."""
    part = f"{name}~{uuid.uuid4().hex}"
    folder = os.path.join(path, "parts", part)
    try:
        write(folder)
        if check:
            check(folder)
    except Exception:
        delete_tree(spark, folder)
        raise
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "committed", part))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return folder


def publish(spark: SparkSession, path: str, write: Callable[[str], None],
            check: Callable[[str], None] | None = None) -> str:
    """Write the next version of ``path`` and return its folder."""
    last = max(committed(spark, path), default="0")
    return commit(spark, path, f"{int(last) + 1:012d}", write, check)


def current(spark: SparkSession, path: str) -> str:
    """The folder of the latest version."""
    versions = committed(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing is published in {path}")
    return versions[max(versions)]
