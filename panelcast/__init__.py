"""Preparing and forecasting many daily time series at once on Spark."""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED: set[str] = set()


def ship_to_executors(spark) -> None:
    """Make this package importable by the Python workers of ``spark``'s
    application (once per application): the package is zipped and added with
    ``SparkContext.addPyFile``, which Spark distributes to every executor.

    Needed when the package is not installed on the cluster's Python and the
    driver imports it from a path the workers do not have.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="panelcast-pkg-"), "panelcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
