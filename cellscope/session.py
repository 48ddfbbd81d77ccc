"""Session helpers: making the package importable on executors.

Vectorised UDFs, grouped pandas functions and broadcast model arrays refer to this
package by module name, so Python workers must be able to import it. When the package
is not installed on the cluster, ``ensure_importable`` zips it once per application
and ships it with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ensure_importable(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = _package_dir()
    root = os.path.dirname(pkg)
    name = os.path.basename(pkg)
    # The archive is a build artefact of the driver process, handed to Spark's file server.
    out = os.path.join(tempfile.mkdtemp(prefix="cellscope-pkg-"), f"{name}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(app)
