"""Where tasks write files that are not tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from headway.session import new_work_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the cluster's shared one, as a URI that both Spark and Arrow's file systems read."""
    folder = new_work_dir(spark, label)
    if folder.startswith("/"):
        return f"file://{folder}"
    return re.sub(r"^file:/(?!/)", "file:///", folder)
