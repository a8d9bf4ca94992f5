"""Timestamped JSON reports. They describe tables and columns, so they stay small at any data volume."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillhouse import filesystem

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, folder: str, title: str, body: Mapping[str, object]
) -> str:
    """Write `<title>_<UTC time>.json` to `folder`, keeping earlier reports, and return its path."""
    now = datetime.now(UTC)
    path = f"{folder.rstrip('/')}/{title}_{now:%Y%m%d_%H%M%S_%f}.json"
    report = {"generated_at": now.isoformat(), **body}
    filesystem.create_file(spark, path, json.dumps(report, indent=2, default=str))
    log.info("wrote %s", path)
    return path
