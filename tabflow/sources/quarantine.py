"""Quarantine invalid input so that a job can continue and the records can be inspected later."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabflow.sources.formats import write_json
from tabflow.sources.replacement import QUARANTINE_DIR, get_published_path

logger = logging.getLogger(__name__)


def get_quarantine_path(output: str, name: str) -> str:
    """Return the path of the quarantine table ``name`` under a job's output folder."""
    return f"{output}/{QUARANTINE_DIR}/{name}.json"


def quarantine(problems: DataFrame, output: str, name: str) -> int:
    """Write ``problems`` to ``quarantine/<name>.json`` under ``output`` and return the row count."""
    path = get_quarantine_path(output, name)
    observation = Observation()
    write_json(problems.observe(observation, F.count("*").alias("count")), path)
    count = observation.get["count"]
    if count:
        logger.warning("Set aside %d %s in %s", count, name, get_published_path(path))
    return count
