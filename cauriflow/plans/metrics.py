"""Job metrics stored alongside the output, for monitoring and downstream steps."""

import json
import logging

from pyspark.sql import SparkSession

from cauriflow.sources.files import read_text, write_text

logger = logging.getLogger(__name__)

# Spark's readers skip files whose name starts with an underscore.
_FILE_NAME = "_metrics.json"


def record_metrics(
    spark: SparkSession, output_dir: str, metrics: dict[str, int]
) -> None:
    logger.info("%s: %s", output_dir, metrics)
    write_text(spark, f"{output_dir}/{_FILE_NAME}", json.dumps(metrics, indent=2))


def read_metrics(spark: SparkSession, output_dir: str) -> dict[str, int]:
    return json.loads(read_text(spark, f"{output_dir}/{_FILE_NAME}"))
