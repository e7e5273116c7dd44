"""Publish model evaluation metrics computed on held-out data."""

import logging

from pyspark.sql import DataFrame

from ratebook.schemas.table import Table
from ratebook.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


def publish_score(table_name: str, metrics: DataFrame, output_dir: str | None) -> None:
    """Write a model's single row of error metrics to a table and log it."""
    table = Table(table_name, dict(metrics.dtypes))
    stored = Warehouse(metrics.sparkSession, output_dir).replace(table, metrics)
    _log.info("%s: %s", table_name, stored.first().asDict())
