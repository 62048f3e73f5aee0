"""Versioned storage for fitted models and their evaluation metrics."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from topictables.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


class ModelVersion:
    """A new timestamped directory under `location` for one training run. Earlier versions are left unchanged."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._files = HadoopFileSystem(spark, location)
        self._folder = f"{location}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        self.model_path = f"{self._folder}/model"

    def report(self, **metrics: float | None) -> None:
        """Log the metrics and save them alongside the model as `report.json`."""
        log.info("model %s: %s", self.model_path, metrics)
        self._files.create_text(f"{self._folder}/report.json", json.dumps(metrics))
