"""Read and write the evaluation metrics saved with a model."""

import json
import logging

from searoom.storage.folders import Folder

logger = logging.getLogger(__name__)

_METRICS_FILE = "quality.json"


def report_metrics(folder: Folder, metrics: dict) -> None:
    """Log a model's metrics on held-out data and save them in the model folder."""
    logger.info("Quality of the model: %s", metrics)
    folder.create_text(_METRICS_FILE, json.dumps(metrics, indent=2) + "\n")


def read_metrics(folder: Folder) -> dict:
    """Read the metrics saved with a model."""
    return json.loads(folder.read_text(_METRICS_FILE))
