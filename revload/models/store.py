"""Persist trained models in the lakehouse for later scoring.

The table ``models.<name>`` holds the current model's evaluation metrics and points to its files.
It is written last, so an interrupted training run leaves the previous model active.
"""

import logging
import uuid

from pyspark.sql import DataFrame

from revload.sources.folders import Folder
from revload.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def new_model_folder(lake: Lakehouse, name: str) -> Folder:
    return lake.model(name).work / f"model-{uuid.uuid4().hex}"


def publish_model(
    lake: Lakehouse, name: str, folder: Folder, metrics_df: DataFrame
) -> None:
    """Activate the model saved in ``folder``, storing and logging its single row of metrics."""
    table = lake.model(name)
    table.overwrite(metrics_df, model=folder.name)
    log.info("%s quality: %s", table.name, table.read().first().asDict())


def current_model_folder(lake: Lakehouse, name: str) -> Folder:
    table = lake.model(name)
    return table.work / table.stored_state().notes["model"]


def retired_model_folders(lake: Lakehouse, name: str) -> list[str]:
    """List the folders of superseded and incomplete training runs for a retention job to expire."""
    table = lake.model(name)
    folders = table.work.matches("model-*")
    current_uri = current_model_folder(lake, name).uri if table.state() else None
    return [folder for folder in folders if folder != current_uri]
