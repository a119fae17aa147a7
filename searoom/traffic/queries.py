"""Predefined traffic queries for a dataset, using the default study config."""

from pyspark.sql import DataFrame, SparkSession

from searoom.feed.screening import AREA_RULES, screen_messages
from searoom.plans.detection import Detection
from searoom.sources.tables import read_messages
from searoom.storage.scratch import scratch_folder
from searoom.storage.store import Store
from searoom.traffic import clusters, density


def neighbor_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute traffic density for each 0.01-degree cell and its neighbourhood."""
    return density.neighbourhood_density(
        Detection.of_data_set(spark, data_dir).unstored_tracks
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the period's traffic on the 0.01-degree grid, including each cell's peak minute."""
    return density.density_grid(Detection.of_data_set(spark, data_dir).unstored_tracks)


def approx_vessels_per_cell(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct MMSIs per 0.1-degree cell, by day and overall, from sketches stored in `output`."""
    store = Store(spark, output or scratch_folder(spark, "sketches"))
    density.store_vessel_sketches(read_messages(spark, data_dir), store)
    return density.estimate_vessels(store.read(density.SKETCH_TABLE))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels connected by close approaches each day, such as fleets, convoys and multi-ship encounters."""
    return clusters.encounter_groups(Detection.of_data_set(spark, data_dir).frames)


def berth_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the area's harbours and anchorages by clustering stationary vessel positions."""
    return clusters.berths(
        screen_messages(read_messages(spark, data_dir), rules=AREA_RULES)
    )
