"""GeoJSON export of encounters for GIS tools and web maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.encounters.pairs import PAIR_KEY, explode_by_vessel, value_for_side
from searoom.functions.clock import format_utc
from searoom.functions.columns import literal_rows
from searoom.storage.folders import Folder
from searoom.storage.named_files import write_lines
from searoom.tracks.extracts import polyline

# Feature colours for the two vessels and the incident.
COLOUR_A = "blue"
COLOUR_B = "red"
INCIDENT_COLOUR = "black"

_FEATURE_COLUMNS = ("feature", "colour", "label", "points", "lat", "lon", "geojson")


def build_map_features(encounters: DataFrame, encounter_tracks: DataFrame) -> DataFrame:
    """Build seven features per encounter: each vessel's track, start and end, and the incident.

    `encounters` must include the vessel name columns.
    """
    label = F.format_string(
        "Collision @ %s (%.0f m)", format_utc("moment_ts"), "dist_m"
    )
    incident = _build_point_feature(
        F.lit("incident"),
        F.lit(INCIDENT_COLOUR),
        label,
        F.col("mid_lat"),
        F.col("mid_lon"),
    )
    incident_features = encounters.select(
        *PAIR_KEY, literal_rows(_FEATURE_COLUMNS, [incident])
    )
    return _build_vessel_features(encounters, encounter_tracks).unionByName(
        incident_features
    )


def write_maps(
    features: DataFrame, folder: Folder, file_name: Column | None = None
) -> None:
    """Write one FeatureCollection per file name, by default encounter_<mmsi_a>_<mmsi_b>.geojson."""
    features_json = F.array_join(F.sort_array(F.collect_list("geojson")), ",\n")
    collection = F.format_string(
        '{"type":"FeatureCollection","features":[\n%s\n]}', features_json
    )
    file_name = (
        F.format_string("encounter_%d_%d.geojson", *PAIR_KEY)
        if file_name is None
        else file_name
    )
    write_lines(
        features.groupBy(file_name.alias("file_name")).agg(
            collection.alias("line_text")
        ),
        [],
        folder,
    )


def _build_vessel_features(
    encounters: DataFrame, encounter_tracks: DataFrame
) -> DataFrame:
    position = F.struct("ts", "lat", "lon")
    track_lines = encounter_tracks.groupBy(*PAIR_KEY, "side").agg(
        F.sum("copies").alias("points"),
        F.min(position).alias("start"),
        F.max(position).alias("end"),
        polyline(["lon", "lat"]).alias("line"),
    )
    name = F.coalesce(
        value_for_side("a", "name_a"),
        value_for_side("b", "name_b"),
        F.col("mmsi").cast("string"),
    )
    vessels = explode_by_vessel(encounters).select(
        *PAIR_KEY,
        "side",
        F.format_string("%s (MMSI %d)", name, "mmsi").alias("label"),
        F.when(F.col("side") == "a", COLOUR_A).otherwise(COLOUR_B).alias("colour"),
    )

    colour = F.col("colour")
    label = F.col("label")
    line = F.col("line")
    # A GeoJSON LineString requires at least two points, so duplicate a single point.
    coordinates = F.when(F.size(line) == 1, F.concat(line, line)).otherwise(line)
    null_coord = F.lit(None).cast("double")
    geojson = _to_geojson("LineString", coordinates, colour, label)
    features = [
        (
            _vessel_feature_name("track"),
            colour,
            label,
            F.col("points"),
            null_coord,
            null_coord,
            geojson,
        )
    ]
    for end in ("start", "end"):
        end_label = F.concat(label, F.lit(f" — {end}"))
        features.append(
            _build_point_feature(
                _vessel_feature_name(end),
                colour,
                end_label,
                F.col(end).lat,
                F.col(end).lon,
            )
        )
    return track_lines.join(vessels, [*PAIR_KEY, "side"]).select(
        *PAIR_KEY, literal_rows(_FEATURE_COLUMNS, features)
    )


def _vessel_feature_name(prefix: str) -> Column:
    return F.concat(F.lit(f"{prefix}_"), "side")


def _build_point_feature(
    feature_name: Column, colour: Column, label: Column, lat: Column, lon: Column
) -> tuple:
    geojson = _to_geojson("Point", F.array(lon, lat), colour, label)
    return feature_name, colour, label, F.lit(1).cast("long"), lat, lon, geojson


def _to_geojson(
    geometry_type: str, coordinates: Column, colour: Column, label: Column
) -> Column:
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(
                F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
            ).alias("geometry"),
            F.struct(label.alias("label"), colour.alias("colour")).alias("properties"),
        )
    )
