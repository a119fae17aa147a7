"""Distances and bearings on a spherical Earth. Positions are latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName, as_column

# Mean Earth radius, the length of a nautical mile and the length of a degree of latitude.
EARTH_RADIUS_KM = 6371.0088
KM_PER_NM = 1.852
METRES_PER_NM = 1852.0
METRES_PER_DEGREE = 111195.08

Degrees = ColumnOrName | float


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether the coordinates are in range, which excludes the "not available" sentinels 91 and 181."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_km(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the great-circle (haversine) distance in kilometres, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(
        _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * EARTH_RADIUS_KM)


def distance_m(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the great-circle distance in metres."""
    return distance_km(lat1, lon1, lat2, lon2) * 1000.0


def bearing(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the initial great-circle bearing from the first position to the second, in [-180, 180]."""
    lat1_rad = F.radians(as_column(lat1))
    lat2_rad = F.radians(as_column(lat2))
    delta_lon = F.radians(as_column(lon2) - as_column(lon1))
    east = F.sin(delta_lon) * F.cos(lat2_rad)
    north = F.cos(lat1_rad) * F.sin(lat2_rad) - F.sin(lat1_rad) * F.cos(
        lat2_rad
    ) * F.cos(delta_lon)
    return F.degrees(F.atan2(east, north))


def wrap_degrees(angle: Column) -> Column:
    """Normalise an angle or longitude to [-180, 180]. Values already in range are preserved exactly."""
    return angle - F.rint(angle / 360) * 360


def angle_between(course1: ColumnOrName, course2: ColumnOrName) -> Column:
    """Return the smaller angle between two courses, in [0, 180]."""
    return F.abs(wrap_degrees(as_column(course1) - as_column(course2)))


def mid_latitude(lat1: ColumnOrName, lat2: ColumnOrName) -> Column:
    """Return the mean of two latitudes."""
    return (as_column(lat1) + as_column(lat2)) / 2


def mid_longitude(lon1: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Return the midpoint of two longitudes along the shorter arc, handling antimeridian crossings."""
    lon1, lon2 = as_column(lon1), as_column(lon2)
    mean = (lon1 + lon2) / 2
    return (
        F.when(F.abs(lon1 - lon2) <= 180, mean)
        .when(mean < 0, mean + 180)
        .otherwise(mean - 180)
    )


def to_ecef(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred, Earth-fixed (ECEF) x, y and z coordinates in metres.

    A chord is never longer than its arc, so the difference on each axis is bounded by the
    great-circle distance. This also holds at the poles and across the antimeridian.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    radius_m = EARTH_RADIUS_KM * 1000.0
    axis_distance_m = F.cos(lat) * radius_m
    return (
        axis_distance_m * F.cos(lon),
        axis_distance_m * F.sin(lon),
        F.sin(lat) * radius_m,
    )


def metres_per_degree_east(lat: ColumnOrName) -> Column:
    """Return the length in metres of a degree of longitude at the given latitude."""
    return F.cos(F.radians(lat)) * METRES_PER_DEGREE


def plane_offset(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> tuple[Column, Column]:
    """Return the equirectangular (east, north) offset in metres from the first position to a nearby second."""
    delta_lon = wrap_degrees(as_column(lon2) - as_column(lon1))
    east = delta_lon * metres_per_degree_east(mid_latitude(lat1, lat2))
    return east, (as_column(lat2) - as_column(lat1)) * METRES_PER_DEGREE


def grid_cells(
    cell_size_deg: float, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Return the lat_cell and lon_cell index columns for a grid with the given cell size in degrees."""
    return {
        "lat_cell": F.floor(as_column(lat) / cell_size_deg).cast("int"),
        "lon_cell": F.floor(as_column(lon) / cell_size_deg).cast("int"),
    }


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2.0)
