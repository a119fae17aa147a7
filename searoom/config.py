"""Study configuration: area, date range and encounter detection thresholds."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from searoom.functions.geo import EARTH_RADIUS_KM, KM_PER_NM

# Cell sizes of the two traffic grids, in degrees.
FINE_CELL_DEG = 0.01
COARSE_CELL_DEG = 0.1

# Placeholder shown in reports when a vessel never sent its name or type.
UNKNOWN = "UNKNOWN"

# AIS sentinel value for unavailable speed over ground.
SOG_NOT_AVAILABLE = 102.3


@dataclass(frozen=True)
class Area:
    """A circular study area with a bounding box for data skipping via file statistics."""

    centre_lat: float
    centre_lon: float
    radius_km: float
    lat_range: tuple[float, float]
    lon_range: tuple[float, float]

    @classmethod
    def around(cls, lat: float, lon: float, radius_nm: float) -> "Area":
        """Build an area with its minimal bounding box, using all longitudes if it reaches a pole or the date line."""
        radius_km = radius_nm * KM_PER_NM
        angular_radius = radius_km / EARTH_RADIUS_KM
        south = lat - math.degrees(angular_radius)
        north = lat + math.degrees(angular_radius)
        lon_range = (-180.0, 180.0)
        if -90 < south and north < 90:
            half_width = math.degrees(
                math.asin(math.sin(angular_radius) / math.cos(math.radians(lat)))
            )
            if abs(lon) + half_width < 180:
                lon_range = (lon - half_width, lon + half_width)
        return cls(
            lat, lon, radius_km, (max(south, -90.0), min(north, 90.0)), lon_range
        )


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from `first` to `last`. An omitted end is unbounded."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> "DayRange":
        """Create a range covering a single day."""
        return cls(day, day)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def days(self) -> list[date]:
        """Return every day in the range, in order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class Study:
    """Detection thresholds. The defaults cover the sea off Bornholm in December 2021."""

    area: Area = Area(
        55.225, 14.245, 92.6, lat_range=(54.0, 56.5), lon_range=(12.5, 16.0)
    )
    period: DayRange = DayRange(date(2021, 12, 1), date(2021, 12, 31))

    # MMSI ranges assigned to ships and to search-and-rescue aircraft.
    ship_mmsi: tuple[int, int] = (200_000_000, 799_999_999)
    aircraft_mmsi: tuple[int, int] = (111_000_000, 111_999_999)

    # Transponder classes of commercial ships, and the statuses and speed threshold for stationary vessels.
    mobile_types: tuple[str, ...] = ("Class A",)
    stationary_statuses: tuple[str, ...] = ("Moored", "At anchor", "Aground")
    min_sog: float = 0.5

    # Keywords that identify service craft, which routinely come alongside other ships. Matched
    # against the lower-cased type and the upper-cased name.
    service_type_words: tuple[str, ...] = (
        "pilot",
        "tug",
        "search and rescue",
        "dredg",
        "tender",
        "anti-pollution",
        "law enforcement",
    )
    service_name_words: tuple[str, ...] = ("PILOT", "TUG", "RESCUE", "KBV ", "SAR ")

    # An implied speed above this between two pings is treated as a GPS jump.
    max_knots: float = 60.0

    # Vessels less than close_m apart are close. An encounter also requires a duration within the
    # limits below and both vessels under way. A distance under collision_m is a possible collision.
    close_m: float = 500.0
    min_close_minutes: int = 2
    max_close_minutes: float = 30
    min_mean_knots: float = 2.0
    collision_m: float = 100.0

    # Seconds of track to include before and after the closest approach.
    track_reach_s: int = 600


DEFAULT_STUDY = Study()
