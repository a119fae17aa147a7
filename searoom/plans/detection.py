"""The encounter detection pipeline."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters import pairs
from searoom.encounters.evidence import join_encounter_windows
from searoom.feed.identity import get_most_frequent_value
from searoom.feed.screening import screen_messages
from searoom.operators.copies import expand_duplicates
from searoom.operators.pair_join import SkewConfig, with_side_suffix, estimate_skew
from searoom.sources.tables import read_messages
from searoom.storage.scratch import materialize
from searoom.tracks.steps import clean_tracks, store_clean_tracks


class Detection:
    """A single detection run over screened pings. Each stage is built lazily on first access.

        pings -> tracks -> frames -> minutes -> pairs -> encounters

    Tracks and encounters have many consumers, so they are materialized once to scratch tables. With
    `scope` columns, detection runs independently for each group within the same Spark jobs.
    """

    def __init__(
        self, pings: DataFrame, study: Study = DEFAULT_STUDY, scope: Sequence[str] = ()
    ) -> None:
        self.pings = pings
        self.study = study
        self.scope = scope

    @classmethod
    def of_messages(
        cls, messages: DataFrame, study: Study = DEFAULT_STUDY
    ) -> "Detection":
        """Create a detection from raw messages, applying all screening rules."""
        return cls(screen_messages(messages, study), study)

    @classmethod
    def of_data_set(
        cls, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> "Detection":
        """Create a detection from a dataset's message table."""
        return cls.of_messages(read_messages(spark, data_dir), study)

    @property
    def unstored_tracks(self) -> DataFrame:
        """Unmaterialized tracks with GPS jumps removed, for jobs that read them only once."""
        return clean_tracks(self.pings, self.study, self.scope)

    @cached_property
    def tracks(self) -> DataFrame:
        """Materialized tracks with GPS jumps removed."""
        return store_clean_tracks(self.pings, self.study, self.scope)

    @cached_property
    def _crowding(self) -> SkewConfig:
        return estimate_skew(
            pairs.with_minute(self.tracks), self.study.close_m, ["t_min", *self.scope]
        )

    @cached_property
    def frames(self) -> DataFrame:
        """All pairs of nearby pings from different vessels in the same clock minute."""
        return pairs.close_frames(
            self.tracks, self.study.close_m, self.scope, self._crowding
        )

    @cached_property
    def minutes(self) -> DataFrame:
        """One row per vessel pair and minute in close proximity."""
        return pairs.pair_minutes(self.frames, self.scope)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per vessel pair that came close, with a `qualifies` flag."""
        summary = pairs.summarise_pairs(self.minutes, self.scope)
        return summary.withColumn("qualifies", pairs.qualifies(self.study))

    @property
    def qualifying_pairs(self) -> DataFrame:
        """Pairs whose time in close proximity is within the duration limits, with both vessels under way."""
        return self.pairs.filter("qualifies")

    @cached_property
    def encounters(self) -> DataFrame:
        """The closest approach of each qualifying pair."""
        return materialize(
            self.closest_moments(materialize(self.qualifying_pairs, "pairs")),
            "encounters",
        )

    @property
    def incidents(self) -> DataFrame:
        """Encounters below the collision distance threshold."""
        return self.encounters.filter(F.col("dist_m") < self.study.collision_m)

    def closest_moments(self, selected_pairs: DataFrame) -> DataFrame:
        """Return the closest approach of each pair in a materialized subset of `pairs`."""
        return pairs.closest_moments(
            selected_pairs, self.tracks, self.study.close_m, self.scope, self._crowding
        )

    def unfold_frames(self, frames: DataFrame) -> DataFrame:
        """Expand a subset of the frames to one row per duplicate."""
        max_copies_per_ping = self.tracks.agg(F.max("copies")).first()[0] or 0
        return expand_duplicates(frames, known_bound=max_copies_per_ping**2)

    def with_names(
        self, selected_pairs: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Add name_a and name_b, which are null for vessels that never reported a name.

        `selected_pairs` should be materialized, or be a subset of the materialized pairs in `among`.
        """
        vessels = pairs.explode_by_vessel(
            selected_pairs if among is None else among
        ).select("mmsi")
        vessel_pings = self.pings.join(vessels, "mmsi", "left_semi")
        names = get_most_frequent_value(vessel_pings, "vessel_name").select(
            "mmsi", F.col("vessel_name").alias("name")
        )
        named_pairs = selected_pairs
        for side in "ab":
            named_pairs = named_pairs.join(
                with_side_suffix(names, side), f"mmsi_{side}", "left"
            )
        return named_pairs.select(*selected_pairs.columns, "name_a", "name_b")

    def tracks_around(self, encounters: DataFrame) -> DataFrame:
        """Return both vessels' clean tracks in a time window around each encounter's closest approach."""
        half_window_s = self.study.track_reach_s
        return join_encounter_windows(
            encounters, self.tracks, half_window_s, half_window_s
        )
