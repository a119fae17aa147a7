"""Counters collected through Spark's Observation API, without triggering an extra job."""

from pyspark.sql import Column, DataFrame, Observation


class Counters:
    """Named aggregates over one DataFrame, available after its first action completes."""

    def __init__(self, **counts: Column) -> None:
        self._counts = counts
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with the counters attached as observed metrics."""
        return df.observe(
            self._observation,
            *(count.alias(name) for name, count in self._counts.items())
        )

    def __getitem__(self, name: str) -> int:
        # Spark prunes subplans that turn out to be empty, in which case it reports no metrics.
        return (
            self._observation.get[name]
            if self._observation._jo.getRow().length()
            else 0
        )
