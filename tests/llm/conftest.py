"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from searoom.session import overridden


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables get the same query plans as large ones."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
