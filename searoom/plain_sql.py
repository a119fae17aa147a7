"""Reference implementations of the predefined queries in plain DuckDB SQL.

The files in each package's sql/ folder are written for clarity, not for scale: they use per-vessel
windows and joins without a grid index. They document the default study, and the tests compare the
Spark jobs against them. A file may select from other files by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# The only macro in the SQL files: distance_km(lat1, lon1, lat2, lon2). Arguments must be identifiers or numbers.
_DISTANCE_CALL_PATTERN = re.compile(
    r"\bdistance_km\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_HAVERSINE_SQL = (
    r"(6371.0088 * 2 * asin(sqrt(pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2))))"
)


def names() -> set[str]:
    """Return the names of all relations that have a SQL definition."""
    return set(_load_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a relation, over views named after the data set's tables."""
    definitions = _load_definitions()
    dependencies = {}
    pending = [name]
    while pending:
        relation = pending.pop()
        dependencies[relation] = sorted(
            set(_RELATION_PATTERN.findall(definitions[relation])) & names()
        )
        pending += [
            dependency
            for dependency in dependencies[relation]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return _DISTANCE_CALL_PATTERN.sub(
        _HAVERSINE_SQL, "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    )


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
