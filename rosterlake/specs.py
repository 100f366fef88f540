"""Reference SQL specs for validating query results on a second engine.

Each package keeps its specs in ``sql/``, in DuckDB's dialect, over views named after the input
tables. They use exact decimals and favour clarity over performance. A spec declares dependencies
in a ``-- uses:`` comment, where ``name as table`` substitutes a spec for an input table. Within a
spec, ``{name}`` inlines another spec as a subquery.
"""

import re
from pathlib import Path


def list_specs() -> list[str]:
    """Return the sorted names of all specs."""
    return sorted(_find_spec_paths())


def load_spec(name: str) -> str:
    """Load a spec by name, with its dependencies expanded."""
    return expand_dependencies(_find_spec_paths()[name].read_text(encoding="utf-8"))


def expand_dependencies(statement: str) -> str:
    """Inline ``{name}`` references, and prepend direct and transitive dependencies as CTEs."""
    paths, ctes = _find_spec_paths(), {}
    inlined = re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_spec(match[1])})", statement
    )

    def collect_dependencies(sql: str) -> None:
        dependencies = ",".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        for source, alias in re.findall(r"(\w+)(?: as (\w+))?", dependencies):
            name = alias or source
            if name not in ctes:
                dependency_sql = paths[source].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS MATERIALIZED (\n{dependency_sql})"

    collect_dependencies(statement)
    if not ctes:
        return inlined
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{inlined})"


def _find_spec_paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
