"""DuckDB reference queries for the jobs that produce exact results.

The queries favour readability over scalability, and the tests compare each job against its
query. A job's query is stored in ``sql/<job name>.sql`` next to the job's module. Its
``-- uses:`` line lists the shared CTEs from ``plans/sql/shared`` that it depends on, and
``$two_sided_p`` is a placeholder for the shared SQL expression of that name.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _shared(name: str) -> str:
    return files("beatledger.plans").joinpath(f"sql/shared/{name}.sql").read_text()


def _resolve_sql_dependencies(query: str) -> dict[str, str]:
    """Return the shared CTEs that a query transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            dependencies |= _resolve_sql_dependencies(_shared(name)) | {
                name: _shared(name)
            }
    return dependencies


def get_equivalent_sql(job: Callable) -> str | None:
    """Build a query that reproduces the job's default result from the input tables, if defined."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    query = sql_path.read_text().replace(
        "$two_sided_p", f"(\n{_shared('two_sided_p')})"
    )
    ctes = _resolve_sql_dependencies(query) | {"result": query}
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result"
