"""DuckDB reference queries for job outputs, written over views named after the input tables.

The SQL files live next to the jobs, in `plans/sql` and `streaming/sql`. Jobs never run them: they
are simple, independent implementations used to validate jobs on data that fits on one machine.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "sql" / "shared_terms.sql"


def with_shared_ctes(query: str) -> str:
    """Build a complete SQL statement by prepending the shared CTEs to a SELECT query."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load all available reference queries, keyed by job name."""
    files = sorted(set(_PACKAGE_DIR.glob("*/sql/*.sql")) - {_SHARED_CTES_PATH})
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8")) for file in files
    }
