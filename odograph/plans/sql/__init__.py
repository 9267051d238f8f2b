"""Reference implementations of the plans in DuckDB SQL.

The queries deliberately ignore scalability: they use the most direct window, join or recursion so
that tests can check each plan against an independent definition. Each ``<plan>.sql`` is stored next
to its plan, expects the fleet tables as views, and may use the CTEs in ``shared``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from odograph.plans import catalog

# In dependency order: each CTE may reference earlier ones.
_SHARED_CTES = (
    "archived",
    "usable",
    "timed",
    "points",
    "timed_points",
    "legs",
    "delivery_legs",
    "topic_json",
    "decoded",
    "live",
    "live_timed",
    "live_plausible",
    "feed_json",
    "feed",
    "feed_buffer",
)


def _file(plan_name: str) -> Traversable:
    return files(catalog()[plan_name].__module__) / f"{plan_name}.sql"


def has_statement(plan_name: str) -> bool:
    return _file(plan_name).is_file()


def build_statement(plan_name: str) -> str:
    """Build the complete SQL statement for a plan. Its timestamps are timezone-naive UTC."""
    return with_shared_ctes(_file(plan_name).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            cte_sql = (
                files(__name__)
                .joinpath("shared", f"{name}.sql")
                .read_text(encoding="utf-8")
            )
            ctes.insert(0, f"{name} AS (\n{cte_sql})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
