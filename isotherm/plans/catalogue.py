"""Look up plans by name and load their equivalent DuckDB queries."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Plan = Callable[..., DataFrame]

AREAS = (
    "intake",
    "replay",
    "quality",
    "serving",
    "training",
    "scoring",
    "monitoring",
    "indexing",
    "streams",
)

_SHARED_SQL_DIR = Path(__file__).with_name("shared")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_area_plans(area: str) -> dict[str, Plan]:
    """Return the public functions of an area's `queries` module, in definition order."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_plans() -> dict[str, Plan]:
    return {name: plan for area in AREAS for name, plan in get_area_plans(area).items()}


def expand_sql(template: str) -> str:
    """Replace each `{{name}}` with the subquery or expression in `shared/name.sql`."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{expand_sql((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text())})",
        template,
    )


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, if any. It reads views named after the archive's tables."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return expand_sql(path.read_text()) if path.exists() else None
