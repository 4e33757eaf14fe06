"""Reference SQL shipped beside the plans, read by name.

``<name>.sql`` states what the job ``<name>`` returns. It goes on from the tables in
``shared_tables.sql``, which all statements have in common."""

from __future__ import annotations

from importlib import resources

SHARED = "shared_tables"


def _text(name: str) -> str:
    return resources.files("voucherlens.plans").joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The whole statement that the job ``name`` is compared with."""
    return _text(SHARED) + _text(name)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("voucherlens.plans").iterdir()
                  if p.name.endswith(".sql") and p.name != f"{SHARED}.sql")
