"""DuckDB SQL stating what some jobs return, over the stored tables
registered as views under their own names.  Tests compare the jobs with
these statements."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
