"""DuckDB SQL stating what each query returns, over the tables as named views.

These are independent statements of the expected results, used to test the
Spark jobs; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
