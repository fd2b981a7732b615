"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

Each file is named for the result that it computes and reads the raw tables as views. A first line of the form
``-- uses: a, b`` names other files whose results it reads.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definitions(*more_folders: Path) -> dict[str, str]:
    """A self-contained statement for each SQL file in this folder and in ``more_folders``, by name."""
    folders = (Path(__file__).parent, *more_folders)
    bodies = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.glob("*.sql")
    }

    def uses(name: str) -> dict[str, list[str]]:
        first_line = bodies[name].partition("\n")[0]
        direct = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return {name: direct} | {
            step: needs for used in direct for step, needs in uses(used).items()
        }

    def statement(name: str) -> str:
        steps = ",\n".join(
            f"{step} AS (\n{bodies[step]})"
            for step in TopologicalSorter(uses(name)).static_order()
        )
        return f"WITH {steps}\nSELECT * FROM {name}"

    return {name: statement(name) for name in sorted(bodies)}
