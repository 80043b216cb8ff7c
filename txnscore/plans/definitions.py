"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each ``.sql`` file is stored next to its query under the same name. The SQL favours clarity over
performance, so that it serves as an independent specification. ``{{name}}`` includes another file.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """Name-based lookup of the ``.sql`` files in the library and any extra directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = Path(__file__).parents[1], *extra_dirs
        self._files = {
            file.stem: file for root in search_dirs for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{self[match[1]]}", sql)
