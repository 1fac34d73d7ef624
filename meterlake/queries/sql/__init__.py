"""What the queries return, stated a second time in DuckDB SQL over the landed tables. Tests compare the two.

A file is named for what it computes. `${name}` in a file stands for the statement of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_statements(*further_folders: Path) -> dict[str, str]:
    """Every statement by name, complete and ready to run."""
    files = [
        file
        for folder in (Path(__file__).parent, *further_folders)
        for file in folder.glob("*.sql")
    ]
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def complete(name: str) -> str:
        return _INCLUDE.sub(lambda include: f"(\n{complete(include[1])})", texts[name])

    return {name: complete(name) for name in sorted(texts)}
