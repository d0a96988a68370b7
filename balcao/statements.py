"""Results stated a second time, as plain DuckDB SQL over the raw exports, to test the jobs against.

Each package keeps its statements in its `sql` folder, one file per result. A statement may select
from another by that one's file name. DuckDB divides decimals as doubles, so the statements divide
whole thousandths instead and let the cast to cents round them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(text: str) -> list[str]:
    """The statements that `text` selects from, each preceded by its own inputs."""
    direct = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            used
            for name in direct
            for used in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def inline_dependencies(text: str) -> str:
    """`text` as one statement that needs only views of the raw exports."""
    inputs = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(text)
    )
    return f"WITH {inputs}\nSELECT * FROM (\n{text})" if inputs else text


def statement(name: str) -> str:
    """The self-contained statement of the result `name`."""
    return inline_dependencies(_load_statements()[name])


def get_statement_names() -> set[str]:
    """The names of all results that have a statement."""
    return set(_load_statements())
