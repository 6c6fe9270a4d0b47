"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``sql/<query>.sql`` file is a self-contained query over the input tables
registered as views under their own names.  The tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expanded() -> dict[str, str]:
    raw = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def expand(text: str) -> str:
        for name, body in raw.items():
            marker = "{{" + name + "}}"
            if marker in text:
                text = text.replace(marker, expand(body))
        return text

    return {name: expand(text) for name, text in raw.items()}


def fragment(name: str) -> str:
    """A shared fragment (``_name.sql``) with its own includes expanded."""
    return _expanded()[name]


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text.

    A file may embed another query as a subquery by writing ``{{name}}``;
    files whose name starts with ``_`` are such shared fragments only.
    """
    return {name: text for name, text in _expanded().items() if not name.startswith("_")}
