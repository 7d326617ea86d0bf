"""DuckDB reference SQL for the deterministic jobs, used to test them.

Each ``sql/<name>.sql`` file is a query over the input tables (registered as views under
their names) and the shared building blocks ``unified``, ``feature_long``, ``cleaned`` and
``checked``, which are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BLOCKS = (("unified", "unified_rows"), ("feature_long", "feature_long"),
          ("cleaned", "cleaned_rows"), ("checked", "checked_requests"))
BLOCK_FILES = {f for _, f in BLOCKS}


def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def query(name: str) -> str:
    """The full SQL of one query, with only the building blocks it uses."""
    body = _text(name)
    wanted = []
    text = body
    for cte, file in reversed(BLOCKS):
        if cte in text or any(cte in _text(f) for c, f in wanted):
            wanted.insert(0, (cte, file))
            text += _text(file)
    ctes = [f"{cte} AS (\n{_text(file)}\n)" for cte, file in BLOCKS if (cte, file) in wanted]
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def all_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BLOCK_FILES)
    return {n: query(n) for n in names}
