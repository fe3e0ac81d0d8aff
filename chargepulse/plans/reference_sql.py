"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``sql/<job>.sql`` file is one job's result over the input tables
registered as views under their names.  Jobs over order facts read the
views of ``sql/facts_prelude.sql``, which restates the validation rules
independently of the Spark code.  The test suite compares jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "facts_prelude"
SOURCES = ("log_source", "topic_and_log_source")


SOURCE_MARK = "-- source: "


def compose(body: str, sql_dir: Path = SQL_DIR) -> str:
    """The shared views followed by ``body``.

    A body starting with ``-- source: <name>`` reads its messages from the
    relation in ``<name>.sql`` (e.g. landed log lines) instead of the capture.
    """
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith(SOURCE_MARK):
        source = (SQL_DIR / f"{first[len(SOURCE_MARK):].strip()}.sql").read_text().strip()
        head, _, rest = prelude.partition("/*source*/")
        _, _, tail = rest.partition("/*end source*/")
        prelude = f"{head}{source}{tail}"
    return f"{prelude}\n{body}"


def reference_sql(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Complete DuckDB SQL for job ``name``: the shared views followed by its query."""
    return compose((sql_dir / f"{name}.sql").read_text())


def reference_names(sql_dir: Path = SQL_DIR) -> list[str]:
    """Jobs that have reference SQL in ``sql_dir``."""
    return sorted(p.stem for p in sql_dir.glob("*.sql") if p.stem not in (PRELUDE, *SOURCES))
