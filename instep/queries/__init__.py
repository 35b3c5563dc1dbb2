"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

They configure the library's jobs for the standard tables with fixed run metadata, so their results
are reproducible. Any output is written to a new directory under ``spark.checkpoint.dir``.

The files in ``sql/`` are reference implementations in plain DuckDB SQL and are not meant to
scale. The tests compare each query's result with that of its reference SQL.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__name__) / "sql"
_DEFINITIONS = "definitions"


def list_sql_names() -> set[str]:
    """Return the names of the reference SQL statements."""
    return {file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir()} - {
        _DEFINITIONS
    }


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and prepend the shared definitions."""
    definitions, statement = (
        (_SQL_FOLDER / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in (_DEFINITIONS, name)
    )
    return f"{definitions}\nSELECT * FROM (\n{statement})"
