"""DuckDB SQL for the queries with exact results. The statements read from views named after the tables."""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
