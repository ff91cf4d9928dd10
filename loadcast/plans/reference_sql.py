"""Reference SQL of the jobs, written for DuckDB over the landed tables as views.

Each ``sql/<job>.sql`` states what the job of that name returns; the shared
pieces (``_<part>.sql``) are spliced in where ``{part}`` appears. Tests run
these over small tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Placeholder -> shared SQL file.
PARTS = {
    "clean": "_clean_demand",
    "series": "_series_rows",
    "naive": "_naive",
    "lag_split": "_lag_split",
    "current_demand": "_current_demand",
    "readings": "_readings",
    "past_features": "_past_features",
    "operational": "clean_operational_demand",
    "decode_weather": "_decode_weather",
    "decode_operational": "_decode_operational",
    "decode_demand_pages": "decode_demand_pages",
    "decode_carbon": "decode_carbon",
    "typed_pages": "stream_ingest_responses",
    "training_table": "build_training_table",
}


@cache
def reference_sql(name: str) -> str:
    """The SQL of one job with every shared piece expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for key, part in PARTS.items():
        token = "{" + key + "}"
        if token in text:
            text = text.replace(token, reference_sql(part))
    return text.strip().rstrip(";")


def reference_queries() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
