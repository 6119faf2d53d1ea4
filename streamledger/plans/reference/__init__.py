"""Reference SQL (DuckDB dialect) stating what some jobs return, over the tables as views.

Each ``<name>.sql`` computes the result of the job of the same name straight from
the contract of its rules, with no attention to scale. The tests run both and
compare; these files are not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


# Streaming jobs whose final table equals a batch job's result.
SAME_AS_BATCH = {
    "stream_balance": "account_balance",
    "stream_tally": "latest_choice_tally",
    "stream_user_table": "latest_user_table",
    "stream_clean_votes": "clean_votes",
}


def stream_enrich_sql() -> str:
    """Both enrichment outputs together, as the streaming enrichment returns them."""
    sql = reference_sql()
    return (
        f"SELECT 'inner' AS output, * FROM ({sql['enrich_inner']})\n"
        f"UNION ALL\nSELECT 'left' AS output, * FROM ({sql['enrich_left']})"
    )


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, streaming twins included."""
    sql = reference_sql()
    sql.update({stream: sql[batch] for stream, batch in SAME_AS_BATCH.items()})
    sql["stream_enrich"] = stream_enrich_sql()
    return sql
