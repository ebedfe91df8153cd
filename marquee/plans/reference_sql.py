"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each file in ``sql/`` is one query over the feed tables registered as views under
their names. A ``-- needs:`` line lists other files the query reads as views; they are
prepended as common table expressions. Tests run these in DuckDB and compare with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Output columns of queries whose file also carries helper columns for others.
PROJECTIONS = {
    "movie_lines_clean": '"offset", movieId, title, year, genres',
    "enriched_json_import": '"offset", key_id, movieId, title, year, genres, userId, rating, "timestamp"',
}
# Files that only serve as inputs of other queries.
HELPERS = {"rating_summary"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    for line in _read(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--")).strip()


def compose(name: str) -> str:
    """The query ``name`` with every view it needs inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(name)
    if name in PROJECTIONS:
        body = f"SELECT {PROJECTIONS[name]} FROM ({body})"
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}" if not body.upper().startswith("WITH ") else f"WITH {ctes},\n{body[5:]}"


def reference_sql() -> dict[str, str]:
    """Every query's reference SQL by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    out = {n: compose(n) for n in names if n not in HELPERS}
    # Streaming jobs whose final state equals a batch query.
    out["rating_summary_stream"] = compose("rating_summary")
    out["summary_incremental_run"] = compose("rating_summary")
    out["summary_table_stream"] = compose("summary_changelog_latest")
    out["word_count_stream"] = compose("word_count")
    out["stream_top_movies"] = compose("top_movies")
    out["stream_top_genres"] = compose("top_genres")
    out["stream_active_user_feed"] = compose("active_user_feed")
    return out
