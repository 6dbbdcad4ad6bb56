"""DuckDB statements that state what some jobs return, for comparison tests.

Each statement reads the landed tables as relations under their own names.
Statements that build on another one name it as a relation; ``statement``
puts the pieces they need in front as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from tracklens.plans.history_sql import STATEMENTS as HISTORY
from tracklens.plans.more_sql import DERIVED, STATEMENTS as MORE

HERE = Path(__file__).parent

# Relations a statement may read, and the file that defines each.
PIECES = {
    "snapshot_rows": "snapshot_rows.sql",
    "feature_catalog": "feature_catalog.sql",
    "observations": "observations.sql",
    "snapshots": "snapshots.sql",
    "lookup_records": "lookup_records.sql",
    "text_lines": "text_lines.sql",
    "archived_observations": "archived_observations.sql",
    "counted_observations": "counted_observations.sql",
    "counted_measures": "counted_measures.sql",
    "listings": "listings.sql",
    "stays": "stays.sql",
}

# What each piece needs before it.
NEEDS = {
    "snapshot_rows": [],
    "feature_catalog": [],
    "observations": ["snapshot_rows", "feature_catalog"],
    "snapshots": [],
    "lookup_records": [],
    "text_lines": [],
    "measure_long": ["observations"],
    "profile": ["observations"],
    "archived_observations": ["text_lines"],
    "counted_observations": ["archived_observations", "observations"],
    "counted_measures": ["counted_observations"],
    "listings": ["snapshots", "snapshot_rows"],
    "stays": ["listings"],
}

# Jobs whose statement is a file of their own name, and what it reads.
OWN_FILES = {
    "full_history_profile": ["counted_measures"],
    "genre_year_over_year": ["counted_measures"],
    "explain_feature_change": ["measure_long"],
    "plan_feature_lookups": ["snapshot_rows", "feature_catalog"],
    "playlist_overlap_topk": ["snapshot_rows"],
    "listing_history": ["stays"],
    "listing_survival": ["stays"],
    "trendsetting_playlists": ["listings"],
}


def _text(file: str) -> str:
    lines = (HERE / file).read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def _piece(name: str) -> str:
    if name == "profile":
        return _text("date_profile.sql")
    if name in DERIVED:
        return DERIVED[name].strip()
    return _text(PIECES[name])


def _with(names: list[str], final: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in NEEDS.get(n, []):
            visit(dep)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    if not order:
        return final
    ctes = ",\n".join(f"{n} AS (SELECT * FROM (\n{_piece(n)}\n))" for n in order)
    if final.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{final.lstrip()[5:]}"
    return f"WITH {ctes}\n{final}"


def statement(name: str) -> str:
    """The DuckDB statement for one job."""
    if name == "snapshot_playlist":
        return _with(
            ["snapshot_rows"],
            "SELECT playlist, snapshot_date, pos, uri, date_added, main_artist, track_name, popularity\n"
            "FROM snapshot_rows",
        )
    if name == "feature_catalog":
        return _text("feature_catalog.sql")
    if name == "enrich_snapshot":
        return _with(["observations"], "SELECT * FROM observations")
    if name == "feature_profile":
        return _with(["observations"], _text("date_profile.sql"))
    if name in OWN_FILES:
        return _with(OWN_FILES[name], _text(f"{name}.sql"))
    if name in HISTORY:
        return _with(["snapshot_rows", "snapshots"], HISTORY[name].strip())
    if name in MORE:
        needs, body = MORE[name]
        if body in BASE:
            return statement(body)
        return _with(list(needs), body.strip())
    raise KeyError(name)


BASE = ["snapshot_playlist", "feature_catalog", "enrich_snapshot", "feature_profile"]
NAMES = [*BASE, *HISTORY, *MORE, *OWN_FILES]
