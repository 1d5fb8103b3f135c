"""Reference SQL for the queries, as DuckDB statements over the stored tables.

Each ``sql/<query>.sql`` file states what its query returns, independently of the Spark
plan; ``sql/films.sql`` is the shared definition of the cleaned film table, prefixed to the
statements that read ``films``. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_FILMS_MARKER = "-- reads: films"


def _load() -> dict[str, str]:
    folder = resources.files("tablelens.plans").joinpath("sql")
    films = folder.joinpath("films.sql").read_text()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name == "films.sql":
            continue
        text = entry.read_text()
        if _FILMS_MARKER in text:
            text = films.rstrip().rstrip(";") + "\n" + text.split(_FILMS_MARKER, 1)[1].lstrip()
        out[entry.name[:-4]] = text
    return out


REFERENCE_SQL = _load()
