"""Reference SQL (DuckDB dialect) stating what the feed-level queries return, used by tests."""

from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(FOLDER.glob("*.sql"))}
