"""SQL for DuckDB: the panel's layers as common table expressions.

``panel_layers.sql`` restates the rules of every layer (manifest, header binding, line
splitting, category pairing, panel and fact) over the four input tables. Modules append a
final SELECT for their own job; the test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

PANEL_LAYERS_SQL = Path(__file__).with_name("panel_layers.sql").read_text()


def over_layers(select: str) -> str:
    """The layer expressions followed by ``select``."""
    return f"{PANEL_LAYERS_SQL}\n{select}"
