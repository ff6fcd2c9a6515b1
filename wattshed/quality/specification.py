"""Load the TOML files that define checks and tests."""

from __future__ import annotations

import tomllib
from importlib import resources
from pathlib import Path


def read_specification(path: str | None, default: str) -> dict:
    """Parse the TOML file at ``path``, or the bundled ``default`` file if no path is given."""
    file = Path(path) if path else resources.files(__package__) / default
    return tomllib.loads(file.read_text(encoding="utf-8"))
