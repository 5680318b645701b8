"""Declarative specs (YAML) and small tables (CSV) shipped with the library."""

from __future__ import annotations

import csv
from pathlib import Path

import yaml

SPEC_DIR = Path(__file__).resolve().parent


def _find(name_or_path: str, suffix: str) -> Path:
    path = Path(name_or_path)
    return path if path.exists() else SPEC_DIR / (name_or_path.removesuffix(suffix) + suffix)


def load_spec(name_or_path: str) -> dict:
    """Load a spec by file path, or by name from the bundled specs."""
    with open(_find(name_or_path, ".yaml"), encoding="utf-8") as fh:
        return yaml.safe_load(fh)


def load_table(name_or_path: str) -> list[dict[str, str]]:
    """The rows of a small CSV table, by file path or by name from the bundled ones."""
    with open(_find(name_or_path, ".csv"), encoding="utf-8", newline="") as fh:
        return list(csv.DictReader(fh))
