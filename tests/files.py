"""Helpers for inspecting a job's output files and corrupting its input files."""

from pathlib import Path

from swellhouse.storage.warehouse import Warehouse


def list_commit_files(warehouse: Warehouse) -> set[Path]:
    """Return all commit files in a local warehouse. If this set is unchanged, no table has changed."""
    return set(Path(warehouse.root).rglob("_commits/*.json"))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def truncate_file(path: Path) -> None:
    """Truncate a file to simulate an interrupted transfer."""
    path.write_bytes(path.read_bytes()[:100])
