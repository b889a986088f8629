"""Intermediate tables in the folder that all executors share."""

from ledgerloom.sources.intermediate import new_folder, stored

__all__ = ["new_folder", "stored"]
