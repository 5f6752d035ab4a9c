"""Switchyard: loading, validating, editing and analysing rail operations data on Spark."""

from switchyard.schema import TABLES, ColumnSpec, TableSpec
from switchyard.session import build_session
from switchyard.sources.dataset import Dataset, open_dataset

__all__ = [
    "TABLES",
    "ColumnSpec",
    "Dataset",
    "TableSpec",
    "build_session",
    "open_dataset",
]
