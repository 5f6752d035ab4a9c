"""Publish an updated dataset along with its rejected edits."""

from __future__ import annotations

from switchyard.operators.edits.typed import IS_APPLIED_SQL, EditResult
from switchyard.sources.dataset import Dataset


def publish_change(result: EditResult, output: str | None) -> Dataset:
    """Publish the updated tables and ``rejected_edits``, which holds the raw edits with a ``reason``."""
    reasons_df = result.outcomes.where(f"NOT {IS_APPLIED_SQL}").selectExpr(
        "edit_id", "outcome AS reason"
    )
    rejected_df = result.dataset["form_edits"].join(reasons_df, "edit_id")
    return result.dataset.replace(rejected_edits=rejected_df).publish(output)
