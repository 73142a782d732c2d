"""Error reporting for data that a job rejected or quarantined."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from barmill.tables import Mark, Table

logger = logging.getLogger("barmill")


def report_errors(
    errors: DataFrame, description: str, table: Table, mark: Mark | None = None
) -> int:
    """Append ``errors`` to ``table``, log one example, and return the error count."""
    if error_count := errors.count():
        table.append(errors, mark)
        example = errors.select(*table.definition.schema.names).drop("original").first()
        logger.warning(
            "%d %s, such as %s; all are in %s",
            error_count,
            description,
            example.asDict(),
            table,
        )
    return error_count
