"""Validate raw CSV lines, quarantine invalid ones and reconcile row counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.feed.pings import PING_COLUMNS, finite_numeric_columns, with_report_time
from searoom.sources.csv_files import is_data_line, split_fields, cast_fields
from searoom.storage.scratch import materialize
from searoom.storage.store import Store

logger = logging.getLogger(__name__)

PING_TABLE = "pings"
QUARANTINE_TABLE = "quarantine"

_LINE_KEYS = ("file_name", "line_no")


def validate_lines(lines: DataFrame, store: Store, load_id: str) -> None:
    """Append valid lines to the pings table and invalid lines, with a reason, to the quarantine table.

    `lines` has file_name, line_no and line_text. Headers and blank lines are skipped. Nothing is
    committed unless the skipped, stored and quarantined counts add up to the input count.
    """
    if store.has_load(load_id):
        return
    with store.load(load_id) as txn:
        validated = materialize(
            _with_rejection_reason(lines.filter(is_data_line())), "judged"
        )
        is_valid = F.col("reason").isNull()
        accepted = (
            validated.filter(is_valid)
            .withColumns(finite_numeric_columns())
            .select(*_LINE_KEYS, *PING_COLUMNS)
        )
        rejected = validated.filter(~is_valid).select(
            *_LINE_KEYS, "reason", "line_text"
        )
        _reconcile_counts(
            lines,
            txn.append(PING_TABLE, accepted),
            txn.append(QUARANTINE_TABLE, rejected),
        )


def _with_rejection_reason(data_lines: DataFrame) -> DataFrame:
    """Parse lines into ping columns and a rejection reason, if any. Only rejected lines keep line_text."""
    reason = F.coalesce(
        F.concat(F.lit("malformed_"), "malformed"),
        F.when(F.col("ts").isNull(), "bad_timestamp").when(
            F.col("mmsi").isNull(), "missing_mmsi"
        ),
    )
    rejected_text = F.when(reason.isNotNull(), F.col("line_text"))
    return with_report_time(cast_fields(split_fields(data_lines))).select(
        *_LINE_KEYS,
        *PING_COLUMNS,
        reason.alias("reason"),
        rejected_text.alias("line_text"),
    )


def _reconcile_counts(
    lines: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> None:
    total, skipped = lines.agg(F.count("*"), F.count_if(~is_data_line())).first()
    accepted = stored.count()
    rejected = quarantined.count()
    summary = (
        f"{total} lines: {skipped} skipped, {accepted} accepted, {rejected} rejected"
    )
    if skipped + accepted + rejected != total:
        raise RuntimeError(f"Lines are unaccounted for among {summary}")
    logger.info("Validated %s", summary)
