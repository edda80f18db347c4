"""Month-end close: post entries to the stored journal."""

import datetime

from pyspark.sql import DataFrame

from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.journal import journal_entries, last_booking_month
from unspent.sources.table import VersionedTable

# The journal's version number is its last closed month, counted from year 0 so that it is never negative.
_MONTHS_BEFORE_1970 = 1970 * 12


def close_months(
    ledgers: Ledgers,
    journal: VersionedTable,
    last_month: datetime.date | None = None,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Close all open months through `last_month` (default: the ledgers' latest month) and return the journal.

    The ledgers must have a `posted_at` column. The new entries and the last closed month are committed atomically,
    so an interrupted or repeated close never loses or duplicates entries. Closed months are never rewritten.
    """
    end_month = (
        (last_month.year - 1970) * 12 + last_month.month - 1
        if last_month
        else last_booking_month(ledgers)
    )
    if end_month is not None:
        last_closed_month = journal.current().number - _MONTHS_BEFORE_1970
        journal.add(
            journal_entries(ledgers, end_month, last_closed_month, lifetime),
            end_month + _MONTHS_BEFORE_1970,
        )
    return journal.read()
