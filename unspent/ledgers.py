"""The issuance and redemption ledgers of a card program, and its status and expiry rules."""

from typing import NamedTuple

from pyspark.sql import DataFrame

# Card statuses. A card is a liability only if its status matches ACTIVE exactly.
ACTIVE = "ACTIVE"
VOIDED = "VOIDED"

# A card can be used in its month of issue (age 0) and expires at the end of age 23.
LIFETIME_MONTHS = 24


class Ledgers(NamedTuple):
    """Cards issued, one row per `card_id`, and the signed transactions booked against them."""

    issuance: DataFrame
    redemptions: DataFrame


def expiry_age(lifetime: int) -> int:
    """Return the age, in calendar months since issue, at which a card with this lifetime expires."""
    if lifetime < 1:
        raise ValueError(
            f"A card's lifetime must be at least one month, not {lifetime}."
        )
    return lifetime - 1
