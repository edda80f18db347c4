"""Schemas, keys, length limits and defaults for the ledgers and derived tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Monetary types for a single card or transaction, a mart row cast for reporting, and a sum over any number of rows.
AMOUNT_TYPE = DecimalType(10, 2)
COHORT_AMOUNT_TYPE = DecimalType(14, 2)
TOTAL_TYPE = DecimalType(18, 2)

TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()

AGE_COLUMN = "months_since_issuance"
# CSV feed column that holds the parse error for a malformed record. It is null for well-formed records.
DEFECT_COLUMN = "defect"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Spec for a table whose columns are all required. `defaults` holds strings for columns missing from a file."""

    name: str
    schema: StructType
    defaults: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_schema(self) -> StructType:
        return build_schema(**dict.fromkeys(self.columns, TEXT))


@dataclass(frozen=True, eq=False)
class LedgerSpec(TableSpec):
    """Spec for a ledger: its key, date and amount columns, and the character limits of its string columns."""

    key: str
    date: str
    amount: str
    lookup_key: str
    max_lengths: Mapping[str, int]

    @property
    def posted_schema(self) -> StructType:
        """Schema of ledger rows with the timestamp at which each was stored."""
        return build_schema(self.schema, posted_at=TIMESTAMP)

    @property
    def feed_schema(self) -> StructType:
        """Schema of unvalidated feed rows: string columns plus a delivery ID."""
        return build_schema(self.text_schema, delivery_id=LONG)

    @property
    def update_schema(self) -> StructType:
        """Schema of queue messages, each containing the full updated row."""
        return build_schema(
            build_schema(update_id=LONG), self.schema, changed_at=TIMESTAMP
        )


# Ledger formats as delivered by source systems: column order, defaults, and length limits in characters.
ISSUANCE_SPEC = LedgerSpec(
    name="issuance",
    schema=build_schema(
        card_id=TEXT,
        customer_id=TEXT,
        issuance_date=DATE,
        issued_amount=AMOUNT_TYPE,
        currency=TEXT,
        status=TEXT,
    ),
    defaults={"currency": "USD", "status": "ACTIVE"},
    key="card_id",
    date="issuance_date",
    amount="issued_amount",
    lookup_key="customer_id",
    max_lengths={"card_id": 20, "customer_id": 20, "currency": 3, "status": 10},
)

REDEMPTION_SPEC = LedgerSpec(
    name="redemption",
    schema=build_schema(
        redemption_id=TEXT,
        card_id=TEXT,
        redemption_date=DATE,
        redemption_amount=AMOUNT_TYPE,
    ),
    defaults={},
    key="redemption_id",
    date="redemption_date",
    amount="redemption_amount",
    lookup_key="card_id",
    max_lengths={"redemption_id": 30, "card_id": 20},
)

# Same order as `Ledgers`: cards come before the transactions that reference them.
LEDGER_SPECS = (ISSUANCE_SPEC, REDEMPTION_SPEC)

MART_KEY = ("cohort_month", "activity_month")

MART_SPEC = TableSpec(
    name="cohort_mart",
    schema=build_schema(
        cohort_month=DATE,
        activity_month=DATE,
        months_since_issuance=ShortType(),
        cards_issued_in_cohort=LONG,
        cohort_issued_amount=TOTAL_TYPE,
        redeemed_amount_this_month=TOTAL_TYPE,
        cumulative_redeemed_amount=TOTAL_TYPE,
        remaining_balance=TOTAL_TYPE,
        is_expired=BOOLEAN,
        breakage_amount=TOTAL_TYPE,
    ),
    defaults={
        "redeemed_amount_this_month": "0",
        "cumulative_redeemed_amount": "0",
        "is_expired": "false",
        "breakage_amount": "0",
    },
)

CONVERTED_MART_SPEC = TableSpec(
    name="cohort_mart_converted",
    schema=build_schema(
        build_schema(MART_SPEC.schema[:4], unconverted_cards=LONG), MART_SPEC.schema[4:]
    ),
    defaults={},
)

JOURNAL_SPEC = TableSpec(
    name="journal",
    schema=build_schema(
        card_id=TEXT, close_month=DATE, entry=TEXT, currency=TEXT, amount=TOTAL_TYPE
    ),
    defaults={},
)

CARD_HISTORY_SCHEMA = build_schema(
    build_schema(card_id=TEXT, version_no=LONG),
    ISSUANCE_SPEC.schema[1:],
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)
RATE_SCHEMA = build_schema(
    rate_id=LONG, currency=TEXT, rate_month=DATE, usd_rate=DecimalType(10, 6)
)
UPLOAD_LINE_SCHEMA = build_schema(
    file_id=LONG, line_no=LONG, ledger=TEXT, line_text=TEXT
)
