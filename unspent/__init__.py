"""Cohort, balance and breakage analytics for stored-value card programs, on PySpark."""

from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.mart import cohort_mart
from unspent.session import build_session
from unspent.sources.parquet import read_ledgers
from unspent.sources.warehouse import Warehouse

__all__ = [
    "LIFETIME_MONTHS",
    "Ledgers",
    "Warehouse",
    "build_session",
    "cohort_mart",
    "read_ledgers",
]
