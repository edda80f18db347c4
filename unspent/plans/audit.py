"""Sample and store the expired cards that auditors use to verify the breakage figure."""

from pyspark.sql import DataFrame

from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.estimates import (
    audit_population,
    audit_sample,
    sampled_breakage_rate,
)
from unspent.sources.table import VersionedTable


def audit_breakage(
    ledgers: Ledgers,
    output_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Write the sampled cards to the `audit_sample` table and return the breakage rate estimated from them."""
    population = audit_population(ledgers, lifetime)
    sample = audit_sample(population, ledgers.redemptions, fraction, seed, lifetime)
    sample_table = VersionedTable(
        sample.sparkSession, f"{output_dir}/audit_sample", sample.schema
    )
    sample_table.replace(sample)
    return sampled_breakage_rate(sample_table.read(), population)
