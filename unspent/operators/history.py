"""SCD Type 2 card history: every version of each card with its validity period, for tracing voids and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from unspent.operators.running import CardBlocks, running_max, running_sum
from unspent.schemas import CARD_HISTORY_SCHEMA, ISSUANCE_SPEC
from unspent.sources.scratch import materialize


def card_versions(issuance: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each card's versions from its stored row and every complete update that changes it, in `changed_at` order.

    Ties on `changed_at` keep the highest `update_id`. The stored row has a null `valid_from` and the current version
    a null `valid_to`. Only updated cards are sorted, and cards with very many updates are processed in blocks.
    """
    state = struct(*ISSUANCE_SPEC.columns).alias("state")
    complete_updates = updates.dropna(subset=ISSUANCE_SPEC.update_schema.fieldNames())
    changes = complete_updates.groupBy("card_id", col("changed_at").alias("valid_from"))
    changes = materialize(
        changes.agg(max_by(state, "update_id").alias("state")), "card-changes"
    )
    initial_states = issuance.select(
        "card_id", lit(None).cast("timestamp_ntz").alias("valid_from"), state
    )
    updated_ids = materialize(changes.select("card_id").distinct(), "changed-cards")
    states = materialize(
        initial_states.join(updated_ids, "card_id", "left_semi").unionByName(changes),
        "card-states",
    )

    blocks = CardBlocks(states, ["valid_from"])
    lagged = blocks.accumulate(
        blocks.rows,
        before=running_max(struct("valid_from", "state"), includes_own=False),
    )
    versions = materialize(
        lagged.filter(~col("state").eqNullSafe(col("before.state"))).drop("before"),
        "versions",
    )
    blocks = CardBlocks(versions, ["valid_from"])
    numbered = materialize(
        blocks.accumulate(blocks.rows, version_no=running_sum(lit(1))),
        "numbered-versions",
    )
    end_times = numbered.select("card_id", col("version_no") - 1, "valid_from").toDF(
        "card_id", "version_no", "valid_to"
    )
    unchanged = initial_states.join(updated_ids, "card_id", "left_anti").withColumn(
        "version_no", lit(1).cast("long")
    )
    return (
        numbered.join(end_times, ["card_id", "version_no"], "left")
        .unionByName(unchanged, allowMissingColumns=True)
        .select(
            "state.*",
            "version_no",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
        .select(*CARD_HISTORY_SCHEMA.fieldNames())
    )
