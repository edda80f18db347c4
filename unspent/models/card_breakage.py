"""Card-level predictions of breakage (the balance left at expiry), trained on expired cards.

The split is time-based to match production use: `train` cards expired before the last six months, `test`
cards expired within them, and `open` cards have not expired. Only `train` outcomes are used for fitting.

Both models are logistic regressions on a card's state at a given age. States are first binned and aggregated
into weighted cells. Binning bounds the cell count, so only the cells are collected to the driver for fitting.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    when,
)

from unspent.functions.literals import array_literal
from unspent.functions.money import clamp, value_or_zero, to_money
from unspent.functions.months import explode_range
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import balance_spans, funded_cards, horizon_month
from unspent.schemas import AMOUNT_TYPE
from unspent.sources.scratch import materialize

TEST_MONTHS = 6
EARLY_AGE = 6
# Ridge penalty strength, as an equivalent number of cards. Keeps the fit finite for states with only one outcome.
PRIOR_CARDS = 0.1
# The fit has converged once no coefficient would change by more than this, in log-odds.
TOLERANCE = 1e-6
CELLS_PER_STEP = 10_000

# Card usage categories. A restored card has transactions, but its balance is back at face value.
USAGES = UNTOUCHED, RESTORED, PARTIAL, SPENT = range(4)

_STATE = ("first_age", "usage", "share_bin", "face_bin", "was_refunded")


def breakage_risk(
    ledgers: Ledgers, at_age: int = EARLY_AGE, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """For each card that has reached `at_age`, predict the `probability` as of that age of expiring with a balance."""
    spans = _card_states(ledgers, lifetime).withColumn("age", lit(at_age))
    cards = materialize(spans.filter(_span_covers_age(col("age"))), "card-states")
    training_cells = (
        cards.filter(col("split") == "train")
        .groupBy("age", *_STATE)
        .agg(
            count("*").alias("weight"),
            count_if(col("final_balance") > 0).alias("outcome"),
        )
    )
    probability = _fit_fraction_model(
        training_cells, lifetime, untrained=(col("balance") > 0).cast("double")
    )
    return cards.select("card_id", "split", probability.alias("probability"))


def expected_breakage(
    ledgers: Ledgers, test_age: int = EARLY_AGE, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Return each card's `balance` and the amount expected to remain at expiry.

    Open cards are scored as of the data horizon. Expired cards are scored as of `test_age`, so that their
    predictions can be evaluated against actual outcomes.
    """
    spans = materialize(_card_states(ledgers, lifetime), "card-states")
    balance = col("balance")
    face_value = col("face")
    # Each training card yields one example per age before expiry, weighted by its remaining share of face value.
    training_cells = (
        spans.filter((col("split") == "train") & (balance > 0))
        .groupBy("last_age", *_STATE)
        .agg(
            F.sum(balance / face_value).alias("weight"),
            F.sum(col("final_balance") / face_value).alias("outcome"),
        )
        .withColumn(
            "age",
            explode_range(
                col("first_age"), least("last_age", lit(expiry_age(lifetime) - 1))
            ),
        )
        .groupBy("age", *_STATE)
        .agg(F.sum("weight").alias("weight"), F.sum("outcome").alias("outcome"))
    )
    breakage_fraction = _fit_fraction_model(
        training_cells, lifetime, untrained=lit(1.0)
    )
    as_of_age = when(col("split") == "open", col("end_age")).otherwise(
        least("end_age", lit(test_age))
    )
    return (
        spans.withColumn("age", as_of_age)
        .filter(_span_covers_age(col("age")))
        .select(
            "card_id",
            "split",
            col("age").cast("smallint").alias("as_of_age"),
            to_money(balance, AMOUNT_TYPE).alias("balance"),
            (breakage_fraction * balance / 100).alias("expected_breakage"),
        )
    )


def _card_states(ledgers: Ledgers, lifetime: int) -> DataFrame:
    """Return every balance span with the card's binned state, `split` and `final_balance`."""
    cards = funded_cards(ledgers.issuance).select("card_id", "cohort", "face")
    horizon = horizon_month(ledgers)
    face_value = col("face")
    balance = col("balance")
    months_expired = col("months_expired")
    split = (
        when(months_expired < 0, "open")
        .when(months_expired < TEST_MONTHS, "test")
        .otherwise("train")
    )
    usage = (
        when(col("transactions") == 0, UNTOUCHED)
        .when(balance == face_value, RESTORED)
        .when(balance > 0, PARTIAL)
        .otherwise(SPENT)
    )
    unspent = face_value - clamp("net", face_value)
    return (
        balance_spans(
            cards, ledgers.redemptions, horizon, lifetime, final_balance=unspent
        )
        .withColumns(
            {
                "balance": unspent,
                "months_expired": horizon - col("cohort") - expiry_age(lifetime),
            }
        )
        .select(
            "card_id",
            split.alias("split"),
            "first_age",
            "last_age",
            "end_age",
            face_value,
            balance,
            "final_balance",
            usage.alias("usage"),
            floor(10 * (face_value - balance) / face_value).alias("share_bin"),
            floor(log2(face_value)).alias("face_bin"),
            (col("flow") < 0).alias("was_refunded"),
        )
    )


def _span_covers_age(age: Column) -> Column:
    return age.between(col("first_age"), col("last_age"))


def _numeric_regressors(lifetime: int) -> list[Column]:
    """Build the numeric regressors. Untouched and partially used cards get separate face value and time terms."""
    log_time_left = log(greatest(expiry_age(lifetime) - col("age"), lit(1)) / lifetime)
    share = col("share_bin") / 10
    log_idle = log1p(col("age") - col("first_age"))
    # Log2 of the face value, centered on a typical card of 2**12 cents.
    log_face_value = col("face_bin") - 12
    history = [
        share,
        share * share,
        log_idle,
        log_idle * log_idle,
        log_idle * share,
        col("was_refunded").cast("int"),
    ]
    terms_by_usage = {
        UNTOUCHED: [lit(1), log_face_value, log_time_left],
        PARTIAL: [lit(1), log_face_value, log_time_left, *history],
        RESTORED: [lit(1)],
    }
    return [
        value_or_zero(col("usage") == usage, term)
        for usage, terms in terms_by_usage.items()
        for term in terms
    ]


def _fit_fraction_model(cells: DataFrame, lifetime: int, untrained: Column) -> Column:
    """Return a fitted expression predicting `outcome / weight` from age and state, or `untrained` if `cells` is empty.

    In addition to the numeric regressors, each (usage, age) pair has its own intercept. Dormant cards tend to
    be reactivated at particular ages, which no smooth trend would capture.
    """
    regressors = _numeric_regressors(lifetime)
    intercept_index = col("usage") * lifetime + col("age")
    training_cols = (
        intercept_index,
        col("weight"),
        least("outcome", "weight"),
        *regressors,
    )
    table = cells.select(
        array(*(column.cast("double") for column in training_cols))
    ).toArrow()
    if not len(table):
        return untrained
    rows = table.column(0).combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    coefficients = fit_log_odds(rows[np.lexsort(rows.T)], len(USAGES) * lifetime)
    log_odds = array_literal(coefficients[: -len(regressors)])[intercept_index]
    for coefficient, regressor in zip(
        coefficients[-len(regressors) :].tolist(), regressors
    ):
        log_odds += coefficient * regressor
    return 1 / (1 + exp(-log_odds))


def fit_log_odds(cells: np.ndarray, offsets: int) -> np.ndarray:
    """Fit a ridge logistic regression and return its `offsets` intercepts followed by the regressor coefficients.

    Each row of `cells` holds an intercept index, a weight, an outcome and the numeric regressors.
    The penalty makes the loss strictly convex, so Newton's method with step halving always reaches `TOLERANCE`.
    """

    def compute_loss_and_step(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss = PRIOR_CARDS * coefficients @ coefficients / 2
        gradient = PRIOR_CARDS * coefficients
        hessian = PRIOR_CARDS * np.eye(len(coefficients))
        for batch in np.split(cells, range(CELLS_PER_STEP, len(cells), CELLS_PER_STEP)):
            design_matrix = np.hstack(
                (batch[:, :1] == np.arange(offsets), batch[:, 3:])
            )
            weights = batch[:, 1]
            outcomes = batch[:, 2]
            log_odds = design_matrix @ coefficients
            probabilities = np.exp(-np.logaddexp(0, -log_odds))
            loss += weights @ np.logaddexp(0, log_odds) - outcomes @ log_odds
            gradient += (weights * probabilities - outcomes) @ design_matrix
            hessian += (
                design_matrix.T
                * (weights * probabilities * (1 - probabilities))
                @ design_matrix
            )
        return loss, np.linalg.solve(hessian, gradient)

    beta = np.zeros(offsets + cells.shape[1] - 3)
    loss, step = compute_loss_and_step(beta)
    while np.abs(step).max() > TOLERANCE:
        next_loss, next_step = compute_loss_and_step(beta - step)
        beta, loss, step = (
            (beta - step, next_loss, next_step)
            if next_loss < loss
            else (beta, loss, step / 2)
        )
    return beta - step
