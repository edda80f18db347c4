"""Validate estimates against exact results, and models against brute-force references or held-out cards."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, trunc, when

from tests.samples import make_edge_case_tables
from tests.support import (
    assert_rows_close,
    make_ledgers,
    collect_rows,
    run_sql,
    write_data_folder,
)
from unspent import Ledgers, cohort_mart, read_ledgers
from unspent.models import anomalies, card_breakage, profiles, runoff, seasons, states
from unspent.operators import estimates
from unspent.plans.audit import audit_breakage
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES


class ReferenceDataset:
    """Ledgers from a data directory, with reference card-months computed independently in SQL."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        self.ledgers = read_ledgers(spark, data_dir)
        self.card_months = self.sql(
            "SELECT *, redeemed / issued_amount AS share FROM card_months"
        )
        self.funded = self.card_months[self.card_months.issued_amount > 0]
        self.shares = self.funded.pivot(index="card_id", columns="age", values="share")
        self.cards = (
            self.funded[self.funded.is_latest].set_index("card_id").sort_index()
        )

    def sql(self, query):
        return as_pandas(run_sql(f"{LIFECYCLE_CTES} {query}", self.data_dir))


def as_pandas(table):
    decimal_casts = {
        field.name: float
        for field in table.schema
        if str(field.type).startswith("decimal")
    }
    return table.to_pandas().astype(decimal_casts)


def index_by_card(df):
    return (
        as_pandas(df.toArrow()).set_index("card_id", verify_integrity=True).sort_index()
    )


def assign_splits(cards):
    return np.select(
        [cards.horizon_age < 23, cards.horizon_age < 29], ["open", "test"], "train"
    )


@pytest.fixture(scope="module")
def ordinary(spark, data_root):
    return ReferenceDataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return ReferenceDataset(
        spark,
        write_data_folder(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
    )


@pytest.fixture(params=["ordinary", "awkward"])
def program(request):
    return request.getfixturevalue(request.param)


def test_distinct_redeemer_estimates_are_within_two_percent(program):
    exact = program.sql("""
        SELECT activity_month, count(*), count(DISTINCT card_id), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM uses y WHERE redemption_amount > 0
                AND date_diff('month', y.activity_month, u.activity_month) BETWEEN 0 AND 11)
        FROM uses u WHERE redemption_amount > 0 GROUP BY activity_month ORDER BY activity_month
    """).to_numpy()
    estimated = np.array(collect_rows(estimates.monthly_redeemers(program.ledgers)))
    assert (estimated[:, :2] == exact[:, :2]).all()
    np.testing.assert_allclose(
        estimated[:, 2:].astype(float), exact[:, 2:].astype(float), rtol=0.02
    )


def test_quantiles_are_observed_balances_within_rank_tolerance(program):
    balances = program.cards[program.cards.balance > 0].groupby("cohort_month").balance
    result = collect_rows(estimates.balance_quantiles(program.ledgers))
    assert [row[:2] for row in result] == list(balances.size().items())
    for cohort, card_count, *quantiles in result:
        cohort_balances = balances.get_group(cohort)
        for probability, value in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), map(float, quantiles)
        ):
            assert (cohort_balances == value).any()
            assert (cohort_balances < value).sum() <= (
                probability + 0.002
            ) * card_count + 1
            assert (cohort_balances <= value).sum() >= (
                probability - 0.002
            ) * card_count - 1


def test_audit_sample_is_saved_deterministic_and_accurate(ordinary, tmp_path):
    expired = ordinary.cards[ordinary.cards.age == 23]
    population_size, sample_size, estimated_rate = audit_breakage(
        ordinary.ledgers, str(tmp_path)
    ).first()
    true_rate = expired.breakage.sum() / expired.issued_amount.sum()
    residuals = expired.breakage - true_rate * expired.issued_amount
    standard_error = 3 * np.linalg.norm(residuals) / expired.issued_amount.sum()
    assert population_size == len(expired)
    assert abs(sample_size - population_size / 10) < 4 * 0.3 * population_size**0.5
    assert abs(estimated_rate - true_rate) < 4 * standard_error

    saved_sample = (
        pd.read_parquet(next(tmp_path.glob("audit_sample/0*")))
        .set_index("card_id")
        .sort_index()
    )
    assert list(saved_sample.breakage.astype(float)) == list(
        expired.breakage[saved_sample.index]
    )
    repartitioned = Ledgers(*(ledger.repartition(5) for ledger in ordinary.ledgers))
    resampled_df = estimates.audit_sample(
        estimates.audit_population(repartitioned), repartitioned.redemptions
    )
    assert list(index_by_card(resampled_df).index) == list(saved_sample.index)


def test_plateau_fit_is_as_accurate_as_grid_search(program):
    totals = program.card_months.groupby(["cohort_month", "age"])[
        ["redeemed", "issued_amount"]
    ].sum()
    curves = (totals.redeemed / totals.issued_amount)[totals.issued_amount > 0.001]
    fits = collect_rows(runoff.fit_plateau_curve(cohort_mart(program.ledgers)))
    assert [fit[0] for fit in fits] == [
        cohort for cohort, age in curves.index if age == 6
    ]
    for cohort, age_count, plateau, rate, squared_error in fits:
        shares = curves[cohort].to_numpy()
        months = np.arange(1, age_count + 1)
        unit_curves = 1 - np.exp(-np.outer(np.geomspace(0.01, 5, 20_000), months))
        plateaus = (unit_curves @ shares / (unit_curves**2).sum(axis=1)).clip(0, 1)
        assert 0 <= plateau <= 1 and 0.01 <= rate <= 5
        assert squared_error == pytest.approx(
            ((shares - plateau * (1 - np.exp(-rate * months))) ** 2).sum()
        )
        assert (
            squared_error
            <= ((shares - plateaus[:, None] * unit_curves) ** 2).sum(axis=1).min()
            * 1.001
            + 1e-7
        )


def test_state_projection_matches_observed_transition_probabilities(program):
    state_names = list(states.STATES)
    card_states = program.shares.map(
        lambda share: state_names[(share > 0) + (share >= 1)], na_action="ignore"
    )
    expected = []
    for cohort, cards in program.cards[program.cards.age < 23].groupby("cohort_month"):
        counts = (
            card_states.loc[cards.index, cards.age.max()]
            .value_counts()
            .reindex(state_names, fill_value=0)
        )
        for age in range(cards.age.max() + 1, 24):
            next_counts = pd.Series(0.0, state_names)
            for from_state in state_names:
                observed = card_states[age][card_states[age - 1] == from_state].dropna()
                probabilities = (
                    observed.value_counts(normalize=True)
                    if len(observed)
                    else pd.Series({from_state: 1.0})
                )
                next_counts += counts[from_state] * probabilities.reindex(
                    state_names, fill_value=0
                )
            counts = next_counts
            expected += [
                (cohort, age, state, float(count)) for state, count in counts.items()
            ]
    assert_rows_close(
        collect_rows(states.card_state_projection(program.ledgers)), sorted(expected)
    )


def test_seasonal_indexes_reproduce_spending_by_age_and_by_month(program):
    cells = program.sql("""
        SELECT age, month(activity_month) AS month, sum(observed)::BIGINT AS observed, sum(paid) AS paid
        FROM (SELECT age, activity_month, 1 AS observed, 0 AS paid FROM card_months
              UNION ALL SELECT age, activity_month, 0, greatest(redemption_amount, 0) FROM uses) GROUP BY ALL
    """)
    observed, paid = (
        cells.pivot(index="age", columns="month", values=name).fillna(0)
        for name in ("observed", "paid")
    )
    seasonality_df = seasons.redemption_seasonality(program.ledgers)
    result = as_pandas(seasonality_df.toArrow()).set_index("month_of_year").sort_index()
    age_factors = paid.sum(axis=1) / (observed @ result.seasonal_index)
    assert list(result.card_months) == list(observed.sum())
    assert result.seasonal_index.mean() == pytest.approx(1)
    np.testing.assert_allclose(result.spent, paid.sum())
    np.testing.assert_allclose(
        result.seasonal_index * (age_factors @ observed), paid.sum(), rtol=1e-9
    )


def test_volume_backtest_is_accurate_without_lookahead_bias(ordinary):
    forecast = collect_rows(seasons.redemption_volume_forecast(ordinary.ledgers))
    backtest, origin = forecast[:6], forecast[0][0]
    flows = (
        ordinary.card_months[ordinary.card_months.cohort_month <= origin]
        .groupby("activity_month")
        .flow.sum()
    )
    actual = flows[[row[1] for row in backtest]].to_numpy()
    np.testing.assert_allclose([float(row[2]) for row in backtest], actual)
    assert [row[2] for row in forecast[6:]] == [None] * 6
    assert (
        np.abs([row[3] for row in backtest] - actual).sum()
        < 0.25 * np.abs(flows[origin] - actual).sum()
    )

    date_cols = ("issuance_date", "redemption_date")
    history = Ledgers(
        *(
            df.where(trunc(col, "month") <= origin)
            for df, col in zip(ordinary.ledgers, date_cols)
        )
    )
    forecast_at_origin = collect_rows(seasons.redemption_volume_forecast(history))[6:]
    np.testing.assert_allclose(
        [row[3] for row in forecast_at_origin], [row[3] for row in backtest]
    )


def test_risk_model_beats_group_rate_baseline_on_held_out_cards(ordinary):
    shares = ordinary.shares.dropna(subset=6)
    result = index_by_card(card_breakage.breakage_risk(ordinary.ledgers))
    assert list(result.index) == list(shares.index)
    assert list(result.split) == list(assign_splits(ordinary.cards.loc[shares.index]))
    assert result.probability.between(0, 1).all()

    label = (shares[23] < 1).astype(float)
    group = np.sign(shares[6]) + (shares[6] == 1)
    group_rate = group.map(label[result.split == "train"].groupby(group).mean())
    is_test = result.split == "test"
    assert ((result.probability - label)[is_test] ** 2).mean() < 0.95 * (
        (group_rate - label)[is_test] ** 2
    ).mean()


def test_expected_breakage_is_unbiased_and_beats_naive_baseline_on_held_out_cards(
    ordinary,
):
    cards = ordinary.cards
    result = index_by_card(card_breakage.expected_breakage(ordinary.ledgers))
    assert list(result.split) == list(assign_splits(cards))
    assert list(result.as_of_age) == list(cards.age.where(cards.age < 23, 6))
    balances = ordinary.funded.set_index(["card_id", "age"]).balance
    assert list(result.balance) == list(balances[list(result.as_of_age.items())])
    assert result.expected_breakage.between(0, cards.issued_amount).all()

    is_test = result.split == "test"
    model_error = ((result.expected_breakage - cards.balance) / cards.issued_amount)[
        is_test
    ]
    baseline_error = ((result.balance - cards.balance) / cards.issued_amount)[is_test]
    assert abs(model_error.mean()) < 0.03
    assert (model_error**2).mean() < 0.7 * (baseline_error**2).mean()


@pytest.mark.parametrize(
    "model", [card_breakage.breakage_risk, card_breakage.expected_breakage]
)
def test_card_models_have_no_target_leakage_from_held_out_cards(awkward, model):
    future_ids = awkward.sql(
        "SELECT redemption_id FROM uses WHERE age > 6 AND horizon_age BETWEEN 23 AND 28"
    ).redemption_id
    assert len(future_ids) > 5
    issuance_df, redemptions_df = awkward.ledgers
    censored = Ledgers(
        issuance_df,
        redemptions_df.where(~F.col("redemption_id").isin(list(future_ids))),
    )
    censored_preds, full_preds = (
        index_by_card(model(ledgers)).iloc[:, -1]
        for ledgers in (censored, awkward.ledgers)
    )
    np.testing.assert_allclose(censored_preds, full_preds, atol=1e-4)


def test_profiles_converge_with_lower_inertia_than_half_life_bins(ordinary):
    curves = ordinary.shares.dropna()
    result = index_by_card(profiles.redemption_profiles(ordinary.ledgers))
    assert list(result.index) == list(curves.index)
    assert set(result.cluster) == set(range(6))

    centroids = curves.groupby(result.cluster).mean().to_numpy()
    distances = ((curves.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.squared_distance,
        distances[np.arange(len(curves)), result.cluster],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() > 0.99
    half_life = (curves >= 0.5).idxmax(axis=1).where((curves >= 0.5).any(axis=1), 24)
    baseline_residuals = curves - curves.groupby(
        np.digitize(half_life, [2, 4, 7, 12, 24])
    ).transform("mean")
    assert (
        result.squared_distance.sum() < 0.9 * (baseline_residuals**2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_curves", [1, 2, 6])
def test_few_distinct_curves_each_get_a_cluster(spark, distinct_curves):
    amounts = [1] * 200 + list(range(1, distinct_curves + 1))
    cards = [
        (f"C{i}", "U", "2020-01-01", 10, "USD", "ACTIVE") for i in range(len(amounts))
    ]
    redemptions = [
        (f"R{i}", f"C{i}", "2020-01-01", amount) for i, amount in enumerate(amounts)
    ]
    cards.append(("YOUNG", "U", "2022-01-01", 10, "USD", "ACTIVE"))
    result = index_by_card(
        profiles.redemption_profiles(make_ledgers(spark, cards, redemptions))
    )
    assert result.cluster.nunique() == distinct_curves
    assert result.squared_distance.max() < 1e-20


def test_injected_anomalies_rank_high_with_expected_signal(spark, ordinary):
    # Each synthetic card has one type of posting error. Its ID is the name of the signal that should detect it.
    cases = {
        "repeated_postings": [("2024-02-01", 5)] * 6,
        "unbacked_refund_share": [("2024-02-01", -400)],
        "days_before_issue": [("2021-08-01", 5)],
        "uses_without_issue": [("2024-02-01", 5)],
    }
    cards = [
        (signal, "U", "2024-01-05", 50, "USD", "ACTIVE")
        for signal in cases
        if signal != "uses_without_issue"
    ]
    redemptions = [
        (f"{signal}{i}", signal, *row)
        for signal, rows in cases.items()
        for i, row in enumerate(rows)
    ]
    ledgers = Ledgers(
        *(
            df.union(injected_df)
            for df, injected_df in zip(
                ordinary.ledgers, make_ledgers(spark, cards, redemptions)
            )
        )
    )
    result = index_by_card(anomalies.anomaly_scores(ledgers))
    assert list(result.main_signal[list(cases)]) == list(cases)
    assert result.anomaly_rank[list(cases)].max() < 0.02 * len(result)
    assert list(result.anomaly_rank) == list(
        result.anomaly_score.rank(method="min", ascending=False)
    )


@pytest.mark.parametrize(
    "predict", [card_breakage.breakage_risk, card_breakage.expected_breakage]
)
def test_card_models_converge_to_near_zero_gradient(ordinary, monkeypatch, predict):
    original_fit = card_breakage.fit_log_odds
    gradients = []

    def fit_and_record_gradient(cells, num_intercepts):
        coefficients = original_fit(cells, num_intercepts)
        regressors = np.hstack(
            (np.eye(num_intercepts)[cells[:, 0].astype(int)], cells[:, 3:])
        )
        errors = cells[:, 1] / (1 + np.exp(-regressors @ coefficients)) - cells[:, 2]
        gradients.append(errors @ regressors + card_breakage.PRIOR_CARDS * coefficients)
        return coefficients

    monkeypatch.setattr(card_breakage, "fit_log_odds", fit_and_record_gradient)
    predict(ordinary.ledgers)
    assert np.abs(gradients[0]).max() < 1e-4


def test_finds_all_heavy_hitters_when_sampling(spark):
    row_id, min_share = F.col("id"), 0.002
    # Out of a million rows, five IDs exactly meet the threshold and five others fall one row short.
    frequent_id = when(
        (row_id % 500 < 5) | (row_id % 500 < 10) & (row_id >= 500), -1 - row_id % 500
    )
    df = spark.range(1_000_000).select(
        coalesce(frequent_id, row_id).cast("string").alias("card_id")
    )
    assert estimates.EXPECTED_DRAWS < min_share * 1_000_000
    assert collect_rows(estimates.find_heavy_hitters(df, "card_id", min_share)) == [
        (f"-{n}", 2_000, 1_000_000) for n in range(1, 6)
    ]
