"""Tests for the models, evaluated on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_rows,
    connect_duckdb,
    create_df,
    transactions,
    txn,
    write_tables,
)
from tillroll.cli import main
from tillroll.crosscheck import crosscheck_sql, with_relations
from tillroll.functions.times import midnight
from tillroll.models import (
    category_codes,
    forecast,
    fraud,
    queries,
    recommendations,
    segments,
)
from tillroll.sources.tables import SCHEMAS, Tables

CUTOFF = queries.TRAINING_CUTOFF
AFTER_CUTOFF = datetime(2024, 8, 1)

# Maps each model to the SQL query selecting the rows it must return a prediction for.
MODEL_INPUT_QUERIES = {
    queries.client_segments: "clients_to_segment",
    queries.predict_missing_mcc: "transactions_to_code",
    queries.fraud_scores: "transactions_to_score",
    queries.recommend_categories: "picks_to_make",
    queries.forecast_state_volume: "days_to_forecast",
}
parametrize_models = pytest.mark.parametrize(
    "model", MODEL_INPUT_QUERIES, ids=lambda model: model.__name__
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return data_root / request.param


def run_duckdb_query(data_dir, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).execute(with_relations(sql)).df()


@parametrize_models
def test_all_edge_case_rows_get_a_prediction(spark, as_if_large, tmp_path, model):
    result = model(spark, str(write_edge_case_tables(tmp_path)))
    expected = connect_duckdb(tmp_path).sql(
        crosscheck_sql(model, MODEL_INPUT_QUERIES[model])
    )
    predicted_df = result.dropna(subset=result.columns[-1]).select(*expected.columns)
    assert_rows(predicted_df, expected.fetchall())


@parametrize_models
def test_empty_tables_return_no_rows(spark, tmp_path, model):
    assert_rows(model(spark, str(write_tables(tmp_path))), [])


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, folder):
    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def compute_kmeans_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(6, size=len(points))
        for _ in range(15):
            labels = squared_distances(labels).argmin(axis=0)
        return squared_distances(labels).min(axis=0).sum()

    result = queries.client_segments(spark, str(folder)).toPandas()
    client_mccs = run_duckdb_query(folder, "SELECT client_id, mcc FROM txns")
    shares = pd.crosstab(client_mccs.client_id, client_mccs.mcc, normalize="index")
    points = shares.loc[result.client_id].to_numpy()
    assigned = result.segment.to_numpy()
    assert set(assigned) == set(range(6))
    assert (squared_distances(assigned).argmin(axis=0) == assigned).mean() >= 0.97
    assert squared_distances(assigned)[
        assigned, np.arange(len(assigned))
    ].sum() <= 1.1 * min(map(compute_kmeans_cost, range(20)))


def test_six_distinct_mcc_distributions_fill_all_six_segments(spark):
    codes = [*["A"] * 200, *"BCDEF"]
    rows = [txn(n, client_id=n, mcc=code) for n, code in enumerate(codes)] * 10
    sizes_df = (
        segments.segment_clients(transactions(spark, rows)).groupBy("segment").count()
    )
    assert sorted(size for _, size in sizes_df.collect()) == [1, 1, 1, 1, 1, 200]


def test_segmentation_separates_clients_by_rare_mccs_at_high_cardinality(spark):
    common = [txn(0, client_id=0, mcc=f"common {n}") for n in range(5200)]
    rare = [
        txn(client, client_id=client, mcc=f"rare {client}") for client in range(1, 6)
    ] * 10
    result = segments.segment_clients(transactions(spark, common + rare), restarts=1)
    assert sorted(row.segment for row in result.collect()) == list(range(6))


@pytest.mark.parametrize("count", [1, 3, 5])
def test_models_handle_fewer_clients_than_segments(spark, data_root, count):
    tables = Tables(spark, str(data_root / "sf0.01"))
    txn_counts_df = (
        tables.transactions.dropna(subset="client_id").groupBy("client_id").count()
    )
    top_client_ids = {
        row.client_id for row in txn_counts_df.orderBy(desc("count")).take(count)
    }
    txns_df = tables.transactions.where(col("client_id").isin(top_client_ids))
    assert {
        row.client_id for row in segments.segment_clients(txns_df).collect()
    } == top_client_ids
    recommended = recommendations.recommend_categories(
        txns_df, tables.categories, CUTOFF
    ).collect()
    assert {row.client_id for row in recommended} <= top_client_ids
    assert bool(recommended) == (count > 1)


def test_mcc_predictions_beat_majority_class_baseline(spark, folder):
    labelled = (
        queries.predict_missing_mcc(spark, str(folder))
        .toPandas()
        .dropna(subset="actual_mcc")
    )
    train_mccs = run_duckdb_query(
        folder, "SELECT mcc FROM txns WHERE txn_time < '2024-07-01'"
    ).mcc
    assert set(labelled.predicted_mcc) <= set(train_mccs.dropna())
    baseline_accuracy = (labelled.actual_mcc == train_mccs.mode()[0]).mean()
    assert (
        labelled.actual_mcc == labelled.predicted_mcc
    ).mean() >= baseline_accuracy + 0.2


def test_mccs_after_cutoff_do_not_leak_into_training(spark):
    holdout_rows = [
        txn(n, txn_time=AFTER_CUTOFF, mcc="5411", merchant_id=n // 3)
        for n in range(2, 6)
    ]
    predicted_df = category_codes.predict_missing_mcc(
        transactions(spark, [txn(1), *holdout_rows]), CUTOFF
    )
    assert_rows(predicted_df, [(n, "5411", "5812") for n in range(2, 6)])


def test_cli_overrides_training_cutoff(spark, tmp_path):
    rows = [txn(1, txn_time=datetime(2024, 1, 1), mcc="5411"), txn(2)]
    paths = [str(write_tables(tmp_path, card_transactions=rows)), str(tmp_path / "out")]
    assert main(["query", "predict_missing_mcc", *paths, "--cutoff", "2024-02-01"]) == 0
    assert_rows(spark.read.parquet(paths[1]), [(2, "5812", "5411")])
    with pytest.raises(SystemExit):
        main(["query", "top_clients", *paths, "--cutoff", "2024-02-01"])


def test_fraud_scores_meet_holdout_auc_threshold(spark, folder):
    scored = queries.fraud_scores(spark, str(folder)).toPandas()
    assert scored.fraud_score.between(0, 1).all()
    labelled = scored.dropna(subset="is_fraud")
    fraud_ranks = labelled.fraud_score.rank()[labelled.is_fraud == 1]
    area_under_roc = (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labelled) - len(fraud_ranks)
    )
    assert area_under_roc >= 0.88


def test_labels_after_cutoff_do_not_affect_fraud_scores(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    train_df = tables.transactions.where(col("txn_time") < midnight(CUTOFF))
    scores_all_labels, scores_train_labels = (
        fraud.predict_fraud_scores(tables.transactions, labels_df, CUTOFF)
        .drop("is_fraud")
        .collect()
        for labels_df in (
            tables.fraud_labels,
            tables.fraud_labels.join(train_df, "txn_id", "left_semi"),
        )
    )
    assert dict(scores_all_labels) == dict(scores_train_labels)


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    client_mccs = run_duckdb_query(
        data_dir,
        """SELECT DISTINCT client_id, mcc, txn_time < '2024-07-01' AS is_early
        FROM txns JOIN mcc_dim USING (mcc) WHERE client_id IS NOT NULL AND txn_time IS NOT NULL""",
    )
    train_pairs, holdout_pairs = (
        set(zip(split.client_id, split.mcc, strict=True))
        for split in (
            client_mccs[client_mccs.is_early],
            client_mccs[~client_mccs.is_early],
        )
    )
    by_popularity = (
        -client_mccs[client_mccs.is_early].groupby("mcc").size()
    ).sort_values(kind="stable")
    baseline = {
        (client, code)
        for client in {client for client, _ in train_pairs}
        for code in [
            code for code in by_popularity.index if (client, code) not in train_pairs
        ][:3]
    }
    recommended = set(
        queries.recommend_categories(spark, str(data_dir)).drop("pick_rank").collect()
    )
    assert not recommended & train_pairs
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)


def test_recommends_only_mccs_used_by_other_clients_before_cutoff(spark):
    rows = [
        *[
            txn(1, mcc="A"),
            txn(2, mcc="unlisted"),
            txn(3, mcc="C", txn_time=AFTER_CUTOFF),
        ],
        *[txn(4, client_id=2, mcc="A"), txn(5, client_id=2, mcc=" B")],
    ]
    categories_df = create_df(
        spark, SCHEMAS["mcc_dim"], zip("ABCD", "abcd", strict=True)
    )
    result = recommendations.recommend_categories(
        transactions(spark, rows), categories_df, CUTOFF
    )
    assert_rows(result, [(1, 1, "B")])


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    result = queries.forecast_state_volume(spark, str(folder)).toPandas()
    last_week = run_duckdb_query(
        folder,
        """SELECT location, isodow(txn_date) AS weekday FROM txns
        WHERE txn_date BETWEEN '2024-11-27' AND '2024-12-03'""",
    ).value_counts()
    baseline = [
        last_week.get((r.state, r.txn_date.isoweekday()), 0)
        for r in result.itertuples()
    ]
    actual = result.actual_count
    predicted = result.forecast_count
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert ((predicted - actual) ** 2).sum() <= 0.85 * ((baseline - actual) ** 2).sum()


def test_constant_volume_forecast_ignores_data_from_start_date_onwards(spark):
    start = date(2024, 8, 1)
    rows = [
        txn(n, txn_time=AFTER_CUTOFF - timedelta(days=n // 4 + 1))
        for n in range(4 * 70)
    ]
    rows += [txn(-n, txn_time=AFTER_CUTOFF) for n in range(1, 100)]
    states_df = create_df(spark, SCHEMAS["us_states"], [("CA",)])
    result = forecast.forecast_state_volume(
        transactions(spark, rows), states_df, start, days=2
    )
    assert_rows(result, [("CA", start, 99, 4.0), ("CA", start + timedelta(1), 0, 4.0)])
