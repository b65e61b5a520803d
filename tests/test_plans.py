"""Scalability tests for physical plans, salting and the shared scratch directory."""

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_rows, make_correction, create_df, transactions, txn
from tillroll.analytics.cities import city_transitions
from tillroll.catalog import QUERIES
from tillroll.ingest import corrections
from tillroll.ingest.history import TransactionHistory
from tillroll.models import fraud
from tillroll.operators.ordered import with_previous
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize, scratch_scope, get_scratch_root
from tillroll.reports.catalog import REPORTS
from tillroll.reports.tallies import compute_aggregations
from tillroll.sources.tables import SCHEMAS, Tables
from tillroll.storage import files


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_root, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.fixture
def history_merge_plans(spark, as_if_large, plan_of, tmp_path, monkeypatch):
    """Return a function that merges changes into a small history and captures each write's plan."""

    def merge(*changes: dict) -> str:
        def spy_write(df: DataFrame):
            plans.append(plan_of(df))
            return original_write.fget(df)

        changes_df = create_df(spark, SCHEMAS["transaction_corrections"], changes)
        plans, original_write = [], type(changes_df).write
        with monkeypatch.context() as patch:
            patch.setattr(type(changes_df), "write", property(spy_write))
            history.merge(changes_df)
        return "".join(plans)

    history = TransactionHistory(spark, str(tmp_path))
    history.create(transactions(spark, map(txn, range(50))))
    return merge


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("top_clients", 1, "client_id amount"),
        ("top_cities", 1, "amount merchant_city"),
        ("use_chip_classes", 1, "use_chip"),
        ("category_ranks_by_city", 2, "merchant_city mcc"),
        ("monthly_city_statistics", 2, "txn_time amount merchant_city"),
        ("client_rolling_spend", 2, "txn_time client_id amount"),
        ("client_profile", 2, "txn_time client_id amount merchant_city mcc"),
    ],
)
def test_query_uses_one_pruned_scan_and_aggregates_before_shuffle(
    query_plan, name, shuffles, columns
):
    plan = query_plan(name)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert plan.index("partial_") < plan.index(") Exchange")
    assert "Python" not in plan


def test_filters_are_pushed_down(query_plan):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", query_plan("client_rolling_spend")
    )
    assert (
        "IsNotNull(client_id)" in pushed_filters
        and "IsNotNull(txn_time)" in pushed_filters
    )


def test_amount_is_parsed_once_when_filtered_and_summed(query_plan):
    assert query_plan("top_cities").count("translate(") == 1


@pytest.mark.parametrize("name", ["top_clients_by_city", "sample_by_location"])
def test_window_group_limit_is_applied_before_shuffle(query_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", query_plan(name))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_shuffles_only_partial_aggregates(spark, data_root, plan_of, report):
    lines = Tables(spark, str(data_root / "sf0.001")).lines
    plan = plan_of(*compute_aggregations(lines, [report.tally()], strict=False))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert count_plan_nodes(plan, "HashAggregate") == 2
    assert "Python" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = create_df(
        spark, "key int", zip([1] * 200 + [None] * 100 + list(range(9)))
    ).repartition(8)
    lookup_df = create_df(
        spark, "key int, name string", [(1, "hot"), (2, "cold"), (None, "none")]
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", "false")
    id_col = col("id")
    df = spark.range(30_000, numPartitions=32).select((id_col % 2 * id_col).alias("id"))
    partition_counts_df = (
        lookup_join(df, spark.range(30_000), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 5000


def test_lookup_table_is_broadcast_only_if_known_to_be_small(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(10)
    assert (
        count_plan_nodes(
            plan_of(lookup_join(df, spark.range(10**3), ["id"])), "SortMergeJoin"
        )
        == 0
    )
    assert (
        count_plan_nodes(
            plan_of(lookup_join(df, spark.range(10**9), ["id"])), "SortMergeJoin"
        )
        == 1
    )


@pytest.mark.parametrize(
    "column", ["name", "array(name)", "struct(name)", "map(1, name)"]
)
def test_large_but_highly_compressible_table_is_not_broadcast(
    spark, configure, plan_of, column
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    names_df = spark.range(5000).withColumn("name", lit("Long " * 2000))
    lookup_df = materialize(names_df.selectExpr("id", f"{column} AS city"))
    assert (
        count_plan_nodes(
            plan_of(lookup_join(spark.range(10), lookup_df, ["id"])), "SortMergeJoin"
        )
        == 1
    )


def test_top_k_splits_groups_before_limiting_for_large_k(spark, plan_of):
    df = spark.range(10, numPartitions=2).withColumn("key", col("id") % 2)
    plan = plan_of(top_k_per_group(df, ["key"], ["id"], 5000))
    assert re.search(r"hashpartitioning\(key#\d+L, _part", plan)


def test_ledger_is_never_shuffled(spark, as_if_large, plan_of, tmp_path):
    ledger = corrections.Ledger(spark, str(tmp_path))
    ledger.create(transactions(spark, map(txn, range(50))))
    changes_df = create_df(
        spark, SCHEMAS["transaction_corrections"], [make_correction(1, 7, day=1)]
    )
    latest_changes_df = corrections.latest_changes(changes_df)
    entries_df = ledger.versions.read()

    assert count_plan_nodes(plan_of(ledger.current()), "Exchange") == 0
    point_lookup_plan = plan_of(ledger.entries_of(latest_changes_df.select("txn_id")))
    assert (
        count_plan_nodes(point_lookup_plan, "Exchange") == 0
        and "EqualTo(txn_id,7)" in point_lookup_plan
    )
    bulk_lookup_df = ledger.entries_of(spark.range(2000).toDF("txn_id"))
    merge_dfs = [
        step(latest_changes_df, entries_df)
        for step in (corrections.effects, corrections.merged)
    ]
    for plan in map(plan_of, [bulk_lookup_df, *merge_dfs]):
        assert count_plan_nodes(plan, "Exchange") == 1 and "Bucketed: true" in plan


def test_history_is_fully_scanned_once_and_only_for_new_changes(history_merge_plans):
    def count_columns_per_scan(plans: str) -> list[int]:
        return [
            *map(
                int,
                re.findall(r"Scan parquet spark_catalog\S+\nOutput \[(\d+)\]", plans),
            )
        ]

    plans = history_merge_plans(make_correction(1, 7, day=1))
    assert count_columns_per_scan(plans) == [2, 19]
    assert plans.count("Bucketed: true") == 2
    assert count_columns_per_scan(
        history_merge_plans(make_correction(1, 7, day=1))
    ) == [2]


def test_numbered_versions_are_not_rescanned_to_find_adjacent_versions(
    history_merge_plans,
):
    scans = re.findall(
        r"ReadSchema: .*", history_merge_plans(make_correction(1, 7, day=1))
    )
    assert sum("version_no" in scan for scan in scans) == 1


def test_city_transitions_shuffle_visits_once_before_aggregation(
    spark, data_root, plan_of
):
    plan = plan_of(
        city_transitions(Tables(spark, str(data_root / "sf0.001")).transactions)
    )
    partition_keys = re.findall(r"(?:hash|range)partitioning\((\w+)", plan)
    assert count_plan_nodes(plan, "Exchange") == 2 and partition_keys == [
        "card_id",
        "previous_city",
    ]


def test_ordered_scan_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).withColumn("key", col("id") % 2 * col("id"))
    by_partition = with_previous(df, ["key"], ["id"], "id").groupBy(
        spark_partition_id()
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.max("previous_id")
    ).collect()
    assert max(stats.rows for stats in partition_stats) < 3000


def test_unlabelled_training_rows_are_dropped_before_card_hour_join(spark, monkeypatch):
    def spy_join(df: DataFrame, card_usage_df: DataFrame) -> DataFrame:
        joined_ids.extend(row.txn_id for row in df.collect())
        return original_join(df, card_usage_df)

    joined_ids, original_join = [], fraud._with_haste
    monkeypatch.setattr(fraud, "_with_haste", spy_join)
    txns_df = transactions(
        spark, [txn(1), txn(2), txn(2), txn(3, txn_time=datetime(2024, 8, 1))]
    )
    fraud.predict_fraud_scores(
        txns_df, create_df(spark, SCHEMAS["fraud_labels"], [(2, 0)]), date(2024, 7, 1)
    )
    assert sorted(joined_ids) == [2, 3]


def test_fraud_scoring_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def spy_join(df: DataFrame, card_usage_df: DataFrame) -> DataFrame:
        file_row_counts.append(
            [
                row_count
                for _, row_count in df.groupBy("_metadata.file_name").count().collect()
            ]
        )
        return original_join(df, card_usage_df)

    file_row_counts = []
    original_join = fraud._with_haste
    monkeypatch.setattr(fraud, "_with_haste", spy_join)
    monkeypatch.setattr(fraud, "_ROWS_PER_TASK", 200, raising=False)
    for count in (2000, 8000):
        txns_df = transactions(spark, [txn(n) for n in range(count)])
        fraud.predict_fraud_scores(
            txns_df,
            create_df(spark, SCHEMAS["fraud_labels"], [(2, 0)]),
            date(2024, 1, 1),
        )
    assert [sum(row_counts) for row_counts in file_row_counts] == [2000, 8000]
    assert max(map(max, file_row_counts)) < 300


def test_fraud_scoring_deduplicates_transactions_to_avoid_skew(spark):
    txns_df = transactions(
        spark, [txn(n) for n in range(2000)] + [txn(7)] * 4000 + [txn(8)]
    )
    partition_counts_df = (
        fraud._partition_features_by_id(txns_df).groupBy(spark_partition_id()).count()
    )
    assert sum(row_count for _, row_count in partition_counts_df.collect()) <= 2001
    labels_df = create_df(spark, SCHEMAS["fraud_labels"], [(7, 1)])
    assert_rows(
        fraud.predict_fraud_scores(txns_df, labels_df, date(2024, 1, 1)),
        [(n, 1 if n == 7 else None, 0.0) for n in range(2000)],
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_data_dir(df: DataFrame) -> str:
        return df.inputFiles()[0].rpartition("/")[0]

    existing_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(1)))
        assert Path(scoped_dir).name in files.names(spark, get_scratch_root(spark))
    assert files.exists(spark, existing_dir) and not files.exists(spark, scoped_dir)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
