"""Jobs that build, update and query versioned account feature tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.lookups import (
    FeatureLookup,
    OnDemandFeature,
    SqlFunction,
    assemble_features,
)
from tablemill.features.tables import FeatureTable
from tablemill.functions.bins import bin_label, bin_index
from tablemill.functions.columns import timestamp_ntz_literal, total
from tablemill.operators.changes import (
    as_of_join,
    classify_changes,
    find_key_violations,
    classify_upsert_outcomes,
)
from tablemill.operators.cleaning import coerce_types
from tablemill.operators.joins import broadcast_if_small
from tablemill.operators.ordering import (
    get_latest_per_key,
    add_row_number,
    top_k_per_group,
)
from tablemill.plans.churn.accounts import (
    KEY,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
    UPDATED_FEATURES,
    labelled,
    read_valid_updates,
    read_accounts,
    read_updates,
)
from tablemill.sources.files import create_local_dataframe
from tablemill.sources.layout import FILE_PATH, summarize_files, write_clustered
from tablemill.streaming.latest import LatestRecordTable
from tablemill.streaming.triggers import read_file_stream
from tablemill.workspace import Workspace, run_in_parallel, materialize

TENURE_GROUP_EDGES = [0, 25, 50, 75]
TENURE_GROUPS = ["short", "mid", "long"]
AVERAGE_CHARGE = OnDemandFeature(
    "average_charge",
    SqlFunction(
        "average_monthly_charge",
        parameters={"total": "double", "months": "double"},
        returns="double",
        body="try_divide(total, months)",
    ),
    bindings={"total": "total_charges", "months": "tenure"},
)


def churn_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace ``tenure`` with a binned feature and join the result to the earlier values using time travel."""
    path = Workspace(spark, "account_features", output_dir).path("features")
    accounts = read_accounts(spark, data_dir).drop("churn")
    table = FeatureTable.create(
        accounts,
        path,
        [KEY],
        description="Subscriber features",
        tags={"source": "export"},
    )
    tenure_group = bin_label(
        bin_index("tenure", TENURE_GROUP_EDGES, closed="right"),
        TENURE_GROUPS,
        default="invalid",
    )
    merge_version = table.merge(
        table.read().select(KEY, tenure_group.alias("tenure_group"))
    )
    table.drop_features("tenure")

    current = table.read()
    previous = table.read(as_of=merge_version.committed_at).select(
        KEY, F.col("tenure").alias("earlier_tenure")
    )
    comparison = current.select(KEY, "gender", "internet_service", "tenure_group").join(
        previous, KEY
    )
    return comparison.withColumn("has_tenure", F.lit("tenure" in current.columns))


def churn_feature_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's latest update into the feature table and return every account with its outcome.

    The merge never deletes rows, so delete records are ignored.
    """
    update_cols = ["tenure", "monthly_charges", "contract"]
    path = Workspace(spark, "account_upsert", output_dir).path("features")
    table = FeatureTable.create(
        read_accounts(spark, data_dir).select(KEY, "gender", *update_cols), path, [KEY]
    )
    latest_updates = get_latest_per_key(
        read_valid_updates(spark, data_dir).filter(~F.col("is_deleted")),
        [KEY],
        UPDATE_ORDER,
    )
    updates = materialize(latest_updates.select(KEY, *update_cols, "changed_at"))
    outcomes = classify_upsert_outcomes(table.read(), updates, [KEY])
    table.merge(updates)
    return table.read().join(outcomes, KEY)


def feature_key_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return (account, timestamp) key violations, publishing the updates as a feature table if there are none."""
    updates = read_updates(spark, data_dir)
    violations = materialize(
        find_key_violations(updates, [KEY, "changed_at"], identity="update_id")
    )
    if violations.isEmpty():
        path = Workspace(spark, "account_history", output_dir).path("features")
        FeatureTable.create(
            updates,
            path,
            [KEY],
            time="changed_at",
            description="Account features over time",
        )
    return violations.withColumnRenamed("records", "updates")


def feature_change_feed(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = datetime(2024, 4, 1),
    end_time: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Return accounts that were inserted, deleted or changed monthly charge or contract between two timestamps."""
    tracked_cols = ["monthly_charges", "contract"]

    def state_as_of(timestamp: datetime) -> Column:
        sort_key = F.when(
            F.col("changed_at") <= timestamp_ntz_literal(timestamp),
            F.struct(*UPDATE_ORDER),
        )
        return F.max_by(F.when(~F.col("is_deleted"), F.struct(*tracked_cols)), sort_key)

    updates = read_valid_updates(spark, data_dir).filter(
        F.col("changed_at") <= timestamp_ntz_literal(max(start_time, end_time))
    )
    return classify_changes(
        updates.groupBy(KEY).agg(
            state_as_of(start_time).alias("old"), state_as_of(end_time).alias("new")
        ),
        [KEY],
        tracked_cols,
    )


def account_features_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_cutoff: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Write three versions of a feature table keyed by account and timestamp, and audit each stored version.

    The initial load holds the first record received for each change before ``initial_cutoff``. The second version
    upserts the last record received for every change, and the third removes accounts whose latest update is a delete.
    For each version, return its row count, change counts against the previous version and point-in-time lookup totals.
    """
    key_cols = [KEY, "changed_at"]
    updates = read_valid_updates(spark, data_dir)
    upserts = updates.filter(~F.col("is_deleted")).select(
        *key_cols, "update_id", *UPDATED_FEATURES
    )
    initial_load = top_k_per_group(
        upserts.filter(F.col("changed_at") < timestamp_ntz_literal(initial_cutoff)),
        key_cols,
        ["update_id"],
        1,
    )
    path = Workspace(spark, "account_history", output_dir).path("features")
    table = FeatureTable.create(
        materialize(initial_load.select(*key_cols, *UPDATED_FEATURES)),
        path,
        [KEY],
        time="changed_at",
    )
    initial_version = table.latest.number
    table.merge(
        materialize(
            get_latest_per_key(upserts, key_cols, ["update_id"]).drop("update_id")
        )
    )
    table.remove(
        get_latest_per_key(updates, [KEY], UPDATE_ORDER)
        .filter("is_deleted")
        .select(KEY)
    )

    def audit_version(version: int) -> tuple:
        if version == initial_version:
            change_counts = {"insert": table.versions.version(version).row_count}
        else:
            change_counts = dict(
                table.changes(version - 1, version)
                .groupBy("change_type")
                .count()
                .collect()
            )
        lookup = FeatureLookup(
            path, ["tenure"], time="observed_at", version=version, found="found"
        )
        lookup_results = lookup.transform(
            read_accounts(spark, data_dir).select(KEY, "observed_at")
        )
        counts = (
            change_counts.get(change_type, 0)
            for change_type in ("insert", "update", "delete")
        )
        return (
            version,
            *counts,
            *lookup_results.agg(F.count_if("found"), total("tenure")).first(),
        )

    schema = "table_version int, inserted bigint, updated bigint, deleted bigint, matched bigint, tenure_sum bigint"
    audits = create_local_dataframe(
        spark,
        run_in_parallel(
            spark, audit_version, range(initial_version, initial_version + 3)
        ),
        schema,
    )
    return (
        table.versions.history()
        .selectExpr("version AS table_version", "row_count")
        .join(audits, "table_version")
    )


def churn_point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leakage-free training set by joining each label to its features as of the observation time.

    Features are null if the account had no update by that time or had been deleted.
    """
    labels = labelled(read_accounts(spark, data_dir)).select(
        KEY, "churn", "observed_at"
    )
    joined = as_of_join(
        labels, read_updates(spark, data_dir), [KEY], "observed_at", UPDATE_ORDER
    )
    joined = joined.withColumnRenamed("changed_at", "feature_time")
    feature_exprs = (
        F.when(~F.col("is_deleted"), F.col(name)).alias(name)
        for name in ["feature_time", *UPDATED_FEATURES]
    )
    return joined.select(*labels.columns, *feature_exprs)


def churn_on_demand_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For every account in the update feed, look up its stored features and compute its average monthly charge."""
    feature_types = {"tenure": "double", "total_charges": "double"}
    path = Workspace(spark, "account_charges", output_dir).path("features")
    table = FeatureTable.create(
        coerce_types(
            read_accounts(spark, data_dir).select(KEY, *feature_types), feature_types
        ),
        path,
        [KEY],
    )
    keys = read_updates(spark, data_dir).select(KEY).dropna().distinct()
    features = assemble_features(
        keys, [FeatureLookup(table.path, found="found"), AVERAGE_CHARGE]
    )
    return features.select(KEY, "found", *feature_types, "average_charge")


def sync_online_features(
    spark: SparkSession,
    updates_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the available update files into the serving table and return its non-deleted accounts."""
    workspace = Workspace(spark, "online_features", output_dir)
    table = LatestRecordTable(spark, workspace.path("features"), [KEY], UPDATE_ORDER)
    table.sync(
        read_file_stream(spark, updates_dir, UPDATE_SCHEMA, files_per_batch),
        workspace.path("checkpoint"),
    )
    return (
        table.read()
        .filter(~F.col("is_deleted"))
        .select(KEY, "update_id", "changed_at", *UPDATED_FEATURES)
    )


def updates_clustered_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_files: int = 8,
) -> DataFrame:
    """Rewrite the updates clustered by account and tenure, and return each row's file number.

    Clustering keeps each account's rows in few files. Fails if ``output_dir`` already contains clustered output.
    """
    cluster_cols = [KEY, "tenure"]
    target_path = Workspace(spark, "clustered_updates", output_dir).path("updates")
    clustered = write_clustered(
        read_updates(spark, data_dir), target_path, cluster_cols, min_files
    )
    file_stats = add_row_number(
        summarize_files(clustered, cluster_cols),
        ["first_key", "last_key", "file"],
        "file_no",
        start=0,
    )
    file_numbers = broadcast_if_small(file_stats.select("file", "file_no"))
    joined = clustered.withColumn("file", F.col(FILE_PATH)).join(file_numbers, "file")
    return joined.select("update_id", *cluster_cols, F.col("file_no").cast("int"))
