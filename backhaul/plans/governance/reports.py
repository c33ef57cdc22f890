"""Audits of the feature lists of earlier model versions."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.sql import aliased_columns, with_sql_columns
from backhaul.operators import governance
from backhaul.operators.joins import top_n_per_key
from backhaul.sources.store import Store
from backhaul.sources.tables import read_table

EXAMPLES = 5


def feature_usage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report why each model version uses or drops each column. Writes the audit and its used and dropped subsets."""
    store = Store(spark, out_dir)
    audit = store.write(
        "feature_audit",
        governance.audit_features(read_table(spark, data_dir, "feature_lists")),
    )
    store.write_all(
        {
            "used_features": audit.filter("is_used"),
            "dropped_features": audit.filter("NOT is_used"),
        }
    )
    return audit


def feature_inventory_by_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare versions by created, retained and dropped features, and flag versions with target leakage.

    Writes ``feature_inventory``, ``version_summary`` and ``release_checklist``.
    """
    store = Store(spark, out_dir)
    feature_lists = read_table(spark, data_dir, "feature_lists")
    inventory = store.write(
        "feature_inventory", governance.inventory_features(feature_lists)
    )
    summary = store.write("version_summary", governance.summarize_versions(inventory))
    store.write("release_checklist", governance.release_checklist(summary))
    return summary.drop("identifiers_used")


def feature_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's used features per feature group, listing the first five by name as examples."""
    feature_lists = read_table(spark, data_dir, "feature_lists")
    used_features = (
        feature_lists.filter("stage = 'used'")
        .select("model_version", "feature")
        .distinct()
    )
    categorized = with_sql_columns(
        used_features, {"feature_group": governance.FEATURE_GROUP}
    )
    keys = ["model_version", "feature_group"]
    examples = top_n_per_key(categorized, keys, ["feature"], EXAMPLES, "place").groupBy(
        *keys
    )
    counts = categorized.groupBy(*keys).agg(
        *aliased_columns({"feature_count": "count(1)"})
    )
    return counts.join(
        examples.agg(
            *aliased_columns({"examples": "sort_array(collect_list(feature))"})
        ),
        keys,
    )


def feature_name_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check feature names for substrings of disallowed columns, and flag used features that match for review.

    This catches names that exact matching misses, such as ``risk_tier_High``, at the cost of some false positives.
    """
    audit = governance.audit_features(read_table(spark, data_dir, "feature_lists"))
    screened = audit.selectExpr(
        "model_version",
        "feature",
        "is_used",
        f"{governance.NAME_SUSPICION} AS suspicion",
    )
    return with_sql_columns(
        screened, {"needs_review": "is_used AND suspicion != 'none'"}
    )
