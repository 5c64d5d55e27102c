"""CCSR: clinical classification of diagnoses and procedures into categories
and body systems, in long, singular (one default per diagnosis) and wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.config import Config
from payerlake.sources.lookups import Lookups

SLOTS = 6
CATCH_ALL_PREFIX = "XXX"


def _run_time(cfg: Config):
    return F.lit(cfg.run_ts_text).alias("_model_run_time")


def ccsr_diagnosis_map(dx_map: DataFrame, cfg: Config) -> DataFrame:
    """The wide diagnosis map as one row per (code, category slot)."""
    slots = F.array(
        *[
            F.struct(
                F.col(f"ccsr_category_{k}").alias("ccsr_category"),
                F.lit(k).alias("ccsr_category_rank"),
                F.col(f"ccsr_category_{k}_description").alias("ccsr_category_description"),
            )
            for k in range(1, SLOTS + 1)
        ]
    )
    rows = dx_map.select(
        F.col("icd_10_cm_code").alias("code"),
        F.col("icd_10_cm_code_description").alias("code_description"),
        "default_ccsr_category_ip",
        "default_ccsr_category_op",
        F.inline(F.filter(slots, lambda s: s["ccsr_category"].isNotNull())),
    )
    return rows.select(
        "code",
        "code_description",
        "ccsr_category",
        "ccsr_category_rank",
        "ccsr_category_description",
        F.substring("ccsr_category", 1, 3).alias("ccsr_parent_category"),
        F.coalesce(F.col("ccsr_category") == F.col("default_ccsr_category_ip"), F.lit(False)).alias(
            "is_ip_default_category"
        ),
        F.coalesce(F.col("ccsr_category") == F.col("default_ccsr_category_op"), F.lit(False)).alias(
            "is_op_default_category"
        ),
        _run_time(cfg),
    ).distinct()


def ccsr_procedure_map(lk: Lookups, cfg: Config) -> DataFrame:
    """The procedure map with each category's parent and clinical domain."""
    names = lk.code_descriptions("icd_10_pcs", "code", "code_description")
    return (
        lk.value_set.filter(F.col("set_name") == "prccsr")
        .join(names, "code", "left")
        .select(
            "code",
            "code_description",
            F.col("category").alias("ccsr_category"),
            F.col("description").alias("ccsr_category_description"),
            F.col("extra").alias("clinical_domain"),
            F.substring("category", 1, 3).alias("ccsr_parent_category"),
            _run_time(cfg),
        )
    )


def ccsr_condition_long(condition: DataFrame, dx_pivot: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Each condition with each of its CCSR categories and body system (unmapped codes keep NULLs)."""
    systems = lk.members(
        "ccsr_body_system",
        F.col("code").alias("ccsr_parent_category"),
        F.col("category").alias("body_system"),
        F.col("description").alias("parent_category_description"),
    )
    pivot = lk.small("ccsr_dx_map", dx_pivot.drop("_model_run_time"))
    return (
        condition.select("encounter_id", "claim_id", "patient_id", "code", "diagnosis_rank")
        .join(pivot, "code", "left")
        .join(systems, "ccsr_parent_category", "left")
        .select(
            "encounter_id",
            "claim_id",
            "patient_id",
            "code",
            "code_description",
            "diagnosis_rank",
            "body_system",
            "ccsr_parent_category",
            "parent_category_description",
            "ccsr_category",
            "ccsr_category_description",
            "ccsr_category_rank",
            "is_ip_default_category",
            "is_op_default_category",
            F.lit(cfg.dxccsr_version).alias("dxccsr_version"),
            _run_time(cfg),
        )
    )


def ccsr_condition_singular(long: DataFrame, cfg: Config) -> DataFrame:
    """Primary diagnoses with their default category for inpatient ('ip') or outpatient ('op') use."""
    default = "is_ip_default_category" if cfg.record_type == "ip" else "is_op_default_category"
    return long.filter((F.col("diagnosis_rank") == 1) & (F.col(default) == F.lit(True))).select(
        "encounter_id",
        "claim_id",
        "patient_id",
        "body_system",
        "ccsr_parent_category",
        "parent_category_description",
        "ccsr_category",
        "ccsr_category_description",
        "dxccsr_version",
        "_model_run_time",
    )


def ccsr_procedure_long(procedure: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Distinct procedures of an encounter with CCSR category and clinical domain."""
    prmap = lk.members(
        "prccsr",
        "code",
        F.col("category").alias("ccsr_category"),
        F.col("description").alias("ccsr_category_description"),
        F.col("extra").alias("clinical_domain"),
    )
    return (
        procedure.select("encounter_id", "patient_id", "code", F.col("description").alias("code_description"))
        .join(prmap, "code", "left")
        .select(
            "encounter_id",
            "patient_id",
            "code",
            "code_description",
            F.substring("ccsr_category", 1, 3).alias("ccsr_parent_category"),
            "clinical_domain",
            "ccsr_category_description",
            "ccsr_category",
        )
        .distinct()
        .withColumn("prccsr_version", F.lit(cfg.prccsr_version))
        .withColumn("_model_run_time", F.lit(cfg.run_ts_text))
    )


def _category_list(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct category values of a lookup-sized table (the wide tables' columns)."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def ccsr_condition_wide(condition: DataFrame, dx_pivot: DataFrame, cfg: Config) -> DataFrame:
    """Per (encounter, claim, patient), one ``dxccsr_<category>`` column per map category.

    0 absent, 1 primary only, 2 primary and secondary, 3 secondary only;
    catch-all XXX categories give 3 when ever secondary, else -99. The
    per-group values are gathered into a map in one aggregation, and the
    columns read the map, instead of a pivot with one aggregate per column.
    Only codes, ranks and categories are read, no descriptions.
    """
    categories = _category_list(dx_pivot, "ccsr_category")
    keys = ["encounter_id", "claim_id", "patient_id"]
    # Unmapped conditions (NULL category) keep their group; most groups have a
    # NULL encounter, so the groups are formed by aggregation, never by a join.
    category_of = dx_pivot.select("code", "ccsr_category").distinct()
    ranks = condition.select(*keys, "code", "diagnosis_rank").join(category_of, "code", "left")
    ranks = ranks.groupBy(*keys, "ccsr_category").agg(
        F.min(F.when(F.col("diagnosis_rank") == 1, 1).otherwise(0)).alias("_only_first"),
        F.max(F.when(F.col("diagnosis_rank") == 1, 1).otherwise(0)).alias("_first"),
        F.max(F.when(F.col("diagnosis_rank") >= 1, 1).otherwise(0)).alias("_nth"),
        F.max(F.when(F.col("diagnosis_rank") > 1, 1).otherwise(0)).alias("_not_first"),
    )
    excluded = F.col("ccsr_category").startswith(CATCH_ALL_PREFIX)
    value = (
        F.when(F.col("_nth") == 0, 0)
        .when((F.col("_only_first") == 1) & ~excluded, 1)
        .when((F.col("_first") == 1) & (F.col("_nth") == 1) & ~excluded, 2)
        .when(F.col("_not_first") == 1, 3)
        .otherwise(-99)
    )
    entry = F.when(F.col("ccsr_category").isNotNull(), F.struct("ccsr_category", value.alias("v")))
    per_group = ranks.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
    cols = [F.coalesce(F.col("_m")[c], F.lit(0)).cast("long").alias(f"dxccsr_{c}") for c in categories]
    return per_group.select(
        *keys, *cols, F.lit(cfg.dxccsr_version).alias("dxccsr_version"), F.lit(cfg.run_ts_text).alias("_model_run_time")
    )


def ccsr_procedure_wide(long: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Per (encounter, patient), a 0/1 ``prccsr_<category>`` column per procedure category."""
    categories = _category_list(lk.members("prccsr", F.col("category").alias("c")), "c")
    keys = ["encounter_id", "patient_id"]
    per_group = long.groupBy(*keys).agg(F.collect_set("ccsr_category").alias("_s"))
    cols = [F.array_contains("_s", c).cast("int").alias(f"prccsr_{c}") for c in categories]
    return per_group.select(
        *keys, *cols, F.lit(cfg.prccsr_version).alias("prccsr_version"), F.lit(cfg.run_ts_text).alias("_model_run_time")
    )
