"""How much each optional correction changes a headline figure."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.operators import core, data_quality, hcc, pmpm, readmissions
from payerlake.operators import service_categories as sc
from payerlake.plans.marts import Marts

BIRTH_AFTER_DEATH = "test_name = 'birth date after death date'"


def _patients(rows: DataFrame) -> DataFrame:
    return rows.where("patient_id IS NOT NULL").select("patient_id").distinct()


def correction_impact(marts: Marts) -> DataFrame:
    """One row per correction: the figure as the marts define it, and with that correction alone.

    ``marts`` has no corrections on. Tables that a correction leaves as they are
    are built once and shared by both figures. A figure without rows is 0, and a NULL
    patient isn't counted as a patient. Each figure is computed and written by itself, so
    that the plans and broadcast tables of one are gone before the next begins.
    """
    def on(name):
        return replace(marts.cfg, corrections=frozenset({name}))

    def spend(labels: DataFrame) -> DataFrame:
        rows = pmpm.patient_spend(marts.mc, marts.rx, labels)
        return rows.where("NOT service_category_1 <=> 'Pharmacy'")

    def counted(hierarchy: DataFrame, without_ten: bool) -> DataFrame:
        sizes = hierarchy.where("patient_id IS NOT NULL").groupBy("patient_id").count()
        many = sizes.where(F.col("count") >= hcc.MIN_COUNT_BUCKET)
        return many.where("count != 10") if without_ten else many

    rows = F.count(F.lit(1))
    paid = F.sum("total_paid")
    stays = marts.inpatient_stay_cost
    providers = marts.lk.provider_directory
    continuing = "enrollment_status = 'Continuing'"
    within = "readmit_30_flag = 1"
    figures: dict[str, tuple[tuple[DataFrame, Column], tuple[DataFrame, Column]]] = {
        "service labels": (
            (spend(marts.service_category_grouper), paid),
            (spend(sc.first_label(marts.service_category_grouper)), paid),
        ),
        "stay cost": ((stays, F.sum("facility_paid")), (stays, paid)),
        "providers": ((marts.core_provider, rows), (core.core_provider(marts.mc, providers, once=True), rows)),
        "member months": (
            (marts.member_months, rows),
            (marts.member_months.select("patient_id", "year_month").distinct(), rows),
        ),
        "crude readmissions": (
            (marts.readmission_crude.where(within), rows),
            (readmissions.readmission_crude(marts.readmit_encounters, within_window=True).where(within), rows),
        ),
        "continuing members": (
            (_patients(marts.hcc_members.where(continuing)), rows),
            (_patients(hcc.hcc_members(marts.elig, on("continuing members")).where(continuing)), rows),
        ),
        "hierarchy": (
            (marts.hcc_hierarchy, rows),
            (hcc.hcc_hierarchy(marts.hcc_mapping, marts.lk, on("hierarchy")), rows),
        ),
        "category count": ((counted(marts.hcc_hierarchy, True), rows), (counted(marts.hcc_hierarchy, False), rows)),
        "birth after death": (
            (_patients(marts.dq_eligibility_plausibility.where(BIRTH_AFTER_DEATH)), rows),
            (_patients(data_quality.dq_eligibility_plausibility(marts.elig, any_gender=True).where(BIRTH_AFTER_DEATH)), rows),
        ),
    }
    parts = [
        marts.stage(
            f"impact_{name}_{corrected}".replace(" ", "_"),
            table.agg(F.coalesce(figure, F.lit(0)).cast(pmpm.MONEY).alias("value")).select(
                F.lit(name).alias("correction"), F.lit(corrected).alias("corrected"), "value"
            ),
        )
        for name, pair in figures.items()
        for corrected, (table, figure) in zip((False, True), pair)
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("correction")
        .agg(
            F.max(F.when(~F.col("corrected"), F.col("value"))).alias("reference_value"),
            F.max(F.when(F.col("corrected"), F.col("value"))).alias("corrected_value"),
        )
    )
