"""Acute inpatient encounters: group a patient's inpatient claims into stays.

Steps:
1. ``inpatient_claims`` rolls qualifying claims up to one row each with stay
   dates and data-quality flags.
2. ``stitch_encounters`` merges a patient's overlapping, same-day and
   continued claims into encounters.
3. ``encounter_dates`` / ``encounter_attributes`` give each encounter its
   dates and admission and discharge codes.
4. ``attach_professional_claims`` attaches clinician claims billed at an
   inpatient hospital (place of service 21) to the encounter containing them.
5. ``claim_encounter_data`` and ``encounter_grouper`` publish the per-claim
   and per-line results.

No step joins a patient's claims pairwise: stitching uses sorted running
scans, and containment uses a per-day lookup, so a placeholder patient with
millions of claims costs linear work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.codes import ROOM_AND_BOARD_CODES, INPATIENT_BILL_CLASSES, bill_class
from payerlake.functions.day_ranges import day_ranges, interval_ranges, used_levels
from payerlake.functions.ordered import day_bucket, first_at_or_after, running_max, sort_key
from payerlake.functions.sieve import rows_of_keys

ENCOUNTER_TYPE = "acute inpatient"
STILL_A_PATIENT = "30"

# Columns checked for disagreement across lines (_not_unique) and absence (_missing).
CHECKED_COLUMNS = [
    "patient_id",
    "claim_start_date",
    "claim_end_date",
    "admission_date",
    "discharge_date",
    "admit_type_code",
    "admit_source_code",
    "discharge_disposition_code",
    "facility_npi",
    "claim_type",
]

# The 26 flags of the quality summary, in report order.
QUALITY_FLAGS = [
    "patient_id_not_unique",
    "patient_id_missing",
    "claim_start_date_not_unique",
    "claim_start_date_missing",
    "claim_end_date_not_unique",
    "claim_end_date_missing",
    "claim_start_date_after_claim_end_date",
    "admission_date_not_unique",
    "admission_date_missing",
    "discharge_date_not_unique",
    "discharge_date_missing",
    "admission_date_after_discharge_date",
    "admit_type_code_not_unique",
    "admit_type_code_missing",
    "admit_source_code_not_unique",
    "admit_source_code_missing",
    "discharge_disposition_code_not_unique",
    "discharge_disposition_code_missing",
    "facility_npi_not_unique",
    "facility_npi_missing",
    "claim_type_not_unique",
    "claim_type_missing",
    "claim_type_not_institutional",
    "start_date_not_determined",
    "end_date_not_determined",
    "start_date_after_end_date",
]

PROBLEM_FLAGS = [
    "patient_id_not_unique",
    "patient_id_missing",
    "discharge_disposition_code_not_unique",
    "discharge_disposition_code_missing",
    "facility_npi_not_unique",
    "facility_npi_missing",
    "start_date_not_determined",
    "end_date_not_determined",
    "start_date_after_end_date",
]
INSIGHT_FLAGS = [f for f in QUALITY_FLAGS if f not in PROBLEM_FLAGS]


def _b(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def acute_claim_ids(mc: DataFrame, ms_drg: DataFrame, apr_drg: DataFrame) -> DataFrame:
    """Ids of the claims that qualify as acute inpatient (see ``inpatient_claims``), a small part of all.

    Three flags per claim settle it, so that later steps sort and shuffle the lines of these claims alone.
    """
    codes = mc.filter(F.col("claim_id").isNotNull()).select(
        "claim_id", "revenue_center_code", "bill_type_code", "ms_drg_code", "apr_drg_code"
    )
    codes = codes.join(ms_drg.select(F.col("code").alias("ms_drg_code"), F.lit(1).alias("_ms")), "ms_drg_code", "left")
    codes = codes.join(apr_drg.select(F.col("code").alias("apr_drg_code"), F.lit(1).alias("_apr")), "apr_drg_code", "left")
    flags = codes.select(
        "claim_id",
        _b(F.col("revenue_center_code").isin(ROOM_AND_BOARD_CODES)).alias("_rb"),
        _b(F.col("_ms").isNotNull() | F.col("_apr").isNotNull()).alias("_drg"),
        _b(bill_class().isin(INPATIENT_BILL_CLASSES)).alias("_bill"),
    )
    return (
        flags.filter("_rb + _drg + _bill > 0")
        .groupBy("claim_id")
        .agg(*[F.max(c).alias(c) for c in ("_rb", "_drg", "_bill")])
        .filter("_rb + _drg + _bill = 3")
        .select("claim_id")
    )


def inpatient_claims(mc: DataFrame, ms_drg: DataFrame, apr_drg: DataFrame) -> DataFrame:
    """One row per acute inpatient (claim_id, data_source), with stay dates and flags.

    A claim qualifies, whatever its claim type, when some line has a
    room-and-board revenue code, some line a known MS-DRG or APR-DRG, and some
    line an inpatient bill class. Header values are rolled up per
    (claim, data source); quality flags are judged per claim over all lines.
    """
    lines = mc.filter(F.col("claim_id").isNotNull()).select(
        "claim_id", "data_source", "revenue_center_code", "bill_type_code", "ms_drg_code", "apr_drg_code",
        *CHECKED_COLUMNS,
    )
    lines = lines.join(ms_drg.select(F.col("code").alias("ms_drg_code"), F.lit(1).alias("_ms")), "ms_drg_code", "left")
    lines = lines.join(apr_drg.select(F.col("code").alias("apr_drg_code"), F.lit(1).alias("_apr")), "apr_drg_code", "left")
    part = [
        F.max(_b(F.col("revenue_center_code").isin(ROOM_AND_BOARD_CODES))).alias("_rb"),
        F.max(_b(F.col("_ms").isNotNull() | F.col("_apr").isNotNull())).alias("_drg"),
        F.max(_b(bill_class().isin(INPATIENT_BILL_CLASSES))).alias("_bill"),
    ]
    for c in CHECKED_COLUMNS:
        part += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    per_source = lines.groupBy("claim_id", "data_source").agg(*part)
    # A claim has few data sources, so the per-claim window is small.
    claim = Window.partitionBy("claim_id")
    g = per_source
    for c in ["_rb", "_drg", "_bill"]:
        g = g.withColumn(f"{c}_claim", F.max(c).over(claim))
    for c in CHECKED_COLUMNS:
        g = g.withColumn(f"_cmin_{c}", F.min(f"_min_{c}").over(claim)).withColumn(
            f"_cmax_{c}", F.max(f"_max_{c}").over(claim)
        )
    g = g.filter((F.col("_rb_claim") == 1) & (F.col("_drg_claim") == 1) & (F.col("_bill_claim") == 1))

    start = F.coalesce(F.col("_min_admission_date"), F.col("_min_claim_start_date"))
    end = F.coalesce(F.col("_max_discharge_date"), F.col("_max_claim_end_date"))
    used_start = (
        F.when(F.col("_min_admission_date").isNotNull(), F.lit("admission_date"))
        .when(F.col("_min_claim_start_date").isNotNull(), F.lit("claim_start_date"))
    )
    used_end = (
        F.when(F.col("_max_discharge_date").isNotNull(), F.lit("discharge_date"))
        .when(F.col("_max_claim_end_date").isNotNull(), F.lit("claim_end_date"))
    )
    flags: dict[str, Column] = {}
    for c in CHECKED_COLUMNS:
        flags[f"{c}_not_unique"] = _b(F.col(f"_cmin_{c}") != F.col(f"_cmax_{c}"))
        flags[f"{c}_missing"] = _b(F.col(f"_cmax_{c}").isNull())
    flags["claim_start_date_after_claim_end_date"] = _b(
        F.col("_cmin_claim_start_date") > F.col("_cmax_claim_end_date")
    )
    flags["admission_date_after_discharge_date"] = _b(F.col("_cmin_admission_date") > F.col("_cmax_discharge_date"))
    flags["claim_type_not_institutional"] = _b(
        (F.col("_cmax_claim_type") != "institutional") & (F.col("_cmin_claim_type") != "institutional")
    )
    flags["start_date_not_determined"] = _b(used_start.isNull())
    flags["end_date_not_determined"] = _b(used_end.isNull())
    flags["start_date_after_end_date"] = _b(start > end)

    out = g.select(
        "claim_id",
        F.col("_max_patient_id").alias("patient_id"),
        "data_source",
        F.col("_min_claim_start_date").alias("claim_start_date"),
        F.col("_max_claim_end_date").alias("claim_end_date"),
        F.col("_min_admission_date").alias("admission_date"),
        F.col("_max_discharge_date").alias("discharge_date"),
        F.col("_max_admit_source_code").alias("admit_source_code"),
        F.col("_max_admit_type_code").alias("admit_type_code"),
        F.col("_max_discharge_disposition_code").alias("discharge_disposition_code"),
        F.col("_max_facility_npi").alias("facility_npi"),
        F.col("_max_claim_type").alias("claim_type"),
        start.alias("start_date"),
        end.alias("end_date"),
        used_start.alias("date_used_as_start_date"),
        used_end.alias("date_used_as_end_date"),
        *[c.alias(n) for n, c in flags.items()],
    )
    problem = F.greatest(*[F.col(f) for f in PROBLEM_FLAGS])
    insight = F.greatest(*[F.col(f) for f in INSIGHT_FLAGS])
    return out.withColumn("dq_problem", problem).withColumn("dq_insight", insight)


def stitch_encounters(claims: DataFrame) -> DataFrame:
    """Assign each (patient, claim) the id of the encounter it belongs to.

    Claims of a patient are ordered by (end, start, claim id), NULLs last. An
    earlier claim ``a`` links to a later claim ``b`` at the same non-NULL
    facility when their ends are equal, ``a`` ends on or after ``b`` starts, or
    ``b`` starts the day after ``a`` ends and ``a`` was discharged as still a
    patient. A claim closes an encounter when no link passes over it; every
    claim takes the id of the first closing claim at or after it, so claims
    from another facility that sort between linked claims join the encounter.

    Plan: the furthest link of each claim ("reach") is a prefix maximum over
    the facility's claims sorted by start date, looked up per distinct date;
    the closing test is a running maximum of reach; the id is a backward fill.
    All three scans are bucketed by day (see ``payerlake.functions.ordered``).
    """
    base = claims.select(
        "patient_id", "claim_id", "data_source", "facility_npi", "start_date", "end_date", "discharge_disposition_code"
    )
    keyed = base.withColumn(
        "_key", sort_key(F.col("end_date"), F.col("start_date"), F.col("claim_id"), F.col("data_source"))
    )
    known = keyed.filter(F.col("patient_id").isNotNull())
    unknown = keyed.filter(F.col("patient_id").isNull()).select(
        "patient_id", "claim_id", F.lit(None).cast("string").alias("encounter_id")
    )

    linkable = known.filter(F.col("facility_npi").isNotNull())
    pf = ["patient_id", "facility_npi"]
    # Latest claim (by order) among those starting on each date, per facility.
    by_start = (
        linkable.filter(F.col("start_date").isNotNull())
        .groupBy(*pf, F.col("start_date").alias("_d"))
        .agg(F.max("_key").alias("_m"))
        .withColumn("_q", F.lit(0))
    )
    # Each claim may link to claims starting on or before its end (or the next
    # day when discharged as still a patient).
    limit = F.when(
        F.col("discharge_disposition_code") == STILL_A_PATIENT, F.date_add(F.col("end_date"), 1)
    ).otherwise(F.col("end_date"))
    linkable = linkable.withColumn("_limit", limit)
    asks = (
        linkable.filter(F.col("_limit").isNotNull())
        .select(*pf, F.col("_limit").alias("_d"))
        .distinct()
        .withColumn("_m", F.lit(None).cast(by_start.schema["_m"].dataType))
        .withColumn("_q", F.lit(1))
    )
    upto = Window.partitionBy(*pf).orderBy("_d", "_q").rowsBetween(Window.unboundedPreceding, 0)
    prefix = (
        by_start.unionByName(asks)
        .withColumn("_pm", F.max("_m").over(upto))
        .filter(F.col("_q") == 1)
        .select(*pf, F.col("_d").alias("_limit"), F.col("_pm").alias("_reach_start"))
    )
    same_end = (
        linkable.filter(F.col("end_date").isNotNull())
        .groupBy(*pf, "end_date")
        .agg(F.max("_key").alias("_reach_end"))
    )
    cols = ["patient_id", "claim_id", "start_date", "end_date", "_key"]
    linked = (
        linkable.join(prefix, [*pf, "_limit"], "left")
        .join(same_end, [*pf, "end_date"], "left")
        .select(*cols, F.greatest("_key", "_reach_start", "_reach_end").alias("_reach"))
    )
    # Claims without a facility link to nothing; their reach is themselves.
    isolated = known.filter(F.col("facility_npi").isNull()).select(*cols, F.col("_key").alias("_reach"))
    ordered = linked.unionByName(isolated)
    ordered = ordered.withColumn("_bucket", day_bucket(F.col("end_date"), F.col("start_date")))
    ordered = running_max(ordered, ["patient_id"], "_bucket", "_key", "_reach", "_span")
    # Carry the closing claim's id inside a struct, so a closing row is never NULL.
    ordered = ordered.withColumn(
        "_closing", F.when(F.col("_span") == F.col("_key"), F.struct(F.col("claim_id").alias("id")))
    )
    ordered = first_at_or_after(ordered, ["patient_id"], "_bucket", "_key", "_closing", "_enc")
    stitched = ordered.select("patient_id", "claim_id", F.col("_enc.id").alias("encounter_id"))
    return stitched.unionByName(unknown).distinct()


def encounter_dates(stitched: DataFrame, claims: DataFrame) -> DataFrame:
    """Start (min start) and end (max end) of each encounter's claims."""
    dates = claims.select("claim_id", "start_date", "end_date")
    return (
        stitched.filter(F.col("encounter_id").isNotNull())
        .join(dates, "claim_id", "inner")
        .groupBy("patient_id", "encounter_id")
        .agg(F.min("start_date").alias("encounter_start_date"), F.max("end_date").alias("encounter_end_date"))
    )


def attach_professional_claims(mc: DataFrame, enc_dates: DataFrame) -> DataFrame:
    """Attach claims with a place-of-service 21 line to the encounter containing them.

    A claim's span runs over all its lines (start falls back from claim start
    to line start, claim end, line end; the end is the mirror). A match is an
    encounter of the same patient whose dates contain both ends.

    Counting them needs no pairs and no row per day: an encounter's dates become a
    few day ranges, and a claim looks in the ranges that hold its first day, counting
    encounters that end on or after its last day. Both sides are grouped by dates
    first, so a range holds as many rows as there are pairs of dates, however many
    claims a patient has.
    """
    pos21 = mc.filter(F.col("place_of_service_code") == "21").select("claim_id").distinct()
    lines = rows_of_keys(mc, pos21, "claim_id")
    s = F.coalesce("claim_start_date", "claim_line_start_date", "claim_end_date", "claim_line_end_date")
    e = F.coalesce("claim_end_date", "claim_line_end_date", "claim_start_date", "claim_line_start_date")
    claims = lines.groupBy("patient_id", "claim_id").agg(F.min(s).alias("start_date"), F.max(e).alias("end_date"))

    enc = enc_dates.filter(
        F.col("encounter_start_date").isNotNull()
        & F.col("encounter_end_date").isNotNull()
        & (F.col("encounter_start_date") <= F.col("encounter_end_date"))
    )
    stock = (
        enc.select(
            "patient_id",
            F.inline(interval_ranges(F.col("encounter_start_date"), F.col("encounter_end_date"))),
            F.col("encounter_end_date").alias("_k"),
            "encounter_id",
        )
        .groupBy("patient_id", "level", "slot", "_k")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("encounter_id").alias("_id"))
    )
    dates = (
        claims.filter(F.col("patient_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select(
            "patient_id",
            F.least("start_date", "end_date").alias("_day"),
            F.greatest("start_date", "end_date").alias("_k"),
        )
        .distinct()
    )
    probes = dates.join(used_levels(stock, "patient_id"), "patient_id").select(
        "patient_id", F.inline(day_ranges(F.col("_day"), F.col("levels"))), "_k", "_day"
    )
    # In a range, from the latest end down: encounters come before claims that end on the same day.
    w = (
        Window.partitionBy("patient_id", "level", "slot")
        .orderBy(F.col("_k").desc(), F.col("_day").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    found = (
        stock.unionByName(probes, allowMissingColumns=True)
        .withColumn("_count", F.sum("_n").over(w))
        .withColumn("_first", F.first("_id", ignorenulls=True).over(w))
        .filter(F.col("_day").isNotNull() & (F.col("_count") > 0))
        .groupBy("patient_id", "_day", "_k")
        .agg(F.sum("_count").alias("_count"), F.min("_first").alias("_first"))
    )
    out = claims.withColumn("_day", F.least("start_date", "end_date")).withColumn(
        "_k", F.greatest("start_date", "end_date")
    )
    out = out.join(found, ["patient_id", "_day", "_k"], "left")
    n = F.coalesce(F.col("_count"), F.lit(0)).cast("int")
    return out.select(
        "patient_id",
        "claim_id",
        "start_date",
        "end_date",
        F.when(n == 1, F.col("_first")).alias("encounter_id"),
        F.when(n == 0, F.lit(1)).otherwise(F.lit(0)).alias("orphan_claim_flag"),
        n.alias("encounter_count"),
    )


def claim_encounter_crosswalk(stitched: DataFrame, professional: DataFrame) -> DataFrame:
    """Each claim that belongs to exactly one encounter, with that encounter."""
    prof = professional.filter(F.col("encounter_count") == 1).select("patient_id", "claim_id", "encounter_id")
    return stitched.select("patient_id", "claim_id", "encounter_id").unionByName(prof).distinct()


def encounter_attributes(claims: DataFrame, enc_dates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per inpatient claim: its encounter's dates, admission codes and discharge code.

    Admission source and type come from the claims that start the encounter,
    the discharge disposition from the claims that end it (maximum as text).
    """
    rows = (
        claims.select(
            "patient_id", "claim_id", "start_date", "end_date",
            "admit_source_code", "admit_type_code", "discharge_disposition_code",
        )
        .join(crosswalk, ["claim_id", "patient_id"], "left")
        .join(enc_dates, ["patient_id", "encounter_id"], "left")
    )
    starts = F.col("start_date") == F.col("encounter_start_date")
    ends = F.col("end_date") == F.col("encounter_end_date")
    per_encounter = (
        rows.filter(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            F.max(F.when(starts, F.col("admit_source_code"))).alias("encounter_admit_source_code"),
            F.max(F.when(starts, F.col("admit_type_code"))).alias("encounter_admit_type_code"),
            F.max(F.when(ends, F.col("discharge_disposition_code"))).alias("encounter_discharge_disposition_code"),
        )
    )
    return rows.join(per_encounter, "encounter_id", "left").select(
        "patient_id",
        "claim_id",
        "encounter_id",
        "encounter_start_date",
        "encounter_end_date",
        "encounter_admit_source_code",
        "encounter_admit_type_code",
        "encounter_discharge_disposition_code",
        "start_date",
        "end_date",
    )


CLAIM_ENCOUNTER_COLUMNS = [
    "patient_id",
    "claim_id",
    "start_date",
    "end_date",
    "encounter_type",
    "encounter_id",
    "encounter_start_date",
    "encounter_end_date",
    "encounter_admit_source_code",
    "encounter_admit_type_code",
    "encounter_discharge_disposition_code",
    "orphan_claim_flag",
    "encounter_count",
]


def claim_encounter_data(attributes: DataFrame, professional: DataFrame) -> DataFrame:
    """Encounter fields per claim: inpatient claims plus unmatched or ambiguous clinician claims.

    Clinician claims matched to exactly one encounter are not included (they
    appear only in the crosswalk), as the table is defined.
    """
    inst = attributes.select(
        "patient_id",
        "claim_id",
        "start_date",
        "end_date",
        F.lit(ENCOUNTER_TYPE).alias("encounter_type"),
        "encounter_id",
        "encounter_start_date",
        "encounter_end_date",
        "encounter_admit_source_code",
        "encounter_admit_type_code",
        "encounter_discharge_disposition_code",
        F.lit(0).alias("orphan_claim_flag"),
        F.lit(1).alias("encounter_count"),
    )
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("date")
    prof = professional.filter((F.col("orphan_claim_flag") == 1) | (F.col("encounter_count") > 1)).select(
        "patient_id",
        "claim_id",
        "start_date",
        "end_date",
        F.lit(ENCOUNTER_TYPE).alias("encounter_type"),
        null_s.alias("encounter_id"),
        null_d.alias("encounter_start_date"),
        null_d.alias("encounter_end_date"),
        null_s.alias("encounter_admit_source_code"),
        null_s.alias("encounter_admit_type_code"),
        null_s.alias("encounter_discharge_disposition_code"),
        "orphan_claim_flag",
        "encounter_count",
    )
    return inst.unionByName(prof)


ENCOUNTER_GROUPER_COLUMNS = [
    "claim_id",
    "claim_line_number",
    "claim_type",
    "patient_id",
    "member_id",
    "service_category_1",
    "service_category_2",
    "encounter_type",
    "encounter_id",
    "encounter_start_date",
    "encounter_end_date",
    "encounter_admit_source_code",
    "encounter_admit_type_code",
    "encounter_discharge_disposition_code",
    "orphan_claim_flag",
    "encounter_count",
    "data_source",
]


def encounter_grouper(mc: DataFrame, claim_data: DataFrame, grouper: DataFrame) -> DataFrame:
    """Every claim line with its encounter fields and service categories."""
    enc = claim_data.drop("start_date", "end_date")
    labels = grouper.select("claim_id", "claim_line_number", "service_category_1", "service_category_2")
    lines = mc.select("claim_id", "claim_line_number", "claim_type", "patient_id", "member_id", "data_source")
    return (
        lines.join(enc, ["claim_id", "patient_id"], "left")
        .join(labels, ["claim_id", "claim_line_number"], "left")
        .select(*ENCOUNTER_GROUPER_COLUMNS)
    )


def encounter_quality_summary(claims: DataFrame) -> DataFrame:
    """The 29 numbered counts of the inpatient claims quality summary."""
    fields = [
        ("01 Total acute inpatient institutional claims", F.count(F.lit(1))),
        ("02 Acute inpatient institutional claims with insights", F.sum("dq_insight")),
        ("03 Acute inpatient institutional claims with problems", F.sum("dq_problem")),
    ]
    fields += [(f"{i + 4:02d} {f}", F.sum(f)) for i, f in enumerate(QUALITY_FLAGS)]
    totals = claims.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(f"_f{i}") for i, (_, c) in enumerate(fields)])
    stack = ", ".join(f"'{name}', _f{i}" for i, (name, _) in enumerate(fields))
    return totals.selectExpr(f"stack({len(fields)}, {stack}) as (field, total_count)")
