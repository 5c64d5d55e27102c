"""Service categories: label each claim line with the kind of care it pays for.

Professional lines are labelled line by line from place of service and HCPCS;
institutional claims are labelled once per claim from bill type, revenue codes
and DRGs, and every line of the claim takes the claim's labels. Labels are not
exclusive: a line can earn two.

Each labelling pass is a single hash aggregation with one 0/1 flag per rule,
so the rules cost one shuffle per claim type instead of one scan per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import ROOM_AND_BOARD_CODES, bill_class

ACUTE_INPATIENT = "Acute Inpatient"
AMBULANCE = "Ambulance"
AMBULATORY_SURGERY = "Ambulatory Surgery"
DIALYSIS = "Dialysis"
DME = "Durable Medical Equipment"
EMERGENCY = "Emergency Department"
HOME_HEALTH = "Home Health"
HOSPICE = "Hospice"
INPATIENT_PSYCH = "Inpatient Psychiatric"
INPATIENT_REHAB = "Inpatient Rehabilitation"
LAB = "Lab"
OFFICE_VISIT = "Office Visit"
OUTPATIENT_HOSPITAL = "Outpatient Hospital or Clinic"
OUTPATIENT_PSYCH = "Outpatient Psychiatric"
OUTPATIENT_REHAB = "Outpatient Rehabilitation"
SKILLED_NURSING = "Skilled Nursing"
URGENT_CARE = "Urgent Care"
OTHER = "Other"

# The 17 level-2 labels, in report order.
LEVEL_2_LABELS = [
    ACUTE_INPATIENT,
    AMBULANCE,
    AMBULATORY_SURGERY,
    DIALYSIS,
    DME,
    EMERGENCY,
    HOME_HEALTH,
    HOSPICE,
    INPATIENT_PSYCH,
    INPATIENT_REHAB,
    LAB,
    OFFICE_VISIT,
    OUTPATIENT_HOSPITAL,
    OUTPATIENT_PSYCH,
    OUTPATIENT_REHAB,
    SKILLED_NURSING,
    URGENT_CARE,
]

# Level 1 of each level-2 label; any label not listed is Outpatient.
LEVEL_1 = {
    ACUTE_INPATIENT: "Inpatient",
    INPATIENT_PSYCH: "Inpatient",
    INPATIENT_REHAB: "Inpatient",
    SKILLED_NURSING: "Inpatient",
    AMBULANCE: "Ancillary",
    DME: "Ancillary",
    LAB: "Ancillary",
    OFFICE_VISIT: "Office Visit",
    OTHER: "Other",
}
LEVEL_1_LABELS = ["Inpatient", "Outpatient", "Office Visit", "Ancillary", "Pharmacy", "Other"]

# Professional rules: place-of-service codes per label.
PROFESSIONAL_POS = {
    ACUTE_INPATIENT: ["21"],
    AMBULANCE: ["41", "42"],
    AMBULATORY_SURGERY: ["24"],
    DIALYSIS: ["65"],
    EMERGENCY: ["23"],
    HOME_HEALTH: ["12"],
    HOSPICE: ["34"],
    INPATIENT_PSYCH: ["51", "55", "56"],
    INPATIENT_REHAB: ["61"],
    LAB: ["81"],
    OFFICE_VISIT: ["11", "02"],
    OUTPATIENT_HOSPITAL: ["15", "17", "19", "22", "49", "50", "60", "71", "72"],
    OUTPATIENT_PSYCH: ["52", "53", "57", "58"],
    OUTPATIENT_REHAB: ["62"],
    SKILLED_NURSING: ["31", "32"],
    URGENT_CARE: ["20"],
}
# Labels that a DME line (same claim and line number) cannot also earn.
NOT_WITH_DME = {AMBULATORY_SURGERY, HOME_HEALTH, SKILLED_NURSING}
# HCPCS text ranges, both ends included.
AMBULANCE_HCPCS = ("A0425", "A0436")
DME_HCPCS = ("E0100", "E8002")

# Institutional rules: bill classes per label, any line of the claim.
INSTITUTIONAL_BILL = {
    DIALYSIS: ["72"],
    HOME_HEALTH: ["31", "32", "33"],
    HOSPICE: ["81", "82"],
    LAB: ["14"],
    OUTPATIENT_PSYCH: ["52"],
    SKILLED_NURSING: ["21", "22"],
}
OUTPATIENT_BILL = ["13", "71", "73"]
EMERGENCY_REVENUE = ["0450", "0451", "0452", "0459", "0981"]
URGENT_CARE_REVENUE = ["0456"]


def level_1(label: Column) -> Column:
    expr = F.lit("Outpatient")
    for k, v in LEVEL_1.items():
        expr = F.when(label == k, F.lit(v)).otherwise(expr)
    return expr


def _labels_from_flags(flags: dict[str, Column]) -> Column:
    """Array of the labels whose flag is 1."""
    return F.array_compact(F.array(*[F.when(c == 1, F.lit(k)) for k, c in flags.items()]))


def _professional_flags(mc: DataFrame) -> DataFrame:
    """One row per professional (claim, line) with its label array."""
    pos = F.col("place_of_service_code")
    hcpcs = F.col("hcpcs_code")
    is_dme = hcpcs.between(*DME_HCPCS)
    rules = {label: pos.isin(codes) for label, codes in PROFESSIONAL_POS.items()}
    rules[AMBULANCE] = hcpcs.between(*AMBULANCE_HCPCS) | rules[AMBULANCE]
    rules[DME] = is_dme
    aggs = [F.max(F.when(c, 1).otherwise(0)).alias(f"_r{i}") for i, c in enumerate(rules.values())]
    grouped = (
        mc.filter(F.col("claim_type") == "professional")
        .groupBy("claim_id", "claim_line_number")
        .agg(*aggs)
    )
    # A DME line blocks some labels; lines with a NULL key never match a DME line.
    dme_idx = list(rules).index(DME)
    blocked = (
        F.col("claim_id").isNotNull()
        & F.col("claim_line_number").isNotNull()
        & (F.col(f"_r{dme_idx}") == 1)
    )
    flags = {}
    for i, label in enumerate(rules):
        c = F.col(f"_r{i}")
        if label in NOT_WITH_DME:
            c = F.when(blocked, F.lit(0)).otherwise(c)
        flags[label] = c
    return grouped.select("claim_id", "claim_line_number", _labels_from_flags(flags).alias("labels"))


def _institutional_flags(mc: DataFrame, ms_drg: DataFrame, apr_drg: DataFrame) -> DataFrame:
    """One row per institutional claim with its label array and its line numbers."""
    lines = mc.filter(F.col("claim_type") == "institutional").select(
        "claim_id", "claim_line_number", "bill_type_code", "revenue_center_code", "ms_drg_code", "apr_drg_code"
    )
    lines = lines.join(ms_drg.select(F.col("code").alias("ms_drg_code"), F.lit(1).alias("_ms")), "ms_drg_code", "left")
    lines = lines.join(
        apr_drg.select(F.col("code").alias("apr_drg_code"), F.lit(1).alias("_apr")), "apr_drg_code", "left"
    )
    bill = bill_class()
    rev = F.col("revenue_center_code")
    outpatient_bill = bill.isin(OUTPATIENT_BILL)

    def anyline(c: Column) -> Column:
        return F.max(F.when(c, 1).otherwise(0))

    aggs = [
        anyline(rev.isin(ROOM_AND_BOARD_CODES)).alias("_rb"),
        anyline(F.col("_ms").isNotNull() | F.col("_apr").isNotNull()).alias("_drg"),
        anyline(bill.isin("11", "12")).alias("_ipbill"),
        anyline(rev.isin(EMERGENCY_REVENUE) & outpatient_bill).alias("_ed"),
        anyline(rev.isin(URGENT_CARE_REVENUE) & outpatient_bill).alias("_uc"),
        anyline(outpatient_bill).alias("_opbill"),
    ]
    aggs += [anyline(bill.isin(codes)).alias(f"_b{i}") for i, codes in enumerate(INSTITUTIONAL_BILL.values())]
    aggs.append(F.collect_set(F.struct("claim_line_number")).alias("_lines"))
    g = lines.groupBy("claim_id").agg(*aggs)
    known = F.col("claim_id").isNotNull()
    # Rules that combine per-claim requirements apply only to claims with an id,
    # since a NULL id identifies no claim to combine over.
    acute = F.when(known & (F.col("_rb") == 1) & (F.col("_drg") == 1) & (F.col("_ipbill") == 1), 1).otherwise(0)
    op = F.when(
        (F.col("_opbill") == 1) & (~known | ((F.col("_ed") == 0) & (F.col("_uc") == 0))), 1
    ).otherwise(0)
    flags = {ACUTE_INPATIENT: acute}
    for i, label in enumerate(INSTITUTIONAL_BILL):
        flags[label] = F.col(f"_b{i}")
    flags[EMERGENCY] = F.col("_ed")
    flags[URGENT_CARE] = F.col("_uc")
    flags[OUTPATIENT_HOSPITAL] = op
    return g.select("claim_id", _labels_from_flags(flags).alias("labels"), F.col("_lines").alias("lines"))


def professional_service_labels(mc: DataFrame) -> DataFrame:
    """Distinct (claim_id, claim_line_number, service_category_2) of professional lines."""
    return _professional_flags(mc).select(
        "claim_id", "claim_line_number", F.explode("labels").alias("service_category_2")
    )


def institutional_service_labels(mc: DataFrame, ms_drg: DataFrame, apr_drg: DataFrame) -> DataFrame:
    """Distinct (claim_id, service_category_2) of institutional claims."""
    return _institutional_flags(mc, ms_drg, apr_drg).select(
        "claim_id", F.explode("labels").alias("service_category_2")
    )


def service_category_grouper(mc: DataFrame, ms_drg: DataFrame, apr_drg: DataFrame) -> DataFrame:
    """Every professional and institutional line with level-1 and level-2 categories.

    A line gets one row per label; a line with no label (or with a NULL key,
    which identifies no labelled claim) gets Other / Other.
    """
    prof = _professional_flags(mc)
    prof_known = F.col("claim_id").isNotNull() & F.col("claim_line_number").isNotNull()
    prof = prof.select(
        "claim_id",
        "claim_line_number",
        F.lit("professional").alias("claim_type"),
        F.explode(
            F.when(prof_known & (F.size("labels") > 0), F.col("labels")).otherwise(F.array(F.lit(OTHER)))
        ).alias("service_category_2"),
    )
    inst = _institutional_flags(mc, ms_drg, apr_drg)
    inst_labels = F.when(F.col("claim_id").isNotNull() & (F.size("labels") > 0), F.col("labels")).otherwise(
        F.array(F.lit(OTHER))
    )
    inst = (
        inst.select("claim_id", F.explode("lines").alias("_line"), inst_labels.alias("_labels"))
        .select(
            "claim_id",
            F.col("_line.claim_line_number").alias("claim_line_number"),
            F.lit("institutional").alias("claim_type"),
            F.explode("_labels").alias("service_category_2"),
        )
    )
    both = prof.unionByName(inst)
    return both.select(
        "claim_id",
        "claim_line_number",
        "claim_type",
        level_1(F.col("service_category_2")).alias("service_category_1"),
        "service_category_2",
    )


def first_label(grouper: DataFrame) -> DataFrame:
    """One row per claim line: its first pair of categories by name, so that joins repeat no line."""
    first = F.min(F.struct("service_category_1", "service_category_2"))
    return grouper.groupBy("claim_id", "claim_line_number").agg(first.alias("_first")).select(
        "claim_id", "claim_line_number", "_first.*"
    )


def service_input_tests(mc: DataFrame) -> DataFrame:
    """Distinct (claim_id, dq_problem) for the grouper's input checks.

    The seven code-validity checks, as defined, can never fire
    (they test a joined column for NULL after an inner join), so they yield no
    rows here either.
    """
    ct = F.col("claim_type")
    prof = ct == "professional"
    inst = ct == "institutional"

    def anyline(c: Column) -> Column:
        return F.max(F.when(c, 1).otherwise(0))

    checks = {
        "Multiple claim_type": F.when(F.min(ct) != F.max(ct), 1).otherwise(0),
        "Multiple bill_type_code": F.when(F.min("bill_type_code") != F.max("bill_type_code"), 1).otherwise(0),
        "Missing claim_type": anyline(ct.isNull()),
        "Missing place_of_service_code": anyline(prof & F.col("place_of_service_code").isNull()),
        "Missing hcpcs_code": anyline(prof & F.col("hcpcs_code").isNull()),
        "Missing bill_type_code": anyline(inst & F.col("bill_type_code").isNull()),
        "Missing revenue_center_code": anyline(inst & F.col("revenue_center_code").isNull()),
    }
    g = mc.groupBy("claim_id").agg(*[c.alias(f"_c{i}") for i, c in enumerate(checks.values())])
    failed = F.array_compact(F.array(*[F.when(F.col(f"_c{i}") == 1, F.lit(k)) for i, k in enumerate(checks)]))
    return g.select("claim_id", F.explode(failed).alias("dq_problem"))


def service_input_results(tests: DataFrame) -> DataFrame:
    """Distinct failing claims per input problem."""
    return tests.groupBy("dq_problem").agg(F.count("claim_id").alias("distinct_claims"))


def multi_category_claims(inst_labels: DataFrame) -> DataFrame:
    return (
        inst_labels.groupBy("claim_id")
        .agg(F.count("service_category_2").alias("distinct_service_category_count"))
        .filter(F.col("distinct_service_category_count") > 1)
    )


def multi_category_lines(prof_labels: DataFrame) -> DataFrame:
    return (
        prof_labels.groupBy("claim_id", "claim_line_number")
        .agg(F.count("service_category_2").alias("distinct_service_category_count"))
        .filter(F.col("distinct_service_category_count") > 1)
    )


# Reference SQL (DuckDB) for the labelling, written per rule rather than per
# claim, over the tables medical_claim and terminology.
_PROFESSIONAL_LABELS_CTES = """
prof AS (
    SELECT claim_id, claim_line_number, place_of_service_code AS pos, hcpcs_code AS hcpcs
    FROM medical_claim WHERE claim_type = 'professional'
),
dme_lines AS (
    SELECT DISTINCT claim_id, claim_line_number FROM prof WHERE hcpcs BETWEEN 'E0100' AND 'E8002'
),
prof_rules(label, pos, not_with_dme) AS (
    VALUES ('Acute Inpatient', '21', false), ('Ambulance', '41', false), ('Ambulance', '42', false),
           ('Ambulatory Surgery', '24', true), ('Dialysis', '65', false), ('Emergency Department', '23', false),
           ('Home Health', '12', true), ('Hospice', '34', false), ('Inpatient Psychiatric', '51', false),
           ('Inpatient Psychiatric', '55', false), ('Inpatient Psychiatric', '56', false),
           ('Inpatient Rehabilitation', '61', false), ('Lab', '81', false), ('Office Visit', '11', false),
           ('Office Visit', '02', false), ('Outpatient Hospital or Clinic', '15', false),
           ('Outpatient Hospital or Clinic', '17', false), ('Outpatient Hospital or Clinic', '19', false),
           ('Outpatient Hospital or Clinic', '22', false), ('Outpatient Hospital or Clinic', '49', false),
           ('Outpatient Hospital or Clinic', '50', false), ('Outpatient Hospital or Clinic', '60', false),
           ('Outpatient Hospital or Clinic', '71', false), ('Outpatient Hospital or Clinic', '72', false),
           ('Outpatient Psychiatric', '52', false), ('Outpatient Psychiatric', '53', false),
           ('Outpatient Psychiatric', '57', false), ('Outpatient Psychiatric', '58', false),
           ('Outpatient Rehabilitation', '62', false), ('Skilled Nursing', '31', true),
           ('Skilled Nursing', '32', true), ('Urgent Care', '20', false)
),
prof_labels AS (
    SELECT p.claim_id, p.claim_line_number, r.label AS service_category_2
    FROM prof p JOIN prof_rules r ON p.pos = r.pos
    LEFT JOIN dme_lines d ON p.claim_id = d.claim_id AND p.claim_line_number = d.claim_line_number
    WHERE NOT r.not_with_dme OR d.claim_id IS NULL
    UNION
    SELECT claim_id, claim_line_number, 'Ambulance' FROM prof WHERE hcpcs BETWEEN 'A0425' AND 'A0436'
    UNION
    SELECT claim_id, claim_line_number, 'Durable Medical Equipment' FROM prof WHERE hcpcs BETWEEN 'E0100' AND 'E8002'
)"""

_INSTITUTIONAL_LABELS_CTES = """
inst AS (
    SELECT claim_id, claim_line_number, left(bill_type_code, 2) AS bill, revenue_center_code AS rev,
           ms_drg_code, apr_drg_code
    FROM medical_claim WHERE claim_type = 'institutional'
),
acute AS (
    SELECT claim_id FROM inst WHERE claim_id IS NOT NULL GROUP BY claim_id
    HAVING bool_or(rev IN ('0100', '0101', '0160', '0164', '0167', '0169', '0179', '0199', '0219',
                           '1000', '1001', '1002')
                   OR (regexp_full_match(rev, '01[1-5][0-9]') AND rev NOT LIKE '%5')
                   OR regexp_full_match(rev, '017[0-4]') OR regexp_full_match(rev, '019[0-4]')
                   OR (regexp_full_match(rev, '020[0-9]') AND rev <> '0205')
                   OR regexp_full_match(rev, '021[0-4]'))
       AND bool_or(ms_drg_code IN (SELECT code FROM terminology WHERE code_set = 'ms_drg')
                   OR apr_drg_code IN (SELECT code FROM terminology WHERE code_set = 'apr_drg'))
       AND bool_or(bill IN ('11', '12'))
),
bill_rules(label, bill) AS (
    VALUES ('Dialysis', '72'), ('Home Health', '31'), ('Home Health', '32'), ('Home Health', '33'),
           ('Hospice', '81'), ('Hospice', '82'), ('Lab', '14'), ('Outpatient Psychiatric', '52'),
           ('Skilled Nursing', '21'), ('Skilled Nursing', '22')
),
ed AS (
    SELECT DISTINCT claim_id FROM inst
    WHERE rev IN ('0450', '0451', '0452', '0459', '0981') AND bill IN ('13', '71', '73')
),
uc AS (
    SELECT DISTINCT claim_id FROM inst WHERE rev = '0456' AND bill IN ('13', '71', '73')
),
inst_labels AS (
    SELECT claim_id, 'Acute Inpatient' AS service_category_2 FROM acute
    UNION SELECT i.claim_id, r.label FROM inst i JOIN bill_rules r ON i.bill = r.bill
    UNION SELECT claim_id, 'Emergency Department' FROM ed
    UNION SELECT claim_id, 'Urgent Care' FROM uc
    UNION SELECT claim_id, 'Outpatient Hospital or Clinic' FROM inst
          WHERE bill IN ('13', '71', '73')
            AND (claim_id IS NULL OR (claim_id NOT IN (SELECT claim_id FROM ed WHERE claim_id IS NOT NULL)
                                      AND claim_id NOT IN (SELECT claim_id FROM uc WHERE claim_id IS NOT NULL)))
)"""

GROUPER_CTES = (
    _PROFESSIONAL_LABELS_CTES
    + ","
    + _INSTITUTIONAL_LABELS_CTES
    + """,
grouper AS (
    SELECT DISTINCT claim_id, claim_line_number, claim_type,
           CASE
             WHEN service_category_2 IN ('Acute Inpatient', 'Inpatient Psychiatric', 'Inpatient Rehabilitation',
                                         'Skilled Nursing') THEN 'Inpatient'
             WHEN service_category_2 IN ('Ambulance', 'Durable Medical Equipment', 'Lab') THEN 'Ancillary'
             WHEN service_category_2 = 'Office Visit' THEN 'Office Visit'
             WHEN service_category_2 = 'Other' THEN 'Other'
             ELSE 'Outpatient'
           END AS service_category_1,
           service_category_2
    FROM (
        SELECT m.claim_id, m.claim_line_number, m.claim_type, coalesce(l.service_category_2, 'Other') AS service_category_2
        FROM medical_claim m LEFT JOIN prof_labels l
          ON m.claim_id = l.claim_id AND m.claim_line_number = l.claim_line_number
        WHERE m.claim_type = 'professional'
        UNION ALL
        SELECT m.claim_id, m.claim_line_number, m.claim_type, coalesce(l.service_category_2, 'Other')
        FROM medical_claim m LEFT JOIN inst_labels l ON m.claim_id = l.claim_id
        WHERE m.claim_type = 'institutional'
    ) labelled
)"""
)

PROFESSIONAL_SERVICE_LABELS_SQL = f"WITH {_PROFESSIONAL_LABELS_CTES} SELECT * FROM prof_labels"
INSTITUTIONAL_SERVICE_LABELS_SQL = f"WITH {_INSTITUTIONAL_LABELS_CTES} SELECT * FROM inst_labels"
SERVICE_CATEGORY_GROUPER_SQL = f"WITH {GROUPER_CTES} SELECT * FROM grouper"
MULTI_CATEGORY_CLAIMS_SQL = (
    f"WITH {_INSTITUTIONAL_LABELS_CTES} SELECT claim_id, count(DISTINCT service_category_2) AS "
    "distinct_service_category_count FROM inst_labels GROUP BY claim_id HAVING count(DISTINCT service_category_2) > 1"
)
MULTI_CATEGORY_LINES_SQL = (
    f"WITH {_PROFESSIONAL_LABELS_CTES} SELECT claim_id, claim_line_number, count(DISTINCT service_category_2) AS "
    "distinct_service_category_count FROM prof_labels GROUP BY claim_id, claim_line_number "
    "HAVING count(DISTINCT service_category_2) > 1"
)
