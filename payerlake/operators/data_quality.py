"""Data-quality profiling of the three inputs.

Every check emits failure rows (source_table, claim_type, grain, key,
test_category, test_name). The checks are driven by column lists and use five
generic shapes: a repeated key, a missing value, a value not in its code set,
a value that disagrees across a key's rows, and a row predicate. All checks of
medical claims but two share one pass, ``claim_checks``; values outside their code
set and the columns on which headers disagree take one more each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.sources.lookups import Lookups
from payerlake.sources.schemas import (
    DIAGNOSIS_COLUMNS,
    ELIGIBILITY_FIELDS,
    PHARMACY_CLAIM_FIELDS,
    POA_COLUMNS,
    PROCEDURE_COLUMNS,
    PROCEDURE_DATE_COLUMNS,
)

FAILURE = ["source_table", "claim_type", "grain", "claim_id", "test_category", "test_name"]

# Required medical columns: for both claim types, then added per claim type.
MISSING_BOTH = [
    "claim_id",
    "claim_line_number",
    "patient_id",
    "member_id",
    "claim_start_date",
    "claim_end_date",
    "hcpcs_code",
    "rendering_npi",
    "billing_npi",
    "paid_date",
    "paid_amount",
    "diagnosis_code_type",
    "diagnosis_code_1",
    "data_source",
]
MISSING_INSTITUTIONAL = ["bill_type_code", "revenue_center_code", "facility_npi"]
MISSING_PROFESSIONAL = ["place_of_service_code"]

# Header columns that must agree across a claim's lines.
INSTITUTIONAL_HEADER = (
    [
        "claim_id",
        "claim_type",
        "patient_id",
        "member_id",
        "claim_start_date",
        "claim_end_date",
        "admission_date",
        "discharge_date",
        "admit_source_code",
        "admit_type_code",
        "discharge_disposition_code",
        "bill_type_code",
        "ms_drg_code",
        "facility_npi",
        "billing_npi",
        "rendering_npi",
        "diagnosis_code_type",
        "procedure_code_type",
    ]
    + DIAGNOSIS_COLUMNS
    + POA_COLUMNS
    + PROCEDURE_COLUMNS
    + PROCEDURE_DATE_COLUMNS
    + ["data_source"]
)
PROFESSIONAL_HEADER = [
    "claim_id",
    "claim_type",
    "patient_id",
    "member_id",
    "claim_start_date",
    "claim_end_date",
    "paid_date",
    "diagnosis_code_type",
    *DIAGNOSIS_COLUMNS,
    "data_source",
]
# Columns reported per professional claim; the failure gate above omits the
# last two, so they are reported only when another header column differs.
PROFESSIONAL_DETAIL = PROFESSIONAL_HEADER + ["place_of_service_code", "billing_npi"]

# Medical code checks: (column, code set, claim type the check applies to).
MEDICAL_CODE_CHECKS = [
    ("bill_type_code", "bill_type", "institutional"),
    ("revenue_center_code", "revenue_center", "institutional"),
    ("discharge_disposition_code", "discharge_disposition", "institutional"),
    ("admit_source_code", "admit_source", "institutional"),
    ("admit_type_code", "admit_type", "institutional"),
    ("ms_drg_code", "ms_drg", "institutional"),
    ("apr_drg_code", "apr_drg", "institutional"),
    ("diagnosis_poa_1", "present_on_admission", "institutional"),
    ("procedure_code_type", "code_type", "institutional"),
    ("place_of_service_code", "place_of_service", "professional"),
    ("diagnosis_code_type", "code_type", "all"),
    ("diagnosis_code_1", "icd_10_cm", "all"),
    ("claim_type", "claim_type", "all"),
]
# Eligibility code checks: (column, code set, whether codes or descriptions are matched).
ELIGIBILITY_CODE_CHECKS = [
    ("gender", "gender", "code"),
    ("race", "race", "description"),
    ("payer_type", "payer_type", "code"),
    ("dual_status_code", "dual_status", "code"),
    ("medicare_status_code", "medicare_status", "code"),
]

MEDICAL_DENOMINATORS = [c for c, _, _ in MEDICAL_CODE_CHECKS if c != "apr_drg_code"]

# Order prefixes of the test categories within each table.
CATEGORY_ORDER = {
    "medical_claim": ["duplicate_claims", "claim_type", "header", "invalid_values", "missing_values", "plausibility"],
    "eligibility": ["duplicate_eligibility", "invalid_values", "missing_values", "plausibility"],
    "pharmacy_claim": ["duplicate_claims", "missing_values", "plausibility"],
}

# Tests that affect each analytic use, per source table.
USE_CASE_TESTS = [
    (
        "encounters",
        "medical_claim",
        [
            "revenue_center_code missing", "revenue_center_code invalid",
            "discharge_disposition_code missing", "discharge_disposition_code invalid",
            "ms_drg_code missing", "ms_drg_code invalid",
            "bill_type_code missing", "bill_type_code invalid",
            "place_of_service_code missing", "place_of_service_code invalid",
            "claim_type invalid", "claim_type missing", "claim_id missing", "patient_id missing",
            "claim_start_date missing", "claim_end_date missing", "facility_npi missing",
        ],
    ),
    (
        "service_grouper",
        "medical_claim",
        [
            "revenue_center_code missing", "revenue_center_code invalid",
            "bill_type_code missing", "bill_type_code invalid",
            "place_of_service_code missing", "place_of_service_code invalid",
            "claim_type invalid", "claim_type missing", "claim_id missing", "patient_id missing",
            "hcpcs_code missing",
        ],
    ),
    (
        "readmissions",
        "medical_claim",
        [
            "diagnosis_code_1 missing", "diagnosis_code_1 invalid",
            "revenue_center_code missing", "revenue_center_code invalid",
            "discharge_disposition_code missing", "discharge_disposition_code invalid",
            "ms_drg_code missing", "ms_drg_code invalid",
            "bill_type_code missing", "bill_type_code invalid",
            "place_of_service_code missing", "place_of_service_code invalid",
            "claim_type invalid", "claim_type missing", "claim_id missing", "patient_id missing",
            "claim_start_date missing", "claim_end_date missing", "facility_npi missing",
        ],
    ),
    ("pmpm", "medical_claim", ["patient_id missing", "claim_start_date missing", "claim_type invalid", "claim_type missing"]),
    (
        "readmissions",
        "pharmacy_claim",
        ["patient_id missing", "dispensing_date missing", "claim_type invalid", "claim_type missing", "paid_amount missing"],
    ),
    (
        "member_months",
        "eligibility",
        ["patient_id missing", "enrollment_start_date missing", "enrollment_end_date invalid", "payer missing", "payer_type invalid"],
    ),
    (
        "chronic_conditions",
        "medical_claim",
        [
            "diagnosis_code_1 missing", "diagnosis_code_1 invalid",
            "claim_start_date missing", "claim_start_date invalid",
            "patient_id missing", "patient_id invalid",
            "diagnosis_code_type missing", "diagnosis_code_type invalid",
            "procedure_code_1 missing", "procedure_code_1 invalid",
            "procedure_code_type invalid", "procedure_code_type missing",
            "revenue_center_code missing", "revenue_center_code invalid",
            "discharge_disposition_code missing", "discharge_disposition_code invalid",
            "ms_drg_code missing", "ms_drg_code invalid",
            "bill_type_code missing", "bill_type_code invalid",
            "place_of_service_code missing", "place_of_service_code invalid",
            "claim_type invalid", "claim_type missing", "claim_id missing",
            "claim_end_date missing", "facility_npi missing",
        ],
    ),
    ("chronic_conditions", "pharmacy_claim", ["ndc_code missing", "patient_id missing", "paid_date missing"]),
]


def _tag(df: DataFrame, source: str, claim_type, grain: str, key: str, category: str, test) -> DataFrame:
    ct = claim_type if isinstance(claim_type, Column) else F.lit(claim_type)
    tn = test if isinstance(test, Column) else F.lit(test)
    return df.select(
        F.lit(source).alias("source_table"),
        ct.alias("claim_type"),
        F.lit(grain).alias("grain"),
        F.col(key),
        F.lit(category).alias("test_category"),
        tn.alias("test_name"),
    )


def _names_where(flags: dict[str, Column]) -> Column:
    """Array of the names whose per-group flag is 1."""
    return F.array_compact(F.array(*[F.when(c == 1, F.lit(n)) for n, c in flags.items()]))


def _any(c: Column) -> Column:
    return F.max(F.when(c, 1).otherwise(0))


def _claim_tests(categories: list[str] | None = None) -> list[tuple[int, str, str, str, Column]]:
    """(bit, claim type, category, name, condition on a line) of each test of medical claims.

    Repeated lines are found by counting, so their condition never holds.
    """
    ct = F.col("claim_type")
    implied = F.when(
        F.col("bill_type_code").isNotNull() | F.col("revenue_center_code").isNotNull(), F.lit("institutional")
    ).when(F.col("place_of_service_code").isNotNull(), F.lit("professional"))
    tests = [
        ("all", "duplicate_values", "duplicate medical claims", F.lit(False)),
        ("all", "claim_type", "claim_type missing", ct.isNull()),
        ("all", "claim_type", "claim_type mapping incorrect", implied != ct),
        ("all", "plausibility", "claim start date after claim end date", F.col("claim_start_date") > F.col("claim_end_date")),
        (
            "institutional", "plausibility", "admission date after discharge date",
            (ct == "institutional") & (F.col("admission_date") > F.col("discharge_date")),
        ),
    ]
    for claim_type, more in (("institutional", MISSING_INSTITUTIONAL), ("professional", MISSING_PROFESSIONAL)):
        tests += [
            (claim_type, "missing_values", f"{c} missing", (ct == claim_type) & F.col(c).isNull()) for c in MISSING_BOTH + more
        ]
    return [(1 << i, *t) for i, t in enumerate(tests) if categories is None or t[1] in categories]


def _medical_denominators() -> dict[str, tuple[int, Column]]:
    """Bit and condition on a line of each denominator of medical claims, by name."""
    counted = {t: F.col("claim_type") == t for t in ("institutional", "professional")}
    counted |= {f"{c} invalid": F.col(c).isNotNull() for c in MEDICAL_DENOMINATORS}
    return {name: (1 << i, condition) for i, (name, condition) in enumerate(counted.items())}


def _bits(conditions: list[tuple[int, Column]]) -> Column:
    """The sum of the bits whose condition holds."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(bit)).otherwise(F.lit(0)).cast("bigint") for bit, c in conditions])


def _has(bits: Column, bit: Column | int) -> Column:
    return bits.bitwiseAND(bit) != 0


def _header_hashes() -> dict[str, Column]:
    """Two 64-bit hashes of a line's header, per claim type; NULL counts as a value in them."""
    hashes = {}
    for claim_type, columns in (("institutional", INSTITUTIONAL_HEADER), ("professional", PROFESSIONAL_HEADER)):
        header = [F.col(c) for c in columns]
        # xxhash64 passes over NULLs; the flags say which columns they are in.
        parts = [*header, *(c.isNull() for c in header)]
        for k, seed in enumerate(([], [F.lit(1)])):
            hashes[f"{claim_type}_{k}"] = F.when(F.col("claim_type") == claim_type, F.xxhash64(*seed, *parts))
    return hashes


def claim_checks(mc: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """One row per claim_id with what its lines fail, from one pass over medical claims.

    ``failed`` has a bit per test (of the given categories, else all), ``filled`` one
    per denominator, and ``header_types`` lists the claim types whose lines disagree
    on their header. Lines meet by number first, which finds the repeated ones, so a
    claim_id with very many lines reaches its last group in small parts.
    """
    hashes = _header_hashes()
    repeated = F.when(F.count(F.lit(1)) > 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    numbered = (
        mc.select(
            "claim_id",
            "claim_line_number",
            _bits([(bit, condition) for bit, _, _, _, condition in _claim_tests(categories)]).alias("failed"),
            _bits(list(_medical_denominators().values())).alias("filled"),
            *[h.alias(name) for name, h in hashes.items()],
        )
        .groupBy("claim_id", "claim_line_number")
        .agg(
            F.bit_or("failed").bitwiseOR(repeated).alias("failed"),
            F.bit_or("filled").alias("filled"),
            *[f(name).alias(f"{name}_{end}") for name in hashes for end, f in (("lo", F.min), ("hi", F.max))],
        )
    )
    disagree = {
        t: reduce(Column.__or__, [F.min(f"{t}_{k}_lo") != F.max(f"{t}_{k}_hi") for k in (0, 1)])
        for t in ("institutional", "professional")
    }
    return numbered.groupBy("claim_id").agg(
        F.bit_or("failed").alias("failed"),
        F.bit_or("filled").alias("filled"),
        F.array_compact(F.array(*[F.when(c, F.lit(t)) for t, c in disagree.items()])).alias("header_types"),
    )


def claim_failures(checks: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Failure rows of the tests whose bits ``claim_checks`` set."""
    tests = F.array(
        *[
            F.struct(
                F.lit(bit).cast("bigint").alias("bit"),
                F.lit(claim_type).alias("claim_type"),
                F.lit(category).alias("test_category"),
                F.lit(name).alias("test_name"),
            )
            for bit, claim_type, category, name, _ in _claim_tests(categories)
        ]
    )
    failed = checks.filter("failed != 0").select("claim_id", "failed", F.inline(tests)).filter(
        _has(F.col("failed"), F.col("bit"))
    )
    return failed.select(
        F.lit("medical_claim").alias("source_table"), "claim_type", F.lit("claim_id").alias("grain"), "claim_id", "test_category", "test_name"
    )


def _failures_in(mc: DataFrame, category: str) -> DataFrame:
    return claim_failures(claim_checks(mc, [category]), [category])


def pharmacy_duplicates(rx: DataFrame) -> DataFrame:
    """Pharmacy claims with a (claim_id, claim_line_number) on more than one row."""
    repeated = rx.groupBy("claim_id", "claim_line_number").count().filter("count > 1").select("claim_id").distinct()
    return _tag(repeated, "pharmacy_claim", "all", "claim_id", "claim_id", "duplicate_values", "duplicate pharmacy claims")


def dq_claim_duplicates(mc: DataFrame, rx: DataFrame) -> DataFrame:
    """Claims with a (claim_id, claim_line_number) on more than one row of their table."""
    return _failures_in(mc, "duplicate_values").unionByName(pharmacy_duplicates(rx))


def dq_eligibility_duplicates(elig: DataFrame) -> DataFrame:
    key = ["patient_id", "member_id", "enrollment_start_date", "enrollment_end_date", "payer", "payer_type"]
    repeated = (
        elig.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("patient_id").distinct()
    )
    return _tag(repeated, "eligibility", "all", "patient_id", "patient_id", "duplicate_values", "duplicate eligibility")


def dq_claim_type(mc: DataFrame) -> DataFrame:
    """Claims whose claim type is missing or disagrees with the type their codes imply."""
    return _failures_in(mc, "claim_type")


def dq_medical_missing(mc: DataFrame) -> DataFrame:
    """Claims missing a required column on any line, per claim type."""
    return _failures_in(mc, "missing_values")


def _all_columns_missing(df: DataFrame, key: str, cols: list[str], source: str) -> DataFrame:
    g = df.groupBy(key).agg(*[_any(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    names = _names_where({f"{c} missing": F.col(f"_m{i}") for i, c in enumerate(cols)})
    failed = g.select(key, F.explode(names).alias("_test"))
    return _tag(failed, source, "all", key, key, "missing_values", F.col("_test"))


def dq_eligibility_missing(elig: DataFrame) -> DataFrame:
    return _all_columns_missing(elig, "patient_id", [n for n, _ in ELIGIBILITY_FIELDS], "eligibility")


def dq_pharmacy_missing(rx: DataFrame) -> DataFrame:
    return _all_columns_missing(rx, "claim_id", [n for n, _ in PHARMACY_CLAIM_FIELDS], "pharmacy_claim")


def _valid_codes(lk: Lookups) -> DataFrame:
    """(code_set, code) of every terminology set; APR-DRG is checked at severity 1 only."""
    t = lk.terminology
    codes = t.filter(F.col("code_set") != "apr_drg").select("code_set", "code")
    apr = t.filter((F.col("code_set") == "apr_drg") & (F.col("severity") == "1")).select("code_set", "code")
    return lk.small("terminology", codes.unionByName(apr).distinct())


def dq_medical_invalid(mc: DataFrame, lk: Lookups) -> DataFrame:
    """Claims with a non-NULL code absent from its code set, with the number of offending lines.

    Each line is unpivoted to (test, code set, value) for the checks that apply
    to its claim type, and one anti-join against all code sets finds the
    invalid values.
    """
    ct = F.col("claim_type")
    entries = []
    for col, code_set, applies in MEDICAL_CODE_CHECKS:
        cond = F.col(col).isNotNull()
        if applies != "all":
            cond = cond & (ct == applies)
        if col == "diagnosis_code_1":
            cond = cond & (F.col("diagnosis_code_type") == "icd-10-cm")
        category = "claim_type" if col == "claim_type" else "invalid_values"
        entries.append(
            F.struct(
                F.lit(f"{col} invalid").alias("_test"),
                F.lit(applies).alias("_ct"),
                F.lit(category).alias("_cat"),
                F.lit(code_set).alias("code_set"),
                F.when(cond, F.col(col)).alias("code"),
            )
        )
    values = mc.select("claim_id", F.inline(F.array(*entries))).filter(F.col("code").isNotNull())
    bad = values.join(_valid_codes(lk), ["code_set", "code"], "left_anti")
    counted = bad.groupBy("claim_id", "_test", "_ct", "_cat").agg(F.count(F.lit(1)).alias("filled_row_count"))
    return counted.select(
        F.lit("medical_claim").alias("source_table"),
        F.col("_ct").alias("claim_type"),
        F.lit("claim_id").alias("grain"),
        "claim_id",
        F.col("_cat").alias("test_category"),
        F.col("_test").alias("test_name"),
        "filled_row_count",
    )


def dq_eligibility_invalid(elig: DataFrame, lk: Lookups) -> DataFrame:
    """Patients whose enrollment values are not in the code sets (race by description)."""
    t = lk.terminology
    valid = t.filter(F.col("code_set") != "race").select("code_set", F.col("code").alias("value")).unionByName(
        t.filter(F.col("code_set") == "race").select("code_set", F.col("description").alias("value"))
    )
    valid = lk.small("terminology", valid.filter(F.col("value").isNotNull()).distinct())
    entries = [
        F.when(
            F.col(col).isNotNull(),
            F.struct(F.lit(f"{col} invalid").alias("_test"), F.lit(code_set).alias("code_set"), F.col(col).alias("value")),
        )
        for col, code_set, _ in ELIGIBILITY_CODE_CHECKS
    ]
    values = elig.select("patient_id", F.inline(F.array_compact(F.array(*entries))))
    bad = values.join(valid, ["code_set", "value"], "left_anti").select("patient_id", "_test", "value").distinct()
    return bad.select(
        F.lit("eligibility").alias("source_table"),
        F.lit("all").alias("claim_type"),
        F.lit("patient_id").alias("grain"),
        "patient_id",
        F.lit("invalid_values").alias("test_category"),
        F.col("_test").alias("test_name"),
        F.col("value").alias("invalid_value"),
    )


def dq_medical_plausibility(mc: DataFrame) -> DataFrame:
    """Claims with a start after their end, or an admission after the discharge."""
    return _failures_in(mc, "plausibility")


def dq_eligibility_plausibility(elig: DataFrame, any_gender: bool = False) -> DataFrame:
    """Patients whose rows disagree on demographics, or with birth after death.

    By definition, birth after death is reported only when
    the patient's rows with birth after death also hold several genders,
    unless ``any_gender`` is set.
    """
    reversed_ = F.col("birth_date") > F.col("death_date")
    several = F.min(F.when(reversed_, F.col("gender"))) != F.max(F.when(reversed_, F.col("gender")))
    g = elig.groupBy("patient_id").agg(
        F.when(F.min("gender") != F.max("gender"), 1).otherwise(0).alias("_g"),
        F.when(F.min("race") != F.max("race"), 1).otherwise(0).alias("_r"),
        F.when(F.min("birth_date") != F.max("birth_date"), 1).otherwise(0).alias("_b"),
        F.when(F.min("death_date") != F.max("death_date"), 1).otherwise(0).alias("_d"),
        F.when(F.max(reversed_) if any_gender else several, 1).otherwise(0).alias("_bd"),
    )
    names = _names_where(
        {
            "multiple genders": F.col("_g"),
            "multiple races": F.col("_r"),
            "multiple birth dates": F.col("_b"),
            "multiple death dates": F.col("_d"),
            "birth date after death date": F.col("_bd"),
        }
    )
    failed = g.select("patient_id", F.explode(names).alias("_test"))
    return _tag(failed, "eligibility", "all", "patient_id", "patient_id", "plausibility", F.col("_test"))


def dq_header_failures(mc: DataFrame, checks: DataFrame) -> DataFrame:
    """Every line of the claims whose header tuple is not identical across the lines of its type.

    ``checks`` is what ``claim_checks`` found; NULL counts as a value here.
    """
    failing = checks.select("claim_id", F.explode("header_types").alias("claim_type"))
    return mc.join(failing, ["claim_id", "claim_type"], "left_semi").select(*mc.columns)


def dq_header_details(failures: DataFrame) -> DataFrame:
    """``<column> duplicated`` for each header column with several non-NULL values in a failing claim."""
    columns = {"institutional": INSTITUTIONAL_HEADER, "professional": PROFESSIONAL_DETAIL}
    either = list(dict.fromkeys(INSTITUTIONAL_HEADER + PROFESSIONAL_DETAIL))
    claims = failures.groupBy("claim_id", "claim_type").agg(
        *[(F.min(c) != F.max(c)).alias(f"_h{i}") for i, c in enumerate(either)]
    )
    names = [
        F.when(
            F.col(f"_h{i}") & F.col("claim_type").isin([t for t, known in columns.items() if c in known]),
            F.lit(f"{c} duplicated"),
        )
        for i, c in enumerate(either)
    ]
    failed = claims.select("claim_id", "claim_type", F.explode(F.array_compact(F.array(*names))).alias("_test"))
    return _tag(failed, "medical_claim", F.col("claim_type"), "claim_id", "claim_id", "header", F.col("_test"))


def dq_denominators(checks: DataFrame, elig: DataFrame) -> DataFrame:
    """Distinct claims or patients per claim type and per validated non-NULL column.

    Claims are counted from the bits that ``claim_checks`` set; patients get one 0/1
    flag per column, then their sums.
    """
    patients = {"all": F.lit(True)} | {f"{c} invalid": F.col(c).isNotNull() for c, _, _ in ELIGIBILITY_CODE_CHECKS}
    flags = elig.filter("patient_id IS NOT NULL").groupBy("patient_id").agg(
        *[F.max(F.when(t, 1).otherwise(0)).alias(n) for n, t in patients.items()]
    )

    def rows(df: DataFrame, counted: dict[str, Column], source: str) -> DataFrame:
        sums = df.agg(*[F.count_if(c).alias(n) for n, c in counted.items()])
        stack = ", ".join(f"'{c}', `{c}`" for c in sums.columns)
        return sums.selectExpr(f"stack({len(sums.columns)}, {stack}) as (test_denominator_name, denominator)").select(
            F.lit(source).alias("source_table"), "test_denominator_name", "denominator"
        )

    claims = {n: _has(F.col("filled"), F.lit(bit)) for n, (bit, _) in _medical_denominators().items()}
    return rows(checks.filter("claim_id IS NOT NULL"), claims, "medical_claim").unionByName(
        rows(flags, {n: F.col(f"`{n}`") == 1 for n in patients}, "eligibility")
    )


def _prefixed_category() -> Column:
    expr = F.col("test_category")
    for source, cats in CATEGORY_ORDER.items():
        for i, cat in enumerate(cats):
            expr = F.when(
                (F.col("source_table") == source) & (F.col("test_category") == cat), F.lit(f"{i + 1}_{cat}")
            ).otherwise(expr)
    return expr


def _as_detail(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        "source_table",
        "test_category",
        "test_name",
        "grain",
        "claim_type",
        F.col(key).alias("foreign_key"),
    )


def dq_test_detail(checks: list[DataFrame]) -> DataFrame:
    """All failures in one table, keyed by ``foreign_key``, with ordered categories."""
    rows = reduce(DataFrame.unionByName, [_as_detail(df, "claim_id" if "claim_id" in df.columns else "patient_id") for df in checks])
    return rows.withColumn("test_category", _prefixed_category()).distinct()


def dq_test_result(detail: DataFrame, denominators: DataFrame, rx: DataFrame) -> DataFrame:
    """Failures and the denominator per test; tests without a denominator have no row."""
    failures = detail.groupBy("source_table", "grain", "test_category", "test_name", "claim_type").agg(
        F.count_distinct("foreign_key").alias("failures")
    )
    name = F.col("test_name")
    source = F.col("source_table")
    denominator_name = (
        F.when(source.isin("medical_claim", "eligibility") & name.endswith("invalid"), name)
        .when(source == "medical_claim", F.col("claim_type"))
        .when(source == "eligibility", F.lit("all"))
    )
    keyed = failures.withColumn("test_denominator_name", denominator_name)
    pharmacy_total = rx.agg(F.count_distinct("claim_id").cast("long").alias("_rx_claims"))
    dens = F.broadcast(denominators)
    med_el = keyed.filter(source != "pharmacy_claim").join(dens, ["source_table", "test_denominator_name"], "inner")
    pharm = keyed.filter(source == "pharmacy_claim").crossJoin(F.broadcast(pharmacy_total)).withColumnRenamed(
        "_rx_claims", "denominator"
    )
    cols = ["source_table", "grain", "test_category", "test_name", "claim_type", "failures", "denominator"]
    return med_el.select(*cols).unionByName(pharm.select(*cols))


# Categories that get a zero row when their source check found nothing, with
# the detail rows that the source check produces.
ZERO_ROW_CHECKS = [
    ("medical_claim", "1_duplicate_claims", "test_name = 'duplicate medical claims'"),
    ("medical_claim", "2_claim_type",
     "source_table = 'medical_claim' AND test_name IN ('claim_type missing', 'claim_type mapping incorrect')"),
    ("medical_claim", "3_header", "source_table = 'medical_claim' AND test_category = '3_header'"),
    ("medical_claim", "4_invalid_values", "source_table = 'medical_claim' AND test_name LIKE '% invalid'"),
    ("medical_claim", "5_missing_values", "source_table = 'medical_claim' AND test_category = '5_missing_values'"),
    ("eligibility", "1_duplicate_eligibility", "test_name = 'duplicate eligibility'"),
    ("eligibility", "2_invalid_values", "source_table = 'eligibility' AND test_category = '2_invalid_values'"),
    ("eligibility", "3_missing_values", "source_table = 'eligibility' AND test_category = '3_missing_values'"),
    ("pharmacy_claim", "1_duplicate_claims", "test_name = 'duplicate pharmacy claims'"),
    ("pharmacy_claim", "2_missing_values", "source_table = 'pharmacy_claim' AND test_category = '2_missing_values'"),
]


def dq_summary(detail: DataFrame) -> DataFrame:
    """Distinct failing keys per (table, category), plus zero rows for clean checks.

    A zero row depends on its source check, not on the category: the claim
    type check can be clean while 'claim_type invalid' rows carry its category.
    Whether each check found anything is read from the detail rows it produced,
    in one aggregation.
    """
    counts = detail.groupBy("source_table", "test_category").agg(
        F.count_distinct("foreign_key").cast("long").alias("counts")
    )
    found = detail.agg(*[F.max(F.when(F.expr(pred), 1)).alias(f"_z{i}") for i, (_, _, pred) in enumerate(ZERO_ROW_CHECKS)])
    zeros = [
        found.filter(F.col(f"_z{i}").isNull()).select(
            F.lit(source).alias("source_table"), F.lit(category).alias("test_category"), F.lit(0).cast("long").alias("counts")
        )
        for i, (source, category, _) in enumerate(ZERO_ROW_CHECKS)
    ]
    out = counts
    for z in zeros:
        out = out.unionByName(z)
    return out


def dq_use_case(detail: DataFrame, checks: DataFrame, rx: DataFrame, elig: DataFrame) -> DataFrame:
    """Failures and the table's key count for the tests that affect each analytic use.

    ``checks`` has one row per medical claim.
    """
    spark = detail.sparkSession
    lists = spark.createDataFrame(
        [(use, src, t) for use, src, tests in USE_CASE_TESTS for t in dict.fromkeys(tests)],
        "use_case string, source_table string, test_name string",
    )
    failures = (
        detail.join(F.broadcast(lists), ["source_table", "test_name"], "inner")
        .groupBy("use_case", "source_table", "test_name")
        .agg(F.count_distinct("foreign_key").cast("long").alias("failures"))
    )
    sizes = (
        checks.agg(F.count("claim_id").alias("n")).select(F.lit("medical_claim").alias("source_table"), "n")
        .unionByName(rx.agg(F.count_distinct("claim_id").alias("n")).select(F.lit("pharmacy_claim").alias("source_table"), "n"))
        .unionByName(elig.agg(F.count_distinct("patient_id").alias("n")).select(F.lit("eligibility").alias("source_table"), "n"))
    )
    return failures.join(F.broadcast(sizes), "source_table", "inner").select(
        "use_case", "source_table", "test_name", "failures", F.col("n").cast("long").alias("denominator")
    )


def _reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB) of the data-quality tables, one SELECT per check and column."""

    def fail(source, claim_type, grain, key, category, test):
        return (
            f"'{source}' AS source_table, {claim_type} AS claim_type, '{grain}' AS grain, {key}, "
            f"{category} AS test_category, {test} AS test_name"
        )

    dup = f"""
SELECT DISTINCT {fail('medical_claim', "'all'", 'claim_id', 'claim_id', "'duplicate_values'", "'duplicate medical claims'")}
FROM (SELECT claim_id, claim_line_number FROM medical_claim GROUP BY claim_id, claim_line_number HAVING count(*) > 1) t
UNION ALL
SELECT DISTINCT {fail('pharmacy_claim', "'all'", 'claim_id', 'claim_id', "'duplicate_values'", "'duplicate pharmacy claims'")}
FROM (SELECT claim_id, claim_line_number FROM pharmacy_claim GROUP BY claim_id, claim_line_number HAVING count(*) > 1) t"""
    elig_dup = f"""
SELECT DISTINCT {fail('eligibility', "'all'", 'patient_id', 'patient_id', "'duplicate_values'", "'duplicate eligibility'")}
FROM (SELECT patient_id FROM eligibility
      GROUP BY patient_id, member_id, enrollment_start_date, enrollment_end_date, payer, payer_type
      HAVING count(*) > 1) t"""
    claim_type = f"""
SELECT DISTINCT {fail('medical_claim', "'all'", 'claim_id', 'claim_id', "'claim_type'",
                      "CASE WHEN claim_type IS NULL THEN 'claim_type missing' ELSE 'claim_type mapping incorrect' END")}
FROM (SELECT *, CASE WHEN bill_type_code IS NOT NULL OR revenue_center_code IS NOT NULL THEN 'institutional'
                     WHEN place_of_service_code IS NOT NULL THEN 'professional' END AS implied
      FROM medical_claim) t
WHERE claim_type IS NULL OR (implied IS NOT NULL AND implied <> claim_type)"""
    med_missing = []
    for c in MISSING_BOTH + MISSING_INSTITUTIONAL + MISSING_PROFESSIONAL:
        types = "('institutional')" if c in MISSING_INSTITUTIONAL else "('professional')" if c in MISSING_PROFESSIONAL else "('institutional', 'professional')"
        med_missing.append(
            f"SELECT DISTINCT {fail('medical_claim', 'claim_type', 'claim_id', 'claim_id', "'missing_values'", f"'{c} missing'")} "
            f"FROM medical_claim WHERE claim_type IN {types} AND {c} IS NULL"
        )

    def all_missing(table, key, cols):
        return " UNION ALL ".join(
            f"SELECT DISTINCT {fail(table, "'all'", key, key, "'missing_values'", f"'{c} missing'")} "
            f"FROM {table} WHERE {c} IS NULL"
            for c in cols
        )

    med_invalid = []
    for c, code_set, applies in MEDICAL_CODE_CHECKS:
        cond = f"{c} IS NOT NULL"
        if applies != "all":
            cond += f" AND claim_type = '{applies}'"
        if c == "diagnosis_code_1":
            cond += " AND diagnosis_code_type = 'icd-10-cm'"
        severity = " AND severity = '1'" if code_set == "apr_drg" else ""
        category = "'claim_type'" if c == "claim_type" else "'invalid_values'"
        med_invalid.append(
            f"SELECT {fail('medical_claim', f"'{applies}'", 'claim_id', 'claim_id', category, f"'{c} invalid'")}, "
            f"count(*)::BIGINT AS filled_row_count FROM medical_claim WHERE {cond} "
            f"AND {c} NOT IN (SELECT code FROM terminology WHERE code_set = '{code_set}'{severity}) GROUP BY claim_id"
        )
    elig_invalid = []
    for c, code_set, by in ELIGIBILITY_CODE_CHECKS:
        col = "description" if by == "description" else "code"
        elig_invalid.append(
            f"SELECT DISTINCT {fail('eligibility', "'all'", 'patient_id', 'patient_id', "'invalid_values'", f"'{c} invalid'")}, "
            f"{c} AS invalid_value FROM eligibility WHERE {c} IS NOT NULL AND {c} NOT IN "
            f"(SELECT {col} FROM terminology WHERE code_set = '{code_set}' AND {col} IS NOT NULL)"
        )
    med_plaus = f"""
SELECT DISTINCT {fail('medical_claim', "'all'", 'claim_id', 'claim_id', "'plausibility'", "'claim start date after claim end date'")}
FROM medical_claim WHERE claim_start_date > claim_end_date
UNION ALL
SELECT DISTINCT {fail('medical_claim', "'institutional'", 'claim_id', 'claim_id', "'plausibility'", "'admission date after discharge date'")}
FROM medical_claim WHERE claim_type = 'institutional' AND admission_date > discharge_date"""
    plaus_tests = [
        ("multiple genders", "count(DISTINCT gender) > 1"),
        ("multiple races", "count(DISTINCT race) > 1"),
        ("multiple birth dates", "count(DISTINCT birth_date) > 1"),
        ("multiple death dates", "count(DISTINCT death_date) > 1"),
        ("birth date after death date", "count(DISTINCT CASE WHEN birth_date > death_date THEN gender END) > 1"),
    ]
    elig_plaus = " UNION ALL ".join(
        f"SELECT {fail('eligibility', "'all'", 'patient_id', 'patient_id', "'plausibility'", f"'{name}'")} "
        f"FROM eligibility GROUP BY patient_id HAVING {cond}"
        for name, cond in plaus_tests
    )

    def header(claim_type, gate_cols, detail_cols):
        gate = ", ".join(gate_cols)
        failing = (
            f"SELECT claim_id FROM medical_claim WHERE claim_type = '{claim_type}' AND claim_id IS NOT NULL "
            f"GROUP BY claim_id HAVING count(DISTINCT ({gate})) > 1"
        )
        lines = f"SELECT * FROM medical_claim WHERE claim_type = '{claim_type}' AND claim_id IN ({failing})"
        details = " UNION ALL ".join(
            f"SELECT {fail('medical_claim', f"'{claim_type}'", 'claim_id', 'claim_id', "'header'", f"'{c} duplicated'")} "
            f"FROM ({lines}) l GROUP BY claim_id HAVING count(DISTINCT {c}) > 1"
            for c in detail_cols
        )
        return lines, details

    inst_lines, inst_details = header("institutional", INSTITUTIONAL_HEADER, INSTITUTIONAL_HEADER)
    prof_lines, prof_details = header("professional", PROFESSIONAL_HEADER, PROFESSIONAL_DETAIL)
    med_den = [
        "SELECT 'institutional' AS n, count(DISTINCT claim_id) AS d FROM medical_claim WHERE claim_type = 'institutional'",
        "SELECT 'professional', count(DISTINCT claim_id) FROM medical_claim WHERE claim_type = 'professional'",
    ] + [f"SELECT '{c} invalid', count(DISTINCT claim_id) FROM medical_claim WHERE {c} IS NOT NULL" for c in MEDICAL_DENOMINATORS]
    el_den = ["SELECT 'all' AS n, count(DISTINCT patient_id) AS d FROM eligibility"] + [
        f"SELECT '{c} invalid', count(DISTINCT patient_id) FROM eligibility WHERE {c} IS NOT NULL"
        for c, _, _ in ELIGIBILITY_CODE_CHECKS
    ]
    denominators = (
        f"SELECT 'medical_claim' AS source_table, n AS test_denominator_name, d::BIGINT AS denominator "
        f"FROM ({' UNION ALL '.join(med_den)}) t UNION ALL "
        f"SELECT 'eligibility', n, d::BIGINT FROM ({' UNION ALL '.join(el_den)}) t"
    )
    prefix = " ".join(
        f"WHEN source_table = '{s}' AND test_category = '{cat}' THEN '{i + 1}_{cat}'"
        for s, cats in CATEGORY_ORDER.items()
        for i, cat in enumerate(cats)
    )
    checks = {
        "dup": dup,
        "elig_dup": elig_dup,
        "claim_type": claim_type,
        "med_missing": " UNION ALL ".join(med_missing),
        "elig_missing": all_missing("eligibility", "patient_id", [n for n, _ in ELIGIBILITY_FIELDS]),
        "rx_missing": all_missing("pharmacy_claim", "claim_id", [n for n, _ in PHARMACY_CLAIM_FIELDS]),
        "med_invalid": " UNION ALL ".join(med_invalid),
        "elig_invalid": " UNION ALL ".join(elig_invalid),
        "med_plaus": med_plaus,
        "elig_plaus": elig_plaus,
        "header": f"{inst_details} UNION ALL {prof_details}",
    }
    detail_parts = []
    for name, sql in checks.items():
        key = "patient_id" if name.startswith("elig") else "claim_id"
        detail_parts.append(
            f"SELECT source_table, test_category, test_name, grain, claim_type, {key} AS foreign_key FROM ({sql}) {name}"
        )
    detail = f"""test_detail AS (
    SELECT DISTINCT source_table, CASE {prefix} ELSE test_category END AS test_category, test_name, grain, claim_type,
           foreign_key
    FROM ({' UNION ALL '.join(detail_parts)}) u
)"""
    result = f"""WITH {detail},
denominators AS ({denominators}),
failures AS (
    SELECT source_table, grain, test_category, test_name, claim_type, count(DISTINCT foreign_key) AS failures
    FROM test_detail GROUP BY ALL
)
SELECT f.source_table, f.grain, f.test_category, f.test_name, f.claim_type, f.failures::BIGINT AS failures,
       d.denominator
FROM failures f JOIN denominators d
  ON f.source_table = d.source_table
 AND d.test_denominator_name = CASE WHEN f.test_name LIKE '%invalid' THEN f.test_name
                                    WHEN f.source_table = 'medical_claim' THEN f.claim_type ELSE 'all' END
WHERE f.source_table IN ('medical_claim', 'eligibility')
UNION ALL
SELECT source_table, grain, test_category, test_name, claim_type, failures::BIGINT,
       (SELECT count(DISTINCT claim_id) FROM pharmacy_claim)::BIGINT
FROM failures WHERE source_table = 'pharmacy_claim'"""
    zero_checks = {
        "medical_duplicates": "SELECT 1 FROM (SELECT claim_id FROM medical_claim GROUP BY claim_id, claim_line_number HAVING count(*) > 1) t",
        "pharmacy_duplicates": "SELECT 1 FROM (SELECT claim_id FROM pharmacy_claim GROUP BY claim_id, claim_line_number HAVING count(*) > 1) t",
        "eligibility_duplicates": f"SELECT 1 FROM ({elig_dup}) t",
        "claim_type": f"SELECT 1 FROM ({claim_type}) t",
        "header": f"SELECT 1 FROM ({checks['header']}) t",
        "medical_invalid": f"SELECT 1 FROM ({checks['med_invalid']}) t",
        "medical_missing": f"SELECT 1 FROM ({checks['med_missing']}) t",
        "eligibility_invalid": f"SELECT 1 FROM ({checks['elig_invalid']}) t",
        "eligibility_missing": f"SELECT 1 FROM ({checks['elig_missing']}) t",
        "pharmacy_missing": f"SELECT 1 FROM ({checks['rx_missing']}) t",
    }
    zero_rows = [
        ("medical_claim", "1_duplicate_claims", "medical_duplicates"),
        ("medical_claim", "2_claim_type", "claim_type"),
        ("medical_claim", "3_header", "header"),
        ("medical_claim", "4_invalid_values", "medical_invalid"),
        ("medical_claim", "5_missing_values", "medical_missing"),
        ("eligibility", "1_duplicate_eligibility", "eligibility_duplicates"),
        ("eligibility", "2_invalid_values", "eligibility_invalid"),
        ("eligibility", "3_missing_values", "eligibility_missing"),
        ("pharmacy_claim", "1_duplicate_claims", "pharmacy_duplicates"),
        ("pharmacy_claim", "2_missing_values", "pharmacy_missing"),
    ]
    zeros = " UNION ALL ".join(
        f"SELECT '{s}', '{cat}', 0::BIGINT WHERE NOT EXISTS ({zero_checks[check]})" for s, cat, check in zero_rows
    )
    summary = f"""WITH {detail}
SELECT source_table, test_category, count(DISTINCT foreign_key)::BIGINT AS counts FROM test_detail GROUP BY ALL
UNION ALL {zeros}"""
    return {
        "dq_claim_duplicates": dup,
        "dq_eligibility_duplicates": elig_dup,
        "dq_claim_type": claim_type,
        "dq_medical_missing": checks["med_missing"],
        "dq_eligibility_missing": checks["elig_missing"],
        "dq_pharmacy_missing": checks["rx_missing"],
        "dq_medical_invalid": checks["med_invalid"],
        "dq_eligibility_invalid": checks["elig_invalid"],
        "dq_medical_plausibility": med_plaus,
        "dq_eligibility_plausibility": elig_plaus,
        "dq_header_failures": f"{inst_lines} UNION ALL {prof_lines}",
        "dq_header_details": checks["header"],
        "dq_denominators": denominators,
        "dq_test_detail": f"WITH {detail} SELECT * FROM test_detail",
        "dq_test_result": result,
        "dq_summary": summary,
    }


# Reference SQL (DuckDB) of each data-quality table, by table name.
REFERENCE_SQL = _reference_sql()
