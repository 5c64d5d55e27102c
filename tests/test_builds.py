"""Builds publish tested tables only, to folders and to the catalog."""

from __future__ import annotations

import os

import pytest
from payerlake.plans import build
from payerlake.plans.marts import Marts
from payerlake.plans.staging import Stager
from payerlake.sources.inputs import MissingColumnError, read_claims_input, register_tables
from tests.builders import table


def _data(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_each_catalog_input_is_its_own_table(spark, sf0001):
    register_tables(spark, sf0001, "claims_by_name")
    named, stored = Marts.read_catalog(spark, "claims_by_name"), Marts.read(spark, sf0001)
    for name in ("mc", "elig", "rx"):
        assert getattr(named, name).columns == getattr(stored, name).columns
        assert getattr(named, name).count() == getattr(stored, name).count()


def test_missing_input_column_fails(spark, tmp_path):
    rows = table(spark, "eligibility", [{"patient_id": "A"}])
    rows.drop("birth_date").write.parquet(f"{tmp_path}/eligibility.parquet")
    with pytest.raises(MissingColumnError, match="birth_date"):
        read_claims_input(spark, "eligibility", str(tmp_path))


def test_stager_keeps_a_folder_that_it_was_given(spark, tmp_path):
    stage = Stager(spark, str(tmp_path))
    staged = stage("numbers", spark.range(3))
    assert stage.once("numbers", staged) is staged
    stage.discard()
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_later_tables_of_a_build_read_the_written_earlier_ones(spark, sf0001):
    marts = Marts.read(spark, sf0001)
    staged, _ = build.stage_and_test(marts, ["pmpm", "pmpm_prep", "core_condition"])
    files = {name: set(df.inputFiles()) for name, df in staged.items()}
    assert set(marts.pmpm_prep.inputFiles()) == files["pmpm_prep"]
    assert set(marts.core_condition.inputFiles()) == files["core_condition"]
    alone = Marts.read(spark, sf0001).inpatient_conditions
    assert sorted(map(repr, marts.inpatient_conditions.collect())) == sorted(map(repr, alone.collect()))
    marts.stage.discard()
