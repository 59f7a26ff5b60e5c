"""Violation risks, learned from complaints that are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from complaintlake import jobs
from complaintlake.operators.risk import violation_risk
from complaintlake.schemas import RAW_COLUMNS, RAW_SCHEMA


def complaints(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def closed(number, category, building, violation, entered="1/2/2024", on="2/1/2024"):
    return {
        "complaint_number": str(number), "complaint_category": category, "bin": building, "date_entered": entered,
        "disposition_date": on, "disposition_code": "A1" if violation else "I2",
    }


def later(number, category, building):
    return {"complaint_number": str(number), "complaint_category": category, "bin": building, "date_entered": "1/1/2025"}


def test_categories_and_buildings_with_more_violations_are_riskier(spark):
    pick = random.Random(3)
    chance = lambda i: [0.8, 0.3][i % 2] + [0.15, -0.15][i // 2 % 2]
    rows = [closed(i, ["05", "06"][i % 2], f"{100 + i // 2 % 2 + i // 4 % 20 * 2}", pick.random() < chance(i)) for i in range(8000)]
    new = [later("a", "05", "100"), later("b", "05", "101"), later("c", "06", "100"), later("d", "06", "101")]
    new += [later("e", "05", "3000000"), later("f", "05", None), later("g", "99", "999"), later("h", None, None)]
    got = {r.complaint_number: r.risk for r in violation_risk(complaints(spark, rows + new), "2024-12-31").collect()}
    expected = {"a": 0.95, "b": 0.65, "c": 0.45, "d": 0.15, "e": 0.8, "f": 0.8, "g": 0.55, "h": 0.55}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 0.05 for k in got), got


def test_what_becomes_of_later_complaints_has_no_influence(spark):
    known = [closed(i, "05", str(i % 7), i % 3) for i in range(60)]
    new = [later(f"n{i}", "05", str(i % 9)) for i in range(20)]
    ended = [closed(f"n{i}", "05", str(i % 9), True, "1/1/2025", "1/2/2025") | {"inspection_date": "1/2/2025", "status": "CLOSED"} for i in range(20)]
    late = [closed("x", "05", "1", True, on="1/1/2025")]
    risks = lambda rows: {r.complaint_number: r.risk for r in violation_risk(complaints(spark, rows), "2024-12-31").collect()}
    assert risks(known + new) == pytest.approx(risks(known + ended + late), abs=1e-12)


def test_without_closed_complaints_every_risk_is_one_half(spark):
    assert [r.risk for r in violation_risk(complaints(spark, [later("1", "05", "7")]), "2024-12-31").collect()] == [0.5]
    assert violation_risk(complaints(spark, []), "2024-12-31").count() == 0


def test_risks_are_no_worse_than_the_overall_share(spark, medium_tables):
    outcome = jobs.current_complaints(spark, medium_tables).where("disposition_code is not null")
    outcome = outcome.select("complaint_number", (~F.col("disposition_code").isin("I2", "XX")).alias("violation"))
    rows = jobs.violation_risk(spark, medium_tables).join(outcome, "complaint_number").collect()
    share = sum(r.violation for r in rows) / len(rows)
    loss = -sum(math.log(r.risk if r.violation else 1 - r.risk) for r in rows) / len(rows)
    assert loss <= 1.02 * -(share * math.log(share) + (1 - share) * math.log(1 - share))
