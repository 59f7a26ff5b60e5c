"""Code tables and the lookups that attach labels, boroughs and populations."""

import pytest

from complaintlake.operators import enrich
from complaintlake.schemas import RAW_COLUMNS
from complaintlake.sources.tables import code_table_from


def codes(spark, rows, key="comp_code", value="desc"):
    return code_table_from(spark.createDataFrame(rows, f"{key} string, {value} string"), key, value)


def raw_frame(spark, **columns):
    n = len(next(iter(columns.values())))
    rows = [tuple(columns.get(c, [None] * n)[i] for c in RAW_COLUMNS) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_repeated_lines_collapse(spark):
    table = codes(spark, [("05", "Façade – loose, cracked"), ("05", "Façade – loose, cracked"), ("1A", "x")])
    assert table.rows == 2
    assert sorted(tuple(r) for r in table.df.collect()) == [("05", "Façade – loose, cracked"), ("1A", "x")]


def test_conflicting_labels_fail(spark):
    with pytest.raises(ValueError, match="conflicting"):
        codes(spark, [("05", "one"), ("05", "two")])


def test_shared_labels_are_allowed(spark):
    assert codes(spark, [("2Y", "Unspecified"), ("4C", "Unspecified")]).rows == 2


def test_category_lookup_is_exact_and_keeps_rows(spark):
    table = codes(spark, [("1A", "Known"), ("05", "Five"), ("05", "Five")])
    raw = raw_frame(spark, complaint_number=["1", "2", "3", "4", "5"], complaint_category=["1A", "0Z", "1a", None, "05"])
    out = enrich.attach_category_description(raw, table)
    got = sorted((r["complaint_number"], r["complaint_description"]) for r in out.collect())
    assert got == [("1", "Known"), ("2", None), ("3", None), ("4", None), ("5", "Five")]


def test_disposition_lookup(spark):
    table = codes(spark, [("I2", "Nothing found"), ("XX", "Closed")], "code", "description")
    raw = raw_frame(spark, complaint_number=["1", "2", "3"], disposition_code=["I2", "Z0", None])
    out = enrich.attach_disposition_description(raw, table)
    assert sorted((r["complaint_number"], r["bis_description"]) for r in out.collect()) == [
        ("1", "Nothing found"),
        ("2", None),
        ("3", None),
    ]


def test_lookup_is_broadcast_only_while_its_size_allows(spark, scratch):
    spark.createDataFrame([("1A", "Known")], "code string, label string").write.parquet(f"{scratch}/codes")
    raw = raw_frame(spark, complaint_number=["1"], complaint_category=["1A"])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    for most_bytes, broadcast in ((usual, True), ("100", False)):
        spark.conf.set(setting, most_bytes)
        try:
            table = code_table_from(spark.read.parquet(f"{scratch}/codes"), "code", "label")
            joined = enrich.attach_category_description(raw, table)
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == broadcast
            assert [r["complaint_description"] for r in joined.collect()] == ["Known"]
        finally:
            spark.conf.set(setting, usual)


def test_borough_and_population(spark):
    df = spark.createDataFrame([("3000001", ), ("9000001",), (None,)], "complaint_number string")
    with_borough = enrich.attach_borough(df)
    assert [r["borough"] for r in with_borough.collect()] == ["Brooklyn", None, None]
    pop = enrich.attach_population(with_borough).collect()
    assert [(r["borough"], r["population"]) for r in pop] == [("Brooklyn", 2617631)]
