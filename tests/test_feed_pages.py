"""Feed pages: record splitting, header binding, validation and attempt choice."""

import datetime as dt
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from complaintlake.schemas import RAW_COLUMNS
from complaintlake.sources import feed_pages
from complaintlake.sources.csv_records import csv_fields, csv_lines, split_csv_records

HEADER = ",".join(RAW_COLUMNS)


def plain_split(body):
    """Character-by-character CSV reader used to check the splitter."""
    records, fields, field, quoted, in_quotes, i = [], [], [], False, False, 0
    while i < len(body):
        ch = body[i]
        if in_quotes:
            if ch == '"' and body[i + 1 : i + 2] == '"':
                field.append('"')
                i += 2
                continue
            if ch == '"':
                in_quotes = False
            else:
                field.append(ch)
            i += 1
            continue
        if ch == '"' and not field:
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append("".join(field))
            field, quoted = [], False
        elif ch == "\n" or (ch == "\r" and body[i + 1 : i + 2] == "\n"):
            fields.append("".join(field))
            records.append(fields)
            fields, field, quoted = [], [], False
            i += 2 if ch == "\r" else 1
            continue
        else:
            field.append(ch)
        i += 1
    if in_quotes:
        return records, True
    if field or fields or quoted:
        fields.append("".join(field))
        records.append(fields)
    return records, False


def plain_rows(body):
    records, cut = plain_split(body)
    records = [r for r in records if r != [""]]
    if not records:
        return []
    header = records[0]
    out = []
    for rec in records[1:]:
        if len(rec) == len(RAW_COLUMNS):
            values = [v if v != "" else None for v in rec]
            out.append(tuple(values[header.index(c)] for c in RAW_COLUMNS))
    return out


@pytest.mark.parametrize(
    "body",
    [
        HEADER + "\r\n" + ",".join(["x"] * 15) + "\r\n",
        HEADER + "\n" + ",".join(['"a, b"'] + ['""'] * 14),
        HEADER + '\n"line\r\nbreak",' + ",".join(["1"] * 14) + '\n"cut',
        HEADER + "\n\n" + ",".join(['"say ""hi"""'] * 15) + "\n" + ",".join(["short"] * 3) + "\n",
    ],
)
def test_splitter_matches_plain_reader(body):
    header, records = split_csv_records(body)
    ref_records, cut = plain_split(body)
    ref_records = [r for r in ref_records if r != [""]]
    assert header == [v or None for v in ref_records[0]]
    good = [r["fields"] for r in records if r["problem"] is None]
    assert good == [[v if v != "" else None for v in r] for r in ref_records[1:]]
    assert any(r["problem"] == "unclosed_quote" for r in records) == cut


def test_inner_quotes_and_lone_carriage_returns_are_kept():
    header, records = split_csv_records('a,b\n12" PIPE ST,3\r\nx\ry,"4"\n"say ""hi""",\r\n5,"cut ""off""\n6,7')
    assert header == ["a", "b"]
    assert [r["fields"] for r in records] == [['12" PIPE ST', "3"], ["x\ry", "4"], ['say "hi"', None], None]
    assert records[3]["problem"] == "unclosed_quote" and records[3]["text"] == '5,"cut ""off""\n6,7'


def test_column_splitter_gives_the_same_records_without_python_workers(spark):
    rng, pieces = random.Random(5), ['"', '""', ",", "\n", "\r\n", "\r", "a", " b", "é日", '"x, y"', '"1\n2"', "\n\n"]
    bodies = ["", "\n", "a", 'a,"b', "x" * 200_000 + ',"' + 'y""' * 100_000 + '"']
    bodies += ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    lines = F.transform(csv_lines(F.col("body")), lambda line: F.struct(csv_fields(line).alias("fields"), line.alias("text")))
    for row in docs.select("id", lines.alias("lines")).collect():
        header, records = split_csv_records(bodies[row.id])
        got = [line.fields if line.fields is not None else line.text for line in row.lines]
        expected = [r["text"] if r["problem"] else r["fields"] for r in records]
        assert got == ([header] if header else []) + expected, bodies[row.id]
    plan = feed_pages.read_feed_pages(pages_frame(spark, []))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def pages_frame(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, request_url string, fetched_at timestamp_ntz, http_status int, body string"
    )


def test_latest_successful_attempt_wins_and_binding_is_by_name(spark):
    reordered = list(reversed(RAW_COLUMNS))
    dates = {"date_entered": "5/7/2019", "disposition_date": "05/09/2019", "inspection_date": "5/8/2019"}
    row_values = [dates.get(c, "20260702000000" if c == "dobrundate" else f"v{i}") for i, c in enumerate(RAW_COLUMNS)]
    good_old = HEADER + "\n" + ",".join(row_values)
    good_new = ",".join(reordered) + "\r\n" + ",".join(reversed(row_values)) + "\r\n" + ",".join(["x"] * 14)
    t = dt.datetime(2026, 7, 1)
    pages = pages_frame(
        spark,
        [
            (1, "u1", t, 200, good_old),
            (2, "u1", t + dt.timedelta(hours=1), 200, good_new),
            (3, "u1", t + dt.timedelta(hours=2), 503, None),
            (4, "u2", t, 429, '{"error": true}'),
        ],
    )
    rows = feed_pages.read_feed_pages(pages).collect()
    assert len(rows) == 1
    assert [rows[0][c] for c in RAW_COLUMNS] == row_values and rows[0]["page_id"] == 2
    accepted, quarantine = feed_pages.ingest_feed_pages(pages)
    assert accepted.count() == 1
    assert [r["reason"] for r in quarantine.collect()] == ["field_count"]


def test_header_without_all_columns_fails(spark):
    pages = pages_frame(spark, [(1, "u", dt.datetime(2026, 7, 1), 200, "a,b\n1,2")])
    with pytest.raises(Exception, match="header"):
        feed_pages.read_feed_pages(pages).collect()


def test_bad_dates_are_quarantined(spark):
    values = dict.fromkeys(RAW_COLUMNS, "x")
    values.update(date_entered="13/45/2026", disposition_date="", inspection_date="5/7/2019", dobrundate="20260702000000")
    body = HEADER + "\n" + ",".join(values[c] for c in RAW_COLUMNS)
    pages = pages_frame(spark, [(7, "u", dt.datetime(2026, 7, 1), 200, body)])
    accepted, quarantine = feed_pages.ingest_feed_pages(pages)
    assert accepted.count() == 0
    assert [(r["page_id"], r["reason"]) for r in quarantine.collect()] == [(7, "bad_date_entered")]


def test_read_feed_pages_matches_plain_reader(spark, medium_tables):
    path = f"{medium_tables}/feed_pages.parquet"
    pages = duckdb.sql(f"SELECT * FROM read_parquet('{path}')").fetchall()
    best = {}
    for page_id, url, fetched_at, status, body in pages:
        if status == 200 and body is not None:
            key = (fetched_at, page_id)
            if url not in best or key > best[url][0]:
                best[url] = (key, page_id, body)
    expected = Counter()
    for _, page_id, body in best.values():
        for row in plain_rows(body):
            expected[row + (page_id,)] += 1
    got = Counter(tuple(r) for r in feed_pages.read_feed_pages(spark.read.parquet(path)).collect())
    assert got == expected


def test_http_source_reads_file_pages_and_fails_on_a_missing_one(spark, medium_tables, scratch):
    import os

    path = f"{medium_tables}/feed_pages.parquet"
    bodies = duckdb.sql(
        f"SELECT body FROM read_parquet('{path}') WHERE http_status = 200 AND body IS NOT NULL ORDER BY page_id LIMIT 2"
    ).fetchall()
    urls = []
    for i, (body,) in enumerate(bodies):
        file = os.path.join(scratch, f"page{i}.csv")
        with open(file, "w", encoding="utf-8", newline="") as f:
            f.write(body)
        urls.append("file://" + file)
    rows = feed_pages.read_http_csv(spark, urls).collect()
    expected = sum(len(plain_rows(b)) for (b,) in bodies)
    assert len(rows) == expected and expected > 0
    assert len({r["page_id"] for r in rows}) == 2
    with pytest.raises(Exception, match="fetching failed"):
        feed_pages.read_http_csv(spark, urls + ["file://" + os.path.join(scratch, "missing.csv")]).collect()


def test_every_page_is_reported_with_what_it_yielded(spark):
    good = dict.fromkeys(RAW_COLUMNS, "") | {"complaint_number": "1", "dobrundate": "20260702000000"}
    line = lambda **values: ",".join((good | values)[c] for c in RAW_COLUMNS)
    lines = [HEADER, line(), line(), line(date_entered="2026-07-02"), "", "short,line", line() + ",extra", 'cut,"off']
    day = lambda n: dt.datetime(2026, 7, n)
    pages = pages_frame(
        spark,
        [
            (1, "mixed", day(1), 200, HEADER),
            (2, "mixed", day(2), 200, "\r\n".join(lines)),
            (3, "mixed", day(3), 500, "busy"),
            (4, "never", day(1), 429, None),
            (5, "never", day(4), 200, None),
            (6, "empty", day(5), 200, HEADER + "\n"),
        ],
    )
    got = {tuple(r) for r in feed_pages.page_outcomes(pages).collect()}
    assert got == {("mixed", 3, 1, day(3), 2, 3, 2, 3), ("never", 2, 2, day(4), None, 0, 0, 0), ("empty", 1, 0, day(5), 6, 0, 0, 0)}
