from riskfold.sources.uploads import parse_uploads

HEADER = "TransactionId,CustomerId,Amount,Value,TransactionStartTime,ProductCategory"

# Upload lines below are made up for the test.
LINES = [
    ("U1", 1, "\ufeff" + HEADER.replace(",", ", ")),
    ("U1", 2, 'T1,C1,10.5,11,2024-01-01T10:00:00Z,"airtime, bundle"'),
    ("U1", 3, 'T2,C1,NA,N/A,2024-01-02,"say ""hi"""'),
    ("U1", 4, ""),
    ("U1", 5, "T3,C2,5"),
    ("U1", 6, "T4,C2,5,5,2024-01-03,retail,extra"),
    ("U1", 7, 'T5,C2,5,5,"2024-01-03,retail'),
    ("U1", 8, "T6,None,abc,7.5,null,NaN"),
    ("U2", 1, "CustomerId,Value,Amount,TransactionStartTime"),
    ("U2", 2, "C9,3,-2.25,2024-02-01 10:00:00"),
]


def test_parse_and_quarantine(spark):
    df = spark.createDataFrame(LINES, "upload_id string, line_no long, line string")
    rows, quarantine = parse_uploads(df)
    got = {(r.upload_id, r.line_no): r for r in rows.collect()}
    assert set(got) == {("U1", 2), ("U1", 3), ("U1", 8), ("U2", 2)}
    r = got[("U1", 2)]
    assert (r.TransactionId, r.Amount, r.Value, r.ProductCategory) == ("T1", 10.5, 11, "airtime, bundle")
    assert r.BatchId is None and r.CountryCode is None
    r = got[("U1", 3)]
    assert r.Amount is None and r.Value is None and r.ProductCategory == 'say "hi"'
    r = got[("U1", 8)]
    assert r.CustomerId is None and r.Amount is None and r.Value is None
    assert r.TransactionStartTime is None and r.ProductCategory is None
    r = got[("U2", 2)]
    assert (r.CustomerId, r.Value, r.Amount, r.TransactionId) == ("C9", 3, -2.25, None)
    bad = {(q.upload_id, q.line_no): q.reason for q in quarantine.collect()}
    assert bad == {
        ("U1", 5): "field count differs from header",
        ("U1", 6): "field count differs from header",
        ("U1", 7): "unclosed quote",
    }


def _python_ingest(pdf):
    """Independent parse of the uploads with the csv module."""
    import csv

    missing = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
    ints = {"CountryCode", "Value", "PricingStrategy", "FraudResult"}
    out = {}
    for upload, lines in pdf.sort_values("line_no").groupby("upload_id"):
        rows = list(zip(lines.line_no, lines.line))
        header = [h.strip() for h in rows[0][1].lstrip("\ufeff").split(",")]
        for line_no, line in rows[1:]:
            if line == "" or line.count('"') % 2 == 1:
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                continue
            rec = {}
            for name, text in zip(header, fields):
                if text in missing:
                    rec[name] = None
                elif name in ints:
                    try:
                        rec[name] = int(text.strip())
                    except ValueError:
                        rec[name] = None
                elif name == "Amount":
                    try:
                        rec[name] = float(text.strip())
                    except ValueError:
                        rec[name] = None
                else:
                    rec[name] = text
            out[(upload, int(line_no))] = rec
    return out


def test_matches_csv_module_on_table(spark, tiny_dir):
    import math

    import pandas as pd

    pdf = pd.read_parquet(f"{tiny_dir}/upload_lines.parquet")
    want = _python_ingest(pdf)
    rows, _ = parse_uploads(spark.read.parquet(f"{tiny_dir}/upload_lines.parquet"))
    got = {(r.upload_id, r.line_no): r.asDict() for r in rows.collect()}
    assert set(got) == set(want)
    for key, rec in want.items():
        for name, value in rec.items():
            g = got[key][name]
            if isinstance(value, float) and isinstance(g, float):
                assert g == value or (math.isnan(g) and math.isnan(value)), (key, name)
            else:
                assert g == value, (key, name, g, value)


def test_shuffle_join_path_gives_same_rows(spark):
    df = spark.createDataFrame(LINES, "upload_id string, line_no long, line string")
    a, qa = parse_uploads(df)
    b, qb = parse_uploads(df, max_broadcast_headers=0)
    assert sorted(a.collect()) == sorted(b.collect()) and sorted(qa.collect()) == sorted(qb.collect())


def test_quality_report_accounts_for_every_line(spark):
    from riskfold.plans.ingest import upload_quality

    df = spark.createDataFrame(LINES, "upload_id string, line_no long, line string")
    got = {r.upload_id: r for r in upload_quality(df).collect()}
    u1 = got["U1"]
    assert (u1.lines, u1.loaded, u1.empty_lines, u1.quarantined) == (8, 3, 1, 3)
    assert (u1.unclosed_quote, u1.field_count_mismatch) == (1, 2)
    assert u1.lines == 1 + u1.loaded + u1.empty_lines + u1.quarantined
    assert (got["U2"].lines, got["U2"].loaded) == (2, 1)


def test_fields_match_csv_module_on_odd_lines(spark):
    import csv

    from pyspark.sql import functions as F

    from riskfold.sources.uploads import split_fields

    odd = ['a,b', '"a,b",c', '"",x', '""', ',"",', '"say ""a, b""",""""', 'x\x01y,"\x01a,\x01b"', '"é, 😀",""', '"a\nb,c",d']
    rows = spark.createDataFrame([(line,) for line in odd], "line string").select(split_fields(F.col("line"))).collect()
    assert [r[0] for r in rows] == [next(csv.reader([line], strict=True)) if "\n" not in line else ["a\nb,c", "d"] for line in odd]


def test_long_quoted_lines_parse_in_seconds(spark):
    import time

    lines = [
        ("U1", 1, "CustomerId,Amount,Value,TransactionStartTime,ProductCategory"),
        ("U1", 2, 'C1,1,1,2024-01-01,"' + '""' * 20_000 + '"'),
        ("U1", 3, 'C2,1,1,2024-01-01,"' + "long, " * 200_000 + '"'),
        ("U1", 4, 'C3,1,1,2024-01-01,"x"' + "," * 80_000),
    ]
    began = time.monotonic()
    rows, quarantine = parse_uploads(spark.createDataFrame(lines, "upload_id string, line_no long, line string"))
    got = {r.line_no: r.ProductCategory for r in rows.collect()}
    assert got == {2: '"' * 20_000, 3: "long, " * 200_000}
    assert [q.line_no for q in quarantine.collect()] == [4]
    assert time.monotonic() - began < 20


def test_modeling_table_from_files_of_several_layouts(spark):
    from riskfold.plans.modeling import build_modeling_table
    from riskfold.sources.uploads import upload_transactions

    # Made-up uploads: the second has no transaction ids, so its rows count by their amounts.
    lines = [("U1", 1, "TransactionId,CustomerId,Amount,Value,TransactionStartTime,ChannelId")]
    lines += [("U1", i + 2, f"T{i},C{i % 4},{i * 10},{i * 10},2024-01-{i + 1:02d}T00:00:00Z,web") for i in range(12)]
    lines += [("U1", 20, ",C0,5,5,2024-01-01,web")]
    lines += [("U2", 1, "Value, TransactionStartTime, Amount, CustomerId")]
    lines += [("U2", 2, "7,2024-03-01,7,C0"), ("U2", 3, "7,2024-03-02,NA,C0"), ("U2", 4, "7,2024-03-02,1")]
    table = spark.createDataFrame(lines, "upload_id string, line_no long, line string")
    got = {r.CustomerId: r for r in build_modeling_table(upload_transactions(table), n_starts=1).collect()}
    c0 = got["C0"]
    # T0, T4, T8 and the second file's row with an amount; not the first file's row without an id.
    assert (c0.transaction_count, c0.frequency, c0.total_amount, c0.total_value, c0.recency) == (4, 4, 132.0, 139, 1)
    assert (got["C1"].transaction_count, got["C1"].most_common_ChannelId) == (3, "web")
    assert set(got) == {"C0", "C1", "C2", "C3"}


def test_a_header_without_needed_columns_stops_the_job(spark):
    import pytest

    from riskfold.sources.uploads import upload_transactions

    lines = [("U1", 1, HEADER), ("U2", 1, "Value,CustomerId"), ("U3", 1, "Amount,TransactionStartTime,Value")]
    with pytest.raises(ValueError, match="Amount, CustomerId, TransactionStartTime"):
        upload_transactions(spark.createDataFrame(lines, "upload_id string, line_no long, line string"))


def test_ingested_tables_hold_every_line_once(spark, tmp_path):
    from riskfold.plans.ingest import ingest_uploads

    df = spark.createDataFrame(LINES, "upload_id string, line_no long, line string")
    loaded = ingest_uploads(df, str(tmp_path / "out"))
    rows, quarantine = parse_uploads(df)
    assert sorted(loaded.collect()) == sorted(rows.collect()) and loaded.columns == rows.columns
    bad = spark.read.parquet(str(tmp_path / "out" / "status=quarantined")).select("upload_id", "line_no", "reason")
    assert sorted(bad.collect()) == sorted(quarantine.collect())


def test_columns_of_unknown_files_are_typed_by_all_their_values(spark, tmp_path):
    import json

    from pyspark.sql import functions as F

    from riskfold.plans.ingest import scan_csv_files

    lines = [
        ("A", 1, "id,size,price,id,note,none"),
        ("A", 2, '1,9223372036854775807,1.5,x,"1,2",'),
        ("A", 3, "+2,NA,-3e2,7, 4,NULL"),
        ("A", 4, "too,short"),
        ("B", 1, "id,size,.x"),
        ("B", 2, "9223372036854775808,1,.5"),
        ("B", 3, "1,word,5."),
        ("C", 1, "only"),
    ]
    df = spark.createDataFrame(lines, "upload_id string, line_no long, line string")
    got = [tuple(r) for r in scan_csv_files(df, str(tmp_path / "scan")).orderBy("upload_id", "position").collect()]
    assert got == [
        ("A", 1, "id", "bigint", 2, 0),
        ("A", 2, "size", "bigint", 1, 1),
        ("A", 3, "price", "double", 2, 0),
        ("A", 4, "id", "string", 2, 0),
        ("A", 5, "note", "string", 2, 0),
        ("A", 6, "none", "double", 0, 2),
        ("B", 1, "id", "double", 2, 0),
        ("B", 2, "size", "string", 2, 0),
        ("B", 3, ".x", "double", 2, 0),
        ("C", 1, "only", "double", 0, 0),
    ]
    rows = spark.read.parquet(str(tmp_path / "scan" / "rows"))
    texts = rows.select("upload_id", "line_no", F.transform("cells", lambda c: c.cast("string")).alias("cells")).collect()
    cells = {(r.upload_id, r.line_no): r.cells for r in texts}
    assert cells["A", 2] == ["1", "9223372036854775807", "1.5", "x", "1,2", None]
    types = rows.where("upload_id = 'B' and line_no = 2").select(F.schema_of_variant(F.col("cells")[0])).first()[0]
    assert types == "DOUBLE" and json.loads(cells["B", 2][2]) == 0.5
