import csv
import io
import os
import tempfile
import zipfile

from flightlab.operators import records
from flightlab.plans import ingest as plan
from flightlab.sources import archives as arc
from tests.conftest import as_multiset, assert_same_rows


def _python_lines(content):
    """Brute-force extraction with the standard library."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if zf.testzip() is not None:
            return None
    except Exception:
        return None
    out = []
    for name in zf.namelist():
        text = zf.read(name).decode("utf-8", errors="replace")
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        out += [(name, i + 1, ln[:-1] if ln.endswith("\r") else ln) for i, ln in enumerate(lines)]
    return out


def test_archive_url(spark, sf_dir, duck):
    assert_same_rows(plan.archive_url(spark, sf_dir), duck, plan.ARCHIVE_URL_SQL)


def test_zip_scan_matches_python(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/flight_archives.parquet").collect()
    want = []
    for r in rows:
        lines = _python_lines(bytes(r["content"]))
        if lines is not None:
            want += [(r["archive_id"], *x) for x in lines]
    got = [tuple(r) for r in plan.zip_csv_scan(spark, sf_dir).collect()]
    assert as_multiset(got) == as_multiset(want)


def _zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


HEADER = ('"FL_DATE","UNIQUE_CARRIER","FL_NUM","ORIGIN_AIRPORT_SEQ_ID","ORIGIN","ORIGIN_CITY_NAME",'
          '"DEST_AIRPORT_SEQ_ID","DEST","CRS_DEP_TIME","DEP_TIME","DEP_DELAY","TAXI_OUT","WHEELS_OFF",'
          '"WHEELS_ON","TAXI_IN","CRS_ARR_TIME","ARR_TIME","ARR_DELAY","CANCELLED","DIVERTED","DISTANCE",\n')


def test_monthly_ingest_replaces_only_its_month(spark):
    # made-up archives for the test: two months, one truncated archive
    a1 = _zip_bytes({"m1.csv": HEADER + '2015-01-02,"AA",1,1000101,"AAA","Aaa, XX",1000201,"BBB",0830,0835,'
                     '5.00,10.00,0845,1000,4.00,1010,1004,-6.00,0,0,500.00,\n', "readme.html": "<html></html>"})
    a2 = _zip_bytes({"m2.csv": HEADER + '2015-02-03,"UA",2,1000101,"AAA","Aaa, XX",1000201,"BBB",0900,,'
                     ',,,,,0930,,,1,0,700.00,\n'})
    bad = a1[: len(a1) // 2]
    spark_df = spark.createDataFrame([(1, 2015, 1, "a1.zip", a1), (2, 2015, 2, "a2.zip", a2),
                                      (3, 2015, 2, "bad.zip", bad)],
                                     "archive_id long, archive_year int, archive_month int, file_name string, content binary")
    path = os.path.join(tempfile.mkdtemp(), "table")
    arc.monthly_ingest(spark_df, path)
    first = spark.read.parquet(path)
    assert first.count() == 2
    row = first.where("archive_id = 1").first()
    assert row.origin_city_name == "Aaa, XX" and row.crs_dep_time == "0830" and row.dep_delay == 5.0
    assert row.line_no == 1 and str(row.fl_date) == "2015-01-02"
    cancelled = first.where("archive_id = 2").first()
    assert cancelled.dep_time is None and cancelled.cancelled == 1
    # rerun February only, twice: January stays, nothing doubles
    feb = spark_df.where("archive_month = 2")
    arc.monthly_ingest(feb, path)
    arc.monthly_ingest(feb, path)
    again = spark.read.parquet(path)
    assert sorted(r.archive_id for r in again.collect()) == [1, 2]
    good, rejected = arc.zip_csv_scan(spark_df)
    assert [r.archive_id for r in rejected.collect()] == [3]
    assert good.where("member_name = 'readme.html'").count() == 1


def test_monthly_ingest_matches_csv_module(spark, sf_dir):
    got = plan.monthly_ingest(spark, sf_dir)
    rows = spark.read.parquet(f"{sf_dir}/flight_archives.parquet").collect()
    want = 0
    origins = []
    for r in rows:
        lines = _python_lines(bytes(r["content"]))
        if lines is None:
            continue
        for name in {n for n, _, _ in lines if n.endswith(".csv")}:
            text = [ln for n, _, ln in lines if n == name]
            reader = list(csv.reader(text))
            data = [x for x in reader[1:] if x]
            want += len(data)
            origins += [x[5] for x in data]
    assert got.count() == want
    assert sorted(r.origin_city_name for r in got.collect()) == sorted(o if o else None for o in origins)


def test_each_month_gets_few_files(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(), "table")
    arc.monthly_ingest(spark.read.parquet(f"{sf_dir}/flight_archives.parquet"), path)
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) == written.select("archive_year", "archive_month").distinct().count()


def test_archive_with_a_damaged_member_gives_no_lines(spark):
    # made-up archive: the second member's text is altered after packing, so its checksum is wrong
    whole = _zip_bytes({"a.csv": "h\n1\n"})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as zf:
        zf.writestr("a.csv", "h\n1\n")
        zf.writestr("b.csv", "h\nunique\n")
    df = spark.createDataFrame([(1, 2015, 1, buf.getvalue().replace(b"unique", b"antique"[:6])), (1, 2015, 1, whole)],
                               "archive_id long, archive_year int, archive_month int, content binary")
    good, bad = arc.zip_csv_scan(df)
    assert sorted(r.line for r in good.collect()) == ["1", "h"]
    assert [r.archive_id for r in bad.collect()] == [1]


def test_latest_records_and_upsert(spark, sf_dir, duck):
    assert_same_rows(plan.latest_flight_records(spark, sf_dir), duck, plan.LATEST_FLIGHT_RECORDS_SQL)
    # made-up rows: a newer revision replaces, an older one changes nothing
    cur = spark.createDataFrame([(1, 2015, 1, 5.0), (2, 2015, 3, 7.0)],
                                "flight_id long, archive_year int, archive_month int, arr_delay double")
    upd = spark.createDataFrame([(1, 2015, 2, 9.0), (2, 2015, 2, 1.0), (3, 2015, 1, 0.0)], cur.schema)
    once = records.upsert_latest(cur, upd)
    twice = records.upsert_latest(once, upd)
    want = [(1, 2015, 2, 9.0), (2, 2015, 3, 7.0), (3, 2015, 1, 0.0)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_archive_fetch_from_file_urls(spark):
    # made-up "remote site": a folder with one archive; one URL points nowhere
    site = tempfile.mkdtemp()
    with open(os.path.join(site, "base_2015_3.zip"), "wb") as fh:
        fh.write(_zip_bytes({"x.csv": "a\n"}))
    months = spark.createDataFrame([(2015, 3), (2015, 4)], "archive_year int, archive_month int")
    reqs = arc.archive_url(months, "file://" + os.path.join(site, "base"))
    landing = os.path.join(tempfile.mkdtemp(), "landing")
    manifest = arc.archive_fetch(reqs, landing)
    written = os.stat(os.path.join(landing, "base_2015_3.zip")).st_mtime_ns
    got = {r.archive_month: r for r in manifest.collect()}
    assert os.stat(got[3].path).st_mtime_ns == written
    assert got[3].status == "ok" and os.path.getsize(got[3].path) == got[3].bytes
    assert got[4].status != "ok" and got[4].path is None
    assert sorted(os.listdir(landing)) == ["base_2015_3.zip"]


def test_month_range_addresses(spark):
    months = arc.month_range(spark, (2015, 11), (2016, 2))
    urls = sorted(r.url for r in arc.archive_url(months, "base").collect())
    assert urls == ["base_2015_11.zip", "base_2015_12.zip", "base_2016_1.zip", "base_2016_2.zip"]


def test_zip_lines_keep_text_and_endings(spark):
    # made-up archive: CRLF endings, no final newline in one member, UTF-8 text
    content = _zip_bytes({"a.csv": "h1,h2\r\nx,\"y, z\"\r\n", "b.txt": "café\nlast"})
    df = spark.createDataFrame([(5, 2016, 1, "x.zip", content)],
                               "archive_id long, archive_year int, archive_month int, file_name string, content binary")
    good, bad = arc.zip_csv_scan(df)
    got = sorted((r.member_name, r.line_no, r.line) for r in good.collect())
    assert got == [("a.csv", 1, "h1,h2"), ("a.csv", 2, 'x,"y, z"'), ("b.txt", 1, "café"), ("b.txt", 2, "last")]
    assert bad.count() == 0
