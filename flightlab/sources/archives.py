"""Monthly flight archives: download addresses, fetching, ZIP extraction and typed ingest.

ZIP members are opened inside executor tasks (``mapInPandas``), one archive
per task, and their lines are streamed out in bounded chunks, so an archive
never has to fit in memory as text.  Every archive is inflated once: lines and
errors go to one table in the shared folder, and later steps read that.  CSV
parsing is done in the JVM with ``from_csv``; the header line of each member
says which field is which.
"""

from __future__ import annotations

import io
import os
import shutil
import urllib.request
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import cut_lineage, emptied, scratch_path, ship_package, sized_broadcast

LINE_SCHEMA = ("digest long, archive_id long, archive_year int, archive_month int, member_name string, "
               "line_no long, line string, error string")
CHUNK_LINES = 50_000
#: Lines of one month that are written together, so a busy month is shared by several tasks.
FILE_LINES = 1_000_000

# (output column, CSV header name, Spark type) of an ingested flight row.
INGEST_FIELDS = [
    ("fl_date", "FL_DATE", "date"), ("carrier", "UNIQUE_CARRIER", "string"), ("fl_num", "FL_NUM", "int"),
    ("origin_airport_seq_id", "ORIGIN_AIRPORT_SEQ_ID", "string"), ("origin", "ORIGIN", "string"),
    ("origin_city_name", "ORIGIN_CITY_NAME", "string"),
    ("dest_airport_seq_id", "DEST_AIRPORT_SEQ_ID", "string"), ("dest", "DEST", "string"),
    ("crs_dep_time", "CRS_DEP_TIME", "string"), ("dep_time", "DEP_TIME", "string"),
    ("dep_delay", "DEP_DELAY", "double"), ("taxi_out", "TAXI_OUT", "double"),
    ("wheels_off", "WHEELS_OFF", "string"), ("wheels_on", "WHEELS_ON", "string"),
    ("taxi_in", "TAXI_IN", "double"), ("crs_arr_time", "CRS_ARR_TIME", "string"),
    ("arr_time", "ARR_TIME", "string"), ("arr_delay", "ARR_DELAY", "double"),
    ("cancelled", "CANCELLED", "int"), ("diverted", "DIVERTED", "int"), ("distance", "DISTANCE", "double"),
]


def archive_url(archives: DataFrame, base: str) -> DataFrame:
    """One download address per distinct (year, month): BASE_<year>_<month>.zip, month unpadded."""
    months = archives.select("archive_year", "archive_month").distinct()
    return months.select("archive_year", "archive_month",
                         F.format_string("%s_%04d_%d.zip", F.lit(base), "archive_year", "archive_month")
                         .alias("url"))


def month_range(spark, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """All (archive_year, archive_month) from ``first`` to ``last`` inclusive."""
    start = first[0] * 12 + first[1] - 1
    end = last[0] * 12 + last[1] - 1
    return (spark.range(start, end + 1)
            .select((F.col("id") / 12).cast("int").alias("archive_year"),
                    (F.col("id") % 12 + 1).cast("int").alias("archive_month")))


def _archive_frames(digest, archive_id, year, month, content):
    """Yield pandas chunks of one archive's member lines, and a last row with ``error`` if it can't be read."""
    def frame(rows):
        return pd.DataFrame([(digest, archive_id, year, month, *row) for row in rows],
                            columns=["digest", "archive_id", "archive_year", "archive_month", "member_name", "line_no", "line", "error"])
    rows = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if info.is_dir():
                continue
            with archive.open(info) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
                for n, line in enumerate(text, 1):
                    ending = 2 if line.endswith("\r\n") else line.endswith(("\n", "\r"))
                    rows.append((info.filename, n, line[:len(line) - ending], None))
                    if len(rows) >= CHUNK_LINES:
                        yield frame(rows)
                        rows = []
    except Exception as exc:
        rows = [(None, None, None, f"{type(exc).__name__}: {exc}")]
    if rows:
        yield frame(rows)


def _extract(batches):
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            yield from _archive_frames(int(rec.digest), int(rec.archive_id), int(rec.archive_year), int(rec.archive_month),
                                       bytes(rec.content))


def extracted(archives: DataFrame) -> DataFrame:
    """A written table of the member lines of every archive, and of one row with ``error`` per unreadable archive.

    An archive that breaks off midway has lines too; ``readable`` leaves them out.
    """
    spark = archives.sparkSession
    ship_package(spark)
    n = max(1, archives.select("archive_id").distinct().count())
    one_per_task = archives.select(F.xxhash64("content").alias("digest"), "archive_id", "archive_year", "archive_month",
                                   "content").repartition(n, "archive_id")
    path = scratch_path(spark, "archive-lines")
    one_per_task.mapInPandas(_extract, LINE_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def readable(lines: DataFrame) -> DataFrame:
    """The lines of those archives that were read to their end."""
    broken = lines.where(F.col("error").isNotNull()).select("digest").distinct()
    return lines.join(sized_broadcast(broken), "digest", "left_anti")


def rejected(lines: DataFrame) -> DataFrame:
    """The archives that could not be read, with the reason."""
    return lines.where(F.col("error").isNotNull()).select("archive_id", F.col("error").alias("reason"))


def zip_csv_scan(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (member lines, unreadable archives with a reason)."""
    lines = extracted(archives)
    return readable(lines).select("archive_id", "member_name", "line_no", "line"), rejected(lines)


def _fields(line, width: int) -> F.Column:
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def typed_flight_rows(lines: DataFrame) -> DataFrame:
    """Flight rows from the CSV members of extracted archives (header line decides field positions)."""
    csv_lines = lines.where(F.lower(F.col("member_name")).endswith(".csv"))
    first_lines = csv_lines.where(F.col("line_no") == 1)
    width = first_lines.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    headers = (first_lines
               .select("archive_id", "member_name",
                       F.transform(_fields(F.col("line"), width), lambda x: F.upper(F.trim(x))).alias("_hdr")).distinct())
    data = (csv_lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
            .withColumn("_f", _fields(F.col("line"), width)))
    joined = data.join(sized_broadcast(headers), ["archive_id", "member_name"])
    cols = []
    for name, header, spark_type in INGEST_FIELDS:
        raw = F.element_at(F.col("_f"), F.array_position(F.col("_hdr"), F.lit(header)).cast("int"))
        raw = F.when(F.array_position(F.col("_hdr"), F.lit(header)) > 0, raw)
        raw = F.when(raw != F.lit(""), raw)
        if spark_type == "date":
            value = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date"))
        elif spark_type == "string":
            value = raw
        else:
            value = F.trim(raw).try_cast(spark_type)
        cols.append(value.alias(name))
    return joined.select("archive_id", (F.col("line_no") - 1).alias("line_no"), "archive_year",
                         "archive_month", *cols)


def monthly_ingest(archives: DataFrame, table_path: str, rejects_path: str | None = None) -> None:
    """Extract archives into typed rows and write them partitioned by archive year and month.

    Dynamic partition overwrite replaces exactly the months present in this
    run's input, so rerunning one month leaves the others untouched.
    """
    lines = extracted(archives)
    # One archive may hold a large share of all rows: its lines are dealt out in blocks, so that every
    # core can parse and write them, and each month still has few files.
    block = F.floor(F.col("line_no") / FILE_LINES)
    rows = typed_flight_rows(readable(lines)).repartition("archive_year", "archive_month", block)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_year", "archive_month").parquet(table_path))
    if rejects_path:
        rejected(lines).write.mode("overwrite").json(rejects_path)
    emptied(lines)


def _fetch(landing: str):
    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                name = os.path.basename(rec.url)
                target = os.path.join(landing, name)
                tmp = os.path.join(landing, f".part-{uuid.uuid4().hex}")
                try:
                    with urllib.request.urlopen(rec.url, timeout=60) as resp, open(tmp, "wb") as fh:
                        shutil.copyfileobj(resp, fh, length=1 << 20)
                    os.replace(tmp, target)
                    out.append((rec.archive_year, rec.archive_month, rec.url, target, "ok",
                                os.path.getsize(target)))
                except Exception as exc:
                    if os.path.exists(tmp):
                        os.remove(tmp)
                    out.append((rec.archive_year, rec.archive_month, rec.url, None,
                                f"{type(exc).__name__}: {exc}", 0))
            yield pd.DataFrame(out, columns=["archive_year", "archive_month", "url", "path", "status", "bytes"])
    return run


def archive_fetch(requests: DataFrame, landing: str) -> DataFrame:
    """Download each requested (year, month, url) into ``landing``; one task per request.

    Files are written under a temporary name and renamed when complete, so a
    failed or repeated download never leaves a partial archive behind.
    The landing folder must be a mounted folder that every executor sees.  The
    downloads run once; the returned list is stored, so reading it again fetches nothing.
    """
    ship_package(requests.sparkSession)
    os.makedirs(landing, exist_ok=True)
    n = max(1, requests.count())
    fetched = requests.repartition(n).mapInPandas(
        _fetch(landing), "archive_year int, archive_month int, url string, path string, status string, bytes long")
    return cut_lineage(fetched)
