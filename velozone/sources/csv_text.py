"""Raw delivered CSV text: typed scans, archive members, layouts and per-file inventories.

``lines`` tables hold one row per physical line: ``archive`` (null for plain
files), ``path`` (file path or member name), ``line_no`` (1-based) and
``line``.  Everything here is one scan plus aggregations keyed by file, so a
large file is split across tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velozone.functions.csv import clean_field, field_count, split_fields
from velozone.functions.months import file_name, trip_file_month
from velozone.settings import SKIPPED_ARCHIVE_PREFIX, ZONE_ERA_START
from velozone.sources.layouts import ZONE_ID_FIELDS

TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm:ss", "M/d/yyyy H:mm")


def _layout_schema(pu: int, do: int) -> str:
    fields = [f"f{i} STRING" for i in range(1, max(pu, do) + 1)]
    fields[pu - 1] = f"pickup_zone_id INT"
    fields[do - 1] = f"dropoff_zone_id INT"
    return ", ".join(fields)


CSV_OPTIONS = {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def scan_trip_csv(lines: DataFrame, last_month: str = "2019-12", first_month: str = ZONE_ERA_START) -> DataFrame:
    """Zone-era yellow and green trips parsed from raw lines with a positional, typed schema.

    Only the leading columns up to the zone ids are declared; further fields
    are ignored and missing ones are null; quotes do not protect commas.  A value that is not a valid int
    nulls only its own field.  The header (line 1) and blank lines give no row.
    """
    name = file_name(F.col("path"))
    family = F.regexp_extract(name, r"^(yellow|green)_tripdata_\d{4}-\d{2}\.csv$", 1)
    month = trip_file_month(name)
    data = lines.where(F.col("archive").isNull()).select(
        "path", "line_no", "line", family.alias("family"), month.alias("month")
    ).where((F.col("family") != "") & F.col("month").between(first_month, last_month)
            & (F.col("line_no") > 1) & (F.trim("line") != ""))
    parsed = None
    for fam, (pu, do) in ZONE_ID_FIELDS.items():
        rows = data.where(F.col("family") == fam).select(
            "path", "line_no", "month", F.from_csv("line", _layout_schema(pu, do), {**CSV_OPTIONS, "quote": ""}).alias("r"))
        rows = rows.select("path", "line_no", "month", "r.pickup_zone_id", "r.dropoff_zone_id")
        parsed = rows if parsed is None else parsed.unionByName(rows)
    return parsed


def read_trip_csv(spark, paths, schema: T.StructType) -> DataFrame:
    """Read delivered CSV files with a declared leading-column schema (no inference).

    Blanks around values are trimmed, trailing columns are ignored, and each
    row keeps its file name for the month rule.
    """
    return (spark.read.schema(schema).options(header="true", **CSV_OPTIONS).csv(paths)
            .withColumn("source_file", F.col("_metadata.file_name")))


# ---------------------------------------------------------------- archives

def archive_used(archive) -> F.Column:
    name = file_name(archive)
    return name.endswith(".zip") & ~name.startswith(SKIPPED_ARCHIVE_PREFIX)


def member_used(path) -> F.Column:
    return path.endswith(".csv") & ~path.startswith("_")


def select_archive_members(lines: DataFrame) -> DataFrame:
    """Every archive member with the tests the extraction applies (case-sensitive)."""
    members = lines.where(F.col("archive").isNotNull()).select("archive", F.col("path").alias("member")).distinct()
    a = archive_used(F.col("archive"))
    m = member_used(F.col("member"))
    return members.select("archive", "member", a.alias("archive_used"), m.alias("member_used"), (a & m).alias("selected"))


def extract_trip_archives(lines: DataFrame) -> DataFrame:
    """Lines of the used CSV members of used archives, blank lines included."""
    return lines.where(F.col("archive").isNotNull() & archive_used(F.col("archive")) & member_used(F.col("path"))) \
        .select("archive", F.col("path").alias("member"), "line_no", "line")


def write_members(extracted: DataFrame, out_dir: str) -> list[str]:
    """Write each member to ``out_dir/<archive>/<member>``, its lines in order, and return the paths.

    Every member is written by one task, since it becomes one file; its part
    file then takes the member's name.  Slashes in an archive's path become
    underscores.
    """
    spark, staged = extracted.sparkSession, f"{out_dir}/_parts"
    named = extracted.withColumn("folder", F.sha2(F.concat_ws("\n", "archive", "member"), 256))
    (named.repartition("folder").sortWithinPartitions("folder", "line_no").select("folder", "line")
     .write.partitionBy("folder").text(staged))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = []
    for row in named.select("archive", "member", "folder").distinct().toLocalIterator():
        target = path(f"{out_dir}/{row.archive.replace('/', '_')}/{row.member}")
        part = next(f.getPath() for f in files.listStatus(path(f"{staged}/folder={row.folder}"))
                    if f.getPath().getName().startswith("part-"))
        files.mkdirs(target.getParent())
        if not files.rename(part, target):
            raise OSError(f"cannot write {target}")
        written.append(target.toString())
    return written


def read_zip_archives(spark, paths, batch_lines: int = 50_000) -> DataFrame:
    """Lines of every member of the ZIP archives at ``paths``: ``archive, path, line_no, line``.

    A ZIP cannot be split, so each archive is one task; lines are yielded in
    bounded batches and can be repartitioned afterwards.
    """
    import io
    import zipfile

    import pandas as pd

    def unzip(batches):
        for pdf in batches:
            for archive, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        if member.endswith("/"):
                            continue
                        rows = []
                        with zf.open(member) as fh:
                            for i, raw in enumerate(io.TextIOWrapper(fh, encoding="utf-8", errors="replace",
                                                                     newline=""), start=1):
                                rows.append((archive, member, i, raw.rstrip("\r\n")))
                                if len(rows) >= batch_lines:
                                    yield pd.DataFrame(rows, columns=["archive", "path", "line_no", "line"])
                                    rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=["archive", "path", "line_no", "line"])

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(unzip, "archive string, path string, line_no long, line string")


# ---------------------------------------------------------------- layouts

def csv_files(lines: DataFrame) -> DataFrame:
    """Lines of CSV files (path ends with ``.csv`` and does not start with ``_``)."""
    return lines.where(F.col("path").endswith(".csv") & ~F.col("path").startswith("_"))


def header_names(line) -> F.Column:
    return F.transform(split_fields(line), clean_field)


def profile_csv_schemas(lines: DataFrame) -> DataFrame:
    """Per file and header position: the column name and the narrowest type all its values fit.

    Types: ``int`` (32-bit), else ``double``, else ``timestamp`` (listed
    layouts), else ``string``; ``string`` when no value is present.  Every
    line counts.
    """
    files = csv_files(lines)
    headers = files.where(F.col("line_no") == 1).select(
        "archive", "path", F.posexplode(header_names(F.col("line"))).alias("position", "name"))
    values = files.where((F.col("line_no") > 1) & (F.trim("line") != "")).select(
        "archive", "path", F.posexplode(split_fields(F.col("line"))).alias("position", "raw"))
    values = values.select("archive", "path", "position", clean_field(F.col("raw")).alias("v")).where(F.col("v") != "")
    is_ts = F.coalesce(*[F.try_to_timestamp(F.col("v"), F.lit(f)) for f in TIMESTAMP_FORMATS]).isNotNull()
    flags = values.groupBy("archive", "path", "position").agg(
        F.bool_and(F.col("v").try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(F.col("v").try_cast("double").isNotNull()).alias("all_num"),
        F.bool_and(is_ts).alias("all_ts"))
    kind = (F.when(F.col("all_int"), "int").when(F.col("all_num"), "double")
            .when(F.col("all_ts"), "timestamp").otherwise("string"))
    # Plain files have no archive: match it null-safely.
    f = flags.select(F.col("archive").alias("f_archive"), F.col("path").alias("f_path"),
                     F.col("position").alias("f_position"), "all_int", "all_num", "all_ts")
    cond = (headers["archive"].eqNullSafe(f["f_archive"]) & (headers["path"] == f["f_path"])
            & (headers["position"] == f["f_position"]))
    out = headers.join(f, cond, "left")
    return out.select("archive", "path", F.col("position").cast("int").alias("position"), "name",
                      F.coalesce(kind, F.lit("string")).alias("type"))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Header variants per file family, with their month range and number of files."""
    files = csv_files(lines).where(F.col("line_no") == 1)
    name = file_name(F.col("path"))
    family = F.when(name.contains("_tripdata_"), F.substring_index(name, "_tripdata_", 1)).otherwise("bike")
    taxi_month = F.regexp_extract(name, r"tripdata_(\d{4}-\d{2})", 1)
    bike_month = F.regexp_replace(F.regexp_extract(name, r"^(\d{6})", 1), r"^(\d{4})(\d{2})$", "$1-$2")
    month = F.when(taxi_month != "", taxi_month).otherwise(bike_month)
    headed = files.select(family.alias("family"), month.alias("month"),
                          F.array_join(header_names(F.col("line")), ",").alias("header"),
                          F.size(header_names(F.col("line"))).alias("width"))
    return headed.groupBy("family", "header").agg(
        F.first("width").alias("width"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("files"))


def trip_file_inventory(lines: DataFrame) -> DataFrame:
    """Per delivered CSV file: lines, and blank, short and over-long data rows against its header.

    Lines are first reduced to counts per file and field count; the header
    width then meets those few rows, so the raw lines are never joined.
    """
    files = lines.where(F.col("path").endswith(".csv"))
    shapes = files.select(
        "archive", "path", (F.col("line_no") == 1).alias("is_header"),
        (F.trim("line") == "").alias("blank"), field_count(F.col("line")).alias("nf"))
    counted = shapes.groupBy("archive", "path", "is_header", "blank", "nf").agg(F.count(F.lit(1)).alias("n"))
    width = F.max(F.when(F.col("is_header"), F.col("nf")))
    per_file = counted.groupBy("archive", "path").agg(
        width.alias("width"), F.sum("n").alias("lines"),
        F.collect_list(F.struct("is_header", "blank", "nf", "n")).alias("shapes"))

    def total(pred):
        return F.aggregate(F.filter("shapes", pred), F.lit(0).cast("long"), lambda acc, s: acc + s["n"])

    return per_file.select(
        "archive", "path", F.col("width").cast("int").alias("width"), F.col("lines").cast("long").alias("lines"),
        total(lambda s: ~s["is_header"] & s["blank"]).alias("blank"),
        total(lambda s: ~s["is_header"] & ~s["blank"] & (s["nf"] < F.col("width"))).alias("short"),
        total(lambda s: ~s["is_header"] & ~s["blank"] & (s["nf"] > F.col("width"))).alias("long"))
