"""File sources and sinks: CSV drops, JSON lines, bronze, journal, exports, silver.

Readers take explicit schemas; writers repartition by their output keys so
each task writes few, large files per partition folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslog.functions.dates import parse_minute_ts, parse_utc_iso, utc_day
from opslog.functions.text import group_slug, mask_pii

RAW_CHAT_COLUMNS = ("seq", "date_gst", "group_name", "sender", "sender_role", "message", "tags",
                    "top_keywords", "sla_breaches", "attachments")

BRONZE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("date_gst", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("top_keywords", T.ArrayType(T.StringType())),
    T.StructField("sla_breaches", T.LongType()),
    T.StructField("attachments", T.ArrayType(T.StringType())),
    T.StructField("signature", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

RETRY_QUEUE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("max_attempts", T.IntegerType()),
    T.StructField("next_try_at_gst", T.StringType()),
    T.StructField("enqueued_at_gst", T.StringType()),
    T.StructField("last_error", T.StringType()), T.StructField("idempotency_key", T.StringType()),
])


# ---------------------------------------------------------------- sources

def _well_formed(df: DataFrame, fields: list[str]) -> DataFrame:
    """Rows whose line parsed, judged on the whole line whatever is selected later.

    The condition reads every field as well as the corrupt-record column, so
    column pruning cannot narrow the parse: a count or a narrow projection sees
    the same rows as a full read, and Spark never faces a query that reads
    only the corrupt-record column.
    """
    whole = F.length(F.to_json(F.struct(*[F.col(c) for c in fields]))) >= 0
    return df.where(F.col("_corrupt").isNull() & whole).drop("_corrupt")


def scan_csv(spark: SparkSession, path: str, columns=RAW_CHAT_COLUMNS,
             long_columns=("seq", "sla_breaches"), file_glob: str | None = None) -> DataFrame:
    """Headed CSV drops (quoted fields, embedded newlines, BOMs, any column order).

    Every file is parsed positionally as text; its first row is its header,
    and each output column takes the field whose header carries its name, so
    files with different column orders bind correctly in one scan.  A line
    with the wrong field count lands in the corrupt-record column and is
    dropped; numeric columns are converted with try_cast.  CSV cannot tell an
    empty field from a missing one, so empty text reads as null.
    """
    width = len(columns)
    pos = [f"_c{i}" for i in range(width)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in pos]
                          + [T.StructField("_corrupt", T.StringType())])
    reader = (spark.read.option("header", "false").option("multiLine", "true")
              .option("escape", '"').option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("recursiveFileLookup", "true"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = (reader.schema(schema).csv(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_i", F.monotonically_increasing_id()))
    heads = rows.groupBy("_file").agg(
        F.min_by(F.struct(*[F.regexp_replace(F.trim(F.col(c)), "^\ufeff", "").alias(c)
                            for c in pos]), F.col("_i")).alias("_h"),
        F.min("_i").alias("_first"))
    rows = _well_formed(rows, pos + ["_file", "_i"])
    data = rows.join(heads, "_file").where(F.col("_i") != F.col("_first"))

    def field(name):
        value = F.coalesce(*[F.when(F.col("_h")[c] == F.lit(name), F.col(c)) for c in pos])
        return F.nullif(value, F.lit(""))
    return data.select(*[(field(c).try_cast("bigint") if c in long_columns else field(c)).alias(c)
                         for c in columns])


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """JSON lines under nested folders with one superset schema; bad lines dropped."""
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    df = (spark.read.schema(full).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt")
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{jsonl,json}")
          .json(path))
    return _well_formed(df, schema.fieldNames())


def scan_retry_queue(spark: SparkSession, path: str) -> DataFrame:
    """Retry-queue JSON lines; a missing folder gives an empty typed frame and
    malformed lines are dropped while the rest of the file is kept."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], RETRY_QUEUE_SCHEMA)
    return scan_jsonl(spark, path, RETRY_QUEUE_SCHEMA)


def listed_files(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """(path, _name) of the files under ``path``, in a few large partitions.

    A scan makes a task for every few dozen small files.  The newest n of each task
    go to the driver, so with very many files that would be most of the listing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(path)
             .select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("_name")))
    return files.coalesce(4 * spark.sparkContext.defaultParallelism)


def scan_latest_json(spark: SparkSession, path: str, schema: T.StructType,
                     limit: int = 50, file_glob: str = "*.json") -> DataFrame:
    """The newest ``limit`` one-object JSON files by file name; unreadable ones skipped.

    Only the file listing is ranked (the binary-file source does not read
    content that is not selected); then just the chosen files are parsed and
    tagged with their path in ``_file``.
    """
    listing = listed_files(spark, path, file_glob)
    picked = [r.path for r in listing.orderBy(F.col("_name").desc(), F.col("path").desc())
              .limit(limit).collect()]
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    if not picked:
        return spark.createDataFrame([], T.StructType(list(schema.fields)
                                                       + [T.StructField("_file", T.StringType())]))
    df = (spark.read.schema(full).option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt").json(picked)
          .withColumn("_file", F.col("_metadata.file_path")))
    return _well_formed(df, schema.fieldNames() + ["_file"])


SILVER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("date_gst", T.TimestampNTZType()),
    T.StructField("date", T.DateType()), T.StructField("group_name", T.StringType()),
    T.StructField("sender", T.StringType()), T.StructField("sender_role", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("tags", T.StringType()),
    T.StructField("top_keywords", T.StringType()), T.StructField("sla_breaches", T.LongType()),
    T.StructField("attachments", T.StringType()),
])


def scan_silver(spark: SparkSession, path: str, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """The silver table, partitioned or not; the fixed schema keeps a group named '007' as text."""
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def load_kpi(spark: SparkSession, csv_path: str | None = None,
             tables=("v_kpi_daily", "kpi_daily")) -> DataFrame:
    """Published daily KPIs: a KPI CSV, else the first existing table, else empty."""
    schema = "date DATE, group_name STRING, logs_count BIGINT, total_sla_breaches BIGINT"
    if csv_path:
        return (spark.read.option("header", "true").option("escape", '"')
                .option("multiLine", "true").schema(schema).csv(csv_path))
    for name in tables:
        if spark.catalog.tableExists(name):
            return spark.table(name).select("date", "group_name", "logs_count",
                                            "total_sla_breaches")
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- sinks

def by_output_keys(df: DataFrame, *keys, spread: str | None = "seq") -> DataFrame:
    """Partition rows for a write partitioned by ``keys``.

    The rows are range-partitioned on the folder keys followed by ``spread``
    (a unique column), into the configured number of shuffle partitions:
    each folder's rows stay contiguous (few files per folder), and a folder
    holding a large share of the data spans several writer tasks instead of
    one.  Giving the count explicitly also keeps adaptive execution from
    merging the shuffle into a handful of tasks by byte size, since a
    partitioned write costs per file.
    """
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = spark.sparkContext.defaultParallelism
    cols = list(keys) + ([spread] if spread and spread in df.columns else [])
    return df.repartitionByRange(max(1, n), *cols)


def write_bronze(logs: DataFrame, path: str, mask: bool = True, by: str = "event_date",
                 mode: str = "append") -> None:
    """Append JSON lines under year/month/day and the bronze group slug.

    ``by="event_date"`` uses the GST event day of ``date_gst``;
    ``by="ingest_date"`` uses the UTC day of ``created_at`` (combine with
    ``mask=False`` for unmasked landing by ingest day).  Nulls are written
    explicitly.  ``mode="overwrite"`` replaces ``path`` (a batch's own
    folder), so a replayed batch does not land twice.
    """
    out = logs
    if mask:
        out = out.withColumn("summary", mask_pii(F.col("summary")))
    if by == "event_date":
        ts = F.col("date_gst")
        if isinstance(out.schema["date_gst"].dataType, T.StringType):
            ts = parse_minute_ts(ts)
        day = F.to_date(ts)
    elif by == "ingest_date":
        created = F.col("created_at")
        if isinstance(out.schema["created_at"].dataType, T.StringType):
            created = F.coalesce(parse_utc_iso(created), F.try_to_timestamp(created))
        day = utc_day(created)
    else:
        raise ValueError(f"unknown bronze layout {by!r}")
    out = (out.withColumn("year", F.date_format(day, "yyyy"))
           .withColumn("month", F.date_format(day, "MM"))
           .withColumn("day", F.date_format(day, "dd"))
           .withColumn("group_slug", group_slug(F.col("group_name"), "bronze")))
    keys = ["year", "month", "day", "group_slug"]
    (by_output_keys(out, *keys).write.mode(mode).partitionBy(*keys)
     .option("ignoreNullFields", "false").json(path))


def read_bronze_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a bronze folder back with its partition values as text."""
    parts = [T.StructField(k, T.StringType()) for k in ("year", "month", "day", "group_slug")]
    df = spark.read.schema(T.StructType(list(schema.fields) + parts)).json(path)
    return df.withColumn("group_slug", F.coalesce("group_slug", F.lit("")))


JOURNAL_NULL = "\\N"  # null marker in journal files, so '' and null stay apart
JOURNAL_COLUMNS = ("seq", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches",
                   "attachments", "created_at", "request_id", "processed_status")


def marked_text(text):
    """Text that looks like the null marker gets one more backslash, taken off when it is read."""
    return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def append_journal(requests: DataFrame, path: str) -> None:
    """Append each request as one headed CSV line; lists as JSON text."""
    write_journal(requests, path, mode="append")


def write_journal(requests: DataFrame, path: str, mode: str = "append") -> None:
    """Journal lines as headed CSV; ``overwrite`` rewrites one batch folder."""
    requests = requests.select(*(marked_text(F.col(c)).alias(c) if t == "string" else F.col(c)
                                 for c, t in requests.dtypes))
    out = requests.select(
        "seq", "date_gst", "group_name", "summary",
        F.to_json("top_keywords").alias("top_keywords"), "sla_breaches",
        F.to_json("attachments").alias("attachments"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("created_at"),
        "request_id", "processed_status")
    (out.write.mode(mode).option("header", "true").option("escape", '"')
     .option("quoteAll", "true").option("nullValue", JOURNAL_NULL).option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in JOURNAL_COLUMNS])
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", JOURNAL_NULL).schema(schema).csv(path))
    raw = raw.select(*(F.regexp_replace(c, r"\A\\(\\+N)\z", "$1").alias(c) for c in JOURNAL_COLUMNS))
    return raw.select(
        F.col("seq").cast("bigint").alias("seq"), "date_gst", "group_name", "summary",
        F.from_json("top_keywords", "array<string>").alias("top_keywords"),
        F.col("sla_breaches").cast("bigint").alias("sla_breaches"),
        F.from_json("attachments", "array<string>").alias("attachments"),
        "request_id", "processed_status")


def write_single_csv(df: DataFrame, path: str, order, line_sep: str = "\n") -> None:
    """One headed CSV file in the given order.

    The rows are range-sorted in parallel; only the final write runs in one
    task, which is what a single published file requires.
    """
    (df.orderBy(*order).coalesce(1).write.mode("overwrite").option("header", "true")
     .option("escape", '"').option("lineSep", line_sep)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_csv_lines(spark: SparkSession, path: str, schema: str, line_sep: str | None = None) -> DataFrame:
    """Read a single written CSV back with its 1-based data line number.

    The folder holds one published file, read with multi-line parsing, which
    Spark does not split: the whole file is one partition read in order, so a
    row's position in that partition is its line number (no window needed).
    """
    reader = spark.read
    if line_sep and line_sep != "\n":
        reader = reader.option("lineSep", line_sep)
    df = (reader.option("header", "true").option("escape", '"').option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("pathGlobFilter", "*.csv").schema(schema).csv(path))
    return df.withColumn("line", (F.monotonically_increasing_id() + 1).cast("bigint"))


def write_silver(df: DataFrame, path: str, partition_by=("date", "group_name"),
                 only_touched: bool = False) -> None:
    """Replace the silver Parquet table, one folder per partition value.

    ``only_touched`` switches to dynamic partition overwrite, which replaces
    just the partitions present in ``df`` (a partial refresh); a full refresh
    skips that staging step.
    """
    w = by_output_keys(df, *partition_by).write.mode("overwrite")
    if only_touched:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)


def save_chat_log(chat: DataFrame, path: str, latest_csv_path: str | None = None) -> DataFrame:
    """Normalise chat rows and append them under group slug, save day and period.

    ``chat`` carries ``group_name``, ``saved_on`` and ``period`` with the chat
    columns; the group name is stored too, so colliding slugs stay apart.
    With ``latest_csv_path`` the batch is also written as CSV per group slug;
    groups that are not in the batch keep their files.
    Returns the normalised rows that were written.
    """
    from opslog.operators.clean import normalize_chat
    rows = (normalize_chat(chat, keep=("seq", "group_name", "saved_on", "period"))
            .withColumn("group_slug", group_slug(F.col("group_name"), "chat")))
    keys = ["group_slug", "saved_on", "period"]
    by_output_keys(rows, *keys).write.mode("append").partitionBy(*keys).parquet(path)
    if latest_csv_path:
        (by_output_keys(rows.drop("saved_on", "period"), "group_slug").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("group_slug").option("header", "true").option("escape", '"')
         .csv(latest_csv_path))
    return rows


def append_parquet(df: DataFrame, path: str, partition_by=()) -> None:
    w = df.write.mode("append")
    if partition_by:
        df = by_output_keys(df, *partition_by)
        w = df.write.mode("append").partitionBy(*partition_by)
    w.parquet(path)


# Reference SQL (DuckDB): reading CSV drops back gives the chat lines, empty text as null.
SCAN_RAW_CSV_SQL = """
SELECT seq, NULLIF(date_gst, '') AS date_gst, NULLIF(group_name, '') AS group_name,
       NULLIF(sender, '') AS sender, NULLIF(sender_role, '') AS sender_role,
       NULLIF(message, '') AS message, NULLIF(tags, '') AS tags,
       NULLIF(top_keywords, '') AS top_keywords, sla_breaches, NULLIF(attachments, '') AS attachments
FROM raw_chat_lines
"""

# Reference SQL (DuckDB): reading landed bronze lines back gives the records as landed.
SCAN_BRONZE_JSONL_SQL = """
SELECT seq, id, request_id, date_gst, group_name, sender, summary, top_keywords, sla_breaches,
       attachments, signature, created_at
FROM bronze_records
"""
