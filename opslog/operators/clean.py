"""Validation, signature checks, defaults, masking and silver projections.

Every rule is a native column expression, so each job is a single narrow
stage: no shuffle, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslog.functions.crypto import signature_ok
from opslog.functions.dates import parse_minute_ts
from opslog.functions.lists import decode_list
from opslog.functions.text import group_slug, mask_pii

DEFAULT_SECRET = "harbor-ops-signing-key-01"
RULES = ("date_gst", "group_name", "summary", "sla_breaches")
MAX_GROUP_CHARS = 200
MAX_SUMMARY_CHARS = 5000


def validation_errors(non_negative: bool = True) -> Column:
    """Names of the broken rules, in rule order; empty when the request is valid."""
    date_bad = F.col("date_gst").isNull() | parse_minute_ts(F.col("date_gst")).isNull()
    group_bad = F.col("group_name").isNull() | (F.length("group_name") > MAX_GROUP_CHARS)
    summary_bad = F.col("summary").isNull() | (F.length("summary") > MAX_SUMMARY_CHARS)
    checks = [F.when(date_bad, F.lit("date_gst")),
              F.when(group_bad, F.lit("group_name")),
              F.when(summary_bad, F.lit("summary"))]
    if non_negative:
        checks.append(F.when(F.coalesce(F.col("sla_breaches") < 0, F.lit(False)),
                             F.lit("sla_breaches")))
    return F.array_compact(F.array(*checks))


def validate_requests(requests: DataFrame, non_negative: bool = True) -> DataFrame:
    """Adds ``errors`` and ``valid``; quarantine is ``where(~valid)``."""
    return (requests.withColumn("errors", validation_errors(non_negative))
            .withColumn("valid", F.size("errors") == 0))


def verify_signatures(requests: DataFrame, secret: str = DEFAULT_SECRET,
                      fallback: bool = False) -> DataFrame:
    """Adds ``ok``: header signature (or, with fallback, the body field) equals the HMAC."""
    sig = F.col("header_signature")
    if fallback:
        sig = F.when(sig.isNull() | (sig == ""), F.col("signature")).otherwise(sig)
    return requests.withColumn("ok", signature_ok(sig, F.col("raw_body"), secret))


def generated_id(seq: Column, body: Column) -> Column:
    """A stable id for requests without one: hash of the body and arrival number."""
    return F.concat(F.lit("gen-"), F.substring(
        F.sha2(F.concat_ws("|", seq.cast("string"), F.coalesce(body, F.lit(""))), 256), 1, 32))


def store_id() -> Column:
    """The key of a request in the log store: its own id, or one made from its content."""
    rid = F.col("request_id")
    return F.when(rid.isNotNull() & (rid != ""), rid).otherwise(generated_id(F.col("seq"), F.col("raw_body")))


def conform_requests(requests: DataFrame) -> DataFrame:
    """Store defaults: zero counts, empty lists, ingest stamp, status and id (kept if it is there)."""
    empty = F.array().cast("array<string>")
    return requests.select(
        "seq",
        F.col("id") if "id" in requests.columns else store_id().alias("id"),
        "request_id", "date_gst", "group_name", "summary",
        F.coalesce("top_keywords", empty).alias("top_keywords"),
        F.coalesce("sla_breaches", F.lit(0)).cast("bigint").alias("sla_breaches"),
        F.coalesce("attachments", empty).alias("attachments"),
        F.col("received_at").alias("created_at"),
        F.lit("ok").alias("processed_status"))


def mask_summaries(df: DataFrame, col: str = "summary", out: str = "masked") -> DataFrame:
    return df.withColumn(out, mask_pii(F.col(col)))


def partition_keys(logs: DataFrame, style: str = "bronze") -> DataFrame:
    """year, month, day of the GST event day and the group slug of ``style``."""
    return logs.select(
        "seq",
        F.date_format("date_gst", "yyyy").alias("year"),
        F.date_format("date_gst", "MM").alias("month"),
        F.date_format("date_gst", "dd").alias("day"),
        group_slug(F.col("group_name"), style).alias("group_slug"))


def decode_lists(df: DataFrame, col: str = "top_keywords", out: str = "keywords") -> DataFrame:
    return df.select("seq", decode_list(F.col(col)).alias(out))


CHAT_TEXT_COLUMNS = ("msg_id", "date", "time", "sender", "sender_role", "message", "tags",
                     "attachments")
CHAT_COLUMNS = ("msg_id", "date", "time", "sender", "sender_role", "message", "tags",
                "sla_breach", "attachments")


def _text(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit("")
    dtype = df.schema[name].dataType.simpleString()
    if dtype.startswith("array"):
        return F.array_join(F.col(name), ", ")
    return F.col(name).cast("string")


def chat_msg_id(date: Column, time: Column, sender: Column, message: Column) -> Column:
    """Lowercase hex MD5 of 'date time|sender|first 64 message characters'."""
    e = F.lit("")
    return F.md5(F.concat(F.coalesce(date, e), F.lit(" "), F.coalesce(time, e), F.lit("|"),
                          F.coalesce(sender, e), F.lit("|"),
                          F.coalesce(F.substring(message, 1, 64), e)))


def normalize_chat(chat: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Nine-column chat-log form: lists joined, defaults filled, ids generated."""
    cols = {n: _text(chat, n) for n in CHAT_TEXT_COLUMNS}
    breach = (F.coalesce(F.col("sla_breach").cast("int"), F.lit(0))
              if "sla_breach" in chat.columns else F.lit(0))
    msg = cols["msg_id"]
    msg_id = F.when(msg.isNotNull() & (msg != ""), msg).otherwise(
        chat_msg_id(cols["date"], cols["time"], cols["sender"], cols["message"]))
    out = [F.col(k) for k in keep if k in chat.columns]
    out += [msg_id.alias("msg_id")]
    out += [cols[n].alias(n) for n in ("date", "time", "sender", "sender_role", "message", "tags")]
    out += [breach.alias("sla_breach"), cols["attachments"].alias("attachments")]
    return chat.select(*out)


SLA_LOG_COLUMNS = ("date_gst", "group_name", "sender", "sender_role", "message", "tags",
                   "top_keywords", "sla_breaches", "attachments")


def silver_sla_log(raw: DataFrame) -> DataFrame:
    """Raw chat lines with a parsable event time, typed; other rows dropped."""
    ts = parse_minute_ts(F.col("date_gst"))
    keep = [c for c in ("seq",) if c in raw.columns]
    return (raw.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
            .select(*keep, F.col("_ts").alias("date_gst"),
                    *[F.col(c) for c in SLA_LOG_COLUMNS[1:]]))


def silver_messages(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze records as the typed messages table, with the columns ``keep``; bad event times become null."""
    ts = parse_minute_ts(F.col("date_gst"))
    sender = F.col("sender").cast("string") if "sender" in bronze.columns else F.lit(None).cast("string")
    return bronze.select(
        "seq",
        F.coalesce(F.col("id").cast("string"), F.col("request_id").cast("string")).alias("id"),
        ts.alias("date_gst"),
        F.col("group_name").cast("string").alias("group_name"),
        sender.alias("sender"),
        F.col("summary").alias("body"),
        F.coalesce(F.col("sla_breaches"), F.lit(0)).cast("bigint").alias("sla_breaches"),
        F.date_format(ts, "yyyy-MM-dd").alias("date"), *keep)


# Reference SQL (DuckDB) for the projection jobs.
_MINUTE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
_PARSED = ("CASE WHEN regexp_full_match(date_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
           "THEN try_strptime(date_gst, '%Y-%m-%d %H:%M') END")

SILVER_SLA_LOG_SQL = f"""
SELECT seq, {_PARSED} AS date_gst, group_name, sender, sender_role, message, tags,
       top_keywords, sla_breaches, attachments
FROM raw_chat_lines WHERE {_PARSED} IS NOT NULL
"""

REFRESH_MESSAGES_SILVER_SQL = f"""
SELECT seq, COALESCE(id, request_id) AS id, {_PARSED} AS date_gst, group_name, sender,
       summary AS body, COALESCE(sla_breaches, 0)::BIGINT AS sla_breaches,
       strftime({_PARSED}, '%Y-%m-%d') AS date
FROM bronze_records
"""

LOGS_PER_DAY_SQL = f"""
SELECT strftime({_PARSED}, '%Y-%m-%d') AS date, COUNT(*)::BIGINT AS n FROM bronze_records GROUP BY 1
"""

BREACH_TOTALS_SQL = """
SELECT group_name, SUM(sla_breaches)::BIGINT AS breaches
FROM bronze_records WHERE sla_breaches > 0 GROUP BY 1
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT seq, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT seq, list_filter([
    CASE WHEN date_gst IS NULL OR ({_PARSED}) IS NULL THEN 'date_gst' END,
    CASE WHEN group_name IS NULL OR length(group_name) > 200 THEN 'group_name' END,
    CASE WHEN summary IS NULL OR length(summary) > 5000 THEN 'summary' END,
    CASE WHEN sla_breaches < 0 THEN 'sla_breaches' END], lambda x: x IS NOT NULL) AS errs
  FROM log_requests)
"""

QUARANTINE_REPORT_SQL = f"""
SELECT group_name, rule, COUNT(*)::BIGINT AS n FROM (
  SELECT group_name, UNNEST(list_filter([
    CASE WHEN date_gst IS NULL OR ({_PARSED}) IS NULL THEN 'date_gst' END,
    CASE WHEN group_name IS NULL OR length(group_name) > 200 THEN 'group_name' END,
    CASE WHEN summary IS NULL OR length(summary) > 5000 THEN 'summary' END,
    CASE WHEN sla_breaches < 0 THEN 'sla_breaches' END], lambda x: x IS NOT NULL)) AS rule
  FROM log_requests) GROUP BY 1, 2
"""

NORMALIZE_CHAT_SQL = """
SELECT seq,
  CASE WHEN msg_id IS NOT NULL AND msg_id <> '' THEN msg_id ELSE
    md5(COALESCE(date, '') || ' ' || COALESCE(time, '') || '|' || COALESCE(sender, '') || '|' ||
        COALESCE(substring(message, 1, 64), '')) END AS msg_id,
  date, time, sender, sender_role, message, tags, COALESCE(sla_breach, 0)::INTEGER AS sla_breach,
  attachments
FROM chat_messages
"""

PARTITION_KEYS_SQL = """
SELECT seq, strftime(date_gst, '%Y') AS year, strftime(date_gst, '%m') AS month,
       strftime(date_gst, '%d') AS day,
       regexp_replace(regexp_replace(regexp_replace(trim(group_name), '[^A-Za-z0-9._\\-]+', '-', 'g'),
                      '-{2,}', '-', 'g'), '^-+|-+$', '', 'g') AS group_slug
FROM log_store
"""


def _hmac_sql(secret: str = DEFAULT_SECRET) -> str:
    from opslog.functions.crypto import hmac_sha256_base64_sql
    return hmac_sha256_base64_sql("raw_body", secret)


VERIFY_SIGNATURES_SQL = f"""
SELECT seq, COALESCE(header_signature <> '' AND header_signature = {_hmac_sql()}, FALSE) AS ok
FROM log_requests
"""

SIGNATURE_AUDIT_SQL = f"""
WITH s AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
                  header_signature IS NULL OR header_signature = '' AS missing,
                  COALESCE(header_signature <> '' AND header_signature = {_hmac_sql()}, FALSE) AS ok
           FROM log_requests)
SELECT day, COUNT(*)::BIGINT AS total, COUNT(*) FILTER (WHERE ok)::BIGINT AS valid,
       COUNT(*) FILTER (WHERE missing)::BIGINT AS missing,
       COUNT(*) FILTER (WHERE NOT missing AND NOT ok)::BIGINT AS bad
FROM s GROUP BY day
"""

CONFORM_REQUESTS_SQL = """
SELECT seq,
  CASE WHEN request_id IS NOT NULL AND request_id <> '' THEN request_id
       ELSE 'gen-' || substring(sha256(CAST(seq AS VARCHAR) || '|' || COALESCE(raw_body, '')), 1, 32) END AS id,
  request_id, date_gst, group_name, summary,
  COALESCE(top_keywords, []::VARCHAR[]) AS top_keywords,
  COALESCE(sla_breaches, 0)::BIGINT AS sla_breaches,
  COALESCE(attachments, []::VARCHAR[]) AS attachments,
  received_at AS created_at, 'ok' AS processed_status
FROM log_requests
"""

MASK_PII_SQL = r"""
SELECT seq, regexp_replace(regexp_replace(summary,
    '\b(\+?\d[\d\-\s]{6,}\d)\b', '****', 'g'),
    '[\p{L}\p{N}_\.-]+@[\p{L}\p{N}_\.-]+\.[\p{L}\p{N}_]+', '****', 'g') AS masked
FROM log_requests
"""

APPEND_JOURNAL_SQL = f"""
SELECT seq, date_gst, group_name, summary, top_keywords, sla_breaches, attachments, request_id,
       'ok' AS processed_status
FROM (SELECT *, ({_PARSED}) AS ts FROM log_requests)
WHERE date_gst IS NOT NULL AND ts IS NOT NULL
  AND group_name IS NOT NULL AND length(group_name) <= 200
  AND summary IS NOT NULL AND length(summary) <= 5000
  AND NOT COALESCE(sla_breaches < 0, FALSE)
"""

DECODE_LISTS_SQL = """
SELECT seq, CASE
    WHEN top_keywords IS NULL OR trim(top_keywords) = '' THEN []::VARCHAR[]
    WHEN starts_with(trim(top_keywords), '[') THEN
      CASE WHEN json_valid(trim(top_keywords)) THEN from_json(trim(top_keywords), '["VARCHAR"]')
           WHEN json_valid(replace(trim(top_keywords), '''', '"'))
             THEN from_json(replace(trim(top_keywords), '''', '"'), '["VARCHAR"]') END
    ELSE list_filter(list_transform(string_split(top_keywords, ','), lambda x: trim(x)), lambda x: x <> '')
  END AS keywords
FROM raw_chat_lines
"""

_BRONZE_SLUG = ("regexp_replace(regexp_replace(regexp_replace(trim(group_name), '[^A-Za-z0-9._\\\\-]+', '-', 'g'), "
                "'-{2,}', '-', 'g'), '^-+|-+$', '', 'g')")

WRITE_BRONZE_SQL = r"""
SELECT seq, strftime(date_gst, '%Y') AS year, strftime(date_gst, '%m') AS month,
       strftime(date_gst, '%d') AS day, """ + _BRONZE_SLUG + r""" AS group_slug,
       regexp_replace(regexp_replace(summary, '\b(\+?\d[\d\-\s]{6,}\d)\b', '****', 'g'),
           '[\p{L}\p{N}_\.-]+@[\p{L}\p{N}_\.-]+\.[\p{L}\p{N}_]+', '****', 'g') AS summary
FROM log_store
"""

SAVE_CHAT_LOG_SQL = """
SELECT seq, group_name,
       substring(regexp_replace(trim(group_name), '[^A-Za-z0-9._\\\\-]+', '_', 'g'), 1, 64) AS group_slug,
       saved_on, period,
       CASE WHEN msg_id IS NOT NULL AND msg_id <> '' THEN msg_id ELSE
         md5(COALESCE(date, '') || ' ' || COALESCE(time, '') || '|' || COALESCE(sender, '') || '|' ||
             COALESCE(substring(message, 1, 64), '')) END AS msg_id,
       COALESCE(sla_breach, 0)::INTEGER AS sla_breach
FROM chat_messages
"""
