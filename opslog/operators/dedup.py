"""First-wins deduplication, idempotency receipts and last-wins upserts.

Each is one aggregation per key plus one join back.  Rows without a key are
spread over all tasks, and what is known of each key is written before the
join, so that adaptive execution can split a key with very many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslog.functions.crypto import signature_ok
from opslog.functions.dates import parse_minute_ts, parse_utc_iso
from opslog.operators.clean import DEFAULT_SECRET, generated_id, validation_errors
from opslog.session import checkpoint_root

SPREAD = 1 << 20    # join keys that rows without a key are dealt to


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` (with a ``seq``) to ``facts``, one row per ``_k``, on ``key``.

    Adaptive execution splits a hot key only if neither side of the join is an
    aggregate, hence the checkpoint.
    """
    checkpoint_root(rows.sparkSession)
    known = facts.withColumn("_to", F.lit(0)).checkpoint()
    dealt = rows.withColumn("_from", F.when(F.col(key).isNull(), F.pmod(F.xxhash64("seq"), F.lit(SPREAD)).cast("int"))
                            .otherwise(F.lit(0)))
    return dealt.join(known, (dealt[key] == known["_k"]) & (dealt["_from"] == known["_to"]), "left").drop(
        "_k", "_from", "_to")


def dedup_requests(requests: DataFrame, store: DataFrame | None = None,
                   key: str = "request_id") -> DataFrame:
    """Adds ``is_duplicate``: the key was stored already or came with a smaller seq.

    Null keys never collide; the empty string is an ordinary key.
    """
    req_keys = (requests.where(F.col(key).isNotNull())
                .select(F.col(key).alias("_k"), F.col("seq").alias("_seq"),
                        F.lit(False).alias("_stored")))
    parts = req_keys
    if store is not None:
        parts = parts.unionByName(
            store.where(F.col(key).isNotNull())
            .select(F.col(key).alias("_k"), F.lit(None).cast("bigint").alias("_seq"),
                    F.lit(True).alias("_stored")))
    per_key = parts.groupBy("_k").agg(F.min("_seq").alias("_first"),
                                      F.max("_stored").alias("_in_store"))
    joined = join_key_facts(requests, per_key, key)
    dup = F.col(key).isNotNull() & (F.coalesce(F.col("_in_store"), F.lit(False))
                                    | (F.col("seq") > F.col("_first")))
    return joined.withColumn("is_duplicate", F.coalesce(dup, F.lit(False))).drop("_first", "_in_store")


def idempotency_key(header_key: Column, request_id: Column) -> Column:
    """Header key, else request id; empty counts as absent."""
    return F.coalesce(F.nullif(header_key, F.lit("")), F.nullif(request_id, F.lit("")))


def idempotent_receipts(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per request: its key, whether it is known, the stored receipt and the first seq."""
    keyed = requests.withColumn("key", idempotency_key(F.col("idempotency_key"),
                                                       F.col("request_id")))
    asked = keyed.where(F.col("key").isNotNull()).select(
        F.col("key").alias("_k"), "seq", F.lit(None).cast("string").alias("response"))
    stored = receipts.where(F.col("idempotency_key").isNotNull()).select(
        F.col("idempotency_key").alias("_k"), F.lit(None).cast("bigint").alias("seq"),
        F.col("response_json").alias("response"))
    per_key = asked.unionByName(stored).groupBy("_k").agg(F.min("seq").alias("_first"), F.max("response").alias("response"))
    out = join_key_facts(keyed, per_key, "key")
    in_receipts = F.col("response").isNotNull()
    known = F.col("key").isNotNull() & (in_receipts | (F.col("seq") > F.col("_first")))
    return out.select(
        "seq", "key", F.coalesce(known, F.lit(False)).alias("known"), "response",
        F.when(~in_receipts & F.col("key").isNotNull(), F.col("_first")).alias("first_seq"),
        *[c for c in requests.columns if c not in ("seq",)])


def new_receipts(resolved: DataFrame, now: Column | None = None) -> DataFrame:
    """One receipt per key first seen in this batch (the request with first_seq)."""
    now = now if now is not None else F.current_timestamp()
    first = resolved.where(F.col("first_seq").isNotNull() & (F.col("seq") == F.col("first_seq")))
    body = F.to_json(F.struct(
        F.lit("saved").alias("status"), F.col("key").alias("idempotency_key"),
        F.lit(1).alias("attempt"), F.lit("normal").alias("priority"),
        (F.coalesce(F.col("sla_breaches"), F.lit(0)) > 0).alias("sla_breach"),
        F.lit("stored").alias("message")))
    return first.select(F.col("key").alias("idempotency_key"), body.alias("response_json"),
                        now.alias("created_at"))


UPSERT_COLUMNS = ("request_id", "group_name", "summary", "sla_breaches")


def upsert_log_store(store: DataFrame, requests: DataFrame,
                     secret: str = DEFAULT_SECRET) -> DataFrame:
    """New store: one row per id; the request with the largest seq wins, else the store row."""
    return last_wins(stored_logs(store).unionByName(requested_logs(requests, secret)))


def requested_logs(requests: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The logs that valid, signed requests ask to store; those without an id get one."""
    counted = requests.where(
        (F.size(validation_errors(non_negative=False)) == 0)
        & signature_ok(F.when(F.col("header_signature").isNull()
                              | (F.col("header_signature") == ""), F.col("signature"))
                       .otherwise(F.col("header_signature")), F.col("raw_body"), secret))
    rid = F.col("request_id")
    return counted.select(
        F.when(rid.isNotNull() & (rid != ""), rid)
         .otherwise(generated_id(F.col("seq"), F.col("raw_body"))).alias("id"),
        F.lit("request").alias("source"), F.lit(1).alias("_prio"), "seq", "request_id",
        "group_name", "summary",
        F.coalesce("sla_breaches", F.lit(0)).cast("bigint").alias("sla_breaches"))


def stored_logs(store: DataFrame) -> DataFrame:
    """Logs of the store, in the columns of ``requested_logs``."""
    return store.select("id", F.lit("store").alias("source"), F.lit(0).alias("_prio"),
                        "seq", "request_id", "group_name", "summary",
                        F.col("sla_breaches").cast("bigint"))


def last_wins(logs: DataFrame) -> DataFrame:
    """One log per id: requests come before stored logs, then the largest seq counts."""
    cols = ["source", "seq", *UPSERT_COLUMNS]
    winner = (logs.groupBy("id")
              .agg(F.max_by(F.struct(*cols), F.struct("_prio", "seq")).alias("_w")))
    return winner.select("id", *[F.col("_w")[c].alias(c) for c in cols])


RESTORED_COLUMNS = ("seq", "id", "request_id", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches",
                    "attachments", "created_at")


def restore_log_store(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log store that landed records tell of, and the records without a real event time.

    Records with the same id (else request id) are one log; so are records
    without either that are alike in all but ``seq``.  The one with the largest
    ``seq`` counts.  Logs without an id get one made from their content, which is
    the same on every run.
    """
    when = parse_minute_ts(F.col("date_gst"))
    told = F.sha2(F.to_json(F.struct(*(F.col(c) for c in bronze.columns if c != "seq")), {"ignoreNullFields": "false"}), 256)
    rows = bronze.where(when.isNotNull()).select(
        "*", idempotency_key(F.col("id"), F.col("request_id")).alias("_key"), told.alias("_told"))
    own = F.when(F.col("_key").isNull(), F.col("_told"))
    last = rows.groupBy("_key", own.alias("_own")).agg(
        F.max_by(F.struct(*bronze.columns), F.struct("seq", "_told")).alias("r"))
    none, created = F.array().cast("array<string>"), F.col("created_at")
    # Both plain forms are wall clock in UTC.
    utc = F.coalesce(parse_utc_iso(F.when(created.rlike(_MICROS_UTC), created)),
                     F.when(created.rlike(_PLAIN_UTC), parse_utc_iso(F.concat(F.replace(created, F.lit(" "), F.lit("T")), F.lit("Z")))))
    store = last.select("_key", "_own", "r.*").select(
        "seq", F.coalesce("_key", F.concat(F.lit("restored-"), F.col("_own"))).alias("id"), "request_id", when.alias("date_gst"),
        "group_name", "summary", F.coalesce("top_keywords", none).alias("top_keywords"),
        F.coalesce("sla_breaches", F.lit(0)).cast("bigint").alias("sla_breaches"),
        F.coalesce("attachments", none).alias("attachments"), utc.alias("created_at"))
    return store.select(*RESTORED_COLUMNS), bronze.where(when.isNull())


_PLAIN_UTC = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_MICROS_UTC = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z\z"


def check_requests(requests: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Add ``errors``, the broken rules, and ``_signed``: what a request's outcome depends on beside its id."""
    return (requests.withColumn("errors", validation_errors(non_negative=True))
            .withColumn("_signed", signature_ok(F.col("header_signature"), F.col("raw_body"), secret)))


def outcome(duplicate: Column) -> Column:
    """The outcome of a checked request."""
    return (F.when(F.size("errors") > 0, F.lit("invalid")).when(~F.col("_signed"), F.lit("unauthorized"))
            .when(duplicate, F.lit("duplicate")).otherwise(F.lit("accepted")))


def ingest_outcomes(requests: DataFrame, store: DataFrame | None,
                    secret: str = DEFAULT_SECRET) -> DataFrame:
    """invalid -> unauthorized -> duplicate -> accepted, with the validation errors.

    A duplicate is a request id already stored, or accepted earlier in seq
    order; only valid, signed rows compete for their id.
    """
    checked = check_requests(requests, secret)
    eligible = checked.where((F.size("errors") == 0) & F.col("_signed"))
    firsts = eligible.where(F.col("request_id").isNotNull()).select(
        F.col("request_id").alias("_k"), F.col("seq").alias("_seq"), F.lit(False).alias("_stored"))
    if store is not None:
        firsts = firsts.unionByName(
            store.where(F.col("request_id").isNotNull()).select(
                F.col("request_id").alias("_k"), F.lit(None).cast("bigint").alias("_seq"),
                F.lit(True).alias("_stored")))
    per_key = firsts.groupBy("_k").agg(F.min("_seq").alias("_first"),
                                       F.max("_stored").alias("_in_store"))
    joined = join_key_facts(checked, per_key, "request_id")
    dup = (F.col("request_id").isNotNull()
           & (F.coalesce(F.col("_in_store"), F.lit(False))
              | F.coalesce(F.col("seq") > F.col("_first"), F.lit(False))))
    return joined.withColumn("outcome", outcome(dup)).drop("_first", "_in_store", "_signed")


DEDUP_REQUESTS_SQL = """
SELECT r.seq, COALESCE(r.request_id IS NOT NULL AND (
         r.request_id IN (SELECT request_id FROM log_store WHERE request_id IS NOT NULL)
         OR r.seq > (SELECT MIN(q.seq) FROM log_requests q WHERE q.request_id = r.request_id)), FALSE)
       AS is_duplicate
FROM log_requests r
"""

IDEMPOTENT_RECEIPTS_SQL = """
WITH k AS (
  SELECT seq, COALESCE(NULLIF(idempotency_key, ''), NULLIF(request_id, '')) AS key FROM log_requests),
f AS (SELECT key, MIN(seq) AS first_seq FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT k.seq, k.key,
       COALESCE(k.key IS NOT NULL AND (r.response_json IS NOT NULL OR k.seq > f.first_seq), FALSE) AS known,
       r.response_json AS response,
       CASE WHEN r.response_json IS NULL AND k.key IS NOT NULL THEN f.first_seq END AS first_seq
FROM k LEFT JOIN receipts r ON r.idempotency_key = k.key LEFT JOIN f ON f.key = k.key
"""


def _upsert_sql(secret: str = DEFAULT_SECRET) -> str:
    from opslog.functions.crypto import hmac_sha256_base64_sql
    from opslog.operators.clean import _PARSED
    sig = "CASE WHEN header_signature IS NULL OR header_signature = '' THEN signature ELSE header_signature END"
    return f"""
WITH r AS (
  SELECT CASE WHEN request_id IS NOT NULL AND request_id <> '' THEN request_id
              ELSE 'gen-' || substring(sha256(CAST(seq AS VARCHAR) || '|' || COALESCE(raw_body, '')), 1, 32) END AS id,
         'request' AS source, 1 AS prio, seq, request_id, group_name, summary,
         COALESCE(sla_breaches, 0)::BIGINT AS sla_breaches
  FROM log_requests
  WHERE date_gst IS NOT NULL AND ({_PARSED}) IS NOT NULL
    AND group_name IS NOT NULL AND length(group_name) <= 200
    AND summary IS NOT NULL AND length(summary) <= 5000
    AND COALESCE(({sig}) <> '' AND ({sig}) = {hmac_sha256_base64_sql("raw_body", secret)}, FALSE)),
s AS (SELECT id, 'store' AS source, 0 AS prio, seq, request_id, group_name, summary, sla_breaches FROM log_store),
u AS (SELECT * FROM r UNION ALL SELECT * FROM s)
SELECT id, source, seq, request_id, group_name, summary, sla_breaches FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY prio DESC, seq DESC) AS rn FROM u) WHERE rn = 1
"""


UPSERT_LOG_STORE_SQL = _upsert_sql()


def _ingest_sql(secret: str = DEFAULT_SECRET) -> str:
    from opslog.functions.crypto import hmac_sha256_base64_sql
    from opslog.operators.clean import _PARSED
    return f"""
WITH c AS (
  SELECT seq, request_id,
         list_filter([
           CASE WHEN date_gst IS NULL OR ({_PARSED}) IS NULL THEN 'date_gst' END,
           CASE WHEN group_name IS NULL OR length(group_name) > 200 THEN 'group_name' END,
           CASE WHEN summary IS NULL OR length(summary) > 5000 THEN 'summary' END,
           CASE WHEN sla_breaches < 0 THEN 'sla_breaches' END], lambda x: x IS NOT NULL) AS errors,
         COALESCE(header_signature <> '' AND header_signature = {hmac_sha256_base64_sql("raw_body", secret)},
                  FALSE) AS signed
  FROM log_requests),
f AS (SELECT request_id, MIN(seq) AS first_seq FROM c
      WHERE len(errors) = 0 AND signed AND request_id IS NOT NULL GROUP BY 1),
st AS (SELECT DISTINCT request_id FROM log_store WHERE request_id IS NOT NULL)
SELECT c.seq,
       CASE WHEN len(c.errors) > 0 THEN 'invalid'
            WHEN NOT c.signed THEN 'unauthorized'
            WHEN c.request_id IS NOT NULL AND (c.request_id IN (SELECT request_id FROM st)
                 OR c.seq > f.first_seq) THEN 'duplicate'
            ELSE 'accepted' END AS outcome,
       c.errors
FROM c LEFT JOIN f ON f.request_id = c.request_id
"""


INGEST_REQUESTS_SQL = _ingest_sql()


def receipt_conflicts(requests: DataFrame) -> DataFrame:
    """Idempotency keys reused with different request bodies.

    Per resolved key (header key, else request id): the number of requests,
    distinct raw bodies and the first and last seq, for keys seen with more
    than one body, a sign of a client reusing keys for new content.
    """
    keyed = requests.withColumn("key", idempotency_key(F.col("idempotency_key"), F.col("request_id")))
    return (keyed.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("raw_body").alias("bodies"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("bodies") > 1))


RECEIPT_CONFLICTS_SQL = """
SELECT key, COUNT(*)::BIGINT AS requests, COUNT(DISTINCT raw_body)::BIGINT AS bodies,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM (SELECT *, COALESCE(NULLIF(idempotency_key, ''), NULLIF(request_id, '')) AS key FROM log_requests)
WHERE key IS NOT NULL GROUP BY key HAVING COUNT(DISTINCT raw_body) > 1
"""
