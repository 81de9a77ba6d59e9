"""Saved chat logs: ranges, keyword search, top terms, period KPIs and briefings.

Every report covers all groups in one plan.  Per-group top-k lists come from
a (group, term) count followed by a ranked window limited to k rows, which
Spark evaluates partially before the shuffle, so a very large group only
sends its k best candidates per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslog.functions.crypto import hmac_sha256_base64
from opslog.functions.dates import clock_minutes, parse_day
from opslog.functions.ranking import with_global_rank
from opslog.functions.text import ascii_lower, ascii_lower_text, case_folded, contains_pattern
from opslog.operators.clean import normalize_chat

KPI_SUMMARY_COLUMNS = ("period", "start_date", "end_date", "group_name", "total_messages",
                       "urgent_count", "sla_breach_count", "top_keywords", "top_senders")
WORD_PATTERN = r"[a-z0-9_]{3,}"


def load_chat_range(chat: DataFrame, group: str, start, end) -> DataFrame:
    """One group's saved rows whose save day is within [start, end], normalised."""
    start, end = _day(start), _day(end)
    rows = chat.where((F.col("group_name") == F.lit(group))
                      & F.col("saved_on").between(F.lit(start), F.lit(end)))
    return normalize_chat(rows, keep=("seq", "saved_on", "period")).select(
        "seq", "msg_id", "date", "time", "sender", "sender_role", "message", "tags",
        "sla_breach", "attachments", "saved_on", "period")


def search_chat(chat: DataFrame, group: str, start, end, keyword: str) -> DataFrame:
    """Literal, case-insensitive keyword search over a save-day range."""
    rows = load_chat_range(chat, group, start, end)
    hit = F.contains(case_folded(F.col("message")), F.lit(keyword.casefold()))
    return rows.where(F.coalesce(hit, F.lit(False))).select(
        "seq", "date", "time", "sender", "message", "attachments")


def search_chat_like(chat: DataFrame, group: str, start: str, end: str, pattern: str) -> DataFrame:
    """Message-date range compared as text; '%pattern%' with ASCII-only case folding."""
    like = ascii_lower(F.col("message")).like(contains_pattern(ascii_lower_text(pattern)))
    rows = chat.where((F.col("group_name") == F.lit(group))
                      & F.col("date").between(F.lit(start), F.lit(end))
                      & F.coalesce(like, F.lit(False)))
    return rows.select("seq", "date", "time", "sender", "message", "attachments")


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def message_words(message: Column) -> Column:
    """Lower-cased runs of 3+ ASCII letters, digits or '_' (Korean yields nothing)."""
    return F.regexp_extract_all(F.lower(message), F.lit(WORD_PATTERN), 0)


def top_k_joined(values: DataFrame, keys: list[str], value: str, k: int, out: str) -> DataFrame:
    """Per key: the k most frequent values (ties by value), joined with ', '."""
    counts = (values.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(value).asc())
    ranked = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_r", value))),
                                      lambda x: x[value]), ", ")
    return ranked.groupBy(*keys).agg(joined.alias(out))


def term_values(chat: DataFrame, keys: list[str], source: str = "words") -> DataFrame:
    """(keys..., term) rows of one term source.

    words: lower-cased runs of 3+ ASCII letters, digits or '_';
    whitespace: whitespace-separated pieces with case and punctuation kept;
    senders: the sender values.
    """
    if source == "words":
        return chat.select(*keys, F.explode(message_words(F.col("message"))).alias("term"))
    if source == "whitespace":
        pieces = F.filter(F.split(F.coalesce(F.col("message"), F.lit("")), r"\s+"), lambda x: x != "")
        return chat.select(*keys, F.explode(pieces).alias("term"))
    if source == "senders":
        return chat.select(*keys, F.col("sender").alias("term"))
    raise ValueError(f"unknown term source {source!r}")


def top_terms(chat: DataFrame, k: int = 5, keys: list[str] | None = None,
              source: str = "words") -> DataFrame:
    """Top terms of the messages (``source``: words or whitespace) and top senders per group."""
    keys = keys or ["group_name"]
    tw = top_k_joined(term_values(chat, keys, source), keys, "term", k, "top_words")
    ts = top_k_joined(term_values(chat, keys, "senders"), keys, "term", k, "top_senders")
    groups = chat.select(*keys).distinct()
    return (groups.join(tw, keys, "left").join(ts, keys, "left")
            .select(*keys, F.coalesce("top_words", F.lit("")).alias("top_words"),
                    F.coalesce("top_senders", F.lit("")).alias("top_senders")))


def _period_measures(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    measures = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.coalesce(F.contains(F.col("tags"), F.lit("URGENT")), F.lit(False)))
         .alias("urgent_count"),
        F.sum(F.coalesce(F.col("sla_breach"), F.lit(0))).cast("bigint").alias("sla_breach_count"))
    terms = top_terms(rows, k, keys).withColumnRenamed("top_words", "top_keywords")
    return measures.join(terms, keys, "left")


def _with_day(chat: DataFrame) -> DataFrame:
    return chat.withColumn("_d", parse_day(F.col("date"))).where(F.col("_d").isNotNull())


def range_kpi(chat: DataFrame, start, end, period: str, k: int = 5) -> DataFrame:
    """KPI of every group over [start, end] of message dates; empty groups get zeros."""
    start, end = _day(start), _day(end)
    rows = _with_day(chat).where(F.col("_d").between(F.lit(start), F.lit(end)))
    measures = _period_measures(rows, ["group_name"], k)
    groups = chat.select("group_name").distinct()
    return (groups.join(measures, "group_name", "left").select(
        F.lit(period).alias("period"), F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"), "group_name",
        F.coalesce("total_messages", F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce("urgent_count", F.lit(0)).cast("bigint").alias("urgent_count"),
        F.coalesce("sla_breach_count", F.lit(0)).cast("bigint").alias("sla_breach_count"),
        F.coalesce("top_keywords", F.lit("")).alias("top_keywords"),
        F.coalesce("top_senders", F.lit("")).alias("top_senders")))


def week_start_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def weekly_kpi(chat: DataFrame, week_start=None, k: int = 5) -> DataFrame:
    start = _day(week_start) if week_start is not None else week_start_of(dt.date.today())
    return range_kpi(chat, start, start + dt.timedelta(days=6), "weekly", k)


def month_end_of(start: dt.date) -> dt.date:
    nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def monthly_kpi(chat: DataFrame, month_start=None, k: int = 5) -> DataFrame:
    start = _day(month_start) if month_start is not None else dt.date.today().replace(day=1)
    return range_kpi(chat, start, month_end_of(start), "monthly", k)


def kpi_history(chat: DataFrame, unit: str = "week", k: int = 5) -> DataFrame:
    """Period KPI for every (group, Monday-Sunday week or calendar month) with messages."""
    rows = _with_day(chat).withColumn("start_date", F.trunc(F.col("_d"), unit))
    out = _period_measures(rows, ["group_name", "start_date"], k)
    end = F.date_add("start_date", 6) if unit == "week" else F.last_day("start_date")
    return out.select("start_date", end.alias("end_date"), "group_name", "total_messages",
                      "urgent_count", "sla_breach_count", "top_keywords", "top_senders")


SECTION_TITLES = ("Yesterday's work", "Actions for today", "Important issues", "Urgent",
                  "Missed / open items")


def morning_briefing(chat: DataFrame, day, cutoff: str | None = "07:00") -> DataFrame:
    """Briefing rows (group, section, seq, message) from files saved yesterday or today.

    Kept: unparsable dates, dates before ``day``, and rows of ``day`` whose
    time is unparsable or not after the cutoff.  Sections overlap.
    """
    day = _day(day)
    yesterday = day - dt.timedelta(days=1)
    rows = chat.where(F.col("saved_on").isin(yesterday, day))
    if cutoff is not None:
        h, m = cutoff.split(":")
        limit = int(h) * 60 + int(m)
        d = parse_day(F.col("date"))
        t = clock_minutes(F.col("time"))
        keep = (d.isNull() | (d < F.lit(day))
                | ((d == F.lit(day)) & (t.isNull() | (t <= F.lit(limit)))))
        rows = rows.where(keep)
    tags = F.col("tags")
    has = lambda word: F.coalesce(F.contains(tags, F.lit(word)), F.lit(False))
    sections = F.array_compact(F.array(
        F.when(F.col("date") == F.lit(yesterday.isoformat()), F.lit(1)),
        F.when(has("ACTION"), F.lit(2)),
        F.when(has("IMPORTANT"), F.lit(3)),
        F.when(has("URGENT"), F.lit(4)),
        F.when(F.coalesce(F.col("sla_breach"), F.lit(0)) == 1, F.lit(5))))
    return rows.select("group_name", F.explode(sections).alias("section"), "seq", "message")


def briefing_lines(briefing: DataFrame, day, titles=SECTION_TITLES, groups: DataFrame | None = None) -> DataFrame:
    """Markdown lines of each group's briefing: title, five headings, one bullet per message.

    ``groups`` names all groups that get one, also without messages to tell of.
    """
    day = _day(day)
    groups = (briefing if groups is None else groups).select("group_name").distinct()
    title = groups.select("group_name", F.lit(0).alias("section"), F.lit(-1).cast("bigint").alias("seq"),
                          F.format_string("# %s morning briefing (%s)", F.lit(day.isoformat()),
                                          F.col("group_name")).alias("line"))
    titled = F.array(*[F.struct(F.lit(i + 1).alias("section"), F.lit(t).alias("title"))
                       for i, t in enumerate(titles)])
    heads = groups.select("group_name", F.explode(titled).alias("_h")).select(
        "group_name", F.col("_h.section").alias("section"), F.lit(0).cast("bigint").alias("seq"),
        F.format_string("## %d. %s", F.col("_h.section"), F.col("_h.title")).alias("line"))
    bullets = briefing.select("group_name", "section", F.col("seq") + 1,
                              F.concat(F.lit("- "), F.coalesce("message", F.lit(""))).alias("line"))
    lines = title.unionByName(heads).unionByName(bullets.toDF("group_name", "section", "seq", "line"))
    return lines.select("group_name", F.lit("daily").alias("period"),
                        F.struct("section", "seq").alias("_order"), "line")


KPI_LABELS = ("Range", "Total messages", "Urgent", "SLA breaches", "Top keywords", "Top senders")


def kpi_lines(kpi: DataFrame, labels=KPI_LABELS) -> DataFrame:
    """Markdown lines of weekly or monthly KPI rows: a title and six bullet lines."""
    parts = [
        (0, F.format_string("# %s KPI report (%s)", F.initcap("period"), F.col("group_name"))),
        (1, F.format_string("- %s: %s ~ %s", F.lit(labels[0]), F.col("start_date").cast("string"),
                            F.col("end_date").cast("string"))),
        (2, F.format_string("- %s: %d", F.lit(labels[1]), F.col("total_messages"))),
        (3, F.format_string("- %s: %d", F.lit(labels[2]), F.col("urgent_count"))),
        (4, F.format_string("- %s: %d", F.lit(labels[3]), F.col("sla_breach_count"))),
        (5, F.format_string("- %s: %s", F.lit(labels[4]), F.col("top_keywords"))),
        (6, F.format_string("- %s: %s", F.lit(labels[5]), F.col("top_senders"))),
    ]
    arr = F.array(*[F.struct(F.lit(i).alias("i"), e.alias("line")) for i, e in parts])
    return kpi.select("group_name", "period", F.explode(arr).alias("_l")).select(
        "group_name", "period", F.struct(F.lit(0).alias("section"),
                                         F.col("_l.i").cast("bigint").alias("seq")).alias("_order"),
        F.col("_l.line").alias("line"))


def render_reports(lines: DataFrame) -> DataFrame:
    """One markdown text per group and period; a briefing covers two days of one group's messages."""
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_order", "line"))),
                                    lambda x: x["line"]), "\n")
    return lines.groupBy("group_name", "period").agg(text.alias("markdown"))


TOP_TERMS_SQL = """
WITH w AS (
  SELECT group_name, UNNEST(regexp_extract_all(lower(message), '[a-z0-9_]{3,}')) AS term FROM chat_messages),
wc AS (SELECT group_name, term, COUNT(*) AS n FROM w GROUP BY 1, 2),
wr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY n DESC, term) AS r FROM wc),
wt AS (SELECT group_name, string_agg(term, ', ' ORDER BY r) AS top_words FROM wr WHERE r <= 5 GROUP BY 1),
sc AS (SELECT group_name, sender AS term, COUNT(*) AS n FROM chat_messages WHERE sender IS NOT NULL GROUP BY 1, 2),
sr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY n DESC, term) AS r FROM sc),
st AS (SELECT group_name, string_agg(term, ', ' ORDER BY r) AS top_senders FROM sr WHERE r <= 5 GROUP BY 1),
g AS (SELECT DISTINCT group_name FROM chat_messages)
SELECT g.group_name, COALESCE(top_words, '') AS top_words, COALESCE(top_senders, '') AS top_senders
FROM g LEFT JOIN wt USING (group_name) LEFT JOIN st USING (group_name)
"""


def period_kpi_sql(start: str, end: str, period: str) -> str:
    """DuckDB reference SQL for the weekly or monthly KPI over one date range."""
    rows = (f"(SELECT * FROM chat_messages WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime(date, '%Y-%m-%d')::DATE BETWEEN DATE '{start}' AND DATE '{end}')")
    return f"""
WITH r AS {rows},
m AS (SELECT group_name, COUNT(*)::BIGINT AS total_messages,
             COUNT(*) FILTER (WHERE contains(tags, 'URGENT'))::BIGINT AS urgent_count,
             SUM(COALESCE(sla_breach, 0))::BIGINT AS sla_breach_count FROM r GROUP BY 1),
w AS (SELECT group_name, UNNEST(regexp_extract_all(lower(message), '[a-z0-9_]{{3,}}')) AS term FROM r),
wc AS (SELECT group_name, term, COUNT(*) AS n FROM w GROUP BY 1, 2),
wr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY n DESC, term) AS k FROM wc),
wt AS (SELECT group_name, string_agg(term, ', ' ORDER BY k) AS top_keywords FROM wr WHERE k <= 5 GROUP BY 1),
sc AS (SELECT group_name, sender AS term, COUNT(*) AS n FROM r WHERE sender IS NOT NULL GROUP BY 1, 2),
sr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY n DESC, term) AS k FROM sc),
st AS (SELECT group_name, string_agg(term, ', ' ORDER BY k) AS top_senders FROM sr WHERE k <= 5 GROUP BY 1),
g AS (SELECT DISTINCT group_name FROM chat_messages)
SELECT '{period}' AS period, DATE '{start}' AS start_date, DATE '{end}' AS end_date, g.group_name,
       COALESCE(total_messages, 0)::BIGINT AS total_messages, COALESCE(urgent_count, 0)::BIGINT AS urgent_count,
       COALESCE(sla_breach_count, 0)::BIGINT AS sla_breach_count,
       COALESCE(top_keywords, '') AS top_keywords, COALESCE(top_senders, '') AS top_senders
FROM g LEFT JOIN m USING (group_name) LEFT JOIN wt USING (group_name) LEFT JOIN st USING (group_name)
"""


def kpi_history_sql(unit: str) -> str:
    """DuckDB reference SQL for the weekly or monthly KPI history."""
    end = "start_date + INTERVAL 6 DAY" if unit == "week" else "last_day(start_date)"
    return f"""
WITH r AS (SELECT *, date_trunc('{unit}', try_strptime(date, '%Y-%m-%d'))::DATE AS start_date
           FROM chat_messages WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
m AS (SELECT group_name, start_date, COUNT(*)::BIGINT AS total_messages,
             COUNT(*) FILTER (WHERE contains(tags, 'URGENT'))::BIGINT AS urgent_count,
             SUM(COALESCE(sla_breach, 0))::BIGINT AS sla_breach_count FROM r GROUP BY 1, 2),
w AS (SELECT group_name, start_date, UNNEST(regexp_extract_all(lower(message), '[a-z0-9_]{{3,}}')) AS term FROM r),
wc AS (SELECT group_name, start_date, term, COUNT(*) AS n FROM w GROUP BY 1, 2, 3),
wr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name, start_date ORDER BY n DESC, term) AS k FROM wc),
wt AS (SELECT group_name, start_date, string_agg(term, ', ' ORDER BY k) AS top_keywords FROM wr WHERE k <= 5 GROUP BY 1, 2),
sc AS (SELECT group_name, start_date, sender AS term, COUNT(*) AS n FROM r WHERE sender IS NOT NULL GROUP BY 1, 2, 3),
sr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name, start_date ORDER BY n DESC, term) AS k FROM sc),
st AS (SELECT group_name, start_date, string_agg(term, ', ' ORDER BY k) AS top_senders FROM sr WHERE k <= 5 GROUP BY 1, 2)
SELECT m.start_date, CAST({end.replace('start_date', 'm.start_date')} AS DATE) AS end_date, m.group_name,
       total_messages, urgent_count, sla_breach_count,
       COALESCE(top_keywords, '') AS top_keywords, COALESCE(top_senders, '') AS top_senders
FROM m LEFT JOIN wt USING (group_name, start_date) LEFT JOIN st USING (group_name, start_date)
"""


def morning_briefing_sql(day: str, yesterday: str, cutoff_minutes: int = 420) -> str:
    """DuckDB reference SQL for the briefing rows of one day."""
    d = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN try_strptime(date, '%Y-%m-%d')::DATE END")
    t = ("CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') AND "
         "CAST(split_part(time, ':', 1) AS INT) < 24 AND CAST(split_part(time, ':', 2) AS INT) < 60 "
         "THEN CAST(split_part(time, ':', 1) AS INT) * 60 + CAST(split_part(time, ':', 2) AS INT) END")
    return f"""
WITH r AS (SELECT *, {d} AS d, {t} AS t FROM chat_messages
           WHERE saved_on IN (DATE '{yesterday}', DATE '{day}')),
k AS (SELECT * FROM r WHERE d IS NULL OR d < DATE '{day}' OR (d = DATE '{day}' AND (t IS NULL OR t <= {cutoff_minutes})))
SELECT group_name, 1 AS section, seq, message FROM k WHERE date = '{yesterday}'
UNION ALL SELECT group_name, 2, seq, message FROM k WHERE contains(tags, 'ACTION')
UNION ALL SELECT group_name, 3, seq, message FROM k WHERE contains(tags, 'IMPORTANT')
UNION ALL SELECT group_name, 4, seq, message FROM k WHERE contains(tags, 'URGENT')
UNION ALL SELECT group_name, 5, seq, message FROM k WHERE COALESCE(sla_breach, 0) = 1
"""


SAVED_FIELDS = ("msg_id", "date", "time", "sender", "sender_role", "message", "tags", "sla_breach",
                "attachments")


def duplicate_chat_saves(chat: DataFrame) -> DataFrame:
    """Per group: messages saved more than once (same fields, new seq) and the extra copies."""
    copies = (chat.groupBy("group_name", *SAVED_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    return copies.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("duplicated_messages"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("extra_copies"))


DUPLICATE_CHAT_SAVES_SQL = """
SELECT group_name, COUNT(*)::BIGINT AS duplicated_messages, SUM(n - 1)::BIGINT AS extra_copies
FROM (SELECT group_name, msg_id, date, time, sender, sender_role, message, tags, sla_breach, attachments,
             COUNT(*) AS n FROM chat_messages GROUP BY ALL HAVING COUNT(*) > 1)
GROUP BY group_name
"""


def hourly_chat_load(chat: DataFrame) -> DataFrame:
    """Per group and hour of day (GST wall clock): messages, urgent ones and breaches.

    The hour comes from the message's 'H:mm' time text; rows whose time does
    not parse are counted under a null hour rather than dropped.
    """
    minutes = clock_minutes(F.col("time"))
    hour = F.floor(minutes / F.lit(60)).cast("int")
    urgent = F.coalesce(F.contains(F.col("tags"), F.lit("URGENT")), F.lit(False))
    return chat.groupBy("group_name", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(urgent).alias("urgent"),
        F.sum(F.coalesce(F.col("sla_breach"), F.lit(0))).cast("bigint").alias("sla_breaches"))


HOURLY_CHAT_LOAD_SQL = """
SELECT group_name,
       CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') AND CAST(split_part(time, ':', 1) AS INT) < 24
                 AND CAST(split_part(time, ':', 2) AS INT) < 60
            THEN CAST(split_part(time, ':', 1) AS INT) END AS hour,
       COUNT(*)::BIGINT AS messages,
       COUNT(*) FILTER (WHERE contains(tags, 'URGENT'))::BIGINT AS urgent,
       SUM(COALESCE(sla_breach, 0))::BIGINT AS sla_breaches
FROM chat_messages GROUP BY 1, 2
"""


def sender_response_times(chat: DataFrame, replies: DataFrame) -> DataFrame:
    """Per sender: replies to other people's messages and the median minutes until them.

    Of repeated saves of a message the first counts, and each link counts once.
    Links to unknown messages, messages without a time or a sender, and replies
    before what they answer are left out.
    """
    at = F.datediff(parse_day(F.col("date")), F.lit(dt.date(2000, 1, 1))) * 1440 + clock_minutes(F.col("time"))
    known = (chat.where("msg_id <> ''").groupBy("msg_id")
             .agg(F.min_by(F.struct("sender", at.alias("at")), "seq").alias("m"))
             .select("msg_id", "m.sender", "m.at").where("at is not null"))
    asked = known.select(F.col("msg_id").alias("reply_to"), F.col("sender").alias("_asker"), F.col("at").alias("_asked"))
    return (replies.select("msg_id", "reply_to").distinct().join(known, "msg_id").join(asked, "reply_to")
            .where("at >= _asked and sender <> _asker").groupBy("sender")
            .agg(F.count("*").alias("replies"), F.median(F.col("at") - F.col("_asked")).alias("median_minutes")))


SENDER_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT msg_id, sender, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}') THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M') END AS at
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY msg_id ORDER BY seq) AS rn FROM chat_messages WHERE msg_id <> '')
           WHERE rn = 1)
SELECT r.sender, COUNT(*)::BIGINT AS replies, median(date_diff('minute', a.at, r.at))::DOUBLE AS median_minutes
FROM (SELECT DISTINCT msg_id, reply_to FROM chat_replies) l JOIN m r ON r.msg_id = l.msg_id JOIN m a ON a.msg_id = l.reply_to
WHERE r.at >= a.at AND r.sender <> a.sender GROUP BY 1
"""


# ------------------------------------------------------------ log requests

def _most_frequent(values: DataFrame, name: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent values of each group and day, most frequent first, ties by value."""
    order = Window.partitionBy("group_name", "day").orderBy(F.desc("_n"), "value")
    top = (values.where(F.col("value").isNotNull()).groupBy("group_name", "day", "value").agg(F.count(F.lit(1)).alias("_n"))
           .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n))
    return top.groupBy("group_name", "day").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "value"))), lambda x: x["value"]).alias(name))


def daily_summaries(messages: DataFrame) -> DataFrame:
    """What a log request says of each group's messages of a day.

    Messages saved more than once count once; those without a real day are left
    out.  Words are what stands between white space, as written.
    """
    fields = [c for c in messages.columns if c not in ("seq", "saved_on", "period")]
    rows = messages.withColumn("day", parse_day(F.col("date"))).where("day is not null").select("day", *fields).distinct()
    key = ["group_name", "day"]
    words = F.filter(F.split("message", r"(?U)\s+"), lambda w: w != "")
    files = F.filter(F.transform(F.split("attachments", ","), lambda f: F.trim(f)), lambda f: f != "")
    found = rows.groupBy(key).agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("bigint").alias("sla_breaches"))
    lists = {"top_keywords": _most_frequent(rows.select(*key, F.explode(words).alias("value")), "top_keywords"),
             "top_senders": _most_frequent(rows.select(*key, F.col("sender").alias("value")), "top_senders"),
             "attachments": rows.select(*key, F.explode(files).alias("value")).groupBy(key).agg(
                 F.sort_array(F.collect_set("value")).alias("attachments"))}
    for own in lists.values():
        found = found.join(own, key, "left")
    found = found.withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in lists})
    said = F.concat(F.col("messages").cast("string"), F.lit(" messages, "), F.col("sla_breaches").cast("string"),
                    F.lit(" SLA breaches. Most active: "), F.array_join("top_senders", ", "),
                    F.lit(". Most frequent words: "), F.array_join("top_keywords", ", "))
    return found.withColumn("summary", F.substring(said, 1, 5000)).select(
        F.concat(F.lit("chat-"), F.substring(F.sha2(F.to_json(F.struct("group_name", "day")), 256), 1, 40)).alias("request_id"),
        "day", "group_name", "summary", "top_keywords", "top_senders", "sla_breaches", "attachments")


def signed_requests(summaries: DataFrame, secret: str) -> DataFrame:
    """Log requests as ingest takes them, each signed over its body."""
    order = F.struct("day", "group_name")
    body = F.to_json(F.struct("request_id", F.col("day").cast("string").alias("day"), "group_name", "summary", "top_keywords",
                              "top_senders", "sla_breaches", "attachments"))
    rows = with_global_rank(summaries, [order], "seq", dtype="long").withColumn("raw_body", body)
    signature = hmac_sha256_base64(F.col("raw_body"), secret)
    return rows.select(
        "seq", "request_id", F.col("request_id").alias("idempotency_key"),
        F.concat(F.col("day").cast("string"), F.lit(" 23:59")).alias("date_gst"), "group_name", "summary", "top_keywords",
        "top_senders", "sla_breaches", "attachments", signature.alias("signature"), signature.alias("header_signature"),
        "raw_body", F.current_timestamp().alias("received_at"))
