import base64
import hashlib
import hmac

import pytest

from opslog.operators import clean as C
from opslog.operators import dedup as D
from opslog.plans import ingest_jobs as J
from tests.oracle import assert_same, duck

SECRET = "harbor-ops-signing-key-01"


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", [
    (J.validate_requests, C.VALIDATE_REQUESTS_SQL),
    (J.quarantine_report, C.QUARANTINE_REPORT_SQL),
    (J.dedup_requests, D.DEDUP_REQUESTS_SQL),
    (J.idempotent_receipts, D.IDEMPOTENT_RECEIPTS_SQL),
    (J.receipt_conflicts, D.RECEIPT_CONFLICTS_SQL),
])
def test_matches_sql(spark, sf001, con, job, sql):
    df = job(spark, sf001)
    if job is J.validate_requests:
        df = df.select("seq", "valid", "errors")
    assert_same(df, con, sql)


def _expected_sig(body):
    mac = hmac.new(SECRET.encode(), body.encode("utf-8"), hashlib.sha256).digest()
    return base64.b64encode(mac).decode()


def test_signatures_match_python_hmac(spark, sf001):
    rows = {r.seq: r for r in spark.read.parquet(f"{sf001}/log_requests.parquet").collect()}
    got = {r.seq: r.ok for r in J.verify_signatures(spark, sf001).collect()}
    for seq, r in rows.items():
        sig = r.header_signature
        want = bool(sig) and sig == _expected_sig(r.raw_body)
        assert got[seq] == want, seq
    assert any(got.values()) and not all(got.values())


def test_hmac_long_secret_and_unicode(spark):
    secret = "k" * 100
    body = "요약 résumé"
    mac = base64.b64encode(hmac.new(secret.encode(), body.encode(), hashlib.sha256).digest()).decode()
    from pyspark.sql import functions as F
    from opslog.functions.crypto import hmac_sha256_base64
    got = spark.range(1).select(hmac_sha256_base64(F.lit(body), secret).alias("s")).first().s
    assert got == mac


def test_ingest_outcomes_brute_force(spark, sf001):
    reqs = spark.read.parquet(f"{sf001}/log_requests.parquet").orderBy("seq").collect()
    store_ids = {r.request_id for r in spark.read.parquet(f"{sf001}/log_store.parquet").collect()
                 if r.request_id is not None}
    errs = {r.seq: r.errors for r in J.validate_requests(spark, sf001).collect()}
    got = {r.seq: (r.outcome, list(r.errors)) for r in J.ingest_requests(spark, sf001).collect()}
    seen = set(store_ids)
    for r in reqs:
        e = list(errs[r.seq])
        sig = r.header_signature
        if e:
            want = "invalid"
        elif not sig or sig != _expected_sig(r.raw_body):
            want = "unauthorized"
        elif r.request_id is not None and r.request_id in seen:
            want = "duplicate"
        else:
            want = "accepted"
            if r.request_id is not None:
                seen.add(r.request_id)
        assert got[r.seq] == (want, e), (r.seq, got[r.seq], want)
    outcomes = {o for o, _ in got.values()}
    assert outcomes == {"invalid", "unauthorized", "duplicate", "accepted"}
