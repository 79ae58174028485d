"""Statement API replies: parse landed responses into ledger rows, job outcomes and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.columns import amount_text_is_junk, parse_amount_text
from ledgerscope.operators.keyed import first_by_key, latest_by_key, small_or_shuffled
from ledgerscope.sources.replies import read_replies
from ledgerscope.tables import LEDGER_COLUMNS
from ledgerscope.workspace import dealt_alike, materialize

LEDGER_KEY = ["corp_code", "bsns_year", "reprt_code", "fs_div", "sj_div", "account_nm"]
_ITEM_TYPE = "array<struct<sj_div:string,account_nm:string,thstrm_amount:string>>"


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with the JSON body checked and its status, message and item list extracted."""
    return read_replies(responses, _ITEM_TYPE)


def statement_items(responses: DataFrame) -> DataFrame:
    """One row per list element of status-000 bodies, with the element's 0-based position."""
    ok = parsed(responses).filter(F.col("_status") == "000")
    return ok.select(
        "resp_id", "corp_code", "bsns_year", "reprt_code", "fs_div", "fetched_at",
        F.posexplode("_items").alias("pos", "_it"),
    ).select(
        "resp_id", "corp_code", "bsns_year", "reprt_code", "fs_div", "fetched_at", F.col("pos").cast("int"),
        F.col("_it.sj_div").alias("sj_div"), F.col("_it.account_nm").alias("account_nm"),
        F.col("_it.thstrm_amount").alias("amount_text"),
    )


def ledger_rows(responses: DataFrame, blank_as_zero: bool = False) -> DataFrame:
    """Candidate ledger rows: amounts trimmed, commas dropped, junk as NULL; one per key, first arrival."""
    items = statement_items(responses)
    amount: Column = parse_amount_text(F.col("amount_text"))
    if blank_as_zero:
        amount = F.when(F.trim(F.coalesce(F.col("amount_text"), F.lit(""))) == "", F.lit(0.0)).otherwise(amount)
    # An element without a statement or a name has no key, so it could be stored again and again.
    items = items.filter("sj_div is not null and account_nm is not null")
    rows = items.withColumn("amount", amount).withColumn("account_std", F.lit(None).cast("string"))
    picked = first_by_key(
        rows.select(*LEDGER_COLUMNS, "fetched_at", "resp_id", "pos"), LEDGER_KEY, ["fetched_at", "resp_id", "pos"]
    )
    return picked.select(*LEDGER_COLUMNS)


#: What a reply is about: one report of a company. A ledger has many lines to each.
REPORT_KEY = ["corp_code", "bsns_year", "reprt_code", "fs_div"]


def _reports(lines: DataFrame) -> DataFrame:
    """The reports that ``lines`` belong to, as a small table to pick or leave out ledger rows by."""
    return small_or_shuffled(materialize(lines.select(*REPORT_KEY).distinct(), "replied_reports"))


def new_rows(stored: DataFrame, candidates: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """The ``candidates`` whose key is not stored yet.

    ``candidates`` are one row per key (see :func:`ledger_rows`). A batch of
    replies is small next to the ledger: when it holds at most
    ``broadcast_limit`` keys they are broadcast to probe the stored ledger in a
    map-only scan, so the anti join never shuffles the ledger. For larger
    batches only the ledger rows of reports in the batch are shuffled. Either
    way only the batch's fiscal years are read.
    """
    years = [r[0] for r in candidates.select("bsns_year").distinct().collect()]  # a few fiscal years
    stored = stored.filter(F.col("bsns_year").isin(years))
    if candidates.count() <= broadcast_limit:
        seen = stored.select(*LEDGER_KEY).join(F.broadcast(candidates.select(*LEDGER_KEY)), LEDGER_KEY, "left_semi")
        return candidates.join(seen.distinct(), LEDGER_KEY, "left_anti").select(*LEDGER_COLUMNS)
    stored = stored.select(*LEDGER_KEY).join(_reports(candidates), REPORT_KEY, "left_semi")
    return candidates.join(stored, LEDGER_KEY, "left_anti").select(*LEDGER_COLUMNS)


def merge_rows(stored: DataFrame, candidates: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Stored ledger (exact repeats removed) plus ``candidates`` whose key is not stored yet."""
    # Exact repeats are whole-row copies: distinct is exact and hash-aggregated.
    return stored.select(*LEDGER_COLUMNS).distinct().unionByName(new_rows(stored, candidates, broadcast_limit))


def latest_replies(responses: DataFrame) -> DataFrame:
    """What the latest reply naming a ledger key says: the key and ``_last``.

    Of a name that one reply has twice, the first counts.
    """
    items = statement_items(responses).filter("sj_div is not null and account_nm is not null")
    amount = parse_amount_text(F.col("amount_text")).alias("amount")
    last = F.max(F.struct("fetched_at", "resp_id", (-F.col("pos")).alias("place"), amount))
    return items.groupBy(*LEDGER_KEY).agg(last.alias("_last"))


def _of_replies(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored rows joined with the latest reply naming their key. Only rows of replied years and reports are shuffled.

    Years and reports are known without parsing the replies, so their lines
    are used once, where they were grouped, and are neither written nor shuffled again.
    """
    years = [r[0] for r in responses.select("bsns_year").distinct().collect()]  # a few fiscal years
    stored = stored.filter(F.col("bsns_year").isin(years))
    return stored.join(_reports(responses), REPORT_KEY, "left_semi").join(latest_replies(responses), LEDGER_KEY)


def statement_revisions(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored amounts that differ from those of the latest reply naming the same ledger key.

    Loading keeps stored rows, so a restated figure never reaches the ledger;
    this lists them.
    """
    reply = F.col("_last.amount")
    differing = _of_replies(stored, responses).filter(~F.col("amount").eqNullSafe(reply))
    return differing.select(
        *LEDGER_KEY, F.col("amount").alias("stored_amount"), reply.alias("reply_amount"),
        (reply - F.col("amount")).alias("difference"), "_last.resp_id", "_last.fetched_at",
    ).distinct()


def restated_amounts(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Per ledger key whose latest reply has another amount: the stored one, and ``new_amount``.

    A reply without a readable amount restates nothing.
    """
    reply = F.col("_last.amount")
    differing = _of_replies(stored, responses).filter(reply.isNotNull() & ~F.col("amount").eqNullSafe(reply))
    return differing.select(*LEDGER_KEY, F.col("amount").alias("previous_amount"), reply.alias("new_amount"))


def with_restatements(ledger: DataFrame, restated: DataFrame) -> DataFrame:
    """The ledger with new amounts in place of restated ones, ``previous_amount`` and whether a row is ``restated``.

    ``restated`` is a written table (see :func:`restated_amounts`). A ledger that has the new amounts already stays as it is.
    """
    reports = _reports(restated)
    known = restated.withColumn("restated", F.lit(True))
    rows = ledger.join(reports, REPORT_KEY, "left_semi").join(known, LEDGER_KEY, "left")
    # Rows of all other reports stay where they are.
    rows = rows.unionByName(ledger.join(reports, REPORT_KEY, "left_anti"), allowMissingColumns=True)
    rows = rows.withColumn("restated", F.coalesce("restated", F.lit(False)))
    pick = lambda column: F.when(F.col("restated"), F.col(column)).otherwise(F.col("amount")).alias
    return rows.select(
        *[pick("new_amount")(c) if c == "amount" else F.col(c) for c in ledger.columns],
        pick("previous_amount")("previous_amount"), "restated",
    )


def merge_into_ledger(stored: DataFrame, responses: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Stored ledger plus rows parsed from ``responses`` whose key is not stored yet.

    The parsed candidates are written once, so the size check and the merge
    read the same rows and the replies are parsed a single time.
    """
    candidates = materialize(ledger_rows(responses), "statement_rows")
    return merge_rows(stored, candidates, broadcast_limit)


def implausible_amounts(ledger: DataFrame, limit: float = 1e15) -> DataFrame:
    """Rows whose absolute amount exceeds ``limit``: a warning list, the rows still load."""
    return ledger.filter(F.abs(F.col("amount")) > F.lit(limit))


def attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Each response as a job attempt: status, last_error and whether it failed."""
    p = parsed(responses)
    status = (
        F.when(F.col("body").isNull(), F.lit("FAILED"))
        .when(~F.col("_valid"), F.lit("FAILED"))
        .when(F.col("_status") == "000", F.lit("DONE"))
        .when(F.col("_status") == "013", F.lit("NO_DATA"))
        .otherwise(F.lit("FAILED"))
    )
    error = (
        F.when(F.col("body").isNull(), F.col("error"))
        .when(~F.col("_valid"), F.format_string("Non-JSON response (HTTP %s)", F.col("http_status").cast("string")))
        .when(F.col("_status") == "000", F.lit(None).cast("string"))
        .when(F.col("_status") == "013", F.col("_message"))
        .otherwise(F.concat_ws(":", F.col("_status"), F.col("_message")))
    )
    return p.select(
        "resp_id", "corp_code", "bsns_year", "reprt_code", "fs_div", "fetched_at",
        status.alias("status"), error.alias("last_error"),
    )


JOB_KEY = REPORT_KEY
JOB_COLUMNS = JOB_KEY + ["status", "last_error", "retry_cnt", "updated_at"]


def apply_response_status(jobs: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply every response, in arrival order, to its job row.

    The last attempt sets status, error and time; each failed attempt adds one
    retry. Keys without responses keep their row; responses without a job are ignored.
    """
    attempts = attempt_outcomes(responses)
    summary = attempts.groupBy(*JOB_KEY).agg(
        F.max_by(F.struct("status", "last_error", "fetched_at"), F.struct("fetched_at", "resp_id")).alias("_last"),
        F.count_if(F.col("status") == "FAILED").alias("_failed"),
    )
    jobs, summary = dealt_alike(JOB_KEY, jobs.select(*JOB_COLUMNS), summary)
    j = _latest_jobs(jobs).join(summary, JOB_KEY, "left")
    has = F.col("_last").isNotNull()
    return j.select(
        *JOB_KEY,
        F.when(has, F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        F.when(has, F.col("_last.last_error")).otherwise(F.col("last_error")).alias("last_error"),
        (F.col("retry_cnt") + F.coalesce(F.col("_failed"), F.lit(0))).cast("int").alias("retry_cnt"),
        F.when(has, F.col("_last.fetched_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def _latest_jobs(jobs: DataFrame) -> DataFrame:
    return latest_by_key(jobs.select(*JOB_COLUMNS), JOB_KEY, ["updated_at", "status", "retry_cnt"])


def statement_rejects(responses: DataFrame) -> DataFrame:
    """Responses that yield no ledger rows, with the reason (transport, non_json or status:NNN)."""
    p = parsed(responses)
    usable = F.col("_valid") & (F.col("_status") == "000") & F.col("_items").isNotNull()
    reason = (
        F.when(F.col("body").isNull(), F.lit("transport"))
        .when(~F.col("_valid"), F.lit("non_json"))
        .otherwise(F.concat(F.lit("status:"), F.col("_status")))
    )
    return p.filter(~F.coalesce(usable, F.lit(False))).select(
        "resp_id", "corp_code", "bsns_year", "reprt_code", "fs_div", reason.alias("reason")
    )


def unparsable_amounts(responses: DataFrame) -> DataFrame:
    """Items whose amount text is present but not a number."""
    items = statement_items(responses)
    return items.filter(amount_text_is_junk(F.col("amount_text"))).select("resp_id", "pos", "account_nm", "amount_text")


def repeated_statement_names(responses: DataFrame) -> DataFrame:
    """(resp_id, sj_div, account_nm) filed more than once in one response."""
    items = statement_items(responses)
    return (
        items.groupBy("resp_id", "sj_div", "account_nm")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .filter(F.col("copies") > 1)
    )
