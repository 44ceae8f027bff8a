"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the tables as ``<name>.parquet``.
Jobs return a lazy DataFrame; jobs that must write (stream ingestion, the
staging table, the quarantine, merged tables) write under the session's
``spark.checkpoint.dir`` and return a DataFrame over what they wrote.

Jobs with a parameter take it as a keyword argument; when it is left out
they pick one from the data, as described in each job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import messages as M
from leadlake.operators import staging as ST
from leadlake.plans import assignments as G
from leadlake.plans import audience as A
from leadlake.plans import contacts as C
from leadlake.plans import dispatch as D
from leadlake.plans import draft_audience as Q
from leadlake.plans import fair_dispatch as E
from leadlake.plans import history as H
from leadlake.plans import log_health as K
from leadlake.plans import messages as L
from leadlake.plans import persons as P
from leadlake.plans import records as R
from leadlake.plans import review as V
from leadlake.plans import uploads as U
from leadlake.schemas import TOPIC_FIELDS, TOPICS
from leadlake.session import apply_settings, new_work_dir, spread
from leadlake.sources.tables import read_table, table_path, written
from leadlake.sources.topics import topic_messages, topic_source
from leadlake.streaming import arrivals as S
from leadlake.streaming import audience_days as W
from leadlake.streaming import ingest as I
from leadlake.streaming import sessions as N
from leadlake.streaming.keyed_table import compact, stored_versions


# Tables whose rows are parsed, which is worth spreading over every core.
_SPREAD = {"lead_messages"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_settings(spark)
    df = read_table(spark, tables_dir, name)
    return spread(df) if name in _SPREAD else df


def _leads(spark, d):
    return _t(spark, d, "dp_list_cust")


def _plans(spark, d):
    return _t(spark, d, "dp_down_plan")


def _log(spark, d):
    return _t(spark, d, "lead_messages")


def first_plan_code(spark: SparkSession, tables_dir: str) -> str:
    """The smallest plan code (the default plan of the single-plan jobs)."""
    row = _plans(spark, tables_dir).agg(F.min("downplancode").alias("c")).collect()[0]
    if row.c is None:
        raise A.UnknownPlanError("the plan table is empty")
    return row.c


# ---------------------------------------------------------------- dispatch plans


def plan_lookup(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """One plan's row by code (default: the first plan by code)."""
    code = code if code is not None else first_plan_code(spark, tables_dir)
    return A.plan_lookup(_plans(spark, tables_dir), code)


def eligible_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool leads that may be dispatched at all."""
    return A.eligible_leads(_leads(spark, tables_dir))


def plan_audience_leads(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """The leads one plan targets (default: the first plan by code)."""
    code = code if code is not None else first_plan_code(spark, tables_dir)
    return A.plan_audience_leads(_leads(spark, tables_dir), _plans(spark, tables_dir), code)


def plan_audience_count(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """How many leads one plan reaches (default: the first plan by code)."""
    code = code if code is not None else first_plan_code(spark, tables_dir)
    return A.plan_audience_count(_leads(spark, tables_dir), _plans(spark, tables_dir), code)


def plan_audience_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable leads of every plan, in one pass over the pool."""
    return A.plan_audience_counts(_leads(spark, tables_dir), _plans(spark, tables_dir))


def all_plan_audience_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch list of every plan: (plan, lead) pairs."""
    return A.all_plan_audience_leads(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_audience_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_audience_by_province(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_audience_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_audience_by_city(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_audience_phone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_audience_phone_counts(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_overlap_counts(_leads(spark, tables_dir), _plans(spark, tables_dir))


def lead_plan_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lead_plan_match_counts(_leads(spark, tables_dir), _plans(spark, tables_dir))


def unmatched_eligible_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unmatched_eligible_leads(_leads(spark, tables_dir), _plans(spark, tables_dir))


def dead_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dead_plans(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_active_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_active_criteria(_plans(spark, tables_dir))


def plan_criterion_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each criterion of each plan costs in leads."""
    return V.plan_criterion_costs(_leads(spark, tables_dir), _plans(spark, tables_dir))


def plan_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans whose audience always lies inside another plan's."""
    return V.plan_containment(_plans(spark, tables_dir))


def ineligible_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ineligible_reason_counts(_leads(spark, tables_dir))


def eligibility_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.eligibility_flag_values(_leads(spark, tables_dir))


def pool_duplicate_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pool_duplicate_phones(_leads(spark, tables_dir))


def approx_plan_audience_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_plan_audience_counts(_leads(spark, tables_dir), _plans(spark, tables_dir))


def draft_plan_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate what every plan would reach, from stored sketches of the criteria's values."""
    leads = _leads(spark, tables_dir)
    sketches = written(Q.criterion_sketches(leads), "criterion-sketches")
    return Q.draft_audiences(sketches, leads, _plans(spark, tables_dir))


def approx_distinct_phones_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_phones_by_city(_leads(spark, tables_dir))


# ---------------------------------------------------------------- upload batches


def upload_batch_count(spark: SparkSession, tables_dir: str, guidenum: str | None = None) -> DataFrame:
    return U.upload_batch_count(U.of_batch(_t(spark, tables_dir, "dp_input_opt"), guidenum))


def upload_batch_lookup(spark: SparkSession, tables_dir: str, guidenum: str | None = None) -> DataFrame:
    return U.upload_batch_lookup(U.of_batch(_t(spark, tables_dir, "dp_input_opt"), guidenum))


def upload_batch_route(spark: SparkSession, tables_dir: str, guidenum: str | None = None) -> DataFrame:
    return U.upload_batch_route(U.of_batch(_t(spark, tables_dir, "dp_input_opt"), guidenum))


def upload_batch_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, first row and routing of every batch; resets the CC staging table once if any batch is routed."""
    uploads = _t(spark, tables_dir, "dp_input_opt")
    prepared = U.upload_batch_prepare(uploads)
    if U.upload_batch_route(uploads).limit(1).count() > 0:
        ST.staging_table_reset(spark, "CC", new_work_dir(spark, "staging"))
    return prepared


def staging_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the CC staging table once, then upsert the lines of every routed batch on city code.

    Between batches the order is not fixed; the line with the highest
    ``line_no`` (then batch number) carrying a city code wins.
    """
    uploads = _t(spark, tables_dir, "dp_input_opt")
    lines = U.routed_lines(uploads, _t(spark, tables_dir, "upload_lines"))
    root = new_work_dir(spark, "staging")
    name = ST.staging_table_reset(spark, "CC", root)
    return ST.staging_upsert(spark, name, lines, ["line_no", "guidenum"], root)


def batch_field_layout(spark: SparkSession, tables_dir: str, guidenum: str | None = None) -> DataFrame:
    return U.batch_field_layout(U.of_batch(_t(spark, tables_dir, "dp_guidenum_field"), guidenum))


def upload_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upload_batch_summary(
        _t(spark, tables_dir, "dp_input_opt"),
        _t(spark, tables_dir, "dp_guidenum_field"),
        _t(spark, tables_dir, "upload_lines"),
    )


def upload_lines_known_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upload_lines_known_phones(_t(spark, tables_dir, "upload_lines"), _leads(spark, tables_dir))


def upload_lines_duplicate_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upload_lines_duplicate_phones(_t(spark, tables_dir, "upload_lines"))


def upload_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import uploaded lines that bring a new phone number; set the others aside with the reason.

    Accepted lines go to an import table with all their columns, the others to a reject table.
    """
    opts, lines = _t(spark, tables_dir, "dp_input_opt"), _t(spark, tables_dir, "upload_lines")
    work = new_work_dir(spark, "upload-import")
    outcomes = U.upload_outcomes(opts, lines, _leads(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes.where(F.col("outcome") == "new").write.parquet(f"{work}/imported")
        outcomes.where(F.col("outcome") != "new").write.parquet(f"{work}/rejected")
    finally:
        outcomes.unpersist()
    both = spark.read.parquet(f"{work}/imported", f"{work}/rejected")
    return both.select("guidenum", "line_no", "number", "outcome")


def upload_mistyped_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New uploaded numbers that are one digit away from a known lead's."""
    opts, lines, leads = _t(spark, tables_dir, "dp_input_opt"), _t(spark, tables_dir, "upload_lines"), _leads(spark, tables_dir)
    return U.mistyped_phones(U.upload_outcomes(opts, lines, leads), leads)


# ---------------------------------------------------------------- message log

DEFAULT_TOPICS = "celue,xiuzheng,celue"


def topic_messages_job(spark: SparkSession, tables_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """The distinct messages of a comma-separated topic list, read as a table."""
    log = topic_source(spark, topics, path=table_path(tables_dir, "lead_messages"), streaming=False)
    return topic_messages(log, topics)


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.validate_messages(_log(spark, tables_dir))


def invalid_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected messages to a quarantine table and return it."""
    path = new_work_dir(spark, "quarantine")
    M.invalid_messages(_log(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def decode(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return M.decode_records(_log(spark, tables_dir), topic)


def decode_zengxian(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(spark, tables_dir, "zengxian")


def decode_celue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(spark, tables_dir, "celue")


def decode_jihua(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(spark, tables_dir, "jihua")


def decode_xiaoshou(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(spark, tables_dir, "xiaoshou")


def decode_xiuzheng(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(spark, tables_dir, "xiuzheng")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.duplicate_deliveries(_log(spark, tables_dir))


def invalid_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.invalid_counts_by_topic(_log(spark, tables_dir))


def key_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.key_update_counts(_log(spark, tables_dir))


def top_updated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_updated_keys(_log(spark, tables_dir))


def final_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.final_table_row_counts(_log(spark, tables_dir))


def approx_distinct_keys_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_distinct_keys_by_topic(_log(spark, tables_dir))


def approx_top_updated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_top_updated_keys(_log(spark, tables_dir))


def log_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken offset ranges of every partition and what is missing between them."""
    return K.log_offset_ranges(_t(spark, tables_dir, "lead_messages"))


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of each topic's messages per day."""
    return K.message_schema_drift(_log(spark, tables_dir))


def update_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly records are updated again, per topic and day and over the whole log."""
    return K.interval_report(_log(spark, tables_dir))


# ---------------------------------------------------------------- streaming


def _drain(spark: SparkSession, tables_dir: str, topics, name: str, mode: str = "quarantine"):
    work = new_work_dir(spark, name)
    # A backlog of many files is taken in several batches, each of bounded size.
    options = {"maxFilesPerTrigger": "200"}
    stream = topic_source(spark, topics, path=table_path(tables_dir, "lead_messages"), options=options)
    query = I.start_ingest(
        stream, topics, f"{work}/tables", f"{work}/checkpoint", trigger=I.BACKFILL_TRIGGER, mode=mode
    )
    return work, query


def ingest_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Stream the log of one topic into its keyed table; return the table once the log is consumed."""
    work, query = _drain(spark, tables_dir, [topic], f"ingest-{topic}")
    query.awaitTermination()
    return I.read_topic_table(spark, f"{work}/tables", topic)


def ingest_zengxian(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_topic(spark, tables_dir, "zengxian")


def ingest_celue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_topic(spark, tables_dir, "celue")


def ingest_jihua(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_topic(spark, tables_dir, "jihua")


def ingest_xiaoshou(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_topic(spark, tables_dir, "xiaoshou")


def ingest_xiuzheng(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_topic(spark, tables_dir, "xiuzheng")


def ingest_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stream maintaining all five tables; returns the envelope behind every final row."""
    work, query = _drain(spark, tables_dir, list(TOPICS), "ingest-all")
    query.awaitTermination()
    parts = [I.read_topic_envelopes(spark, f"{work}/tables", t) for t in TOPICS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each topic as the original jobs did, stopping at the first invalid message.

    One row per topic: whether the stream stopped, the error it stopped
    with, and how many rows its table holds.
    """
    rows = []
    for t in TOPICS:
        work, query = _drain(spark, tables_dir, [t], f"fail-fast-{t}", mode="fail")
        error = None
        try:
            query.awaitTermination()
        except StreamingQueryException as e:  # the stream ends with the batch's error
            if "InvalidMessageError" not in str(e):
                raise
            error = _first_line(str(e))
        n = I.read_topic_table(spark, f"{work}/tables", t).count()
        rows.append((t, error is not None, error, n))
    return spark.createDataFrame(rows, "topic string, stopped boolean, error string, n_rows bigint")


def compact_keyed_tables(spark: SparkSession, tables_dir: str, slices: int = 4, compact_every: int = 3) -> DataFrame:
    """Fold each ingested table's changes into a snapshot; report its stored rows before and after.

    The log is cut into ``slices`` by arrival, so that it is ingested in several batches, and the running
    stream folds the tables after every ``compact_every`` of them. What is left is folded at the end.
    """
    work = new_work_dir(spark, "compact")
    log = _t(spark, tables_dir, "lead_messages")
    files_each = -(-max(log.rdd.getNumPartitions(), -(-log.count() // I.MESSAGES_IN_TASK)) // slices)
    log.repartitionByRange(slices * files_each, "msg_ts", "msg_partition", "msg_offset").write.parquet(f"{work}/log")
    stream = topic_source(spark, list(TOPICS), path=f"{work}/log", options={"maxFilesPerTrigger": str(files_each)})
    query = I.start_ingest(
        stream, list(TOPICS), f"{work}/tables", f"{work}/checkpoint", I.BACKFILL_TRIGGER, compact_every=compact_every
    )
    query.awaitTermination()
    rows = []
    for t in TOPICS:
        folder = I.table_folder(f"{work}/tables", t)
        before = stored_versions(spark, folder, TOPIC_FIELDS[t])
        compact(spark, folder, TOPIC_FIELDS[t])
        rows.append((t, before, stored_versions(spark, folder, TOPIC_FIELDS[t])))
    return spark.createDataFrame(rows, "topic string, rows_before bigint, rows_after bigint")


def _first_line(text: str) -> str:
    for line in text.splitlines():
        if "is invalid" in line:
            return line.strip()
    return text.splitlines()[0].strip() if text else text


def stream_arrivals_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the arrival monitor over the log as a stream; return its final counts."""
    work = new_work_dir(spark, "arrivals")
    stream = topic_source(spark, list(TOPICS), path=table_path(tables_dir, "lead_messages"))
    q = S.start_arrivals(stream, f"{work}/result", f"{work}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return S.read_arrivals(spark, f"{work}/result")


def plan_audience_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every plan's audience current over the sales-lead messages as a stream; return its days."""
    work = new_work_dir(spark, "audience-days")
    tables = _leads(spark, tables_dir), _t(spark, tables_dir, "xiaoshou_base"), _plans(spark, tables_dir)
    stream = topic_source(spark, "xiaoshou", path=table_path(tables_dir, "lead_messages"), options={"maxFilesPerTrigger": "200"})
    query = W.start_audience_days(stream, *tables, f"{work}/result", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return W.read_audience_days(spark, f"{work}/result", *tables)


def feed_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 60) -> DataFrame:
    """Run the session monitor over the log as a stream; return its final sessions."""
    work = new_work_dir(spark, "sessions")
    stream = topic_source(spark, list(TOPICS), path=table_path(tables_dir, "lead_messages"))
    query = N.start_feed_sessions(stream, f"{work}/result", f"{work}/checkpoint", gap_seconds, {"availableNow": True})
    query.awaitTermination()
    return N.read_feed_sessions(spark, f"{work}/result")


# ---------------------------------------------------------------- keyed tables and reports


def keyed_upsert_xiaoshou(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the sales-lead log into the sales-lead table, written to a new location."""
    merged = R.keyed_upsert_xiaoshou(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir))
    path = new_work_dir(spark, "xiaoshou-merged")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _arrival_span(spark: SparkSession, tables_dir: str):
    r = (
        _log(spark, tables_dir)
        .where(F.col("topic") == "xiaoshou")
        .agg(F.unix_micros(F.min("msg_ts")).alias("lo"), F.unix_micros(F.max("msg_ts")).alias("hi"))
        .collect()[0]
    )
    return r.lo, r.hi


def _at_fraction(spark: SparkSession, tables_dir: str, num: int, den: int):
    from datetime import datetime, timedelta, timezone

    lo, hi = _arrival_span(spark, tables_dir)
    if lo is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = lo + (hi - lo) * num // den
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def xiaoshou_as_of(spark: SparkSession, tables_dir: str, t=None) -> DataFrame:
    """The sales-lead table as of arrival time ``t`` (default: midway through the sales log)."""
    t = t if t is not None else _at_fraction(spark, tables_dir, 1, 2)
    return R.xiaoshou_as_of(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir), t)


def xiaoshou_changes_between(spark: SparkSession, tables_dir: str, t1=None, t2=None) -> DataFrame:
    """Sales leads inserted or changed between ``t1`` and ``t2`` (default: the middle third of the log)."""
    t1 = t1 if t1 is not None else _at_fraction(spark, tables_dir, 1, 3)
    t2 = t2 if t2 is not None else _at_fraction(spark, tables_dir, 2, 3)
    return R.xiaoshou_changes_between(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir), t1, t2)


def xiaoshou_current_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = R.keyed_upsert_xiaoshou(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir))
    return R.xiaoshou_current_by_source(merged)


def zengxian_current_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.zengxian_current_by_city(R.final_table(_log(spark, tables_dir), "zengxian"))


def phone_overlap_zengxian_xiaoshou(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    merged = R.keyed_upsert_xiaoshou(_t(spark, tables_dir, "xiaoshou_base"), log)
    return R.phone_overlap(R.final_table(log, "zengxian"), merged)


def celue_monthly_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.celue_monthly_dispatch(R.final_table(_log(spark, tables_dir), "celue"))


def jihua_current_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.jihua_current_by_month(R.final_table(_log(spark, tables_dir), "jihua"))


def stale_resend_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records of all topics that a late re-send of an older version brought back."""
    return R.stale_resend_winners(_log(spark, tables_dir))


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every record; the written history also holds the versions' fields."""
    return written(H.record_history(_log(spark, tables_dir)), "history").drop("record")


def contact_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact list over all lead sources."""
    return C.contact_master(_leads(spark, tables_dir), _t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir))


def _sales_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.keyed_upsert_xiaoshou(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir))


def person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every current lead record."""
    return P.person_groups(R.final_table(_log(spark, tables_dir), "zengxian"), _sales_leads(spark, tables_dir))


def zengxian_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People given free insurance who became sales leads, per partner and theme."""
    return P.zengxian_conversion(_t(spark, tables_dir, "xiaoshou_base"), _log(spark, tables_dir))


def pool_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed the current sales leads into the lead pool, written as a new table."""
    return written(C.refreshed_pool(_leads(spark, tables_dir), _sales_leads(spark, tables_dir)), "pool")


def xiaoshou_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current sales leads with the contact corrections applied."""
    corrections = R.final_table_with_envelope(_log(spark, tables_dir), "xiuzheng")
    return C.corrected_sales_leads(_sales_leads(spark, tables_dir), corrections)


# ---------------------------------------------------------------- dispatch scheduling


def jihua_split_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current dispatch plans' quantities split into parts."""
    return D.jihua_split_dispatch(R.final_table(_log(spark, tables_dir), "jihua"))


def _latest_plan_input_date(spark: SparkSession, tables_dir: str):
    r = _plans(spark, tables_dir).agg(F.max(D.iso_date(F.col("inputdate"))).alias("d")).collect()[0]
    return r.d


def plan_dispatch_capped(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Plan dispatch lists capped by count, on ``as_of`` (default: the latest plan input date)."""
    as_of = as_of if as_of is not None else _latest_plan_input_date(spark, tables_dir)
    return D.plan_dispatch_capped(_leads(spark, tables_dir), _plans(spark, tables_dir), as_of)


def plan_dispatch_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the pool out to all plans; the pool is also written anew with these leads marked as dispatched."""
    leads = _leads(spark, tables_dir)
    given = written(E.dispatch_assignments(leads, _plans(spark, tables_dir)), "dispatch-assignments")
    written(E.dispatched_pool(leads, given), "dispatched-pool")
    return given


def _latest_arrival_date(spark: SparkSession, tables_dir: str):
    return _log(spark, tables_dir).agg(F.to_date(F.max("msg_ts")).alias("d")).collect()[0].d


def celue_timer_dispatch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The dispatch strategies that run on ``as_of`` (default: the day of the latest arrival)."""
    as_of = as_of if as_of is not None else _latest_arrival_date(spark, tables_dir)
    log = _log(spark, tables_dir)
    return G.day_schedule(R.final_table(log, "celue"), _leads(spark, tables_dir), as_of)


def celue_timer_dispatch_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strategy and day that each eligible lead is given to over all validity dates."""
    return G.strategy_assignments(R.final_table(_log(spark, tables_dir), "celue"), _leads(spark, tables_dir))
