"""Roster, directory, score and leaderboard jobs over the community tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import utc_date
from verdant.operators import community, names
from verdant.session import shared_dir, store_dir
from verdant.sources.tables import read_table

# Sign-ups replayed one at a time in request order, carrying the emails and keys taken so far.
_ORG_WALK_CTE = """
req AS (
  SELECT row_number() OVER (ORDER BY request_id) AS k, request_id, org_name, email,
         lower(email) AS email_key, pass_key
  FROM org_signups
),
walk AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS VARCHAR) AS reason,
         CAST(NULL AS VARCHAR) AS email_key, CAST(NULL AS VARCHAR) AS pass_key,
         (SELECT list(lower(email)) FROM organizations) AS emails,
         (SELECT list(pass_key) FROM organizations) AS keys
  UNION ALL
  SELECT s.k, s.request_id, s.reason, s.email_key, s.pass_key,
         CASE WHEN s.reason IS NULL THEN list_append(s.emails, s.email_key) ELSE s.emails END,
         CASE WHEN s.reason IS NULL THEN list_append(s.keys, s.pass_key) ELSE s.keys END
  FROM (
    SELECT r.k, r.request_id, r.email_key, r.pass_key, w.emails, w.keys,
           CASE WHEN r.org_name IS NULL OR r.org_name = '' THEN 'missing_name'
                WHEN r.email IS NULL OR r.email = '' THEN 'missing_email'
                WHEN list_contains(w.emails, r.email_key) THEN 'email_taken'
                WHEN list_contains(w.keys, r.pass_key) THEN 'pass_key_taken' END AS reason
    FROM walk w JOIN req r ON r.k = w.k + 1
  ) s
),
org_results AS (SELECT request_id, reason, email_key, pass_key FROM walk WHERE k > 0)"""

REGISTER_ORGANIZATIONS_SQL = f"""WITH RECURSIVE {_ORG_WALK_CTE}
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, email_key
FROM org_results"""

ENROLL_MEMBERS_SQL = """
SELECT s.request_id,
       CASE WHEN s.name IS NULL OR s.name = '' OR s.pass_key IS NULL OR s.pass_key = '' OR o.org_id IS NULL
            THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN s.name IS NULL OR s.name = '' THEN 'missing_name'
            WHEN s.pass_key IS NULL OR s.pass_key = '' THEN 'missing_pass_key'
            WHEN o.org_id IS NULL THEN 'unknown_pass_key' END AS reason,
       CASE WHEN NOT (s.name IS NULL OR s.name = '' OR s.pass_key IS NULL OR s.pass_key = '') THEN o.org_id END AS org_id,
       s.name
FROM member_signups s LEFT JOIN organizations o ON o.pass_key = s.pass_key"""

ROSTER_LOAD_SQL = f"""WITH RECURSIVE {_ORG_WALK_CTE},
keys AS (
  SELECT pass_key, false AS new_org FROM organizations
  UNION ALL SELECT pass_key, true FROM org_results WHERE reason IS NULL
)
SELECT s.request_id,
       CASE WHEN s.name IS NULL OR s.name = '' OR s.pass_key IS NULL OR s.pass_key = '' OR k.pass_key IS NULL
            THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN s.name IS NULL OR s.name = '' THEN 'missing_name'
            WHEN s.pass_key IS NULL OR s.pass_key = '' THEN 'missing_pass_key'
            WHEN k.pass_key IS NULL THEN 'unknown_pass_key' END AS reason,
       CASE WHEN s.name IS NULL OR s.name = '' OR s.pass_key IS NULL OR s.pass_key = '' OR k.pass_key IS NULL
            THEN NULL ELSE k.new_org END AS new_org
FROM member_signups s LEFT JOIN keys k ON k.pass_key = s.pass_key"""

RESOLVE_MEMBERS_SQL = """
SELECT l.login_id, o.org_id,
       (SELECT min(m.member_id) FROM members m WHERE m.org_id = o.org_id AND m.name = l.name) AS member_id,
       CASE WHEN o.org_id IS NULL THEN 'unknown_org'
            WHEN (SELECT min(m.member_id) FROM members m WHERE m.org_id = o.org_id AND m.name = l.name) IS NULL
            THEN 'unknown_member' ELSE 'matched' END AS status
FROM logins l LEFT JOIN organizations o ON o.pass_key = l.pass_key"""

MEMBER_DIRECTORY_SQL = """
SELECT m.member_id, m.name, upper(substr(m.name, 1, 1)) AS initial, m.org_id, o.org_name, m.green_score
FROM members m LEFT JOIN organizations o ON o.org_id = m.org_id"""

ORGANIZATION_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY org_id) AS position, org_id, upper(substr(org_name, 1, 1)) AS initial,
       org_name, email
FROM organizations"""

_SCORES_CTE = """
scores AS (
  SELECT m.member_id, m.green_score AS base_score, count(e.event_id) AS challenges,
         m.green_score + count(e.event_id) AS score
  FROM members m LEFT JOIN challenge_events e ON e.member_id = m.member_id
  GROUP BY m.member_id, m.green_score
)"""

CHALLENGE_SCORES_SQL = f"WITH {_SCORES_CTE}\nSELECT * FROM scores"

LEADERBOARD_SQL = f"""WITH {_SCORES_CTE}
SELECT row_number() OVER (ORDER BY s.score DESC, s.member_id) AS rank, s.member_id, m.name, m.org_id, s.score
FROM scores s JOIN members m USING (member_id)"""


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def register_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide organization sign-ups and append accepted ones to the published additions, each request once."""
    signups, orgs = _tables(spark, data_dir, "org_signups", "organizations")
    return load_organizations(signups, orgs, store_dir(spark, data_dir, "register_organizations"))


def load_organizations(signups: DataFrame, orgs: DataFrame, target: str) -> DataFrame:
    """Decisions on ``signups``; accepted ones join ``<target>/added_organizations`` with score 0."""
    decisions = _written(community.register_organizations(signups, orgs), f"{target}/decisions")
    accepted = decisions.where(F.col("status") == "accepted").select("request_id")
    rows = signups.join(accepted, "request_id").selectExpr("org_name", "lower(email) email", "pass_key", *_NEW_ROW_COLUMNS)
    _append_new(rows, orgs, "org_id", f"{target}/added_organizations")
    return decisions


def enroll_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve member sign-ups and append accepted members, with new ids and score 0, each request once."""
    signups, orgs, members = _tables(spark, data_dir, "member_signups", "organizations", "members")
    return load_members(signups, orgs, members, store_dir(spark, data_dir, "enroll_members"))


def load_members(signups: DataFrame, orgs: DataFrame, members: DataFrame, target: str) -> DataFrame:
    """Decisions on ``signups``; accepted ones join ``<target>/added_members`` with score 0."""
    decisions = _written(community.enroll_members(signups, orgs), f"{target}/member_decisions")
    accepted = decisions.where(F.col("status") == "accepted").select("request_id", "org_id")
    rows = signups.join(accepted, "request_id").selectExpr("org_id", "name", *_NEW_ROW_COLUMNS)
    _append_new(rows, members, "member_id", f"{target}/added_members")
    return decisions


def roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization sign-ups, then member sign-ups that may use keys accepted in the same load.

    Accepted organizations and members are appended to the published roster only
    when their request id is not there yet, so a rerun of the same load adds nothing.
    """
    org_signups, member_signups, orgs, members = _tables(
        spark, data_dir, "org_signups", "member_signups", "organizations", "members"
    )
    target = store_dir(spark, data_dir, "roster_load")
    org_decisions = load_organizations(org_signups, orgs, target)
    accepted = org_decisions.where(F.col("status") == "accepted").select("request_id")
    added = spark.read.parquet(f"{target}/added_organizations").join(accepted, "request_id", "left_semi")
    known = orgs.select("org_id", "pass_key").unionByName(added.select("org_id", "pass_key"))
    results = load_members(member_signups, known, members, target)
    new_orgs = added.select(F.col("org_id").alias("_new"))

    rejects = org_decisions.where(F.col("status") == "rejected").select(
        "request_id", F.lit("organization").alias("kind"), "reason"
    ).unionByName(
        results.where(F.col("status") == "rejected").select("request_id", F.lit("member").alias("kind"), "reason")
    )
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    is_new = F.when(F.col("org_id").isNotNull(), F.col("_new").isNotNull())
    return results.join(new_orgs, F.col("org_id") == F.col("_new"), "left").select(
        "request_id", "status", "reason", is_new.alias("new_org")
    )


# What sign-ups of both kinds bring along when they become roster rows.
_NEW_ROW_COLUMNS = ["0L green_score", "requested_at created_at", "requested_at updated_at", "request_id"]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _append_new(rows: DataFrame, roster: DataFrame, id_col: str, path: str) -> None:
    """Append rows whose request id the table at ``path`` does not hold yet, each with a new id.

    Ids continue above the largest one of the roster and of all rows added before, in the
    order of request ids: no numbering pass over the load, and no id is given twice,
    whether or not the roster has taken up earlier additions.
    """
    spark = rows.sparkSession
    top = roster.agg(F.max(id_col)).first()[0] or 0
    try:
        existing = spark.read.parquet(path).select("request_id", id_col)
        top = max(top, existing.agg(F.max(id_col)).first()[0] or 0)
        rows = rows.join(existing.select("request_id"), "request_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    first = rows.agg(F.min("request_id")).first()[0] or 0
    new_id = F.lit(top + 1) + F.col("request_id") - F.lit(first)
    rows.select(new_id.cast("bigint").alias(id_col), *rows.columns).write.mode("append").parquet(path)


def resolve_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logins to stored members by pass key and exact name."""
    logins, orgs, members = _tables(spark, data_dir, "logins", "organizations", "members")
    return community.resolve_members(logins, orgs, members)


def login_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member most likely meant by each login whose name no member of its organization has."""
    logins, orgs, members = _tables(spark, data_dir, "logins", "organizations", "members")
    unknown = community.resolve_members(logins, orgs, members).where(F.col("status") == "unknown_member")
    return names.name_suggestions(unknown.select("login_id", "org_id").join(logins.select("login_id", "name"), "login_id"), members)


def member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with organization name and initial."""
    members, orgs = _tables(spark, data_dir, "members", "organizations")
    return community.member_directory(members, orgs)


def organization_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations in stored (id) order."""
    return community.organization_directory(read_table(spark, data_dir, "organizations"))


def challenge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member scores after folding challenge events; unknown members' events are written as rejects."""
    events, members = _tables(spark, data_dir, "challenge_events", "members")
    target = store_dir(spark, data_dir, "challenge_scores")
    community.unknown_member_events(events, members).write.mode("overwrite").parquet(f"{target}/rejects")
    return community.challenge_scores(events, members)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All members ranked by score (the per-member scores are materialised once for the ranking passes)."""
    events, members = _tables(spark, data_dir, "challenge_events", "members")
    shared_dir(spark)
    scores = community.challenge_scores(events, members).checkpoint()
    return community.leaderboard(scores, members)


def merge_member_scores(spark: SparkSession, members: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Fold challenge events into the member table so each event counts once, across reruns.

    Applied event ids are kept in ``<target>/applied_events``, partitioned by the
    month the event arrived; only events not yet there (and of stored members)
    are appended, and since an event's arrival month never changes, only the
    partitions of the months in this load are read for that check. The merged
    member table is then rebuilt from the stored members and the applied log, so
    applying the same events again, or in several batches, gives the same table.
    ``updated_at`` moves to the latest arrival of the member's applied events when
    that is later.
    """
    month = F.date_format(utc_date(F.col("received_at")), "yyyy-MM")
    known = events.join(members.select("member_id"), "member_id", "left_semi").withColumn("received_month", month)
    applied_path = f"{target}/applied_events"
    try:
        applied = spark.read.parquet(applied_path)
        months = known.select("received_month").distinct()
        held = applied.join(months, "received_month", "left_semi").select("event_id", "received_month")
        fresh = known.join(held, ["event_id", "received_month"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        fresh = known
    applied_rows = fresh.select("event_id", "member_id", "ts", "received_at", "received_month")
    applied_rows.write.mode("append").partitionBy("received_month").parquet(applied_path)
    community.unknown_member_events(events, members).write.mode("overwrite").parquet(f"{target}/rejects")

    per_member = spark.read.schema(applied_rows.schema).parquet(applied_path).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_points"), F.max("received_at").alias("_last")
    )
    merged = members.join(per_member, "member_id", "left").select(
        "member_id",
        "org_id",
        "name",
        (F.col("green_score") + F.coalesce(F.col("_points"), F.lit(0))).alias("green_score"),
        "created_at",
        F.when(F.col("_last").isNull(), F.col("updated_at"))
        .otherwise(F.greatest(F.col("updated_at"), F.col("_last")))
        .alias("updated_at"),
    )
    merged.write.mode("overwrite").parquet(f"{target}/members")
    return spark.read.parquet(f"{target}/members")


def member_score_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert challenge points into the published member table; reruns change nothing."""
    events, members = _tables(spark, data_dir, "challenge_events", "members")
    return merge_member_scores(spark, members, events, store_dir(spark, data_dir, "member_score_merge"))
