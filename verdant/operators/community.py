"""Organizations, members, challenge scores and the leaderboard.

Roster loads are bulk versions of one-at-a-time sign-up forms. Organization
sign-ups are order dependent: a request is refused when an *earlier accepted*
request used the same email or pass key, and refused requests block nothing.
That is resolved with a fixpoint over DataFrames (see ``register_organizations``);
each round is a pair of grouped minimums and joins, and rounds end when every
request is decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators.ranking import sequence_number
from verdant.session import shared_dir

def _blank(c):
    return c.isNull() | (c == "")


def register_organizations(signups: DataFrame, organizations: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Decide every organization sign-up: ``request_id, status, reason, email_key``.

    Reasons, first wins: ``missing_name``, ``missing_email``, ``email_taken`` (a
    stored email or one of an earlier accepted request, compared lower-cased),
    ``pass_key_taken`` (a stored key or one of an earlier accepted request,
    case-sensitive).

    Requests that pass the name, email and stored-roster checks are decided in
    rounds. In each round a request is accepted when it is the earliest undecided
    request both among those with its email and among those with its key; later
    undecided requests sharing an email or key with an accepted one are refused.
    The earliest undecided request is always accepted, so the loop ends, and in
    practice after as many rounds as the longest chain of clashing requests.
    """
    spark = signups.sparkSession
    requests = signups.select(
        "request_id",
        "org_name",
        "email",
        "pass_key",
        F.lower("email").alias("email_key"),
    )
    stored_emails = organizations.select(F.lower("email").alias("email_key")).distinct()
    stored_keys = organizations.select("pass_key").distinct()

    flagged = (
        requests.join(stored_emails.withColumn("_stored_email", F.lit(True)), "email_key", "left")
        .join(stored_keys.withColumn("_stored_key", F.lit(True)), "pass_key", "left")
        .withColumn(
            "_static",
            F.when(_blank(F.col("org_name")), F.lit("missing_name"))
            .when(_blank(F.col("email")), F.lit("missing_email"))
            .when(F.col("_stored_email"), F.lit("email_taken")),
        )
    )
    undecided = flagged.where(F.col("_static").isNull() & F.col("_stored_key").isNull()).select(
        "request_id", "email_key", "pass_key"
    )
    accepted = _fixpoint_accept(spark, undecided, checkpoint)

    acc = accepted.select(
        F.col("request_id").alias("_acc_id"), F.col("email_key").alias("_acc_email")
    )
    with_accepted = flagged.join(acc, F.col("request_id") == F.col("_acc_id"), "left")
    earlier_email = acc.select(F.col("_acc_email").alias("email_key"), F.col("_acc_id").alias("_e_id"))
    decided = with_accepted.join(earlier_email, "email_key", "left").select(
        "request_id",
        "email_key",
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(F.col("_acc_id").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_e_id") < F.col("request_id"), F.lit("email_taken"))
        .otherwise(F.lit("pass_key_taken"))
        .alias("reason"),
    )
    return decided.select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "email_key",
    )


def _fixpoint_accept(spark: SparkSession, undecided: DataFrame, checkpoint: bool) -> DataFrame:
    """Accepted requests among ``undecided`` (``request_id, email_key, pass_key``)."""
    if checkpoint:
        shared_dir(spark)
    accepted = None
    pending = undecided
    while True:
        if checkpoint:
            pending = pending.checkpoint()
        if pending.isEmpty():
            break
        first_by_email = pending.groupBy("email_key").agg(F.min("request_id").alias("_first_e"))
        first_by_key = pending.groupBy("pass_key").agg(F.min("request_id").alias("_first_k"))
        ranked = pending.join(first_by_email, "email_key").join(first_by_key, "pass_key")
        now = ranked.where(
            (F.col("request_id") == F.col("_first_e")) & (F.col("request_id") == F.col("_first_k"))
        ).select("request_id", "email_key", "pass_key")
        if checkpoint:
            now = now.checkpoint()
        accepted = now if accepted is None else accepted.unionByName(now)
        rest = pending.join(now.select("request_id"), "request_id", "left_anti")
        clash_email = now.select("email_key")
        clash_key = now.select("pass_key")
        pending = rest.join(clash_email, "email_key", "left_anti").join(clash_key, "pass_key", "left_anti")
    if accepted is None:
        return undecided.limit(0)
    return accepted


def enroll_members(signups: DataFrame, organizations: DataFrame) -> DataFrame:
    """Resolve each member sign-up's pass key to an organization, or give the reject reason."""
    orgs = organizations.select(F.col("pass_key").alias("_key"), F.col("org_id").alias("_org"))
    joined = signups.join(orgs, signups["pass_key"] == orgs["_key"], "left")
    reason = (
        F.when(_blank(F.col("name")), F.lit("missing_name"))
        .when(_blank(F.col("pass_key")), F.lit("missing_pass_key"))
        .when(F.col("_org").isNull(), F.lit("unknown_pass_key"))
    )
    return joined.select(
        "request_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_org")).alias("org_id"),
        "name",
    )


def resolve_members(logins: DataFrame, organizations: DataFrame, members: DataFrame) -> DataFrame:
    """Match each login's pass key and exact name to the lowest-id member of that organization."""
    orgs = organizations.select(F.col("pass_key").alias("_key"), "org_id")
    first_member = members.groupBy("org_id", F.col("name").alias("_name")).agg(
        F.min("member_id").alias("member_id")
    )
    with_org = logins.join(orgs, logins["pass_key"] == orgs["_key"], "left")
    matched = with_org.join(
        first_member,
        (with_org["org_id"] == first_member["org_id"]) & (with_org["name"] == first_member["_name"]),
        "left",
    )
    status = (
        F.when(with_org["org_id"].isNull(), F.lit("unknown_org"))
        .when(F.col("member_id").isNull(), F.lit("unknown_member"))
        .otherwise(F.lit("matched"))
    )
    return matched.select("login_id", with_org["org_id"], "member_id", status.alias("status"))


def initial(c):
    """First character upper-cased; a leading space stays a space."""
    return F.upper(F.substring(c, 1, 1))


def member_directory(members: DataFrame, organizations: DataFrame) -> DataFrame:
    """Every member with organization name (null when it is gone) and initial."""
    orgs = organizations.select(F.col("org_id").alias("_oid"), "org_name")
    joined = members.join(orgs, members["org_id"] == orgs["_oid"], "left")
    return joined.select("member_id", "name", initial(F.col("name")).alias("initial"), "org_id", "org_name",
                         "green_score")


def organization_directory(organizations: DataFrame) -> DataFrame:
    """Organizations in ascending id order with 1-based position and initial."""
    numbered = sequence_number(
        organizations.select("org_id", "org_name", "email"),
        order=[F.col("org_id").asc()],
        name="position",
    )
    return numbered.select("position", "org_id", initial(F.col("org_name")).alias("initial"), "org_name", "email")


def challenge_scores(events: DataFrame, members: DataFrame) -> DataFrame:
    """One point per event of a stored member, added to the member's base score."""
    counts = events.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = members.select("member_id", "green_score").join(counts, "member_id", "left")
    challenges = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "member_id",
        F.col("green_score").alias("base_score"),
        challenges.alias("challenges"),
        (F.col("green_score") + challenges).alias("score"),
    )


def unknown_member_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Events whose member is not stored: the rejects of a score fold."""
    return events.join(members.select("member_id"), "member_id", "left_anti")


def leaderboard(scores: DataFrame, members: DataFrame) -> DataFrame:
    """All members by score descending, then member id; ranks are distinct positions.

    Ranking runs over range partitions of (score, member id), so a score shared by
    most members (such as 0) is still ranked by many tasks.
    """
    base = scores.select("member_id", "score").join(members.select("member_id", "name", "org_id"), "member_id")
    ranked = sequence_number(
        base,
        order=[F.col("score").desc(), F.col("member_id").asc()],
        name="rank",
    )
    return ranked.select("rank", "member_id", "name", "org_id", "score")


def score_at_submission(footprints: DataFrame, members: DataFrame, events: DataFrame) -> DataFrame:
    """The challenge score that the member of each footprint had at ``submitted_at``.

    Events count up to that very moment, by the time of the claim. Rows of a member are dealt by
    hour: within an hour submissions and events are counted in order, and the hours before it
    add their sums, so a member with a large share of all rows is spread over many tasks.
    Without a stored member the score, its challenges and the latest one are null.
    """
    roster = members.select(F.col("member_id").alias("stored_id"), "green_score")
    asked = footprints.select("activity_id", "member_id", "submitted_at", "total_kg")
    asked = asked.join(roster, asked["member_id"] == roster["stored_id"], "left").withColumn("at", F.col("submitted_at"))
    claims = events.select("member_id", F.col("ts").alias("at"), F.col("ts").alias("claimed"))
    rows = asked.unionByName(claims, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.unix_micros("at") / F.lit(3_600_000_000))
    )
    so_far = Window.partitionBy("member_id", "hour").orderBy("at", F.col("claimed").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = rows.withColumns({"inside": F.count("claimed").over(so_far), "last_inside": F.max("claimed").over(so_far)})
    earlier = Window.partitionBy("member_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("member_id", "hour").agg(F.count("claimed").alias("claims"), F.max("claimed").alias("last"))
    before = hours.select(
        "member_id", "hour", F.sum("claims").over(earlier).alias("before"), F.max("last").over(earlier).alias("last_before")
    )
    found = inside.where(F.col("claimed").isNull()).join(before, ["member_id", "hour"], "left")
    challenges = F.col("inside") + F.coalesce("before", F.lit(0))
    stored = F.col("stored_id").isNotNull()
    return found.select(
        "activity_id", "member_id", "submitted_at", "total_kg",
        F.when(stored, challenges).alias("challenges"),
        F.when(stored, F.col("green_score") + challenges).alias("score"),
        F.when(stored, F.coalesce("last_inside", "last_before")).alias("last_challenge"),
    )
