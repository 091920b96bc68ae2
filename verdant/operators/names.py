"""Members most likely meant by a misspelt login name.

A login name of n characters may differ from a member's name by n div 5 edits. Comparing all
pairs would grow with the square of an organization, so names meet by pieces: a member's name
is cut into one piece more than the edits it can have, and at least one piece must then stand
unchanged in the login name, at most that many places from where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERS_PER_EDIT = 5


def _compared(name: Column | str) -> Column:
    return F.lower(F.trim(name))


def _pieces(names: DataFrame) -> DataFrame:
    """``size, piece_no, begin, length`` of each piece of a name of ``size`` characters.

    A login name may be longer than the member's by its own edits, so the member's name can
    have one edit for each ``CHARACTERS_PER_EDIT`` - 1 characters.
    """
    edits = f"size div {CHARACTERS_PER_EDIT - 1}"
    return names.withColumn("piece_no", F.expr(f"explode(sequence(0, {edits}))")).withColumns({
        "begin": F.expr(f"cast(piece_no * size div ({edits} + 1) as int)"),
        "length": F.expr(f"cast((piece_no + 1) * size div ({edits} + 1) - piece_no * size div ({edits} + 1) as int)"),
    })


def name_suggestions(logins: DataFrame, members: DataFrame) -> DataFrame:
    """For each login the member of its organization with the most similar name.

    ``logins`` has ``login_id, org_id, name``. Names are compared without outer spaces and in lower
    case. Returns ``login_id, org_id, member_id, distance, alike``: of the members at the smallest
    distance the lowest id, and how many they are. Without a member near enough, or for a
    null or blank name, ``alike`` is 0 and the two before it are null.
    """
    roster = members.select("org_id", "member_id", _compared("name").alias("member_name"))
    roster = roster.groupBy("org_id", "member_name").agg(F.min("member_id").alias("member_id"), F.count(F.lit(1)).alias("alike"))
    held = _pieces(roster.withColumn("size", F.length("member_name")).where("size > 0"))
    held = held.withColumn("piece", F.expr("substring(member_name, begin + 1, length)"))

    named = logins.select("login_id", "org_id", _compared("name").alias("login_name"))
    asked = named.where("login_name <> ''").select("org_id", "login_name").distinct()
    asked = asked.withColumns({"letters": F.length("login_name"), "edits": F.expr(f"length(login_name) div {CHARACTERS_PER_EDIT}")})
    asked = asked.withColumn("size", F.expr("explode(sequence(letters - edits, letters + edits))"))
    asked = _pieces(asked.join(held.select("org_id", "size").distinct(), ["org_id", "size"], "left_semi"))
    places = asked.withColumns({
        "low": F.expr("greatest(0, begin - edits)"), "high": F.expr("least(letters - length, begin + edits)")
    }).where("low <= high")
    places = places.withColumn("place", F.expr("explode(sequence(low, high))"))
    places = places.select("org_id", "login_name", "edits", "size", "piece_no", F.expr("substring(login_name, int(place) + 1, length)").alias("piece"))

    met = places.distinct().join(held, ["org_id", "size", "piece_no", "piece"])
    near = met.withColumn("distance", F.levenshtein("login_name", "member_name")).where("distance <= edits")
    near = near.select("org_id", "login_name", "distance", "member_id", "alike").distinct()
    by_distance = near.groupBy("org_id", "login_name", "distance").agg(F.min("member_id").alias("member_id"), F.sum("alike").alias("alike"))
    best = by_distance.groupBy("org_id", "login_name").agg(F.min(F.struct("distance", "member_id", "alike")).alias("best"))
    return named.join(best, ["org_id", "login_name"], "left").select(
        "login_id", "org_id", "best.member_id", "best.distance", F.coalesce("best.alike", F.lit(0)).cast("bigint").alias("alike")
    )
