"""User state from the API request log: profiles, default follows, favorites.

Write requests are replayed in ``seq`` order as whole-table jobs: validation
is a projection, "the latest change wins" is an aggregate per key, and the
next table is the stored table merged with the changes.  Nothing needs the
requests of one user in one task, and replaying the same log again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.bodies import whole_json
from tapeline.functions.keys import guid_key

USER_ROUTE = "/api/v1/user"
FAVORITE_ROUTE = "/api/v1/favorite"


def author_lookup(author: DataFrame, author_id: int | None = None) -> DataFrame:
    """One author by id (no rows when unknown), or every author."""
    if author_id is None:
        return author
    return author.filter(F.col("author_id") == F.lit(author_id).cast("long"))


def user_public_view(user_profile: DataFrame) -> DataFrame:
    """Profiles without their two timestamps."""
    return user_profile.select("guid", "push_setting", "device_token")


def _kind(v: Column) -> Column:
    """JSON type of a variant value: OBJECT, ARRAY, STRING, BIGINT, BOOLEAN, VOID..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is(v: Column, *kinds: str) -> Column:
    return F.coalesce(_kind(v).isin(*kinds), F.lit(False))


def _with_bodies(requests: DataFrame, path: str) -> DataFrame:
    """The write requests of a route with their JSON ``body``."""
    # A key may repeat; its last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (requests.filter((F.col("path") == path) & (F.col("method") == "POST"))
            .select("seq", "ts", whole_json(F.col("body")).alias("body")))


def parse_user_requests(api_request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(changes, rejects)`` of profile write requests.

    A body is valid when it is one JSON object, with nothing behind it, whose ``guid`` is a non-null
    string.  ``changes``: ``seq, ts, valid, guid, device_token,
    push_setting`` (guid trimmed of trailing spaces and lower-cased; the
    three fields NULL when invalid).  ``rejects``: ``seq, reason``.
    """
    b = F.col("body")
    parsed = _with_bodies(api_request, USER_ROUTE).select(
        "seq", "ts", "body",
        F.when(b.isNull(), F.lit("malformed"))
        .when(~_is(b, "OBJECT"), F.lit("not_an_object"))
        .when(~_is(_field(b, "$.guid"), "STRING"), F.lit("guid_missing")).alias("reason"))
    valid = F.col("reason").isNull()
    changes = parsed.select(
        "seq", "ts", valid.alias("valid"),
        F.when(valid, guid_key(F.try_variant_get(b, "$.guid", "string"))).alias("guid"),
        F.when(valid, F.try_variant_get(b, "$.device_token", "string")).alias("device_token"),
        F.when(valid, F.try_variant_get(b, "$.push_setting", "int")).alias("push_setting"))
    rejects = parsed.filter(~valid).select("seq", "reason")
    return changes, rejects


def _active_flag(a: Column) -> Column:
    """'1', 1 and true follow; '0', 0 and false unfollow; anything else is NULL."""
    kind = _kind(a)
    as_text = F.try_variant_get(a, "$", "string")
    return (F.when(kind == "BOOLEAN", F.when(F.try_variant_get(a, "$", "boolean"), 1).otherwise(0))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "STRING") & (as_text == "1"), 1)
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "STRING") & (as_text == "0"), 0))


def parse_favorite_requests(api_request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, rejects)`` of favorite-list requests.

    Valid: one JSON object, with nothing behind it, with ``user_profile.guid`` a non-null string and
    ``favorite_list`` an array whose every element has an integer
    ``author_id`` and a recognised ``active``.  ``items``: ``seq, ts, valid,
    guid, item, author_id, active``, one row per element; an invalid
    request or an empty list gives one row with NULL item fields.
    """
    rows = _with_bodies(api_request, FAVORITE_ROUTE)
    body = F.col("body")
    profile = _field(body, "$.user_profile")
    guid = _field(body, "$.user_profile.guid")
    listed = _field(body, "$.favorite_list")
    elems = F.try_variant_get(body, "$.favorite_list", "array<variant>")
    items = F.transform(elems, lambda x, i: F.struct(
        i.alias("item"),
        F.when(_is(_field(x, "$.author_id"), "BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.try_variant_get(x, "$.author_id", "bigint")).alias("author_id"),
        _active_flag(_field(x, "$.active")).alias("active")))
    parsed = rows.select(
        "seq", "ts", F.try_variant_get(body, "$.user_profile.guid", "string").alias("_g"),
        items.alias("_items"),
        F.when(body.isNull(), F.lit("malformed"))
        .when(~_is(body, "OBJECT"), F.lit("not_an_object"))
        .when(~_is(profile, "OBJECT"), F.lit("user_profile_missing"))
        .when(_is(guid, "VOID") & listed.isNotNull(), F.lit("guid_null"))
        .when(~_is(guid, "STRING"), F.lit("guid_missing"))
        .when(~_is(listed, "ARRAY"), F.lit("favorite_list_missing"))
        .when(~F.forall(items, lambda it: it["author_id"].isNotNull()), F.lit("author_id_missing"))
        .when(~F.forall(items, lambda it: it["active"].isNotNull()), F.lit("active_invalid"))
        .alias("reason"))
    valid = F.col("reason").isNull()
    out = (parsed.select("seq", "ts", valid.alias("valid"),
                         F.when(valid, guid_key(F.col("_g"))).alias("guid"),
                         F.explode_outer(F.when(valid, F.col("_items"))).alias("it"))
           .select("seq", "ts", "valid", "guid", F.col("it.item").alias("item"),
                   F.col("it.author_id").alias("author_id"), F.col("it.active").alias("active")))
    rejects = parsed.filter(~valid).select("seq", "reason")
    return out, rejects


def upsert_user_profiles(current: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(next user_profile, actions, rejects)``.

    ``changes`` are valid parsed user requests.  A change with a NULL push
    setting is rejected.  A change for a stored guid, or for a guid an
    earlier change registered, is a login: token and push setting take the
    change's values (a NULL token too) and ``login_time`` its time.  The
    first change for an unknown guid registers it.  ``actions``: ``seq,
    guid, action`` ('login' or 'register').
    """
    valid = changes.filter(F.col("valid"))
    applied = valid.filter(F.col("push_setting").isNotNull())
    rejects = valid.filter(F.col("push_setting").isNull()).select(
        "seq", F.lit("push_setting_null").alias("reason"))
    stored = current.select(guid_key("guid").alias("guid_k"), F.col("guid").alias("stored_guid"),
                            "push_setting", "device_token", "created_time", "login_time")
    latest = applied.groupBy(F.col("guid").alias("guid_k")).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by(F.struct("device_token", "push_setting", "ts"), "seq").alias("last"))
    merged = stored.join(latest, "guid_k", "full")
    changed = F.col("last").isNotNull()
    nxt = merged.select(
        F.coalesce("stored_guid", "guid_k").alias("guid"),
        F.when(changed, F.col("last.push_setting")).otherwise(F.col("push_setting")).alias("push_setting"),
        F.when(changed, F.col("last.device_token")).otherwise(F.col("device_token")).alias("device_token"),
        F.coalesce("created_time", "first_ts").alias("created_time"),
        F.when(changed, F.col("last.ts")).otherwise(F.col("login_time")).alias("login_time"))
    firsts = latest.join(stored.select("guid_k"), "guid_k", "left_anti").select(
        F.col("guid_k").alias("guid"), F.col("first_seq").alias("seq"), F.lit(True).alias("_reg"))
    actions = (applied.select("seq", "guid").join(firsts, ["guid", "seq"], "left")
               .select("seq", "guid", F.when(F.col("_reg"), F.lit("register"))
                       .otherwise(F.lit("login")).alias("action")))
    return nxt, actions, rejects


def refused_logins(current: DataFrame, changes: DataFrame, regs: DataFrame) -> DataFrame:
    """``seq, guid, action`` of known users' requests that lack a push setting."""
    refused = changes.filter(F.col("valid") & F.col("push_setting").isNull()).select("seq", "guid")
    known = (current.select(guid_key("guid").alias("guid"), F.lit(None).cast("long").alias("since"))
             .unionByName(regs.select("guid", F.col("seq").alias("since"))))
    return (refused.join(known, "guid").filter(F.col("since").isNull() | (F.col("since") < F.col("seq")))
            .select("seq", "guid", F.lit("login").alias("action")).distinct())


def registrations(actions: DataFrame) -> DataFrame:
    """``(guid, seq)`` of the requests that registered a user."""
    return actions.filter(F.col("action") == "register").select("guid", "seq")


def seed_default_favorites(regs: DataFrame, author: DataFrame,
                           default_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """``(seeds, missing)``: each registration follows every default author that exists.

    The default list is a fixed handful of ids: each registration lists them
    all and keeps those present (a broadcast semi join on the handful); seeds
    carry the registering request's ``seq``.
    """
    spark = author.sparkSession
    defaults = spark.createDataFrame([(int(i),) for i in default_ids], "author_id bigint")
    present = defaults.join(author.select("author_id"), "author_id", "left_semi")
    missing = defaults.join(author.select("author_id"), "author_id", "left_anti")
    ids = F.array(*[F.lit(int(i)).cast("long") for i in default_ids])
    seeds = (regs.withColumn("author_id", F.explode(ids))
             .join(F.broadcast(present), "author_id", "left_semi")
             .select("guid", "author_id", F.lit(1).alias("active"), "seq"))
    return seeds, missing


def applicable_favorites(items: DataFrame, stored_users: DataFrame, regs: DataFrame,
                         author: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(applied items, rejected requests)``.

    A request applies when its user exists before it (stored, or registered
    by a smaller ``seq``) and every listed author exists; otherwise none of
    its items apply.
    """
    valid = items.filter(F.col("valid"))
    known_users = stored_users.select(guid_key("guid").alias("guid")).distinct()
    req = valid.select("seq", "guid").distinct()
    user_ok = (req.join(known_users.withColumn("_stored", F.lit(True)), "guid", "left")
               .join(regs.select("guid", F.col("seq").alias("reg_seq")), "guid", "left")
               .select("seq", (F.coalesce("_stored", F.lit(False))
                               | F.coalesce(F.col("reg_seq") < F.col("seq"), F.lit(False))).alias("user_ok")))
    listed = valid.filter(F.col("item").isNotNull())
    missing = (listed.join(author.select("author_id").distinct().withColumn("_a", F.lit(True)),
                           "author_id", "left")
               .groupBy("seq").agg(F.count(F.when(F.col("_a").isNull(), 1)).alias("unknown")))
    verdict = (user_ok.join(missing, "seq", "left")
               .select("seq", F.when(~F.col("user_ok"), F.lit("unknown_user"))
                       .when(F.coalesce("unknown", F.lit(0)) > 0, F.lit("unknown_author"))
                       .alias("reason")))
    applied = listed.join(verdict.filter(F.col("reason").isNull()), "seq", "left_semi")
    return applied, verdict.filter(F.col("reason").isNotNull())


def merge_favorites(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Next user_favorite: per (user, author) the change with the greatest
    ``(seq, item)`` wins; stored rows lose to any change; nothing is deleted.

    ``changes``: ``guid, author_id, active, seq, item``.  Guids compare by
    their loose key; a stored pair keeps its stored spelling.
    """
    stored = current.select(guid_key("user_guid").alias("k"), F.col("user_guid").alias("g"),
                            "author_id", "active",
                            F.lit(None).cast("long").alias("seq"),
                            F.lit(None).cast("int").alias("item"), F.lit(0).alias("src"))
    incoming = changes.select(F.col("guid").alias("k"), F.col("guid").alias("g"), "author_id",
                              "active", "seq", "item", F.lit(1).alias("src"))
    order = F.struct("src", "seq", "item")
    merged = stored.unionByName(incoming).groupBy("k", "author_id").agg(
        F.max_by("active", order).alias("active"),
        F.min_by("g", F.struct("src", "seq", "item")).alias("user_guid"))
    return merged.select("user_guid", "author_id", F.col("active").cast("int").alias("active"))


def follow_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, kind)`` for each change that starts ('follow') or ends ('unfollow') a follow.

    ``changes`` are as in ``merge_favorites``; each is compared with its pair's state just before.
    """
    pair = ["guid", "author_id"]
    stored = (current.select(guid_key("user_guid").alias("guid"), "author_id", "active")
              .join(changes.select(*pair).distinct(), pair, "left_semi"))
    history = Window.partitionBy(*pair).orderBy(F.asc_nulls_first("seq"), "item")
    rows = changes.unionByName(stored, allowMissingColumns=True).withColumn(
        "before", F.coalesce(F.lag("active").over(history), F.lit(0)))
    kind = F.when(F.col("active") > F.col("before"), "follow").when(F.col("active") < F.col("before"), "unfollow")
    return rows.filter("seq IS NOT NULL AND active <> before").select("seq", kind.alias("kind"))


def daily_changes(api_request: DataFrame, actions: DataFrame, follows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per UTC day with user or favorite requests: what they changed and how many were rejected."""
    requests = (api_request.filter(F.col("path").isin(USER_ROUTE, FAVORITE_ROUTE) & (F.col("method") == "POST"))
                .select("seq", F.to_date("ts").alias("day")))
    events = (actions.select("seq", F.col("action").alias("kind")).unionByName(follows)
              .unionByName(rejects.select("seq", F.lit("rejected").alias("kind"))))
    names = {"register": "registrations", "login": "logins", "follow": "follows", "unfollow": "unfollows",
             "rejected": "rejected"}
    return requests.join(events, "seq", "left").groupBy("day").agg(
        *(F.count_if(F.col("kind") == kind).alias(name) for kind, name in names.items()))
