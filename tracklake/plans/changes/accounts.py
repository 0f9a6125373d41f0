"""Apply saved favorites, profile patches and moderation requests to accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.lists import format_id_list
from tracklake.operators.keyed import (
    semi_join,
    flag_existing_keys,
    stack,
    update_columns,
    with_counts,
    anti_join,
)
from tracklake.operators.ordering import (
    has_skewed_group,
    last_per_group,
    max_before,
    with_running_aggregates,
)
from tracklake.plans.catalog.relations import FAVORITE_COLUMNS
from tracklake.plans.changes.ledger import (
    REQUEST_DECISIONS_TABLE,
    Ledger,
    check_not_already_applied,
    build_upsert,
)
from tracklake.session import materialize, materialize_with_metrics
from tracklake.sources.layouts import PartitionRewrite, replace_rows, upsert
from tracklake.sources.requests import REQUEST_ORDER, distinct_requests
from tracklake.sources.schemas import USER_KEY
from tracklake.sources.store import Store

PATCH_FIELDS = [
    "user_age",
    "user_firstname",
    "user_lastname",
    "user_mail",
    "user_phonenumber",
    "user_gender",
    "user_location",
]
# Fields that users cannot change themselves.
ADMIN_ONLY_FIELDS = ["user_mail", "user_phonenumber"]
ASSIGNABLE_ROLES = ["admin", "user"]
MODERATION_KINDS = ["role_set", "ban", "unban", "user_delete"]
SAVED_ID_COLUMNS = ["track_ids", "artist_ids", "genre_ids"]

MODERATION_LEDGER = Ledger(
    "applied_moderation_requests", "request_id", USER_KEY, ["user_status"]
)


def with_requester_role(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``from_super`` flag marking requests made by a super admin."""
    super_admins = accounts.filter(F.col("user_status") == "super_admin").selectExpr(
        "user_id AS requester_id"
    )
    return flag_existing_keys(requests, super_admins, ["requester_id"], "from_super")


def with_target_status(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the target user's ``stored_status`` and a ``has_account`` flag."""
    statuses = accounts.selectExpr(
        "user_id", "user_status AS stored_status", "true AS has_account"
    )
    return requests.join(statuses, USER_KEY, "left").fillna(False, "has_account")


def _with_request_order(value: Column, condition: Column) -> Column:
    """Wrap ``value`` in a struct that sorts by request order, so ``max`` picks the latest row matching ``condition``."""
    return F.when(condition, F.struct(*REQUEST_ORDER, value.alias("value")))


def latest_saves(saves: DataFrame) -> DataFrame:
    """Return the three favorite lists from each user's latest save, in the accounts table's format."""
    favorite_lists = [
        format_id_list(id_column).alias(name)
        for id_column, name in zip(SAVED_ID_COLUMNS, FAVORITE_COLUMNS)
    ]
    return last_per_group(saves, USER_KEY, REQUEST_ORDER).select(
        *USER_KEY, *favorite_lists
    )


def _patch_values() -> dict[str, Column]:
    is_own_account = F.col("requester_id").eqNullSafe(F.col("user_id"))
    patch = F.col("patch")
    return {
        name: (
            F.when(~is_own_account, patch[name])
            if name in ADMIN_ONLY_FIELDS
            else patch[name]
        )
        for name in PATCH_FIELDS
    }


def judge_patches(patches: DataFrame) -> DataFrame:
    """Return each patch with its rejection ``reason``, which is null for valid patches.

    Expects the columns added by ``with_requester_role`` and ``with_target_status``.
    """
    is_own_account = F.col("requester_id").eqNullSafe(F.col("user_id"))
    reason = (
        F.when(~F.col("has_account"), "unknown_user")
        .when(
            ~is_own_account
            & F.col("stored_status").isin("admin", "super_admin")
            & ~F.col("from_super"),
            "needs_super_admin",
        )
        .when(
            F.least(*[value.isNull() for value in _patch_values().values()]),
            "empty_patch",
        )
    )
    return patches.select(
        *REQUEST_ORDER,
        "request_kind",
        *USER_KEY,
        "requester_id",
        "patch",
        reason.alias("reason"),
    )


def apply_patches(accounts: DataFrame, validated_patches: DataFrame) -> DataFrame:
    """Update each account field to its latest accepted value and add a ``patches_applied`` count."""
    patch_values = _patch_values().items()
    latest_values = [
        F.max(_with_request_order(value, value.isNotNull()))["value"].alias(
            f"new_{name}"
        )
        for name, value in patch_values
    ]
    merged_patches = (
        validated_patches.filter(F.col("reason").isNull())
        .groupBy(*USER_KEY)
        .agg(F.count("*").alias("patches_applied"), *latest_values)
    )
    return (
        accounts.join(materialize(merged_patches), USER_KEY, "left")
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in PATCH_FIELDS})
        .fillna(0, "patches_applied")
    )


def upsert_favorites(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace each user's three favorite lists with those from their latest save, and return all accounts' lists.

    Saves for unknown users are written to ``rejected_favorite_saves``.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "upsert_favorites", REQUEST_DECISIONS_TABLE)
    accounts = store.read("accounts")
    saves = materialize(
        distinct_requests(
            store.read("request_log"),
            ["favorites_save"],
            [*USER_KEY, *SAVED_ID_COLUMNS],
        )
    )
    accounts_upsert = upsert(latest_saves(saves), "user_id")
    store.commit(
        {
            "accounts": accounts_upsert,
            "rejected_favorite_saves": anti_join(saves, accounts, USER_KEY),
        }
    )
    return with_counts(store.read("accounts"), saves, USER_KEY, "saves").select(
        *USER_KEY, "saves", *FAVORITE_COLUMNS
    )


def merge_profile_patches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each profile field to its latest patched value, and return all profiles.

    Users cannot patch their own email or phone number, and only a super admin can patch another admin.
    Unauthorized or empty patches are written to ``rejected_profile_patches``.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "merge_profile_patches", REQUEST_DECISIONS_TABLE)
    accounts = store.read("accounts")
    requests = distinct_requests(
        store.read("request_log"),
        ["profile_patch"],
        [*USER_KEY, "requester_id", "patch"],
    )
    validated_patches = materialize(
        judge_patches(
            with_target_status(with_requester_role(requests, accounts), accounts)
        )
    )
    accounts_rewrite = PartitionRewrite(
        validated_patches.filter("reason IS NULL").select(*USER_KEY),
        lambda df: apply_patches(df, validated_patches)[df.columns],
    )
    store.commit(
        {
            "accounts": accounts_rewrite,
            "rejected_profile_patches": validated_patches.dropna(subset="reason"),
        }
    )
    return apply_patches(accounts, validated_patches).select(
        *USER_KEY, "user_age", "patches_applied", *PATCH_FIELDS[1:]
    )


def decide_moderation(
    requests: DataFrame, accounts: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each request's ``decision``, its target's ``status_after``, and any ``passthrough_columns``.

    Expects the ``from_super`` flag added by ``with_requester_role``.

    Super admin status never changes, so a decision only depends on whether the target is an admin or has been
    deleted at that point. Admin status is derived from the latest earlier request that determines it regardless of
    prior state: one that is always authorized, or any promotion, since a rejected promotion implies that the target
    was already an admin.
    """
    enriched_requests, metrics = materialize_with_metrics(
        with_target_status(requests, accounts)
    )
    kind = F.col("request_kind")
    stored_status = F.col("stored_status")
    is_invalid_role = (kind == "role_set") & ~F.coalesce(
        F.col("user_role").isin(ASSIGNABLE_ROLES), F.lit(False)
    )
    requested_status = (
        F.when(kind == "role_set", F.col("user_role"))
        .when(kind == "ban", "banned")
        .when(kind == "unban", "user")
    )
    is_always_authorized = F.col("from_super") | (kind == "unban")

    is_eligible = F.col("has_account") & ~stored_status.eqNullSafe("super_admin")
    eligible_requests = enriched_requests.filter(is_eligible)
    is_skewed = has_skewed_group(eligible_requests, USER_KEY, metrics["rows"])
    determines_admin_status = ~is_invalid_role & (
        is_always_authorized | requested_status.eqNullSafe("admin")
    )
    with_prior_status = with_running_aggregates(
        eligible_requests,
        USER_KEY,
        REQUEST_ORDER,
        {
            "settled": max_before(
                _with_request_order(requested_status, determines_admin_status)
            )
        },
        is_skewed,
    )
    is_admin = F.coalesce("settled.value", stored_status).eqNullSafe("admin")
    with_allowed_flag = with_prior_status.withColumn(
        "allowed", ~is_invalid_role & (is_always_authorized | ~is_admin)
    )
    prior_state_aggs = {
        "given": max_before(_with_request_order(requested_status, F.col("allowed"))),
        "deleted": max_before(F.col("allowed") & (kind == "user_delete")),
    }
    requests_with_state = stack(
        [
            with_running_aggregates(
                with_allowed_flag, USER_KEY, REQUEST_ORDER, prior_state_aggs, is_skewed
            ),
            enriched_requests.filter(~is_eligible),
        ]
    )

    is_unknown_user = ~F.col("has_account") | F.col("deleted").eqNullSafe(True)
    decision = (
        F.when(is_invalid_role, "invalid_role")
        .when(is_unknown_user, "unknown_user")
        .when(~is_eligible, "protected")
        .when(F.col("allowed"), "accepted")
        .otherwise("needs_super_admin")
    )
    status_after = (
        F.when(is_unknown_user, None)
        .when(F.col("allowed"), requested_status)
        .otherwise(F.coalesce("given.value", stored_status))
    )
    outcome_columns = [decision.alias("decision"), status_after.alias("status_after")]
    return requests_with_state.select(
        *REQUEST_ORDER, *USER_KEY, kind, *outcome_columns, *passthrough_columns
    )


def moderate_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate role changes, bans, unbans and deletions in order, apply the accepted ones, and return the decisions.

    Super admins cannot be moderated, and only they can demote, ban or delete an admin. Decisions are stored in
    ``moderation_decisions``. A rerun evaluates and returns requests only for users who have new ones.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(store, "moderate_accounts", REQUEST_DECISIONS_TABLE)
    accounts = store.read("accounts")
    requests = distinct_requests(
        store.read("request_log"),
        MODERATION_KINDS,
        [*USER_KEY, "requester_id", "user_role"],
    )
    backlog = MODERATION_LEDGER.backlog(
        store,
        with_requester_role(MODERATION_LEDGER.pending(store, requests), accounts),
        accounts,
    )
    decisions = materialize(decide_moderation(backlog.rows, backlog.start))
    final_statuses = last_per_group(decisions, USER_KEY, REQUEST_ORDER).select(
        *USER_KEY, F.col("status_after").alias("user_status")
    )
    deletions = decisions.filter(
        (F.col("decision") == "accepted") & (F.col("request_kind") == "user_delete")
    )
    # A late-arriving promotion can invalidate a deletion, so first restore deleted accounts with requests to evaluate.
    affected_users = backlog.touched.select(*USER_KEY)
    restored = stack(
        [
            semi_join(accounts, affected_users, USER_KEY),
            anti_join(
                semi_join(backlog.start, affected_users, USER_KEY), accounts, USER_KEY
            ),
        ]
    )
    remaining = anti_join(
        update_columns(restored, final_statuses, USER_KEY), deletions, USER_KEY
    )
    changes = {
        "accounts": replace_rows(affected_users, remaining),
        "moderation_decisions": build_upsert(
            store, "moderation_decisions", decisions, decisions.select("request_id")
        ),
    }
    store.commit(changes | backlog.record(store, remaining))
    return decisions.drop("requested_at")
