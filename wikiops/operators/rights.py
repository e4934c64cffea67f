"""User rights. User name is the only join key between global groups and local accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wikiops.conventions import MAIN
from wikiops.operators.pages import filter_pages


def global_group_members(globaluser: DataFrame, actor: DataFrame) -> DataFrame:
    """Return (``global_group``, ``user_name``, ``user_id``) for each local member of each group."""
    memberships = (
        globaluser.selectExpr(
            "explode(gu_groups) AS global_group", "gu_name AS user_name"
        )
        .filter("global_group IS NOT NULL")
        .distinct()
    )
    accounts = actor.filter("actor_user IS NOT NULL")
    return memberships.join(
        accounts.selectExpr("actor_name AS user_name", "actor_user AS user_id"),
        "user_name",
    )


def group_holders(user_groups: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return one ``user_id`` row per membership in any of the local `groups`."""
    return user_groups.filter(col("ug_group").isin(*groups)).selectExpr(
        "ug_user AS user_id"
    )


def exclude_group_members(
    users: DataFrame, user_groups: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``user_id`` belongs to any of the local `groups`."""
    return users.join(group_holders(user_groups, groups), "user_id", "left_anti")


def main_namespace_reviews(triage: DataFrame, page: DataFrame) -> DataFrame:
    """Join triage rows to main-namespace pages, including redirects."""
    return triage.join(filter_pages(page, [MAIN]), expr("ptrp_page_id = page_id"))


def reviewed_by(
    users: DataFrame, triage: DataFrame, page: DataFrame, status: int
) -> DataFrame:
    """Join main-namespace pages with the given review `status` to their last reviewer in `users`."""
    reviews = main_namespace_reviews(
        triage.filter(col("ptrp_reviewed") == status), page
    )
    return reviews.join(users, expr("ptrp_last_reviewed_by = user_id"))
