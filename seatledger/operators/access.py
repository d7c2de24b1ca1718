"""Who may see and do what: report scopes and per-action role checks.

Reports are filtered to the cinemas a viewer may see. An admin sees every
cinema; a theater manager sees the cinemas assigned to them (nothing if none);
anyone else sees nothing. The scope is built as a DataFrame join rather than
by looking the viewer up on the driver, so the plan stays one lazy query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.schema import STAFF_ROLES


def manager_scope(app_user: DataFrame, cinema_manager: DataFrame, cinema: DataFrame) -> DataFrame:
    """Every (viewer_id, cinema_id) pair a staff user may see in reports.

    Admins pair with every cinema; managers with their assigned cinemas that
    exist. The admin pairs are the product of admins and cinemas by definition;
    the cinema list is a chain's sites, so it is the side Spark may broadcast.
    """
    cinemas = cinema.select(F.col("id").alias("cinema_id")).distinct()
    admins = app_user.where(F.col("role") == "admin").select(
        F.col("id").alias("viewer_id")
    )
    admin_pairs = admins.crossJoin(cinemas)
    managers = app_user.where(F.col("role") == "theater_manager").select(
        F.col("id").alias("viewer_id")
    )
    manager_pairs = (
        cinema_manager.select(F.col("user_id").alias("viewer_id"), "cinema_id")
        .join(managers, "viewer_id", "left_semi")
        .join(cinemas, "cinema_id", "left_semi")
    )
    return admin_pairs.unionByName(manager_pairs).distinct()


def viewer_cinemas(t, viewer: int | None) -> DataFrame | None:
    """Cinema ids one viewer may see, or None when the viewer is unscoped.

    ``viewer`` None means no scoping at all (every cinema). Otherwise the result
    holds every cinema for an admin, the assigned ones for a manager and none
    for anyone else (unknown users included).
    """
    if viewer is None:
        return None
    my_roles = t["app_user"].where(F.col("id") == F.lit(viewer)).select("role").distinct()
    as_admin = (
        t["cinema"]
        .select(F.col("id").alias("cinema_id"), F.lit("admin").alias("role"))
        .join(my_roles, "role", "left_semi")
        .select("cinema_id")
    )
    as_manager = (
        t["cinema_manager"]
        .where(F.col("user_id") == F.lit(viewer))
        .select("cinema_id", F.lit("theater_manager").alias("role"))
        .join(my_roles, "role", "left_semi")
        .select("cinema_id")
    )
    return as_admin.unionByName(as_manager).distinct()


def scope_halls(t, viewer: int | None) -> DataFrame:
    """Halls in the viewer's scope (all halls when unscoped)."""
    halls = t["hall"]
    scope = viewer_cinemas(t, viewer)
    if scope is None:
        return halls
    return halls.join(scope, halls["cinema_id"] == scope["cinema_id"], "left_semi")


def required_roles(action: Column) -> Column:
    """'none', 'staff' or 'user': what an action demands of its caller."""
    return (
        F.when(action == "register", F.lit("none"))
        .when(
            action.startswith("create_")
            | action.startswith("patch_")
            | action.startswith("delete_")
            | (action == "admit"),
            F.lit("staff"),
        )
        .otherwise(F.lit("user"))
    )


def role_gate(requests: DataFrame, app_user: DataFrame) -> DataFrame:
    """Label each request allowed, forbidden or unknown_user.

    ``requests`` should hold one row per seq. Users join on user_id; a hot
    caller is a skewed join key, which adaptive execution splits.
    """
    users = app_user.select(F.col("id").alias("user_id"), F.col("role").alias("_role")).dropDuplicates(
        ["user_id"]
    )
    need = required_roles(F.col("action"))
    return (
        requests.select("seq", "action", "user_id")
        .join(users, "user_id", "left")
        .select(
            "seq",
            "action",
            "user_id",
            F.when(need == "none", F.lit("allowed"))
            .when(F.col("user_id").isNull() | F.col("_role").isNull(), F.lit("unknown_user"))
            .when((need == "staff") & ~F.col("_role").isin(*STAFF_ROLES), F.lit("forbidden"))
            .otherwise(F.lit("allowed"))
            .alias("outcome"),
        )
    )


def staff_callers(app_user: DataFrame) -> DataFrame:
    """user_id of every admin or theater manager."""
    return (
        app_user.where(F.col("role").isin(*STAFF_ROLES))
        .select(F.col("id").alias("user_id"))
        .distinct()
    )
