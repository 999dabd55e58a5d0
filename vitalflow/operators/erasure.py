"""Erasing users from the stored tables and every layer built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.jsonpaths import strip_ws_sql

OWNED = ["user_account", "user_profile", "profile_submission", "user_session", "user_role"]
PAYLOADS = {"raw_event": "payload_json", "ingest_request": "payload"}
# Records of what happened stay, without the user who did it.
MENTIONS = {"access_log": "user_id", "sync_job": "triggered_by", "core_source": "updated_by"}
STORED = [*OWNED, *PAYLOADS, "request_audit", "annotation", *MENTIONS]


def _normal(text_sql: str) -> Column:
    return F.lower(F.expr(strip_ws_sql(text_sql)))


def _payload_account(column: str) -> Column:
    """Account of a payload; null if it is no JSON object."""
    return _normal(f"from_json({column}, 'account_ref string').account_ref")


def account_refs(user_account: DataFrame, users: DataFrame) -> DataFrame:
    """(_ref): references under which the health data of `users` is stored."""
    return (user_account.join(users, "user_id", "left_semi")
            .select(F.substring(F.sha2(_normal("email"), 256), 1, 12).alias("_ref")).distinct())


def events_of(raw: DataFrame, refs: DataFrame) -> DataFrame:
    """Keys of the stored events of some accounts, from any source."""
    return (raw.withColumn("_ref", _payload_account("payload_json")).join(refs, "_ref", "left_semi")
            .select("raw_id", "source_id", "external_id"))


def without_accounts(table: DataFrame, refs: DataFrame, account: Column | None = None) -> DataFrame:
    """Rows of other accounts and of none."""
    account = _normal("account_ref") if account is None else account
    return table.withColumn("_ref", account).join(refs, "_ref", "left_anti").select(*table.columns)


def erase(stored: dict[str, DataFrame], layers: dict[str, DataFrame], users: DataFrame, refs: DataFrame,
          events: DataFrame) -> dict[str, DataFrame]:
    """All tables without `users` (distinct user_id), their accounts `refs` and their `events`.

    A layer row comes from the events of one account only, so a layer without the rows
    of an account equals a build without its events.
    """
    out = {name: stored[name].join(users, "user_id", "left_anti").select(*stored[name].columns) for name in OWNED}
    for name, payload in PAYLOADS.items():
        out[name] = without_accounts(stored[name], refs, _payload_account(payload))
    audit, annotation = stored["request_audit"], stored["annotation"]
    out["request_audit"] = audit.join(events, ["source_id", "external_id"], "left_anti").select(*audit.columns)
    activities = layers["canonical_activity"].withColumn("_ref", _normal("account_ref")).join(refs, "_ref", "left_semi")
    targets = (events.select(F.lit("health_event").alias("target_type"), F.col("raw_id").alias("target_id"))
               .union(activities.select(F.lit("health_activity_event"), "activity_event_id")))
    out["annotation"] = annotation.join(targets, ["target_type", "target_id"], "left_anti").select(*annotation.columns)
    for name, column in MENTIONS.items():
        gone = users.select(F.col("user_id").alias("_gone"))
        out[name] = (stored[name].join(gone, F.col(column) == F.col("_gone"), "left")
                     .withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).drop("_gone"))
    return {**out, **{name: without_accounts(table, refs) for name, table in layers.items()}}
