"""Declared schemas and readers for the stored tables.

Tables are read with an explicit schema so that a drifting file (a column
renamed, a type widened) fails loudly instead of silently changing results,
and so that Parquet column pruning and filter pushdown apply from the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

S, T, B, I = StringType(), TimestampType(), BooleanType(), IntegerType()
PROFILE = [("user_id", S), ("display_name", S), ("timezone", S), ("gender", S), ("birth_date", DateType()),
           ("height_cm", DoubleType()), ("weight_kg", DoubleType())]


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "raw_event": _schema(("raw_id", S), ("source_id", S), ("external_id", S), ("occurred_at", T),
                         ("payload_json", S), ("payload_hash", S), ("request_id", S),
                         ("ingested_at", T)),
    "ingest_request": _schema(("request_id", S), ("source_id", S), ("external_id", S),
                              ("occurred_at", S), ("payload", S), ("received_at", T)),
    "request_audit": _schema(("request_id", S), ("source_id", S), ("external_id", S),
                             ("received_at", T), ("status", S), ("error_code", S),
                             ("message", S), ("created_at", T)),
    "annotation": _schema(("annotation_id", S), ("target_type", S), ("target_id", S),
                          ("label", S), ("value", S), ("created_at", T)),
    "user_account": _schema(("user_id", S), ("email", S), ("password_hash", S), ("status", S),
                            ("profile_completed", B), ("created_at", T), ("updated_at", T)),
    "user_profile": _schema(*PROFILE, ("updated_at", T)),
    "profile_submission": _schema(("submission_id", S), *PROFILE, ("submitted_at", T)),
    "user_role": _schema(("user_id", S), ("role_code", S), ("created_at", T)),
    "role_permission": _schema(("role_code", S), ("permission_code", S), ("created_at", T)),
    "user_session": _schema(("session_id", S), ("user_id", S), ("refresh_token_hash", S),
                            ("expires_at", T), ("revoked_at", T), ("created_at", T)),
    "access_log": _schema(("hit_at", T), ("action", S), ("ip", S), ("user_id", S)),
    "sync_job": _schema(("job_id", S), ("system_code", S), ("connector_code", S), ("job_type", S),
                        ("backfill_start_at", T), ("backfill_end_at", T), ("status", S),
                        ("triggered_by", S), ("triggered_at", T), ("started_at", T),
                        ("finished_at", T), ("error_message", S)),
    "fetch_outcome": _schema(("job_id", S), ("metric_type", S), ("fetch_date", DateType()), ("outcome", S)),
    "connector_option": _schema(("system_code", S), ("connector_code", S), ("display_name", S),
                                ("enabled", B), ("config_json", S), ("updated_at", T)),
    "core_source": _schema(("system_code", S), ("connector_code", S), ("auto_sync_enabled", B),
                           ("auto_sync_interval_minutes", I), ("updated_by", S), ("updated_at", T)),
}


def table_location(data_dir: str, name: str) -> str:
    """Location of a stored table: a Parquet file or folder named after it."""
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in data_dir else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_landed_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed ingest requests (Parquet or JSON lines) with the declared schema."""
    return spark.read.schema(SCHEMAS["ingest_request"]).format(fmt).load(path)
