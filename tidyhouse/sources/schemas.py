"""Declared schemas of the raw exports.

Exports are always read with these schemas, never with inference, so that a
column that happens to be NULL or empty everywhere still exists with its type.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "tracker_projects": (
        "project_id BIGINT, pkey STRING, pname STRING, lead STRING, project_type STRING, description STRING"
    ),
    "issue_docs": (
        "issue_id BIGINT, key STRING, project_id BIGINT, project_key STRING, issue_type STRING, "
        "summary STRING, status STRING, status_category STRING, created TIMESTAMP, updated TIMESTAMP, "
        "exported_at TIMESTAMP, assignee STRING, sprint_ids ARRAY<BIGINT>, "
        "priority STRUCT<id: STRING, name: STRING>, "
        "components ARRAY<STRUCT<name: STRING>>, fix_versions ARRAY<STRUCT<name: STRING>>, "
        "custom_fields ARRAY<STRUCT<field_id: STRING, value: STRING>>, "
        "worklogs ARRAY<STRUCT<worklog_id: BIGINT, author: STRUCT<name: STRING, display_name: STRING>, "
        "started: TIMESTAMP, time_spent: STRING, comment: STRING>>, "
        "histories ARRAY<STRUCT<history_id: BIGINT, author: STRING, created: TIMESTAMP, "
        "items: ARRAY<STRUCT<field: STRING, from_string: STRING, to_string: STRING>>>>, "
        "comments ARRAY<STRUCT<comment_id: BIGINT, author: STRING, body: STRING, created: TIMESTAMP>>, "
        "transitions ARRAY<STRUCT<id: STRING, name: STRING>>"
    ),
    "audit_log": (
        "audit_id BIGINT, object_id STRING, object_type STRING, summary STRING, created TIMESTAMP, author STRING"
    ),
    "wiki_spaces": (
        "space_id BIGINT, spacekey STRING, spacename STRING, status STRING, space_type STRING, created TIMESTAMP"
    ),
    "space_content": (
        "content_id BIGINT, space_id BIGINT, content_type STRING, title STRING, creator STRING, "
        "version INT, lastmoddate TIMESTAMP"
    ),
    "space_permissions": (
        "perm_id BIGINT, space_id BIGINT, perm_type STRING, perm_user_key STRING, perm_group STRING"
    ),
    "user_mapping": "user_key STRING, username STRING, lower_username STRING",
    "accounts": (
        "user_id BIGINT, app STRING, directory_id BIGINT, user_name STRING, lower_user_name STRING, "
        "display_name STRING, email STRING, active STRING, attributes ARRAY<STRUCT<name: STRING, value: STRING>>"
    ),
    "memberships": (
        "membership_id BIGINT, app STRING, parent_name STRING, lower_parent_name STRING, "
        "lower_child_name STRING, directory_id BIGINT, membership_type STRING"
    ),
    "user_groups": (
        "group_id BIGINT, app STRING, group_name STRING, lower_group_name STRING, active STRING, "
        "directory_id BIGINT, description STRING"
    ),
    "snapshots": (
        "snapshot_id BIGINT, instance STRING, captured_at TIMESTAMP, kind STRING, http_status INT, body STRING"
    ),
    "chat_events": (
        "event_id BIGINT, instance STRING, poll_id BIGINT, type STRING, subtype STRING, has_subtype BOOLEAN, "
        "text STRING, channel STRING, user STRING, command STRING, response_url STRING, "
        "event_ts TIMESTAMP, received_at TIMESTAMP"
    ),
    "receipts": (
        "receipt_id BIGINT, run_id STRING, pipeline STRING, target STRING, seq INT, action STRING, "
        "applied_at TIMESTAMP, http_status INT, created_key STRING"
    ),
}

# Columns holding a 'T'/'F' flag, per table.
FLAG_COLUMNS = {"accounts": ("active",), "user_groups": ("active",)}

# Tables that an applier of planned actions keeps; all others are exports of the applications.
APPLIER_TABLES = ("receipts",)
EXPORT_TABLES = tuple(name for name in _DDL if name not in APPLIER_TABLES)
ALL_TABLES = EXPORT_TABLES + APPLIER_TABLES


def schema_of(name: str) -> StructType:
    """The declared schema of export ``name``."""
    return StructType.fromDDL(_DDL[name])


def ddl_of(name: str) -> str:
    return _DDL[name]
