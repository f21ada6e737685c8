"""Small hand-built export tables for the tests (all rows are made up)."""

import datetime as dt

from tidyhouse.sources.schemas import schema_of

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def ago(days=0, seconds=0):
    return AS_OF - dt.timedelta(days=days, seconds=seconds)


def table(spark, name, rows):
    """A DataFrame of export ``name`` from dicts; missing columns are NULL."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def issue(issue_id, project_id=1, exported_at=None, **kw):
    row = {
        "issue_id": issue_id,
        "key": kw.pop("key", f"P{project_id}-{issue_id}"),
        "project_id": project_id,
        "project_key": kw.pop("project_key", f"P{project_id}"),
        "issue_type": "Task",
        "summary": kw.pop("summary", f"issue {issue_id}"),
        "status": "Open",
        "status_category": kw.pop("status_category", "new"),
        "created": kw.pop("created", ago(1000)),
        "exported_at": exported_at or AS_OF,
        "components": [],
        "fix_versions": [],
        "custom_fields": [],
        "worklogs": [],
        "histories": [],
        "comments": [],
        "transitions": [],
    }
    row.update(kw)
    return row


def comment(body, comment_id=1):
    return {"comment_id": comment_id, "author": "someone", "body": body, "created": ago(5)}


def account(user_id, user_name, app="codehost", directory_id=1, active="T", login_ms=None, display_name="Name"):
    attrs = [] if login_ms is None else [{"name": "lastAuthenticationTimestamp", "value": str(login_ms)}]
    return {
        "user_id": user_id,
        "app": app,
        "directory_id": directory_id,
        "user_name": user_name,
        "lower_user_name": user_name.lower(),
        "display_name": display_name,
        "email": f"{user_name}@example.invalid",
        "active": active,
        "attributes": attrs,
    }


def millis(ts):
    return int(ts.timestamp() * 1000)
