"""The backlog forecast equals planning and applying every run in turn, on made-up projects that partly share names."""

import datetime as dt
import random

from tests.tables import ago, comment, issue, table
from tidyhouse.plans import archival, backlog, lifecycle, tickets
from tidyhouse.settings import RunSettings

S = RunSettings()
CLOSE = [{"id": "2", "name": "Close Issue"}]


def made_up_tables():
    rng = random.Random(2)
    projects, audit, docs = [], [], []
    for i in range(1, 41):
        name = rng.choice(["Alpha", "alpha ", "Beta", f"Own {i}", f"Own {i}", f"Own {i}"])
        projects.append({"project_id": i, "pkey": f"P{i}", "pname": name, "lead": rng.choice(["ann", "bo", None])})
        age = rng.choice([300, 90, 91, 83, 76, 69, 50, 20])
        if i % 3:
            docs.append(issue(i, i, updated=ago(age)))
        else:
            audit.append({"audit_id": i, "object_id": str(i), "object_type": "PROJECT", "summary": "Project created", "created": ago(age)})
        if i % 4 == 0:
            posted = [comment(f"{S.reminder_text} [~{rng.choice(['ann', 'bo'])}]", k) for k in range(rng.randint(0, 4))]
            docs.append(issue(100 + i, 99, summary=f"{name} Project Archive", comments=posted, transitions=rng.choice([CLOSE, []])))
    return projects, audit, docs


def replayed(spark, projects, audit, docs, runs):
    projects, docs, counts = {p["pkey"]: p for p in projects}, {d["key"]: d for d in docs}, {}
    for run in range(1, runs + 1):
        as_of = S.as_of + dt.timedelta(days=7 * (run - 1))
        p, a, d = table(spark, "tracker_projects", projects.values()), table(spark, "audit_log", audit), table(spark, "issue_docs", docs.values())
        candidates = {
            "stale_projects": lifecycle.stale_projects(p, d.where("project_id <> 99"), as_of),
            "empty_projects": lifecycle.empty_projects(p, a, d.where("project_id <> 99"), as_of),
        }
        planned = {k: archival.project_archival_actions(c, tickets.planner_tickets(d), S).collect() for k, c in candidates.items()}
        for pipeline, actions in planned.items():
            n = counts[run, pipeline] = [0, 0, 0, 0]
            for x in actions:
                if x.action == "create_ticket":
                    n[0] += 1
                    key = 1000 + len(docs)
                    docs[f"P99-{key}"] = issue(key, 99, summary=x.text, transitions=CLOSE)
                elif x.action == "add_comment":
                    n[1] += x.text != S.closing_text
                    docs[x.ticket_key]["comments"] = [*docs[x.ticket_key]["comments"], comment(x.text)]
                elif x.action == "archive_project":
                    n[2] += 1
                    projects[x.target]["pname"] = x.text
                else:
                    n[3] += 1
                    docs[x.ticket_key]["status_category"] = "done"
    return counts


def test_forecast_equals_replaying_the_runs(spark):
    projects, audit, docs = made_up_tables()
    p, a, d = table(spark, "tracker_projects", projects), table(spark, "audit_log", audit), table(spark, "issue_docs", docs)
    due = backlog.due_projects(p, a, d.where("project_id <> 99"), S)
    rows = backlog.archival_backlog(due, tickets.planner_tickets(d), S, 7).collect()
    found = {(r.run, r.pipeline): [r.tickets, r.reminders, r.archived, r.closed] for r in rows}
    assert found == replayed(spark, projects, audit, docs, 7)
    assert sum(n[2] for n in found.values()) > 10
