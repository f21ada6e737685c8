"""Answers to applied actions, and parsers on odd values; all rows are made up for the tests."""

from pyspark.sql import functions as F

from tests.tables import ago, issue, table
from tidyhouse import jobs
from tidyhouse.functions.parse import attribute, first_tag, json_body, valid_login_values
from tidyhouse.functions.text import word_tokens
from tidyhouse.plans import archival, issues
from tidyhouse.plans.receipts import applied_actions
from tidyhouse.settings import RunSettings


def test_digests_and_links_name_existing_issues(spark, sf001):
    keys = {r.key for r in spark.read.parquet(f"{sf001}/issue_docs.parquet").select("key").distinct().collect()}
    links = jobs.issue_clone_links(spark, sf001).collect()
    assert links and all(r.inward_key in keys and r.outward_key in keys for r in links)
    digests = jobs.archival_digests(spark, sf001).collect()
    assert digests and all(r.text.count("\n") == r.lines for r in digests)
    assert all(line.rsplit("/", 1)[1] in keys for r in digests for line in r.text.split("\n")[1:])


def _receipt(i, created_key, status=201, target="P1", at=None, **kw):
    return {"receipt_id": i, "run_id": "run-1", "pipeline": "stale_projects", "target": target, "seq": 1, "action": "create_ticket",
            "applied_at": at or ago(i), "http_status": status, "created_key": created_key, **kw}


def test_retried_action_gives_one_digest_line_and_one_link(spark):
    rows = [
        _receipt(1, "H-3"), _receipt(2, "H-2"), _receipt(3, None), _receipt(4, "H-9", status=500),
        _receipt(5, None, status=500, target="P2"),
        _receipt(6, "H-4", target="P3", at=ago(1)), _receipt(7, "H-5", target="P3", at=ago(1)),
        _receipt(8, "H-7", pipeline="clones", action="create_issue", target="H-2"),
        _receipt(9, "H-8", pipeline="clones", action="create_issue", target="H-2", at=ago(1)),
        _receipt(10, "H-2", action="Create_ticket", target="P4"),
    ]
    docs = table(spark, "issue_docs", [issue(i, key=f"H-{i}", summary=f"s{i}") for i in (2, 3, 4, 7, 8)])
    applied = applied_actions(table(spark, "receipts", rows), docs)
    found = {(r.action, r.target): (r.created_key, r.attempts, r["keys"], r.exported) for r in applied.collect()}
    assert found == {
        ("create_ticket", "P1"): ("H-2", 4, 2, True),
        ("create_ticket", "P3"): ("H-4", 2, 2, True),
        ("create_issue", "H-2"): ("H-7", 2, 2, True),
    }
    (digest,) = archival.archival_digests(applied, docs, RunSettings()).collect()
    assert digest.lines == 2 and "s2 - " in digest.text and "s4 - " in digest.text
    assert [(r.inward_key, r.outward_key) for r in issues.issue_clone_links(applied, docs).collect()] == [("H-7", "H-2")]


def test_json_bodies_must_be_whole_and_typed(spark):
    bodies = {'{"size": 42}': 42, ' {"size": 7}\n': 7, '{"size": "42"}': None, '{"size": 5} junk': None, '{"size": 5.0}': None,
              '{"size": 1},{"size": 2}': None, '{"size": 5': None, "[]": None, "": None, '{"size": 99999999999999999999}': None}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", json_body(F.col("body"), "struct<size: bigint>")["size"].alias("n")).collect()
    assert {r.body: r.n for r in got} == bodies


def test_login_values(spark):
    name = "lastAuthenticationTimestamp"
    values = ["0001600000000000", "1600000000000", "1600000000001\n", "9" * 18, "9" * 30, None]
    df = spark.createDataFrame([([(name, v) for v in values],)], "attributes array<struct<name: string, value: string>>")
    assert df.select(valid_login_values(F.col("attributes"))).first()[0] == [1600000000000]


def test_tag_with_quoted_bracket(spark):
    df = spark.createDataFrame([('<b></b><p title="a > b" data-totalsize="7">x</p>',)], "body string")
    assert df.select(attribute(first_tag(F.col("body"), "p"), "data-totalsize")).first()[0] == "7"


def test_words_are_split_before_lower_casing(spark):
    df = spark.createDataFrame([("İstanbul x²",)], "s string")
    assert df.select(word_tokens(F.col("s"))).first()[0] == ["i̇stanbul", "x"]
