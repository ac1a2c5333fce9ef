"""Tests for the table registry against a reference implementation using ElementTree."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from starspan.plans.audit import table_audit
from tests.support import assert_rows, run_sql, write_extracts


def parse_event(xml: str | None) -> dict | None:
    try:
        root = ElementTree.fromstring(xml or "")
        time, fraction = re.fullmatch(
            r"(.{19})(\.\d+)?", root.findtext("PostTime")
        ).groups("0")
        posted_at = (datetime.strptime(time, "%Y-%m-%dT%H:%M:%S"), Decimal(fraction))
    except (ElementTree.ParseError, AttributeError, TypeError, ValueError):
        return None
    if root.tag != "EVENT_INSTANCE" or not root.findtext("ObjectName"):
        return None
    tags = ("EventType", "SchemaName", "ObjectName")
    event_type, *table = ((root.findtext(tag) or "").lower() for tag in tags)
    return {
        "kind": event_type,
        "table": (*table,),
        "posted": posted_at,
        "by": root.findtext("LoginName"),
    }


def reference_registry(log: list[dict]) -> list[tuple]:
    valid_events = {
        row["event_id"]: event
        for row in log
        if (event := parse_event(row["event_xml"]))
    }
    registry = defaultdict(dict)
    for _, event in sorted(
        valid_events.items(), key=lambda item: (item[1]["posted"], item[0])
    ):
        timestamp, fraction = event["posted"]
        audit_fields = (
            timestamp + timedelta(seconds=int(fraction >= 0.5)),
            event["by"] or None,
        )
        entry = registry[event["table"]]
        if event["kind"] == "create_table":
            entry.setdefault("created", audit_fields)
        elif event["kind"] == "alter_table" and entry:
            entry["altered"] = audit_fields
    return [
        (*table, *entry["created"], *entry.get("altered", (None, None)))
        for table, entry in registry.items()
        if entry and table[0] in ("raw", "stg")
    ]


def check_audit(spark, data_dir: str, output_dir) -> int:
    log = run_sql("FROM schema_events", data_dir)
    registry_df = table_audit(spark, data_dir, output_dir)
    assert_rows(registry_df, reference_registry(log))
    quarantined_df = spark.read.parquet(f"{output_dir}/unreadable_events").drop(
        "reason"
    )
    assert_rows(
        quarantined_df, [row for row in log if not parse_event(row["event_xml"])]
    )
    return registry_df.count()


def event(
    table,
    event_type="CREATE_TABLE",
    time="2024-03-10T02:30:00",
    login="ann",
    schema="stg",
) -> str:
    return (
        f"<EVENT_INSTANCE><EventType>{event_type}</EventType><PostTime>{time}</PostTime>"
        f"<LoginName>{login}</LoginName><SchemaName>{schema}</SchemaName>"
        f"<ObjectName>{table}</ObjectName><TSQLCommand><Text>x</Text></TSQLCommand>"
        "</EVENT_INSTANCE>"
    )


def test_sample_log_audit_matches_reference(spark, sample_root, tmp_path):
    assert check_audit(spark, str(sample_root / "sf0.1"), tmp_path) > 1_000


def test_parses_edge_cases_and_quarantines_malformed_events(spark, tmp_path):
    # The events, logins and malformed payloads are synthetic.
    valid_events = [
        event("T", "alter_table", "2024-01-01T00:00:00", "too early"),
        event("t", "Create_Table", "2024-01-01T23:59:59.5", " a&amp;b ", "STG"),
        event("t", "ALTER_TABLE", "2024-02-01T00:00:00.00000011", "last"),
        event("t", "ALTER_TABLE", "2024-02-01T00:00:00.0000001", "a moment before"),
        event("t", "DROP_TABLE", "2024-03-01T00:00:00"),
        event("t", time="2024-04-01T00:00:00", login="second create"),
        event("tie", "ALTER_TABLE", "2024-01-01T00:00:00.50"),
        event("tie", time="2024-01-01T00:00:00.5", login=""),
        event("doubled", login="first</LoginName><LoginName>second"),
        event("<![CDATA[a<b]]>"),
        event("  "),
        event("indented").replace("><", ">\n  <") + "\n",
        '<?xml version="1.0"?><!-- note -->' + event("declared"),
        event("attribute").replace("<ObjectName>", '<ObjectName kind="x">'),
        event("elsewhere", schema="dbo"),
        event("cased").replace(
            "<LoginName>", "<loginname>other</loginname><LoginName>"
        ),
        event("quoted", login="<![CDATA[<loginname>]]>"),
        '<?xml version="1.0"?>\n<!-- note --><!DOCTYPE EVENT_INSTANCE>'
        + event("typed"),
    ]
    malformed_events = [
        None,
        "",
        "plain text",
        event(""),
        event("cut")[:-5],
        event("junk") + "junk",
        event("twice") * 2,
        event("sibling") + "<other/>",
        event("escape") + "</envelope>",
        event("a & b"),
        event("root").replace("EVENT_INSTANCE", "OTHER"),
        event("lower root").replace("EVENT_INSTANCE", "event_instance"),
        *(
            event("time", time=time)
            for time in ("2024-02-30T00:00:00", "2024-01-01T24:00:00")
        ),
        *(
            event("time", time=time)
            for time in ("2024-01-01 00:00:00", "2024-01-01T00:00:00Z")
        ),
    ]
    log = [
        {"event_id": n, "event_xml": xml}
        for n, xml in enumerate([*valid_events, *malformed_events])
    ]
    landing_dir = write_extracts(tmp_path / "landing", {"schema_events": log * 2})
    assert check_audit(spark, landing_dir, tmp_path / "tables") == 11
