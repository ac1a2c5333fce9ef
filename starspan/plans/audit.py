"""A registry of the raw and staging tables, built from a log of XML schema change events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.clock import round_to_second
from starspan.functions.rows import all_of, first_matching_label
from starspan.plans.extracts import Extracts
from starspan.sources.scratch import cut_lineage, resolve_output_dir
from starspan.sources.tables import write_table

AUDITED_SCHEMAS = ("raw", "stg")

# The root element of an event, and the mapping from output columns to its child elements.
_ROOT_TAG = "EVENT_INSTANCE"
_ELEMENTS = {
    "event_type": "EventType",
    "schema_name": "SchemaName",
    "table_name": "ObjectName",
    "post_time": "PostTime",
    "login_name": "LoginName",
}
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
# An XML declaration and a simple DOCTYPE, which are valid before the root but not in an element.
_PROLOG = r"(?s)\A\uFEFF?(<\?xml\s[^>]*\?>)?((?>\s+|<!--.*?-->|<\?.*?\?>)*<!DOCTYPE\s[^>\[]*>)?"


def table_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a registry of who created and who last altered each raw and staging table.

    Malformed events are quarantined in a separate table instead of failing the job.
    """
    output_path = resolve_output_dir(spark, output_dir)
    events = cut_lineage(
        parse_events(Extracts.in_folder(spark, data_dir)["schema_events"])
    )
    malformed = events.dropna(subset="reason").select("event_id", "event_xml", "reason")
    write_table(malformed, f"{output_path}/unreadable_events")
    return write_table(table_registry(events), f"{output_path}/table_registry")


def parse_events(event_log: DataFrame) -> DataFrame:
    """Parse events into columns. Malformed events get a ``reason`` and keep their ``event_xml``."""
    event = F.col("event")
    parsed = event_log.withColumn(
        "event", _parse_root_element(F.col("event_xml"))
    ).withColumns(
        {
            name: F.nullif(F.get(event[tag], 0), F.lit(""))
            for name, tag in _ELEMENTS.items()
        }
    )
    post_time = F.col("post_time")
    posted_at = F.when(
        post_time.rlike(_TIME_PATTERN), post_time.try_cast("timestamp_ntz")
    )
    reason = first_matching_label(
        {
            "not_an_event": event.isNull(),
            "no_object": F.isnull("table_name"),
            "no_valid_time": posted_at.isNull(),
        }
    )
    return parsed.select(
        "event_id",
        *_ELEMENTS,
        posted_at.alias("posted_at"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("event_xml")).alias("event_xml"),
    )


def table_registry(events: DataFrame) -> DataFrame:
    """Return the first CREATE and the last ALTER after it for each audited table with a CREATE."""
    # Timestamps have microsecond precision, so use the full fractional seconds to break ties.
    fraction = F.rtrim(F.substring("post_time", 21, F.length("post_time")), F.lit("0"))
    sortable_event = F.struct(
        "posted_at", fraction.alias("fraction"), "event_id", "login_name"
    )
    event_type = F.lower("event_type")
    schema = F.lower("schema_name")
    created = F.col("created")
    altered = F.when(F.col("altered") > created, F.col("altered"))
    return (
        events.where(F.isnull("reason") & schema.isin(*AUDITED_SCHEMAS))
        .groupBy(schema.alias("schema_name"), F.lower("table_name").alias("table_name"))
        .agg(
            F.min(F.when(event_type == "create_table", sortable_event)).alias(
                "created"
            ),
            F.max(F.when(event_type == "alter_table", sortable_event)).alias("altered"),
        )
        .where(created.isNotNull())
        .select(
            "schema_name",
            "table_name",
            round_to_second(created["posted_at"]).alias("created_at"),
            created["login_name"].alias("created_by"),
            round_to_second(altered["posted_at"]).alias("last_altered_at"),
            altered["login_name"].alias("last_altered_by"),
        )
    )


def _parse_root_element(xml: Column) -> Column:
    """Parse an event's child elements as string arrays; return null unless it is well-formed.

    ``from_xml`` ignores the root's name and any content after the root, so the document is wrapped
    in an envelope that must contain exactly one event and an end marker. It also ignores case, so
    tag names that differ from the expected ones only in case are first doubled to prevent a match.
    """
    child_fields = ", ".join(f"{tag}: array<string>" for tag in _ELEMENTS.values())
    schema = f"""
        {_ROOT_TAG} array<struct<{child_fields}>>, end_mark string,
        xs_any array<string>, _VALUE array<string>, _corrupt_record string
    """
    tag_names = "|".join([_ROOT_TAG, *_ELEMENTS.values()])
    name_boundary = r"(?=[\s/>])"
    wrong_case_pattern = rf"(?s)<!\[CDATA\[.*?\]\]>|</?(?!(?:{tag_names}){name_boundary})((?i:{tag_names})){name_boundary}"
    body = F.regexp_replace(
        F.regexp_replace(xml, _PROLOG, ""), wrong_case_pattern, "$0$1"
    )
    envelope = F.from_xml(
        F.concat(F.lit("<envelope>"), body, F.lit("<end_mark/></envelope>")),
        schema,
        {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"},
    )
    is_complete = (F.size(envelope[_ROOT_TAG]) == 1) & envelope["end_mark"].isNotNull()
    has_no_extra_content = all_of(
        envelope[name].isNull() for name in ("xs_any", "_VALUE", "_corrupt_record")
    )
    return F.when(is_complete & has_no_extra_content, envelope[_ROOT_TAG][0])
