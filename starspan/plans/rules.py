"""Column and foreign key constraints for the raw tables."""

from dataclasses import dataclass

from starspan.operators.constraints import Rule, in_range, max_length, not_null


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must be keys of a parent table."""

    table: str
    column: str
    parent: str


def _byte_range_rule(column: str) -> Rule:
    return in_range(column, 0, 255)


_STAFF_RULES = (
    not_null("staff_id"),
    max_length("forename", 20),
    max_length("surname", 20),
    max_length("initials", 3),
    max_length("image_url", 150),
)

# Not-null, maximum length and numeric range constraints, matching the warehouse schema.
COLUMN_RULES = {
    "raw_work_item": (
        not_null("work_item_id"),
        not_null("description"),
        not_null("sla"),
        not_null("subject"),
        not_null("priority_id"),
        not_null("assigned_to"),
        max_length("description", 256),
        max_length("subject", 256),
        _byte_range_rule("sla"),
        _byte_range_rule("priority_id"),
        _byte_range_rule("days_paused_for"),
    ),
    "raw_state_history": (
        not_null("work_item_id"),
        not_null("status_id"),
        not_null("location_id"),
        not_null("start_date"),
        _byte_range_rule("status_id"),
        _byte_range_rule("location_id"),
    ),
    "raw_employee": _STAFF_RULES,
    "raw_manager": _STAFF_RULES,
    "raw_staff_role": (max_length("role_name", 75),),
    "raw_location": (not_null("location_id"), max_length("office_name", 100)),
    "raw_status": (max_length("description", 100),),
}

FOREIGN_KEYS = (
    ForeignKey("raw_state_history", "work_item_id", "raw_work_item"),
    ForeignKey("raw_state_history", "status_id", "raw_status"),
    ForeignKey("raw_state_history", "location_id", "raw_location"),
    ForeignKey("raw_work_item", "priority_id", "raw_priority"),
    ForeignKey("raw_work_item", "assigned_to", "raw_employee"),
    ForeignKey("raw_employee", "role_id", "raw_staff_role"),
    ForeignKey("raw_employee", "location_id", "raw_location"),
    ForeignKey("raw_employee", "manager_id", "raw_manager"),
    ForeignKey("raw_manager", "role_id", "raw_staff_role"),
    ForeignKey("raw_manager", "location_id", "raw_location"),
    ForeignKey("raw_manager", "manager_id", "raw_manager"),
)
