"""Declared schemas for the jobs' input tables."""

# The extraction timestamp. Rows with the same value, across all tables, form one batch.
BATCH_COLUMN = "loaded_at"

_STAFF_COLUMNS = """
    staff_id bigint, forename string, surname string, initials string, role_id bigint,
    image_url string, location_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
    manager_id bigint
"""

_RAW_COLUMNS = {
    "raw_state_history": """
        history_id bigint, work_item_id bigint, status_id bigint, location_id bigint,
        start_date timestamp_ntz, end_date timestamp_ntz, elapsed_days int
    """,
    "raw_work_item": """
        work_item_id bigint, description string, sla int, subject string, priority_id bigint,
        start_date timestamp_ntz, target_date timestamp_ntz, completed_date timestamp_ntz,
        days_paused_for int, paused_until_date timestamp_ntz, is_new boolean, assigned_to bigint
    """,
    "raw_employee": _STAFF_COLUMNS,
    "raw_manager": _STAFF_COLUMNS,
    "raw_staff_role": """
        role_id bigint, role_name string, created_date timestamp_ntz, created_by string
    """,
    "raw_location": "location_id bigint, office_name string, country string, city string",
    "raw_status": "status_id bigint, description string",
    "raw_priority": "priority_id bigint, description string",
}

# The extracts required for a complete batch, mapped to their key columns.
RAW_KEYS = {
    "raw_state_history": "history_id",
    "raw_work_item": "work_item_id",
    "raw_employee": "staff_id",
    "raw_manager": "staff_id",
    "raw_staff_role": "role_id",
    "raw_location": "location_id",
    "raw_status": "status_id",
    "raw_priority": "priority_id",
}
RAW_TABLES = tuple(RAW_KEYS)

SCHEMAS = {
    **{
        name: f"{columns}, {BATCH_COLUMN} timestamp_ntz"
        for name, columns in _RAW_COLUMNS.items()
    },
    "system_table_map": "system_name string, raw_table string",
    "schema_events": "event_id bigint, event_xml string",
    "src_person": "person_id bigint, first_name string, last_name string",
    "src_employment": "person_id bigint, job_title string, hire_date date",
    "part": "p_partkey bigint, p_name string, p_brand string",
    "supplier": "s_suppkey bigint, s_name string",
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz
    """,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}
