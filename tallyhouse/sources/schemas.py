"""The declared schema of every source table.

In the scheduler's tables, dates (``yyyyMMdd``), times (``HHmmss``) and durations (``H...Hmmss``)
are packed into integers; :mod:`tallyhouse.functions.packed` decodes them.
"""

from pyspark.sql.types import StructType

SCHEDULER_TABLES = {
    "job_history": """
        instance_id bigint, server_name string, job_id string, step_id int, run_status int,
        run_date int, run_time int, run_duration int, message string, collected_at timestamp_ntz
    """,
    "agent_jobs": """
        job_id string, server_name string, job_name string, category_id bigint, enabled int,
        owner_sid string, owner_name string,
        targets array<struct<
            target_server string, last_run_date int, last_run_time int, last_run_duration int,
            last_run_outcome int, last_outcome_message string>>
    """,
    "job_categories": """
        category_id bigint, category_name string, category_class int, category_type int
    """,
    "job_steps": """
        step_uid string, job_id string, step_id int, step_name string, subsystem string,
        command string, database_name string, database_user_name string, last_run_outcome int,
        last_run_duration int, last_run_date int, last_run_time int, retry_attempts int,
        retry_interval int, os_run_priority int, output_file_name string
    """,
    "agent_schedules": """
        schedule_id bigint, server_name string, schedule_name string, enabled int, freq_type int,
        freq_interval int, freq_relative_interval int, freq_recurrence_factor int,
        freq_subday_type int, freq_subday_interval int, active_start_time int, active_end_time int,
        attached_jobs array<struct<job_id string, next_run_date int, next_run_time int>>
    """,
    "agent_alerts": """
        alert_id bigint, server_name string, alert_name string, event_source string,
        event_category_id int, event_id int, message_id int, category_id bigint, job_id string,
        severity int, enabled int, delay_between_responses int, last_occurrence_date int,
        last_occurrence_time int, last_response_date int, last_response_time int,
        count_reset_date int, count_reset_time int, occurrence_count int,
        notification_message string, include_event_description int, database_name string,
        event_description_keyword string, has_notification int, flags int,
        performance_condition string
    """,
}

CATALOG_TABLES = {
    "catalog_objects": """
        object_id bigint, server_name string, database_name string, schema_name string,
        object_name string, type_desc string, create_date timestamp_ntz, modify_date timestamp_ntz,
        is_system boolean,
        partition_list array<struct<index_id int, partition_number int, row_count bigint>>,
        index_list array<struct<index_id int, index_type int>>,
        property_list array<struct<
            minor_id int, property_name string, class_desc string, property_value string>>
    """,
    "catalog_columns": """
        object_id bigint, column_id int, column_name string, type_name string,
        user_type_name string, max_length int, num_precision int, num_scale int,
        is_nullable boolean, is_identity boolean, is_computed boolean, is_ansi_padded boolean,
        default_name string, default_text string
    """,
    "fk_columns": """
        constraint_id bigint, constraint_name string, key_position int,
        referencing_object_id bigint, referencing_column_id int,
        referenced_object_id bigint, referenced_column_id int
    """,
}

HISTORY_TABLES = {
    "catalog_snapshots": """
        object_id bigint, snapshot_at timestamp_ntz, server_name string, database_name string,
        schema_name string, object_name string, type_desc string, create_date timestamp_ntz,
        modify_date timestamp_ntz, is_system boolean,
        partition_list array<struct<index_id int, partition_number int, row_count bigint>>,
        index_list array<struct<index_id int, index_type int>>
    """,
}

REGISTER_TABLES = {
    "report_registry": """
        report_id bigint, report_name string, report_type string, server_name string,
        database_name string, uses array<struct<table_name string, used_for string>>
    """,
}

WAREHOUSE_TABLES = {
    "order_facts": """
        line_id bigint, order_id bigint, order_date date, due_date date, ship_date date,
        ordered_at timestamp_ntz, utc_offset_minutes int, customer_key bigint, item_key bigint,
        item_group string, territory string, channel string, quantity int, amount decimal(18,2),
        loaded_at timestamp_ntz
    """,
    "account_balances": """
        account_id bigint, balance_date date, revision int, ledger string, balance decimal(18,2),
        loaded_at timestamp_ntz
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz
    """,
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double
    """,
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

TABLES = (
    SCHEDULER_TABLES
    | CATALOG_TABLES
    | HISTORY_TABLES
    | REGISTER_TABLES
    | WAREHOUSE_TABLES
)


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    if table not in TABLES:
        raise ValueError(
            f"unknown table {table!r}; known tables are {', '.join(TABLES)}"
        )
    return StructType.fromDDL(TABLES[table])
