"""Small synthetic source tables that cover edge cases while respecting key constraints.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values often co-occur.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import TABLES, get_table_schema

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "",
    " padded ",
    "Zürich",
    "zürich",
    'a,"b"\\',
    "two\r\nlines",
    "null",
    "～",
    "😀",
]
MESSAGES = [
    *TEXTS,
    *(None, '"', '""', "\\N", "\r", "end\n", "\n\n", "#x", "\t", "a\0b", ","),
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
]
SERVERS = ["ALPHA\\OPS", "ALPHA\\OPS", "alpha\\ops", "", "Beta "]
DATABASES = ["Sales", "sales", ""]
JOB_IDS = [f"job-{n}" for n in range(10)] + ["", "JOB-1", "～", "😀"]
NAMES = [
    *("DimDay", "dimday", " DimDay", "FactShipments"),
    *("Cost]s", "Stage_", "a_b_c", "P&L", "", "Übel"),
]
PRICES = [
    None,
    math.nan,
    math.inf,
    1e17,
    -5.25,
    0.0,
    1.005,
    0.125,
    10.0,
    10.0,
    70.0,
    999.99,
]

BAD_DATES = [
    0,
    -20240101,
    240311,
    20230229,
    20241301,
    20240100,
    20240431,
    17521231,
    2_147_483_647,
]
BAD_TIMES = [-1, 60, 6000, 240000, 2_147_483_647]
TIMES = [0, 1, 65959, 70000, 152959, 153000, 235900, 235959, 23000, 23001, 23002]
DURATIONS = [0, 0, 1, 2, 29, 59, 99, 130, 9999, 13000]
ANY_DATE = [
    *BAD_DATES,
    17530101,
    99991231,
    20240229,
    20240310,
    20240310,
    20240319,
    20231105,
]
ANY_DURATION = [*DURATIONS, -1, 1000000, 2_147_483_647]
COMMANDS = [
    None,
    "",
    '/ISSERVER "\\"\\DB\\Fin\\Load.dtsx\\"" /SERVER etl01 /X',
    '/SQL "\\Fin\\Load" /SERVER "\\"etl01\\""',
    '/SQL "\\Load" /SERVER  late',
    '/SQL "Load\nTwo" /SERVER a\nb /SERVER c',
    '/SQL "" /SERVER ""',
    '/SQL "\\Fin\\Cut off',
    '/SQL "\\Fin\\\\"" /server x',
    ' /SQL "\\Indented" /SERVER é',
    'x\n/SQL "\\Second line"',
]

Rows = list[dict]


class _RandomDataGenerator(random.Random):
    def row(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def entries(self, **choices: list) -> list | None:
        """Generate a possibly empty array of structs; the array, elements and fields may be null."""
        if self.random() < 0.1:
            return None
        nullable_choices = {
            name: [*values, *values, None] for name, values in choices.items()
        }
        length = self.choice([0, 1, 2, 3, 6])
        return [
            self.row(**nullable_choices) if self.random() > 0.1 else None
            for _ in range(length)
        ]

    def days(self, start: date, end: date, count: int) -> list[date]:
        """Return the range's endpoints, its dates near month ends and ``count`` random dates."""
        all_days = [start + timedelta(days=n) for n in range((end - start).days + 1)]
        near_month_end = [day for day in all_days if day.day >= 28 or day.day == 1]
        return [start, end, *near_month_end, *self.sample(all_days, count)]


def _generate_scheduler_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    run_dates = [
        20240131,
        20240229,
        20240305,
        20240306,
        20240310,
        20240318,
        20240319,
        20240331,
    ]
    cutoffs = [datetime(2024, 2, 15), datetime(2024, 3, 15)]
    history = [
        rng.row(
            instance_id=[n - 5],
            server_name=SERVERS,
            job_id=[*JOB_IDS, "deleted", *["job-0"] * 8],
            step_id=[0, 0, 0, 0, 1, 1, 2, 10, -1],
            run_status=[1, 1, 1, 1, 1, 0, 2, 3, 4, 7],
            run_date=run_dates * 12 + BAD_DATES,
            run_time=TIMES * 6 + BAD_TIMES,
            run_duration=DURATIONS * 20 + [-1, -130, 240000, 490000],
            message=MESSAGES,
            collected_at=[
                cutoff + timedelta(microseconds=d)
                for cutoff in cutoffs
                for d in (-1, 0)
            ],
        )
        for n in range(1500)
    ]
    packed_datetime = {"date": ANY_DATE, "time": TIMES + BAD_TIMES}
    last_run = {f"last_run_{part}": values for part, values in packed_datetime.items()}
    last_run |= {"last_run_duration": ANY_DURATION, "last_run_outcome": [0, 1, 1, 3, 5]}
    category_names = [
        "REPL-Merge",
        "repl",
        " repl",
        "Report Server",
        "Report Server",
        "Other",
        "",
    ]
    return {
        "job_history": history + rng.choices(history, k=100) + [history[0]] * 50,
        "agent_jobs": [
            rng.row(
                job_id=[job_id],
                server_name=SERVERS,
                job_name=[*TEXTS, "ETL_a-b", "ETL-a_b", "_x", "ETL", "ETL"],
                category_id=list(range(9)),
                enabled=[0, 1, 2],
                owner_sid=["0x01"],
                owner_name=[None, "", "owner"],
                targets=[
                    rng.entries(
                        target_server=SERVERS, last_outcome_message=TEXTS, **last_run
                    )
                ],
            )
            for job_id in [*JOB_IDS, *(f"idle-{n}" for n in range(30))]
        ],
        "job_categories": [
            {"category_id": n, "category_name": name}
            | rng.row(category_class=[1, 1, 1, 2, 3, 9], category_type=[0, 1, 2, 3])
            for n, name in enumerate(category_names)
        ],
        "job_steps": [
            {"step_uid": f"{job_id}/{step}", "job_id": job_id, "step_id": step}
            | rng.row(step_name=TEXTS, command=COMMANDS)
            | rng.row(subsystem=["SSIS", "SSIS", "ssis", "TSQL"])
            | rng.row(
                database_name=[*DATABASES, None], retry_attempts=[0, 3], **last_run
            )
            | {"retry_interval": 1, "os_run_priority": 0}
            for job_id in [*JOB_IDS, "deleted", "gone"]
            for step in rng.sample([0, 1, 2, 9, 10], 4)
        ],
        "agent_schedules": [
            rng.row(
                schedule_id=[n],
                server_name=[*SERVERS, f"lone-{n}"],
                schedule_name=TEXTS,
                enabled=[0, 1, -1],
                freq_type=[1, 4, 8, 8, 16, 32, 32, 64, 128, 5],
                freq_interval=[0, 1, 2, 9, 10, 11, 42, 127, 128, 130, -1],
                freq_relative_interval=[0, 1, 2, 4, 8, 16, 3],
                freq_recurrence_factor=[0, 1, 1, 2, 3, 21, -1],
                freq_subday_type=[0, 1, 2, 4, 8],
                freq_subday_interval=[0, 1, 15],
                active_start_time=TIMES + BAD_TIMES,
                active_end_time=TIMES + BAD_TIMES,
                attached_jobs=[
                    rng.entries(
                        job_id=[*JOB_IDS[:8], "deleted"],
                        **{
                            f"next_run_{part}": values
                            for part, values in packed_datetime.items()
                        },
                    )
                ],
            )
            for n in range(300)
        ],
        "agent_alerts": [
            rng.row(
                alert_id=[n],
                server_name=SERVERS,
                alert_name=TEXTS,
                event_source=["engine"],
            )
            | rng.row(category_id=[0, 1, 2, 99], job_id=[*JOB_IDS, "deleted", "000"])
            | rng.row(enabled=[0, 1], occurrence_count=[0, 2_147_483_647])
            | rng.row(severity=[17], database_name=[None, ""])
            | {
                f"{prefix}_{part}": rng.choice(values)
                for prefix in ("last_occurrence", "last_response", "count_reset")
                for part, values in packed_datetime.items()
            }
            for n in range(60)
        ],
    }


def _generate_catalog_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    object_ids = list(range(-3, 117))
    database_keys = [
        (server, database) for server in SERVERS[1:4] for database in DATABASES[:2]
    ]
    objects = [
        dict(zip(("server_name", "database_name"), database_keys[position // 20]))
        | rng.row(
            object_id=[object_id],
            schema_name=["dbo", "x]y"],
            object_name=[*NAMES, *[f"t{position % 20}"] * 8],
            type_desc=[
                *["USER_TABLE"] * 9,
                "VIEW",
                "VIEW",
                "user_table",
                "SYSTEM_TABLE",
            ],
            create_date=[datetime(2024, 3, 10, 2, 30), datetime(1800, 1, 1)],
            modify_date=[datetime(2023, 11, 5, 1, 30, 0, 123456)],
            is_system=[False, False, False, True],
            partition_list=[
                rng.entries(index_id=[0, 1, 2, 5], row_count=[0, 7, 2**40])
            ],
            index_list=[rng.entries(index_type=[0, 1, 2])],
            property_list=[
                rng.entries(
                    minor_id=[0, 0, 1, 2],
                    property_name=[
                        "MS_Description",
                        "MS_Description",
                        "ms_description",
                    ],
                    class_desc=["OBJECT_OR_COLUMN", "OBJECT_OR_COLUMN", "INDEX"],
                    property_value=TEXTS[:3],
                )
            ],
        )
        for position, object_id in enumerate(object_ids)
    ]
    types = [
        "nvarchar",
        "nchar",
        "varchar",
        "varbinary",
        "decimal",
        "date",
        "NVARCHAR",
        "",
        None,
    ]
    columns = [
        {
            "object_id": object_id,
            "column_id": column_id,
            "num_precision": 18,
            "num_scale": 2,
        }
        | rng.row(column_name=NAMES, type_name=types, max_length=[-1, -3, 0, 1, 101])
        | rng.row(
            is_nullable=[True, False, None],
            is_identity=[False],
            is_computed=[True, False],
        )
        | rng.row(is_ansi_padded=[True], default_name=[None, "DF"])
        | rng.row(default_text=[None, "", "(", "()", "((0))", "('😀\n')"])
        for object_id in [*object_ids, 999]
        for column_id in rng.sample([1, 2, 3, 10], rng.choice([0, 1, 3, 4, 4]))
    ]
    foreign_keys = []
    for constraint in range(170):
        child = rng.randrange(len(object_ids))
        first_in_database = child // 20 * 20
        # In the first two databases, foreign keys may reference any object, which creates cycles.
        max_parent = first_in_database + 19 if child < 40 else child
        parent = (
            rng.randint(first_in_database, max_parent)
            if constraint % 17
            else rng.randrange(120)
        )
        for position in rng.sample([1, 2, 10], rng.choice([1, 1, 2, 3])):
            foreign_keys.append(
                {"constraint_id": constraint, "key_position": position}
                | rng.row(constraint_name=[f"FK_{constraint}", "FK"])
                | rng.row(referencing_object_id=[*[object_ids[child]] * 12, 999, 0])
                | rng.row(referenced_object_id=[*[object_ids[parent]] * 12, 998])
                | rng.row(
                    referencing_column_id=[1, 2, 3], referenced_column_id=[1, 2, 3, 7]
                )
            )
    table_names = [*NAMES, *(f"T{n}" for n in range(20))]
    reports = [
        rng.row(report_id=[n], report_name=TEXTS, report_type=[None, "", "Workbook"])
        | rng.row(
            server_name=[*SERVERS[:4], None], database_name=[*DATABASES[:2] * 3, None]
        )
        | {"uses": rng.entries(table_name=table_names, used_for=["lookup", ""])}
        for n in range(120)
    ]
    return {
        "catalog_objects": objects,
        "catalog_columns": columns,
        "fk_columns": foreign_keys,
        "report_registry": reports,
    }


def _generate_snapshot_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    days = [(2023, 2, 28), (2023, 3, 30), (2023, 11, 30), (2024, 1, 29), (2024, 1, 31)]
    days += [(2024, 2, 10), (2024, 2, 29), (2024, 3, 10), (2024, 3, 30)]
    timestamps = [datetime(*day, hour, 30) for day in days for hour in (2, 23)]
    rows = [
        {
            "object_id": 10 * server_index + n,
            "snapshot_at": timestamp,
            "server_name": server,
            "database_name": "",
        }
        | rng.row(
            schema_name=["dbo", "dbo", "x].[y"], object_name=[*NAMES[:2], "y].[DimDay"]
        )
        | rng.row(
            type_desc=[*["USER_TABLE"] * 8, "VIEW"], is_system=[*[False] * 8, True]
        )
        | {"partition_list": rng.entries(index_id=[0, 1, 2], row_count=[0, 7, 2**40])}
        | {"index_list": rng.entries(index_id=[1], index_type=[1])}
        for server_index, server in enumerate(SERVERS[1:])
        for timestamp in rng.sample(timestamps, [1, 4, 14, 18][server_index])
        for n in rng.sample(range(8), 6)
    ]
    return {"catalog_snapshots": rows + rows[::9]}


def _generate_warehouse_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    days = rng.days(date(2019, 11, 17), date(2022, 3, 30), 120)
    timestamps = [datetime.combine(day, datetime.max.time()) for day in days]
    amounts = [
        None,
        *map(Decimal, ["0", "-10", "10", "10", "20", "70", "0.01", "-300.5"]),
    ]
    near_dst_transition = [
        datetime(2021, 3, 14, 6),
        datetime(2021, 11, 8, 5, 59, 59, 999999),
    ]
    order_lines = [
        rng.row(
            line_id=[n],
            order_id=list(range(150)),
            order_date=days,
            due_date=[*days, *[None] * 30, date(2023, 1, 31)],
            ship_date=[*days, *[None] * 30, date(2019, 6, 1)],
            ordered_at=[None, *near_dst_transition, *timestamps[:4]],
            utc_offset_minutes=[None, 0, 0, -360, -300, 765],
            customer_key=[None, None, *range(25)],
            item_key=[*range(12), 100 + n],
            item_group=[None, "", "Lanterns", "Ropes", "ropes"],
            territory=[None, "", "North", "North", "North", "north "],
            channel=["web", "web", "Web", ""],
            quantity=[0, 1, -1, 2_147_483_647],
            amount=[*amounts, Decimal("400")],
            loaded_at=timestamps,
        )
        for n in range(1500)
    ]
    null_overrides = {
        "territory": "Void",
        "channel": "void",
        "amount": None,
        "customer_key": None,
    }
    balance_days = rng.days(date(2022, 11, 20), date(2024, 2, 28), 5)
    balances = [
        {"account_id": account, "balance_date": day, "revision": revision}
        | rng.row(ledger=[None, "", "Cash", "Cash"], balance=amounts)
        | rng.row(
            loaded_at=[datetime(2023, 1, 1), datetime(2023, 4, 1), datetime(2024, 1, 1)]
        )
        for account in range(4)
        for day in dict.fromkeys(balance_days)
        for revision in rng.sample([-1, 0, 1, 2], rng.choice([0, 1, 1, 3]))
    ]
    return {
        "order_facts": [
            *order_lines,
            order_lines[0] | null_overrides | {"line_id": -1, "item_key": -1},
        ],
        "account_balances": balances + rng.choices(balances, k=40),
        "orders": [
            rng.row(o_orderkey=[n], o_custkey=[None, *range(14)], o_totalprice=PRICES)
            | rng.row(o_orderdate=[*timestamps, *[None] * 20])
            for n in range(600)
        ],
        "lineitem": [
            rng.row(l_orderkey=list(range(300, 650)), l_partkey=[None, *range(32)])
            | rng.row(l_suppkey=[None, 1, 2], l_extendedprice=PRICES)
            | rng.row(
                l_returnflag=[None, "R", "r", "N"], l_shipdate=[None, *timestamps[:3]]
            )
            for _ in range(700)
        ],
        "customer": [
            rng.row(
                c_custkey=[n],
                c_nationkey=[None, 0, 1, 2, 9],
                c_mktsegment=[None, "", "AUTO"],
            )
            for n in range(12)
        ],
        "part": [
            rng.row(
                p_partkey=[n],
                p_retailprice=[None, float("nan"), 909.99, 910.0, 910.0, 950.0],
            )
            | rng.row(p_name=[None, *TEXTS], p_brand=[None, "B"], p_type=["T", "t"])
            for n in range(30)
        ],
        "nation": [
            {"n_nationkey": n, "n_name": name, "n_regionkey": n}
            for n, name in enumerate("AAB")
        ],
        "region": [
            {"r_regionkey": 0, "r_name": "East"},
            {"r_regionkey": 1, "r_name": None},
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> str:
    """Write all source tables to ``output_dir``; missing tables are empty, missing fields null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(get_table_schema(name))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_scheduler_tables(rng)
        | _generate_catalog_tables(rng)
        | _generate_warehouse_tables(rng)
        | _generate_snapshot_tables(rng)
    )
