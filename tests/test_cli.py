from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cli import build_parser, main
from tallyhouse.plans.directory import PLANS
from tallyhouse.sources.tables import read_table
from tests.comparing import collect_sorted_rows


def test_help_lists_every_plan():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in [*PLANS, "stream", "pull"])


def test_exposes_kwargs_as_options_and_rejects_existing_output(spark, tmp_path, tiny):
    output_path = str(tmp_path / "calendar")
    command = [
        "calendar_dimension",
        tiny,
        "--today",
        "2020-05-04",
        "--output",
        output_path,
    ]
    main(command, spark)
    today_df = spark.read.parquet(output_path).filter("is_today")
    assert collect_sorted_rows(today_df, "calendar_date") == [(date(2020, 5, 4),)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command, spark)


def test_parses_list_options_and_prints_result(spark, capsys, tiny):
    main(["calendar_local_names", tiny, "--cultures", "it-IT", "es-ES"], spark)
    assert "agosto" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path, tiny):
    order_lines_df = read_table(spark, tiny, "order_facts")
    order_lines_df.write.parquet(f"{tmp_path}/inbox")
    main(["stream", "RevenueToDate", f"{tmp_path}/inbox", f"{tmp_path}/target"], spark)
    result_df = spark.read.parquet(f"{tmp_path}/target/revenue_to_date")
    assert result_df.groupBy().sum("line_count").first()[0] == order_lines_df.count()
