from datetime import date

from cupel.cli import build_parser, main
from cupel.jobs import JOBS
from cupel.sources.http import http_get, recorded
from tests.support import make_event, make_order_line, rows, write_inputs


def test_help_lists_every_job():
    help_words = build_parser().format_help().split()
    assert all(name in help_words for name in JOBS)


def test_http_transport_requires_live_flag():
    assert (
        build_parser().parse_args(["fetch_api_endpoints", "in"]).transport is recorded
    )
    assert (
        build_parser().parse_args(["fetch_api_endpoints", "in", "--live"]).transport
        is http_get
    )


def test_report_reads_refreshed_warehouse(spark, tmp_path, root, capsys):
    order_lines = [
        make_order_line("o1", date="2026-06-11 10:00:00"),
        make_order_line("o2", amount=7),
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        customer_events=[make_event("c1", "06-01")],
        orders_raw=order_lines,
    )
    main(
        [
            "refresh_warehouse",
            input_dir,
            "--root",
            root,
            "--as-of",
            "2026-07-02T02:00+02:00",
        ]
    )
    assert "2026-07-02 00:00:00" in capsys.readouterr().out

    main(
        [
            "sales_by_day",
            root,
            "--start",
            "2026-06-12",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (date(2026, 6, 12), 7.0)
    ]
