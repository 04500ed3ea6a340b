"""Tests for the command-line interface."""

from datetime import date

import pytest

from galleria import cli, read_shop
from galleria.jobs import JOBS
from tests.support import collect_sorted_tuples, utc, write_shop


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args):
        return cli.main(list(map(str, args))), "".join(capsys.readouterr())

    return run_command


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        assert "--source" in help_text or "--dump" in help_text


def test_options_are_parsed_to_job_parameter_types():
    def parse(job, options):
        return cli.build_parser().parse_args(
            [job, "--source", "shop", *options.split()]
        )

    migration_args = parse(
        "migrate_to_tenants", "--catalog-tenants 4 5 --no-move-customers"
    )
    assert migration_args.catalog_tenants == [4, 5]
    assert (migration_args.move_customers, migration_args.target) == (False, None)
    assert parse("stock_cover", "--as-of 2025-02-03").as_of == date(2025, 2, 3)
    assert parse("build_orders", "--keys 9").keys == 9
    assert parse("scope_stock", "--conf a=b=c --conf d=").conf == [
        ("a", "b=c"),
        ("d", ""),
    ]


def test_result_is_printed_and_saved(spark, run, tiny_shop, target):
    query = "SELECT last_name FROM shop_customers"
    options = ["--source", tiny_shop, "--tenant", 2, "--query", query, "--save", target]
    exit_code, output = run("tenant_sql", *options)
    assert exit_code == 0
    assert "No. 13" in output
    assert collect_sorted_tuples(spark.read.parquet(target)) == [("No. 13",)]


def test_reads_write_requests_from_custom_path(spark, run, tiny_shop, tmp_path, target):
    request = {
        "write_id": 1,
        "issued_at": utc(2026, 1, 1),
        "entity": "stock",
        "op": "delete",
    }
    request |= {"session_tenant_id": 2, "article_id": 200}
    writes_path = (
        write_shop(tmp_path / "inbox", writes=[request]) + "/shop_writes.parquet"
    )
    options = ["--source", tiny_shop, "--target", target, "--writes", writes_path]
    assert run("merge_stock_writes", *options)[0] == 0
    assert read_shop(spark, target).stock.count() == 4


def test_failed_check_and_invalid_input_have_distinct_exit_codes(
    run, tiny_shop, tmp_path
):
    options = ["--table", "shop_orders", "--where", "true", "--tenant", 1]
    exit_code, output = run("tenant_delete", "--source", tiny_shop, *options)
    assert exit_code == 1
    assert "refused_rows" in output
    assert run("tenant_delete", "--source", tmp_path, *options)[0] == 2


@pytest.mark.parametrize(
    "condition, code", [("inconsistent > 0", 1), ("undecided > 0", 0)]
)
def test_fail_where_condition_sets_exit_code(run, tiny_shop, condition, code):
    assert (
        run("consistency_audit", "--source", tiny_shop, "--fail-where", condition)[0]
        == code
    )
