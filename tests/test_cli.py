from __future__ import annotations

import json

import pytest
from tests.shop import make_envelope, product, sent_order
from tillroll.cli import main
from tillroll.streaming.orders import read_order_versions


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def urls(tmp_path):
    """Return the path to a URL list with one fake endpoint backed by a local file."""
    (tmp_path / "service.json").write_text(
        make_envelope(sent_order(products=[product(101), product(101)]))
    )
    (tmp_path / "urls.txt").write_text(f"{(tmp_path / 'service.json').as_uri()}\n\n")
    return tmp_path / "urls.txt"


def test_fetch_reports_unreachable_url_and_exits_if_all_fail(run, urls, tmp_path):
    unreachable_url = (tmp_path / "missing.json").as_uri()
    urls.write_text(urls.read_text() + unreachable_url)
    assert unreachable_url in run(
        "fetch", "--urls", urls, "--out", tmp_path / "some", "--pause", 0
    )
    urls.write_text(unreachable_url)
    with pytest.raises(SystemExit, match="no request succeeded"):
        run("fetch", "--urls", urls, "--out", tmp_path / "none", "--pause", 0)


def test_sql_exits_with_message_if_warehouse_was_never_loaded(run, tmp_path):
    with pytest.raises(SystemExit, match="shop has never been loaded"):
        run("sql", "--warehouse", tmp_path, "SELECT 1")


def test_queries_and_streams_run_by_name(spark, run, awkward_dir, tmp_path):
    assert "top_products: The 30 most ordered" in run("list")
    assert "Weekend" in run("query", "weekday_vs_weekend", "--data", awkward_dir)
    run("stream", "order-versions", "--data", awkward_dir, "--out", tmp_path)
    assert read_order_versions(spark, str(tmp_path)).count() > 0
