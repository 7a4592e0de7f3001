"""Test the CLI commands end to end, from an empty directory to reports."""

import pytest

from faretrail import catalog, cli
from faretrail.sources.buckets import BucketedHistory
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES, STATIONS
from faretrail.sources.tables import read_table
from faretrail.sources.versions import read_latest_version
from faretrail.streaming.deliveries import DeliveredOffers
from faretrail.streaming.fares import LatestFares, LeadTimeSummary
from tests.building import tuples


@pytest.fixture
def run(spark):
    def run_command(name, *args, **options):
        flags = [
            part
            for flag, value in options.items()
            for part in (f"--{flag.replace('_', '-')}", str(value))
        ]
        return cli.main([name, *args, *flags], spark)

    return run_command


@pytest.mark.parametrize(
    "name", ["sync-stations", "build-routes", "ingest-pages", "price-report"]
)
def test_job_requires_store_path(run, name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(name)
    assert exc_info.value.code != 0
    assert "--store" in capsys.readouterr().err


def test_queries_are_listed_with_descriptions(run, capsys):
    assert run("queries") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


def test_fatal_errors_return_nonzero_exit_code(run, store, tmp_path, caplog):
    assert run("price-report", store=store.root, output=tmp_path / "report") == 1
    assert "No store at" in caplog.text
    assert run("ingest-pages", store=store.root, pages=tmp_path / "nothing") == 1


def test_builds_network_from_json_lines(spark, run, store, tmp_path):
    files = {
        "requests": '{"seq":1,"search_term":"A"}\n{"seq":2,"search_term":"B"}',
        "lookups": "\n".join(
            f'{{"lookup_id":{n},"search_term":"{name}","locations":[{{"id":"0{n}","name":"{name}","kind":"stop"}}]}}'
            for n, name in enumerate("AB")
        ),
        "rules": '{"rule_no":1,"origin_name":"A","excluded_names":[]}',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert (
        run(
            "build-network",
            store=store.root,
            format="json",
            **{name: tmp_path / name for name in files},
        )
        == 0
    )
    assert tuples(store.read(STATIONS)) == [("00", "A"), ("01", "B")]
    assert tuples(store.read(ROUTES)) == [(1, "00", "01")]

    plan_path = tmp_path / "plan"
    for args, expected_count in [((), 24), (("--debug",), 1)]:
        assert (
            run(
                "plan-searches",
                *args,
                store=store.root,
                output=plan_path,
                run_start="2026-06-04T05:00+02:00",
            )
            == 0
        )
        assert read_latest_version(spark, str(plan_path)).count() == expected_count


def test_daily_run_and_archiving_on_new_store(spark, run, store, odd_folder, tmp_path):
    tables = {
        "requests": "station_requests",
        "lookups": "location_lookups",
        "rules": "route_rules",
        "pages": "journey_pages",
    }
    input_paths = {
        flag: f"{odd_folder}/{name}.parquet" for flag, name in tables.items()
    }
    assert (
        run("run-day", store=store.root, output=tmp_path / "report", **input_paths) == 0
    )
    assert not read_latest_version(spark, f"{tmp_path}/report/audit").isEmpty()
    assert not store.read(OFFERS).isEmpty()

    assert (
        run(
            "archive-journeys",
            store=store.root,
            archive=tmp_path / "past",
            before="2100-01-01T00:00Z",
        )
        == 0
    )
    assert store.read(OFFERS).isEmpty() and store.read(JOURNEYS).isEmpty()


def test_raw_files_are_streamed_audited_and_bucketed(
    spark, run, store, odd_rows, tmp_path, capsys
):
    ingest_options = {
        "store": store.root,
        "landing": tmp_path / "raw",
        "progress": tmp_path / "progress",
        "format": "json",
    }
    assert run("ingest-landed", **ingest_options) == 1
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/pages.jsonl").write_text(
        "\n".join(line["line_text"] for line in odd_rows["page_lines"])
    )
    assert run("ingest-landed", **ingest_options) == 0

    assert (
        run(
            "stream",
            "deliveries",
            landing=f"{store.root}/offers.parquet",
            output=tmp_path,
        )
        == 0
    )
    assert (
        run("audit-store", "--by-day", store=store.root, output=tmp_path / "audit") == 0
    )
    assert run("bucket-history", store=store.root, buckets=2) == 0
    assert run("list-obsolete", store=store.root) == 0 and capsys.readouterr().out == ""
    delivered_count = (
        DeliveredOffers(spark, str(tmp_path))
        .read()
        .selectExpr("sum(offer_count)")
        .first()[0]
    )
    assert (
        delivered_count
        == BucketedHistory(store).read(OFFERS).count()
        == store.read(OFFERS).count()
    )
    assert set(
        tuples(read_latest_version(spark, f"{tmp_path}/audit"), "violation")
    ) == {("unknown_route_id",)}
