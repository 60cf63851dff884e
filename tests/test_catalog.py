"""Tests for crawling, registering and cloning in the Spark catalog. All records and malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from lakeprep.catalog import crawl, extracts, nested, partitions, refresh
from lakeprep.catalog.boundaries import find_table_boundaries
from lakeprep.catalog.client import Catalog, MissingTableError, TableDefinition
from lakeprep.layout import RAW_DATABASE
from tests.support import (
    assert_same_rows,
    make_delivery_key,
    read_file_tree,
    make_lines_df,
    make_listing_df,
    make_manifest,
    set_mtime,
)

JOBS_TABLE = TableDefinition(
    "bus-events", "jobs", "bus/jobs/", partition_key="date", columns={"id": "bigint"}
)


def read_catalog_table(catalog, table, database=RAW_DATABASE):
    return catalog.spark.table(catalog.sql_name(database, table))


def get_catalog_state(catalog, database=RAW_DATABASE):
    """Return the table definitions and partitions visible to a new catalog client."""
    fresh_catalog = Catalog(catalog.lake, catalog.prefix)
    return [
        (table, fresh_catalog.partitions(table))
        for table in fresh_catalog.definitions(database)
    ]


def test_schema_merge_adds_new_columns_as_null_in_old_partitions(catalog, store):
    store(
        "lake",
        {
            "heap/lpw/users/datenum=01/a": [{"id": 1, "gone": "x"}],
            "heap/lpw/users/datenum=01/_MANIFEST": [{"no": 1}],
        },
    )
    crawl.crawl_application(catalog, "lpw")
    store(
        "lake",
        {
            "heap/lpw/users/datenum=01/a": [{"id": 1}],
            "heap/lpw/users/datenum=02/b": [{"id": "two", "new": True}],
        },
    )
    crawl.crawl_application(catalog, "lpw")

    assert catalog.get(RAW_DATABASE, "heap_lpw_users").columns == {
        "gone": "string",
        "id": "bigint",
        "new": "boolean",
    }
    assert_same_rows(
        read_catalog_table(catalog, "heap_lpw_users"),
        [(None, 1, None, "01"), (None, None, True, "02")],
    )
    state_before = get_catalog_state(catalog)
    crawl.crawl_application(catalog, "lpw")
    assert get_catalog_state(catalog) == state_before


def test_raw_crawl_replaces_schema_and_preserves_partitions(catalog, store, tmp_path):
    store(
        "lake",
        {
            "data-quality/datenum=01/a": [{"score": 1}, {"score": 1.5, "tags": ["x"]}],
            "aside/b": [{"score": 7}],
        },
    )
    columns = {"score": "bigint", "gone": "string"}
    table = TableDefinition(
        RAW_DATABASE,
        "data_quality",
        "data-quality/",
        partition_key="datenum",
        columns=columns,
    )
    catalog.create_table(table)
    catalog.add_partitions(table, {"00": "aside/"})
    files_before = read_file_tree(tmp_path / "lake")

    crawl.crawl_raw_folders(Catalog(catalog.lake, catalog.prefix))
    assert_same_rows(
        read_catalog_table(catalog, "data_quality"),
        [(1.0, None, "01"), (1.5, ["x"], "01"), (7.0, None, "00")],
    )
    state_before = get_catalog_state(catalog)
    crawl.crawl_raw_folders(catalog)
    assert get_catalog_state(catalog) == state_before and len(state_before) == 1
    assert read_file_tree(tmp_path / "lake") == files_before


def test_unpartitioned_table_reads_all_subfolders(catalog, store):
    store("lake", {"bus/jobs/date=1/a": [{"id": 1}], "bus/jobs/retry/a": [{"id": 2}]})
    catalog.create_table(replace(JOBS_TABLE, partition_key=None))
    assert_same_rows(read_catalog_table(catalog, "jobs", "bus-events"), [(1,), (2,)])


def test_register_days_is_idempotent_and_preserves_existing_locations(catalog, store):
    store(
        "lake",
        {
            "bus/jobs/date=2020-02-29/a": [{"id": 1}, "cut {"],
            "bus/jobs/date=2020-03-02/a": [{}],
            "moved/a": [{}, {}],
        },
    )
    catalog.create_table(JOBS_TABLE)
    catalog.add_partitions(JOBS_TABLE, {"2020-02-28": "moved/"})
    expected = [
        ("2020-02-28", "moved/", True, 2),
        ("2020-02-29", "bus/jobs/date=2020-02-29/", False, 1),
        ("2020-03-01", "bus/jobs/date=2020-03-01/", False, 0),
    ]
    assert_same_rows(
        partitions.register_days(catalog, "bus-events", "jobs", date(2020, 3, 2), 3),
        expected,
    )
    rerun_df = partitions.register_days(
        Catalog(catalog.lake, catalog.prefix), "bus-events", "jobs", date(2020, 3, 2), 3
    )
    assert_same_rows(
        rerun_df,
        [(value, location, True, count) for value, location, _, count in expected],
    )


def test_register_days_raises_for_missing_table(catalog):
    with pytest.raises(MissingTableError):
        partitions.register_days(catalog, "bus-events", "jobs", date(2020, 3, 2))


def test_partition_recovery_registers_folders_with_data_files_once(catalog, store):
    files = {
        "date=a:b/deep/f": [],
        "date=known/f": [{}],
        "date=receipt/_MANIFEST": [{}],
        "other=x/f": [{}],
        "f": [{}],
    }
    store("lake", {f"bus/jobs/{key}": lines for key, lines in files.items()})
    catalog.create_table(JOBS_TABLE)
    catalog.add_partitions(JOBS_TABLE, {"known": "bus/jobs/date=known/"})
    assert_same_rows(
        partitions.recover_database(catalog, "bus-events").select("partition_value"),
        [("a:b",)],
    )
    assert catalog.partition_values(JOBS_TABLE) == {"a:b", "known"}
    assert partitions.recover_database(catalog, "bus-events").isEmpty()


def test_daily_refresh_resumes_when_interrupted_after_copy(
    catalog, store, tmp_path, monkeypatch
):
    files = {
        "manifests/sync_1.json": [make_manifest(33, 6)],
        "sync_1/users/a": [{"id": 1}],
        "manifests/sync_2.json": [make_manifest(39, 9)],
        "sync_2/users/a": [{"id": 2}],
    }
    vendor = store("vendor", files)
    set_mtime(tmp_path / "vendor/manifests/sync_1.json", "2019-12-10")

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(refresh, "crawl_application_files", raise_interrupted)
        refresh.refresh_application(vendor, catalog, "lpw")
    counts = refresh.refresh_application(vendor, catalog, "lpw")
    assert_same_rows(counts, [(RAW_DATABASE, "heap_lpw_users", "20191209", 1, 0)])
    assert_same_rows(read_catalog_table(catalog, "heap_lpw_users"), [(1, "20191209")])


def test_daily_refresh_reads_and_describes_only_changed_partitions(
    catalog, store, monkeypatch
):
    store(
        "lake",
        {
            "heap/lpw/users/datenum=01/a": [{"id": 1}],
            "heap/lpw/users/datenum=02/a": [{"id": 2}],
        },
    )
    refresh.refresh_application(store("vendor"), catalog, "lpw")
    store("lake", {"heap/lpw/users/datenum=02/b": [{"new": 3}]})
    fresh_catalog = Catalog(store("lake"), catalog.prefix)
    keys_read = set()

    def spy_lines_of(listing, *args):
        keys_read.update(row.object_key for row in listing.collect())
        return catalog.lake.lines_of(listing, *args)

    monkeypatch.setattr(fresh_catalog.lake, "lines_of", spy_lines_of)
    counts = refresh.refresh_application(store("vendor"), fresh_catalog, "lpw")
    assert_same_rows(
        counts.select("partition_value", "record_count"), [("01", 1), ("02", 2)]
    )
    assert {key.split("/")[3] for key in keys_read} == {"datenum=02"} and [
        value for _, value in fresh_catalog._locations
    ] == ["02"]
    assert list(fresh_catalog.get(RAW_DATABASE, "heap_lpw_users").columns) == [
        "id",
        "new",
    ]


def test_register_days_counts_records_in_parquet_partitions(spark, catalog, tmp_path):
    for folder, n_rows in (("", 5), ("retry", 2)):
        spark.range(n_rows).write.parquet(
            str(tmp_path / "lake/bus/jobs/date=2020-03-01" / folder)
        )
    catalog.create_table(replace(JOBS_TABLE, serde_name="parquet"))
    counts = partitions.register_days(
        catalog, "bus-events", "jobs", date(2020, 3, 2), 2
    )
    assert_same_rows(
        counts.select("partition_value", "record_count"),
        [("2020-02-29", 0), ("2020-03-01", 7)],
    )


@pytest.mark.parametrize("stopped_at", ["ADD IF NOT EXISTS", "RENAME TO"])
def test_interrupted_replace_columns_preserves_partitions(
    spark, catalog, monkeypatch, stopped_at
):
    catalog.create_table(JOBS_TABLE)
    catalog.add_partitions(JOBS_TABLE, {"x": "aside/"})
    original_sql = spark.sql

    def run_sql_or_interrupt(statement):
        if stopped_at in statement:
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(spark, "sql", run_sql_or_interrupt)
        catalog.replace_columns(JOBS_TABLE, {"id": "double"})
    catalog.replace_columns(catalog.get("bus-events", "jobs"), {"id": "double"})
    expected = (
        replace(JOBS_TABLE, columns={"id": "double"}),
        [("bus-events", "jobs", "x", "aside/")],
    )
    assert get_catalog_state(catalog, "bus-events") == [expected]
    assert (
        len(
            spark.catalog.listTables(
                catalog.sql_name("bus-events", "jobs").partition(".")[0]
            )
        )
        == 1
    )


def test_infers_numeric_types_from_literal_syntax(catalog, store):
    digits = "1234567890" * 4
    store(
        "lake",
        {
            "fees/a": [
                f'{{"whole": {digits}, "fraction": 1000000000000000000.0, "{digits}": 1e2}}'
            ]
        },
    )
    inferred_types = crawl.crawl_raw_folders(catalog).select(
        "column_name", "found_type"
    )
    assert_same_rows(
        inferred_types,
        [("whole", "bigint"), ("fraction", "double"), (digits, "double")],
    )


def test_crawl_raises_when_dynamic_keys_exceed_max_fields(catalog, store, monkeypatch):
    monkeypatch.setattr(crawl, "MAX_FIELDS", 3)
    store("lake", {"fees/a": [{f"id{n}": n} for n in range(4)]})
    with pytest.raises(ValueError, match="more than 3 fields"):
        crawl.crawl_raw_folders(catalog)


def test_nested_fields_are_inferred_and_selectable_by_path(catalog, store):
    fees = [
        {
            "a": {"B": [{"c": 1}, None], "d.e": {}},
            "mixed": {"x": 1},
            "none": [],
            "deep": [[[[[[True]]]]]],
        },
        {"a": {"B": [{"c": 2.5}]}, "A": None, "mixed": [1]},
    ]
    store("lake", {"fees/datenum=01/f": fees})
    deliveries = store(
        "deliveries",
        {
            make_delivery_key(): [
                {"planOwnerId": "own", "accounts": {"A1": {"paySum": 2}}}
            ]
        },
    )
    assert_same_rows(
        nested.crawl_nested(catalog, deliveries, "lpw"),
        [
            ("fees", "a", "struct<b:array<struct<c:double>>,d.e:string>", 2),
            ("fees", "a.b", "array<struct<c:double>>", 2),
            ("fees", "a.b[]", "struct<c:double>", 2),
            ("fees", "a.b[].c", "double", 2),
            ("fees", "a.d.e", "string", 1),
            ("fees", "mixed", "string", 2),
            ("fees", "none", "array<string>", 1),
            ("fees", "none[]", "string", 0),
            *(
                (
                    "fees",
                    "deep" + "[]" * n,
                    "array<" * (6 - n) + "boolean" + ">" * (6 - n),
                    1,
                )
                for n in range(7)
            ),
            ("rni", "planownerid", "string", 1),
            ("rni", "accounts", "map<string,struct<paysum:bigint>>", 1),
            ("rni", "accounts.*", "struct<paysum:bigint>", 1),
            ("rni", "accounts.*.paysum", "bigint", 1),
        ],
    )
    assert_same_rows(
        read_catalog_table(catalog, "fees").selectExpr("a.b[0].c", "datenum"),
        [(1.0, "01"), (2.5, "01")],
    )
    profiles = read_catalog_table(catalog, "rni").selectExpr(
        "accounts['A1'].paysum", "planownerid", "plan_owner", "datenum"
    )
    assert_same_rows(profiles, [(2, "own", "alder", "20191209")])
    state_before = get_catalog_state(catalog)
    nested.crawl_nested(catalog, deliveries, "lpw")
    assert get_catalog_state(catalog) == state_before


def test_merges_extracts_with_different_headers_into_one_table(
    spark, catalog, store, tmp_path
):
    files = {
        "raw/01/rni/rni_user/a.csv": [
            "Id,pay,id",
            "1,2,x",
            "Id,pay,id",
            "short",
            '"3",,y',
        ],
        "raw/02/rni/rni_user/b.csv": ["note,pay,datenum", '"two\nlines",1e3,TRUE'],
    }
    store("lake", files)
    files_before = read_file_tree(tmp_path / "lake/raw")
    for _ in range(2):
        extracts.crawl_extracts(catalog)
        assert_same_rows(
            read_catalog_table(catalog, "rni_user").drop("source key"),
            [
                (1, None, 2.0, None, "01"),
                (3, None, None, None, "01"),
                (None, "two\nlines", 1000.0, True, "02"),
            ],
        )
    rejected = spark.read.parquet(
        str(tmp_path / "lake" / extracts.REJECTED_ROWS_FOLDER)
    )
    assert_same_rows(rejected, [("raw/01/rni/rni_user/a.csv", 4, "short")])
    assert read_file_tree(tmp_path / "lake/raw") == files_before


def test_distinguishes_tables_from_partitions_by_name_format_and_schema(spark):
    order = {"order": 1, "price": 2}
    visit = {"page": 1, "visitor": 2}
    files = {
        "shop/orders/date=2019-12-01/a.json": [order],
        "shop/orders/date=2019-12-02/retry/a.json": [{"drifted": 1}],
        "shop/visits/east/a.json": [visit],
        "shop/visits/west/a.json": [visit],
        "shop/visits/west/summary.csv": ["a,b"],
        "mixed/kind=order/a.json": [order],
        "mixed/kind=visit/a.json": [visit],
    }
    boundaries = find_table_boundaries(
        make_listing_df(spark, [*files, "marker/"]), make_lines_df(spark, files)
    )
    assert_same_rows(
        boundaries.filter("role != 'container'").select(
            "folder", "file_format", "role", "partition_key"
        ),
        [
            ("shop/orders/", "json", "table", None),
            ("shop/orders/date=2019-12-01/", "json", "partition", "date"),
            ("shop/orders/date=2019-12-02/", "json", "partition", "date"),
            ("shop/orders/date=2019-12-02/retry/", "json", "subfolder", None),
            ("shop/visits/", "json", "table", None),
            ("shop/visits/east/", "json", "partition", "partition_0"),
            ("shop/visits/west/", "json", "partition", "partition_0"),
            ("shop/visits/west/", "csv", "table", None),
            ("mixed/kind=order/", "json", "table", None),
            ("mixed/kind=visit/", "json", "table", None),
        ],
    )
