"""Test null handling, tie-breaking and aggregation in the model layers on small datasets."""

from decimal import Decimal

from farehouse.fraud.charges import fraud_detection_insights
from farehouse.models import publish
from farehouse.models.catalog import mart_catalog, register_views
from farehouse.models.registry import STAR_SCHEMA, Tables, get_stored_table
from farehouse.models.staging import stage
from farehouse.reports.revenue import top_drivers_by_revenue
from farehouse.sources.raw import STATUS_EVENTS
from tests.support.compare import rows, run_reference_sql
from tests.support.tables import NOON, at, driver, payment, rider, trip


def test_staging_keeps_earliest_row_per_valid_id(spark, source):
    source_dir = source(
        trips_raw=[
            trip(None),
            trip(-1),
            trip(0, vehicle_id="created later", created_at=at(seconds=1)),
            trip(0, vehicle_id="created first"),
            trip(1, vehicle_id="has a time"),
            trip(1, vehicle_id="has no time", created_at=None),
            trip(2, vehicle_id="loaded later", load_seq=9, updated_at=at(days=1)),
            *[trip(2, vehicle_id=" Loaded first ", load_seq=8)] * 2,
        ]
    )
    assert rows(Tables(spark, source_dir)["stg_trips"], "trip_id", "vehicle_id") == [
        (0, "created first"),
        (1, "has no time"),
        (2, " Loaded first "),
    ]


def test_staging_casts_loosely_typed_input(spark):
    raw_df = spark.createDataFrame(
        [(2.5, "7", "online", str(NOON), 1)],
        "event_id DOUBLE, driver_id STRING, status STRING, event_timestamp STRING, load_seq LONG",
    )
    assert rows(stage(raw_df, STATUS_EVENTS)) == [(3, 7, "online", NOON)]


def test_derives_revenue_and_flags_from_payments(spark, source):
    failed = {"payment_status": "failed"}
    source_dir = source(
        trips_raw=[*map(trip, range(1, 8)), trip(8, status="cancelled")],
        payments_raw=[
            payment(20, 2, **failed),
            payment(30, 3, **failed),
            payment(31, 3),
            payment(40, 4),
            payment(41, 4),
            payment(50, 5, fee=None),
            payment(60, 6, payment_status=None),
            *[payment(70, 7)] * 2,
            payment(80, 8, **failed),
            payment(90, None),
        ],
    )
    measures = [
        "net_revenue",
        "duplicate_payment_flag",
        "failed_payment_on_completed_trip",
    ]
    assert rows(Tables(spark, source_dir)["facts_trips"], "trip_id", *measures) == [
        (1, None, None, "N"),
        (2, 0, "N", "Y"),
        (3, 19, "Y", "N"),
        (4, 38, "Y", "N"),
        (5, None, "N", "N"),
        (6, 0, "N", "Y"),
        (7, 19, "N", "N"),
        (8, 0, "N", "N"),
    ]
    assert rows(fraud_detection_insights(spark, source_dir), "trip_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
    ]


def test_flags_use_strict_thresholds_and_are_never_null(spark, source):
    source_dir = source(
        trips_raw=[
            trip(1, surge_multiplier=10, is_corporate=True),
            trip(2, surge_multiplier=10.01),
            trip(3, surge_multiplier=None, is_corporate=None, pickup_at=None),
        ]
    )
    columns = ["extreme_surge_flag", "corporate_trip_flag", "trip_duration_minutes"]
    assert rows(Tables(spark, source_dir)["int_trips"], "trip_id", *columns) == [
        (1, "N", "Y", 20),
        (2, "Y", "N", 20),
        (3, "N", "N", None),
    ]


def test_lifetime_metrics_count_each_completed_trip_once(spark, source):
    source_dir = source(
        drivers_raw=[driver(1), driver(2)],
        riders_raw=[rider(1), rider(2), rider(3)],
        trips_raw=[
            trip(1, actual_fare=10),
            trip(2, actual_fare=5, city_id=2),
            trip(3, actual_fare=5),
            trip(4, actual_fare=None, rider_id=3, city_id=None),
            trip(5, status="cancelled", driver_id=2, rider_id=2),
        ],
        payments_raw=[payment(1, 1), payment(2, 1), payment(3, 5)],
    )
    driver_metrics = [
        "driver_lifetime_trips",
        "avg_trip_value",
        "gross_revenue",
        "net_revenue",
    ]
    assert rows(
        Tables(spark, source_dir)["dim_drivers"],
        "driver_id",
        *driver_metrics,
        "last_trip_at"
    ) == [
        (1, 4, Decimal("6.666666667"), 20, 38, NOON),
        (2, 0, 0, 0, 0, None),
    ]
    rider_metrics = [
        "rider_total_trips",
        "rider_lifetime_value",
        "count_cities_visited",
    ]
    assert rows(
        Tables(spark, source_dir)["dim_riders"], "rider_id", *rider_metrics
    ) == [
        (1, 3, 20, 2),
        (2, 0, 0, None),
        (3, 1, 0, 0),
    ]


def test_top_drivers_break_ties_by_id_and_sort_nulls_last(spark, source):
    source_dir = source(
        drivers_raw=[driver(driver_id) for driver_id in range(1, 6)],
        trips_raw=[
            trip(driver_id, driver_id=driver_id) for driver_id in (1, 2, 3, 4, 9)
        ],
        payments_raw=[
            payment(2, 2, fee=25),
            payment(3, 3),
            payment(4, 4),
            payment(9, 9, amount=99),
        ],
    )
    ranking_df = top_drivers_by_revenue(spark, source_dir).select(
        "driver_id", "total_driver_revenue"
    )
    assert ranking_df.collect() == [(3, 19), (4, 19), (2, -5), (1, None)]


def test_publishing_dimension_writes_metadata_and_intermediate_table(
    spark, messy, warehouse
):
    published_rows = rows(publish.dim_drivers(spark, messy, warehouse))
    mart = warehouse.table("marts", "dim_drivers")
    assert mart.notes["owner"] == "driver_ops_team"
    assert mart.notes["tags"] == ["operations", "finance"]
    assert (
        rows(warehouse.table("intermediate", "int_driver_metrics").read())
        == published_rows
    )
    parquet_df = spark.read.parquet(*mart.paths)
    assert rows(parquet_df) == published_rows
    assert all(field.metadata["comment"] for field in parquet_df.schema)


def test_catalog_matches_stored_tables(spark, messy, warehouse):
    catalog_df = mart_catalog(spark, messy, warehouse)
    expected = [
        (name, position, column, table.num_rows, table[column].null_count)
        for name in STAR_SCHEMA
        for table in [run_reference_sql(messy, name)]
        for position, column in enumerate(table.column_names, start=1)
    ]
    actual = rows(
        catalog_df, "table_name", "column_no", "column_name", "row_count", "null_count"
    )
    assert actual == sorted(expected)
    assert set(rows(catalog_df, "table_name", "owner", "tags")) == {
        ("facts_trips", "analytics_team", "finance,fraud,operations"),
        ("dim_drivers", "driver_ops_team", "finance,operations"),
        ("dim_riders", "marketing_team", "finance,operations"),
        ("dim_cities", "analytics_team", "operations"),
    }
    assert all(description for (description,) in rows(catalog_df, "description"))
    assert all(get_stored_table(warehouse, name).exists for name in STAR_SCHEMA)


def test_registered_views_have_metadata_and_are_pinned_to_a_snapshot(
    spark, source, warehouse
):
    publish.facts_trips(spark, source(trips_raw=[trip(1)]), warehouse)
    register_views(warehouse)
    properties = dict(spark.sql("SHOW TBLPROPERTIES marts.facts_trips").collect())
    assert properties["farehouse.owner"] == "analytics_team"
    assert properties["farehouse.tags"] == "finance,fraud,operations"
    assert all(
        column.description for column in spark.catalog.listColumns("marts.facts_trips")
    )

    publish.facts_trips(spark, source(trips_raw=[trip(2)]), warehouse)
    assert rows(spark.table("marts.facts_trips"), "trip_id") == [(1,)]
    register_views(warehouse)
    assert rows(spark.table("marts.facts_trips"), "trip_id") == [(1,), (2,)]
