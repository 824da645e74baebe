"""Join environment and traffic data directly from unpacked records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnotnull, lit, struct

from kerbside.functions.times import parse_time
from kerbside.model import (
    BOX_HALF_WIDTH,
    CAR_VEHICLE_TYPE,
    ENVIRONMENT,
    MEASURES,
    TRAFFIC,
    Period,
)
from kerbside.operators.aggregation import (
    pivot_wide,
    compute_site_file_means,
    aggregate_site_flows,
)
from kerbside.operators.checks import (
    build_check_report,
    summarize_time_coverage,
    require_checks_passed,
    build_time_coverage_checks,
)
from kerbside.operators.cleaning import get_valid_readings_with_nan, get_valid_readings
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import (
    vehicle_count_expr,
    compute_file_order_increments,
)
from kerbside.operators.grid import TimeGrid, densify, join_on_time
from kerbside.operators.series import FILE_ORDER, OrderedSeries
from kerbside.operators.sites import SiteBoxes, with_listed_flag
from kerbside.operators.skew import SkewAwareLookup
from kerbside.plans.weekly.runs import week_partition_path
from kerbside.plans.weekly.traffic import traffic_hourly_dense
from kerbside.session import run_concurrently
from kerbside.sources.tables import read_tables, publish_table
from kerbside.workspace import materialize


@dataclass(frozen=True)
class Archive:
    """Unpacked environment and traffic records, with the site reference tables they map to.

    Readings are matched to sites by location only, and invalid records are skipped instead of
    failing the run. Counter increments are computed in file order over all records, regardless of
    the requested period.
    """

    readings: DataFrame
    samples: DataFrame
    sites: DataFrame
    site_crossings: DataFrame
    half_width: float = BOX_HALF_WIDTH
    vehicle_type: str = CAR_VEHICLE_TYPE

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Archive:
        """Load the archive tables from `data_dir`."""
        table_names = ("env_readings", "traffic_samples", "sites", "site_crossings")
        return cls(*read_tables(spark, data_dir, *table_names))

    def publish(
        self, period: Period, output_dir: str, measures: Sequence[str] = MEASURES
    ) -> DataFrame:
        """Write one row per site and time slot, overwriting any existing output for the period.

        Records with unparseable timestamps are written to a separate quarantine table.
        """

        def write_table(df: DataFrame, table_name: str) -> DataFrame:
            return publish_table(
                df,
                f"{output_dir}/archive",
                week_partition_path(table_name, period.first_day),
            )

        def validate_and_write() -> DataFrame:
            joined_df = materialize(self.dense(period, measures))
            coverage_df = summarize_time_coverage(
                joined_df, ["site_id"], owners=self.sites.select("site_id")
            )
            report_df = build_check_report(
                coverage_df,
                ["site_id"],
                build_time_coverage_checks(TimeGrid.of(period)),
            )
            require_checks_passed(report_df, "the joined table")
            return write_table(joined_df, "joined")

        joined_df, _ = run_concurrently(
            self.sites.sparkSession,
            validate_and_write,
            lambda: write_table(self.untimed(), "quarantine"),
        )
        return joined_df

    def dense(self, period: Period, measures: Sequence[str] = MEASURES) -> DataFrame:
        """Return measures, car count and speed for every site and time slot in the period."""
        environment_df = self._means(period, measures)
        return join_on_time(
            environment_df, self.traffic_hours(period), ["site_id"], "right"
        )

    def environment_hours(
        self, period: Period, measures: Sequence[str] = MEASURES
    ) -> DataFrame:
        """Return the measures for every site and time slot in the period."""
        return densify(
            self._means(period, measures),
            self.sites.select("site_id"),
            TimeGrid.of(period),
        )

    def traffic_hours(self, period: Period) -> DataFrame:
        """Return car count and speed for every site and time slot in the period."""
        return traffic_hourly_dense(
            self._flows(period.step), self.sites.select("site_id"), TimeGrid.of(period)
        )

    def sparse(self, step: timedelta, measures: Sequence[str]) -> DataFrame:
        """Return measures and `cars` for time slots where a site has a valid reading or a traffic sample.

        `cars` is null if the site's crossings reported no samples, and 0 if they counted no cars.
        """
        file_means_df = compute_site_file_means(
            get_valid_readings_with_nan(self.readings, measures), self._boxes(), step
        )
        environment_df = pivot_wide(
            file_means_df.where(col("readings") > 0), ["site_id"], measures
        )
        traffic_df = self._flows(step).select(
            "site_id", "datetime", col("vehicles").alias("cars")
        )
        joined_df = join_on_time(environment_df, traffic_df, ["site_id"], "full")
        return joined_df.withColumnRenamed("datetime", "slot_start")

    def with_recent_traffic(self, measure: str, lookback: timedelta) -> DataFrame:
        """Enrich each reading with its site's car count over `lookback` and the latest sample time.

        A union and a running sum replace a range join and an as-of join. Each sample emits a
        positive delta at its timestamp and a negative one `lookback` later, so the running sum at
        a reading equals its `recent_cars`. Readings are never joined to samples.
        """
        event_time = col("event_time")
        increments_df = self._increments(with_speed=False)
        car_counts_df = increments_df.groupBy(
            "location_name", event_time.alias("sample_time")
        ).agg(F.sum(vehicle_count_expr()).alias("cars"))
        sample_time = col("sample_time")
        cars = col("cars")
        deltas = array(
            struct(sample_time.alias("event_time"), cars.alias("change")),
            struct(
                (sample_time + lit(lookback)).alias("event_time"),
                (-cars).alias("change"),
            ),
        )
        crossing_lookup = SkewAwareLookup(
            self._crossings().distinct(), ["location_name"]
        )
        traffic_df = crossing_lookup.join(car_counts_df).select(
            "site_id", sample_time, inline(deltas)
        )
        readings = self._boxes().assign(get_valid_readings(self.readings, [measure]))
        readings = readings.select(
            "site_id", *FILE_ORDER, event_time, col("reading").alias(measure)
        )

        # Delta rows have null file columns, so they sort before readings with the same timestamp.
        events_df = materialize(union_by_name([readings, traffic_df]))
        running_totals = OrderedSeries.ordered_by(
            events_df, ["site_id"], ["event_time", *FILE_ORDER]
        ).with_running(
            recent_cars=(F.sum, coalesce("change", lit(0))),
            last_sample_time=(F.max, sample_time),
        )
        enriched_df = running_totals.to_table().where(isnotnull("pos"))
        return enriched_df.select(*readings.columns, "recent_cars", "last_sample_time")

    def untimed(self) -> DataFrame:
        """Return the `kind`, file, position and `ts_text` of each record with an unparseable timestamp."""
        is_unparseable = parse_time(col("ts_text")).isNull()
        return union_by_name(
            records.where(is_unparseable).select(
                lit(kind).alias("kind"), *FILE_ORDER, "ts_text"
            )
            for kind, records in {
                ENVIRONMENT: self.readings,
                TRAFFIC: self.samples,
            }.items()
        )

    def _means(self, period: Period, measures: Sequence[str]) -> DataFrame:
        in_period = TimeGrid.of(period).contains(col("event_time"))
        readings = get_valid_readings_with_nan(self.readings, measures).where(in_period)
        return pivot_wide(
            compute_site_file_means(readings, self._boxes(), period.step),
            ["site_id"],
            measures,
        )

    def _boxes(self) -> SiteBoxes:
        return SiteBoxes(self.sites, self.half_width)

    def _crossings(self) -> DataFrame:
        return self.site_crossings.join(self.sites, "site_id", "left_semi")

    def _increments(self, with_speed: bool = True) -> DataFrame:
        listed_samples = with_listed_flag(self.samples, self.site_crossings).where(
            "listed"
        )
        return compute_file_order_increments(
            listed_samples, self.vehicle_type, with_speed
        )

    def _flows(self, step: timedelta) -> DataFrame:
        return aggregate_site_flows(self._increments(), self._crossings(), step=step)
