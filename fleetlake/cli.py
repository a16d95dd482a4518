"""The command line: one command for each job that a scheduler or an operator starts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.functions.times import as_utc
from fleetlake.ingest.backfill import load_export
from fleetlake.ingest.export_files import load_export_files
from fleetlake.ingest.redrive import redrive
from fleetlake.ingest.stream import start_ingest
from fleetlake.models.jobs import DAILY_MODELS
from fleetlake.plans.compaction import compact_raw_zone
from fleetlake.plans.dashboard import panel_totals, refresh_dashboard
from fleetlake.plans.device_merge import replay_daily_merges
from fleetlake.plans.hourly import run_hourly, count_table_rows
from fleetlake.plans.incremental import IncrementalFacts
from fleetlake.plans.verify import MAX_COUNT_GAP, verify_load
from fleetlake.quality.operations import consumer_health, reject_rates
from fleetlake.quality.rules import build_rule_report, build_standard_rules
from fleetlake.session import build_session
from fleetlake.sources.extract import read_parquet_stream
from fleetlake.sources.files import join_path
from fleetlake.sources.lake import CuratedZone, Lake, StagingZone
from fleetlake.sources.raw_zone import RawZone
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming import (
    bursts,
    devices,
    escalation,
    sessions,
    silence,
    staging,
    windows,
)
from fleetlake.streaming.order import await_or_fail_on_late_rows, check_file_order

ZONES = {"raw": RawZone, "staging": StagingZone, "curated": CuratedZone}

QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "metrics",
    "quality",
    "streaming",
    "models",
)

LIVE_JOBS = {
    "clean-events": (staging.start_staging_upsert, schemas.RAW_EVENTS, "staging"),
    "hourly-counts": (windows.start_hourly_counts, schemas.RAW_EVENTS, "curated"),
    "error-rates": (windows.start_sliding_error_rates, schemas.RAW_EVENTS, "curated"),
    "error-bursts": (bursts.start_burst_alerts, schemas.RAW_EVENTS, "curated"),
    "error-sessions": (sessions.start_error_sessions, schemas.RAW_EVENTS, "curated"),
    "escalations": (escalation.start_escalations, schemas.RAW_EVENTS, "curated"),
    "silent-devices": (silence.start_silence_alerts, schemas.RAW_EVENTS, "curated"),
    "reject-alarm": (windows.start_reject_alarm, schemas.STREAM_RECORDS, "curated"),
    "device-state": (devices.start_device_state, schemas.STREAM_RECORDS, "curated"),
}
ORDER_INDEPENDENT_JOBS = ("clean-events", "reject-alarm", "device-state")

MONITOR_REPORTS = {"rejects": reject_rates, "health": consumer_health}


class Commands:
    """Each public method is a command. What it returns is shown as the command's report."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.as_of = options.as_of or datetime.now(UTC)

    def ingest(self) -> None:
        """Consume stream records into the raw zone."""
        raw = self._zone("raw")
        records = self._stream(schemas.STREAM_RECORDS)
        attempts = self.options.attempts or None
        start_ingest(
            records, raw, self.options.every, attempts=attempts
        ).awaitTermination()

    def backfill(self) -> DataFrame:
        """Load a history export into the raw zone."""
        if self.options.format == "jsonl":
            return load_export_files(self._zone("raw"), self.options.source)
        lines = self._read(self.options.source, schemas.BACKFILL_RECORDS)
        return load_export(
            self._zone("raw"), lines, self.options.name or self.options.source
        )

    def redrive(self) -> DataFrame:
        """Ingest again the batches that ended in the dead-letter queue."""
        raw = self._zone("raw")
        path = self.options.notices
        notices = (
            self._read(path, schemas.DEAD_LETTERS) if path else raw.dead_letters.read()
        )
        records = self._read(self.options.records, schemas.STREAM_RECORDS)
        return redrive(raw, notices, records, self.as_of)

    def register(self) -> None:
        """Make all of the raw zone's folders and columns known to the catalog."""
        self._zone("raw").register_events(only_new=False)

    def compact(self) -> DataFrame:
        """Rewrite the raw hours that have small files or misfiled rows."""
        return compact_raw_zone(self._zone("raw"))

    def hourly(self) -> DataFrame:
        """Rebuild staging and the star from the raw zone, audit the run and verify it."""
        lake = Lake(*map(self._zone, ZONES))
        run_hourly(
            lake,
            self.as_of,
            retries=self.options.retries,
            threshold=self.options.threshold,
        )
        return count_table_rows(lake)

    def verify(self) -> None:
        """Fail unless the event facts hold about as many rows as staging."""
        print(
            verify_load(
                self._zone("staging"), self._zone("curated"), self.options.threshold
            )
        )

    def increment(self) -> None:
        """Upsert the newly landed raw rows into the incremental facts."""
        facts = IncrementalFacts(self._zone("curated"))
        raw = self._zone("raw").read_events(written_since=facts.loaded_before())
        facts.load(raw, self.options.landed_before, self.as_of)

    def merge(self) -> None:
        """Drop the replaced rows of the incremental facts, and gather their scattered dates."""
        for day in IncrementalFacts(self._zone("curated")).merge_pieces(
            self.options.min_pieces
        ):
            print(day)

    def monitor(self) -> DataFrame:
        """Show the reject alarm or the consumer's health, from the points that ingest stored."""
        report = MONITOR_REPORTS[self.options.report](
            self._zone("raw").monitor_points.read()
        )
        return report.orderBy("window_start", ascending=False)

    def replay(self) -> None:
        """Catch the device dimension up with missed daily merges."""
        table = self._zone("curated").dim_devices
        events = self._zone("staging").events_clean.read()
        replay_daily_merges(table, events, self.as_of, self.options.days)

    def dashboard(self) -> DataFrame:
        """Refresh the dashboard's panels from the curated tables."""
        path = self.options.monitor_points
        points = self._read(path, schemas.MONITOR_POINTS) if path else None
        return panel_totals(
            refresh_dashboard(self._zone("curated"), self.as_of, points)
        )

    def quality(self) -> DataFrame:
        """Check the standard rules on the raw zone and store the report."""
        report = build_rule_report(
            self._zone("raw").read_events(), build_standard_rules(self.as_of)
        )
        return self._zone("curated").dq_rule_report.replace(report)

    def live(self) -> None:
        """Keep a live table or its alerts current."""
        start, schema, zone = LIVE_JOBS[self.options.job]
        if (
            self.options.files_per_read
            and self.options.job not in ORDER_INDEPENDENT_JOBS
        ):
            check_file_order(self.spark, self.options.source)
        await_or_fail_on_late_rows(
            start(self._stream(schema), self._zone(zone), self.options.every)
        )

    def train(self) -> DataFrame:
        """Train a model on the staged events, and store its results under its name."""
        name = self.options.model
        curated = self._zone("curated")
        events = self._zone("staging").events_clean.read()
        return Table(curated, name).replace(
            DAILY_MODELS[name](curated, events, self.as_of)
        )

    def superseded(self) -> None:
        """List the folders of old table versions, for the storage's own rules to expire."""
        for name in ZONES:
            for folder in self._zone(name).superseded(self.options.keep):
                print(folder)

    def query(self) -> DataFrame | None:
        """Run one query on an extract."""
        query = discover_queries()[self.options.name]
        timed = self.options.as_of and "as_of" in inspect.signature(query).parameters
        result = query(
            self.spark, self.options.extract, **({"as_of": self.as_of} if timed else {})
        )
        return (
            result.write.parquet(self.options.output) if self.options.output else result
        )

    def _zone(self, name: str) -> Zone:
        """A zone lies where it is told to, else under the root, else where its database does."""
        database = getattr(self.options, f"{name}_database")
        location = getattr(self.options, f"{name}_location")
        if not location and self.options.root:
            location = join_path(self.options.root, name)
        if not location and self.spark.catalog.databaseExists(database):
            location = self.spark.catalog.getDatabase(database).locationUri
        if not location:
            raise SystemExit(
                f"The {name} zone has no location: give --root or --{name}-location"
            )
        return ZONES[name](self.spark, database, location)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _stream(self, schema: StructType) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.options.source, schema, self.options.files_per_read
        )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions that run on an extract, from the ``queries`` module of every package."""
    modules = [
        import_module(f"fleetlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        about = {"help": command.__doc__, "description": command.__doc__}
        added = commands.add_parser(
            command.__name__, parents=[_build_lake_parser(), *parents], **about
        )
        added.set_defaults(run=command)
        return added.add_argument

    option = add(Commands.ingest, _build_stream_parser())
    about = "deliveries before a batch is left to the dead letters; 0 stops instead (default: 3)"
    option("--attempts", type=int, default=3, help=about)
    option = add(Commands.backfill)
    option(
        "--source",
        required=True,
        help="Parquet table of lines, or folder of hourly files",
    )
    option(
        "--format",
        choices=("parquet", "jsonl"),
        default="parquet",
        help="(default: parquet)",
    )
    option("--name", help="tells a Parquet export from others (default: its path)")
    option = add(Commands.redrive)
    option(
        "--notices",
        help="Parquet table of dead-letter notices (default: those of ingest)",
    )
    option(
        "--records",
        required=True,
        help="Parquet table of the records still in the stream",
    )
    add(Commands.register)
    add(Commands.compact)
    option = add(Commands.hourly, _build_quality_gate_parser())
    option(
        "--retries",
        type=int,
        default=1,
        help="attempts after a failed one (default: 1)",
    )
    add(Commands.verify, _build_quality_gate_parser())
    option = add(Commands.increment)
    option(
        "--landed-before",
        type=_time,
        required=True,
        help="all earlier rows have been stored",
    )
    option = add(Commands.merge)
    option(
        "--min-pieces",
        type=int,
        default=24,
        help="of a date to gather it (default: 24)",
    )
    add(Commands.monitor)("report", choices=MONITOR_REPORTS)
    option = add(Commands.replay)
    option("--days", type=int, required=True, help="merges to run, the last at --as-of")
    option = add(Commands.dashboard)
    option("--monitor-points", help="Parquet table of the consumer's measurements")
    add(Commands.quality)
    add(Commands.live, _build_stream_parser())("job", choices=LIVE_JOBS)
    add(Commands.train)("model", choices=DAILY_MODELS)
    add(Commands.superseded)(
        "--keep", type=int, default=2, help="versions to keep (default: 2)"
    )
    option = add(Commands.query)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    option("--extract", required=True, help="folder with one Parquet table per source")
    option(
        "--output",
        help="new folder for the whole result (default: show its first rows)",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"fleetlake {options.command}"
    )
    report = options.run(Commands(spark, options))
    if report is not None:
        report.show(options.show, truncate=False)


def _build_lake_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    option = parser.add_argument_group("options of every command").add_argument
    option("--root", help="folder that holds the three zones")
    for zone in ZONES:
        option(f"--{zone}-database", default=zone, metavar="NAME")
        option(f"--{zone}-location", metavar="FOLDER")
    option(
        "--as-of",
        type=_time,
        help="ISO time to treat as now; UTC unless it has an offset",
    )
    option(
        "--show", type=int, default=50, help="rows of the report to show (default: 50)"
    )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    option = parser.add_argument
    option("--source", required=True, help="folder in which new Parquet files appear")
    option(
        "--every",
        type=_seconds,
        help="seconds between reads (default: catch up, then stop)",
    )
    option(
        "--files-per-read",
        type=int,
        help="most files in one read (default: all new ones)",
    )
    return parser


def _build_quality_gate_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    about = "greatest gap between staging and facts, as a share (default: %(default)s)"
    parser.add_argument("--threshold", type=float, default=MAX_COUNT_GAP, help=about)
    return parser


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
