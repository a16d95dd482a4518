"""Fleet data sources for dashboard panels, backed by the star schema or by cleaned raw events."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from fleetlake.functions.events import event_count_aggs_since
from fleetlake.functions.times import filter_since
from fleetlake.sources.lake import CuratedZone
from fleetlake.warehouse.dimensions import TRACKED_COLUMNS, get_latest_device_states
from fleetlake.warehouse.staging import clean_events


class Fleet(ABC):
    """A source of events and errors that identifies devices by the column named in ``device_key``.

    Panels aggregate by that key before looking up devices, so only small results are joined.
    """

    device_key: str

    @abstractmethod
    def events(self, start: datetime) -> DataFrame:
        """Return events since ``start``, with at least the device key, timestamp and event type."""

    @abstractmethod
    def errors(self, start: datetime, *extra_cols: str) -> DataFrame:
        """Return errors since ``start``, with the device key, event ID, timestamp and ``extra_cols``."""

    @abstractmethod
    def current_devices(self, start: datetime) -> DataFrame:
        """Return every current device with its attributes and its event totals since ``start``."""

    @abstractmethod
    def with_device_id(self, df: DataFrame) -> DataFrame:
        """Add ``device_id`` to a DataFrame that has the device key."""

    def per_device(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.groupBy(self.device_key).agg(*aggregates)


@dataclass(frozen=True)
class StarFleet(Fleet):
    """A fleet backed by the curated star schema. Reads only the date partitions a panel needs."""

    event_facts: DataFrame
    error_facts: DataFrame
    devices: DataFrame
    device_key = "device_sk"

    @classmethod
    def stored_in(cls, curated: CuratedZone) -> "StarFleet":
        return cls(
            curated.fct_events.read(),
            curated.fct_errors.read(),
            curated.dim_devices.read(),
        )

    def events(self, start: datetime) -> DataFrame:
        return filter_since(self.event_facts, start)

    def errors(self, start: datetime, *extra_cols: str) -> DataFrame:
        return filter_since(self.error_facts, start).select(
            "event_id", "event_ts", "device_sk", *extra_cols
        )

    def current_devices(self, start: datetime) -> DataFrame:
        totals = self.per_device(self.events(start), *event_count_aggs_since(start))
        current = self.devices.filter("is_current").select(
            "device_sk", "device_id", *TRACKED_COLUMNS
        )
        return current.join(totals, "device_sk", "left").fillna(
            0, ["total_events", "error_count"]
        )

    def with_device_id(self, df: DataFrame) -> DataFrame:
        return df.join(self.devices.select("device_sk", "device_id"), "device_sk")


@dataclass(frozen=True)
class RawFleet(Fleet):
    """A fleet backed by raw events cleaned on read, to run one panel without building a star schema."""

    raw: DataFrame
    as_of: datetime
    device_key = "device_id"

    def events(self, start: datetime) -> DataFrame:
        return clean_events(
            self.raw, self.as_of, "device_id", "event_type", since=start
        )

    def errors(self, start: datetime, *extra_cols: str) -> DataFrame:
        return clean_events(
            self.raw,
            self.as_of,
            "device_id",
            *extra_cols,
            since=start,
            event_types=["error"]
        )

    def current_devices(self, start: datetime) -> DataFrame:
        events = clean_events(
            self.raw, self.as_of, "device_id", "event_type", *TRACKED_COLUMNS
        )
        return get_latest_device_states(events, *event_count_aggs_since(start))

    def with_device_id(self, df: DataFrame) -> DataFrame:
        return df
