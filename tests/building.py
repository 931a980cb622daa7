"""Builders for small test input tables. All data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidtally.hours import to_utc_hour
from bidtally.sources.schemas import INPUT_TABLES, InputTable

ATTRIBUTES = {
    "placement_domain_key": "pd-1",
    "country_code": "US",
    "user_agent_device_category": "tablet",
    "user_agent_browser": "Lumen",
}


def at(time: str) -> datetime:
    """Parse a time like ``02:30`` on 2024-04-01, or a date and time like ``03-31 23:00`` in 2024."""
    return datetime.fromisoformat(
        f"2024-{time}" if " " in time else f"2024-04-01 {time}"
    )


def write_tables(folder: Path, tables: Mapping[InputTable, Sequence[dict]]) -> str:
    """Append one Parquet file to each given table and create any missing tables empty. Omitted columns are null."""
    for table in INPUT_TABLES.values():
        path = folder / f"{table.name}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(tables.get(table, [])),
                to_arrow_schema(StructType.fromDDL(table.schema)),
            )
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def impression_request(request: str | None, time: datetime, **values) -> dict:
    return {
        "adserver_request_id": request,
        "impression_request_timestamp": time,
        "impression_request_hour": to_utc_hour(time),
        "impression_request_day": time.date(),
        "etl_batch_tag": to_utc_hour(time).isoformat(),
        **ATTRIBUTES,
        **values,
    }


def bid_request(
    request: str | None,
    time: datetime,
    deals: Sequence[str] = (),
    formats: str = "",
    **values,
) -> dict:
    """Build a bid request to buyer ``s1``. ``formats`` lists the offered ad formats, e.g. ``"native video"``."""
    return {
        "adserver_request_id": request,
        "bid_request_timestamp": time,
        "bid_request_hour": to_utc_hour(time),
        "bid_request_day": time.date(),
        "etl_batch_tag": to_utc_hour(time).isoformat(),
        "endpoint_source_id": "s1",
        "imp_pmp_json": json.dumps({"deals": [{"id": deal} for deal in deals]}),
        **{
            f"has_{name}_bid_request": name in formats
            for name in ("native", "video", "banner")
        },
        **values,
    }


def fact_row(time: datetime, deal: str = "d1", **values) -> dict:
    """Build a bid or beacon fact row for buyer ``s1``. USD amounts may be passed as strings."""
    amounts = {
        name: Decimal(value)
        for name, value in values.items()
        if name.endswith("_usd") and value is not None
    }
    return {
        "event_hour": to_utc_hour(time),
        "event_day": time.date(),
        "etl_batch_tag": to_utc_hour(time).isoformat(),
        "source_id": "s1",
        "deal_id": deal,
        "seat_id": "seat-1",
        **ATTRIBUTES,
        **values,
        **amounts,
    }


def response(
    request: str | None, time: datetime, prices: Sequence[str] = (), **values
) -> dict:
    return {
        "adserver_request_id": request,
        "event_timestamp": time,
        "etl_batch_tag": to_utc_hour(time).isoformat(),
        "source_id": "s1",
        "seat_id": "seat-1",
        "bids": [
            {"bid_id": f"b{index}", "price_cpm_usd": Decimal(price)}
            for index, price in enumerate(prices)
        ],
        **values,
    }


def beacon(kind: str | None, request: str | None, time: datetime, **values) -> dict:
    return {
        "event_type": kind,
        "event_hour": to_utc_hour(time),
        "event_timestamp": time,
        "adserver_request_id": request,
        "source_id": "s1",
        **values,
    }


def adserver_event(
    kind: str | None,
    request: str | None,
    time: datetime,
    payload_timestamp: str | None = None,
    **data,
) -> dict:
    """Build an ad-server event that arrives at ``time``. ``payload_timestamp`` defaults to the same time."""
    payload = {
        "timestamp": payload_timestamp or time.isoformat(),
        "data": {"adserverRequestId": request, **data},
    }
    return {
        "event_type": kind,
        "event_hour": to_utc_hour(time),
        "event_timestamp": time,
        "src": json.dumps(payload),
    }


def experiment_event(
    request: str | None,
    time: datetime,
    payload_timestamp: str | None = None,
    **groups: str | None,
) -> dict:
    """Build an experiment assignment event. Each extra keyword argument maps an experiment label to a group."""
    experiments = [{"label": label, "group": group} for label, group in groups.items()]
    return adserver_event(
        "experimental-group", request, time, payload_timestamp, experiments=experiments
    )
