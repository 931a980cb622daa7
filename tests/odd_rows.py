"""Random low-cardinality tables, so that nulls, duplicates, ties and conflicting keys are frequent.

All rows are synthetic test data, and much of their JSON is intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from bidtally.hours import HOUR, to_utc_hour
from bidtally.sources import schemas
from bidtally.sources.schemas import InputTable
from tests import building
from tests.building import at

MISSING = object()

# Busy hours cluster around day boundaries, a European DST transition, and the hours used by default parameters.
BUSY_HOURS = [
    at(time)
    for time in (
        *(
            "03-28 01:00",
            "03-28 02:00",
            "03-29 23:00",
            "03-30 00:00",
            "03-30 02:00",
            "03-30 22:00",
        ),
        *(
            "03-31 01:00",
            "03-31 02:00",
            "03-31 03:00",
            "03-31 23:00",
            "00:00",
            "01:00",
            "02:00",
            "03:00",
        ),
        *("09:00", "10:00", "04-02 05:00", "04-02 06:00", "04-03 21:00", "04-03 22:00"),
    )
]
# Timestamps typically produced by faulty clocks and unset fields.
EXTREME_TIMESTAMPS = [datetime.min, datetime(1970, 1, 1), datetime.max]
FULL_DAY = [at("00:00") + offset * HOUR for offset in range(24)]

REQUEST_IDS = [
    None,
    "",
    "R1",
    "r1 ",
    *(f"r{number}" for number in range(25)),
    *["hot"] * 12,
]
BUYERS = ["s1", "s1", "s1", "s2", "S2", "sé", "sé"]
DEALS = ["d1", "d1", "d2", "D2", "7", "", "[no_deal_id]", 'd"3\\', "\U0001f600", "～"]
SEATS = [None, "seat-1", "seat-1", "seat-2", ""]
DOMAINS = ["pd-1", "pd-1", "pd-2", "pd-3", "pd-4"]
SAMPLED_UIDS = ["u3", "u12", "u24", "u37", "u42"]
UIDS = [*SAMPLED_UIDS, "", None, "000000000000", *(f"v{number}" for number in range(6))]
AMOUNTS = [None, "0", "0.00001", "1.5", "1.5", "3", "-1.5", "123456.78901"]
PRICES = [None, "0", "-1", "1.25", "1.25", "1.2499", "2", "99999999.9999"]
JSON_FIELD_VALUES = [
    MISSING,
    None,
    "",
    "  ",
    "\t",
    "a.example",
    "a.example",
    " b.example",
    7,
    True,
    {"x": 1},
    ["y"],
]


class EdgeCaseGenerator:
    """Seeded generator of edge-case tables. Near midnight, some fact rows have the adjacent day as their event_day."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[InputTable, list[dict]]:
        row_factories = {
            schemas.IMPRESSION_REQUESTS: (self.impression_request, 260),
            schemas.BID_REQUESTS: (self.bid_request, 300),
            schemas.RESPONSES: (self.response, 220),
            schemas.BID_FACT: (self.bid_fact, 260),
            schemas.BEACON_FACT: (self.beacon_fact, 260),
            schemas.ADSERVER_EVENTS: (self.adserver_event, 600),
            schemas.BEACONS: (self.beacon, 300),
            schemas.REQUEST_BODIES: (self.request_body, 90),
        }
        tables = {
            table: [factory() for _ in range(count)]
            for table, (factory, count) in row_factories.items()
        }
        tables[schemas.BEACONS] += [
            row | {"event_hour": self.pick(BUSY_HOURS), "source_bucket": ""}
            for row in tables[schemas.BEACONS][:30]
        ]
        tables[schemas.REPORT_LINES] = [
            self.report_line(line_id, revision)
            for line_id in range(40)
            for revision in self.some([3, 1, 2, -1])
        ]
        tables[schemas.DEAL_AUDIENCES] = [
            {
                "deal_id": self.pick([None, *DEALS]),
                "audience_id": self.pick([None, "a1", "a2", ""]),
            }
            for _ in range(16)
        ]
        tables[schemas.DIMENSION_MEMBERS] = [
            {"dimension_name": name, "member_key": key}
            for name, keys in (
                ("dsp", BUYERS),
                ("country", ["US", "DE", "s9"]),
                ("adomain", ["a.example"]),
            )
            for key in (*keys, None)
        ]
        with_duplicates = {
            table: rows + self.random.choices(rows, k=len(rows) // 6)
            for table, rows in tables.items()
        }
        publishers = {"pd-1": 1, "pd-2": 1, "pd-3": 2, "pd-4": None}
        domains = [
            {
                "placement_domain_key": key,
                "domain_name": key,
                "publisher_id": publishers[key],
            }
            for key in publishers
        ]
        return with_duplicates | {schemas.PLACEMENT_DOMAINS: domains}

    def rarely(self, rare_value, default, one_in: int = 10):
        return rare_value if self.random.randrange(one_in) == 0 else default

    def some(self, values: list) -> list:
        return self.random.sample(values, self.random.randint(1, len(values)))

    def several(self, factory) -> list:
        return [factory() for _ in range(self.pick([0, 1, 1, 2, 4]))]

    def time(self) -> datetime:
        offset_micros = self.pick([0, 0, 1, 1_800_000_500, 3_599_999_999])
        return self.pick(BUSY_HOURS + FULL_DAY) + timedelta(microseconds=offset_micros)

    def arrival(self, time: datetime) -> str:
        return (
            to_utc_hour(time)
            + self.rarely(self.pick([-1, 1, 2, 30]), 0, one_in=25) * HOUR
        ).isoformat()

    def object(self, **fields) -> dict:
        present_fields = [
            (key, value) for key, value in fields.items() if value is not MISSING
        ]
        return dict(self.random.sample(present_fields, len(present_fields)))

    def array(self, factory):
        elements = self.several(
            lambda: self.rarely(self.pick([None, 5]), factory(), one_in=12)
        )
        return self.rarely(
            self.pick([MISSING, None, "text", {"id": "d1", "label": "a"}]), elements
        )

    def text(self, value) -> str | None:
        payload = json.dumps(
            value,
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, None, 1]),
        )
        corrupted = [
            None,
            "",
            " ",
            payload[:-1],
            payload + "}",
            payload + payload,
            f"[{payload}]",
            "null",
            "12",
            "01",
            '"text"',
        ]
        return self.rarely(self.pick(corrupted), payload, one_in=8)

    def attributes(self) -> dict:
        return {
            "placement_domain_key": self.rarely(
                "[unknown_placement_domain]", self.pick(DOMAINS), one_in=60
            ),
            "country_code": self.rarely(
                self.pick(["us", "", "unknown_country"]),
                self.pick([None, "US", "DE"]),
                40,
            ),
            "user_agent_device_category": self.pick(
                [None, "tablet", "[unknown_user_agent_device_category]"]
            ),
            "user_agent_browser": self.pick(
                [None, "Lumen", "Lumen", "\U0001f600", "～"]
            ),
        }

    def impression_request(self) -> dict:
        time = self.time() - self.pick([0, 0, 0, 1]) * HOUR
        row = building.impression_request(
            self.pick([*REQUEST_IDS[:22], *REQUEST_IDS[-12:]]),
            time,
            **self.attributes(),
        )
        null_timestamps = {
            "impression_request_timestamp": None,
            "impression_request_hour": None,
        }
        return row | {
            "etl_batch_tag": self.arrival(time),
            "uid": self.pick(UIDS),
            "sync_uid": self.rarely(
                self.pick(["", "v1", *"abcdefghij"]), None, one_in=14
            ),
            **self.rarely(
                self.pick(
                    [
                        null_timestamps,
                        {"impression_request_day": None},
                        {"placement_domain_key": None},
                    ]
                ),
                {},
                4,
            ),
        }

    def bid_request(self) -> dict:
        def make_deal() -> dict:
            bid_floor = self.pick([MISSING, None, "1", 1, 1.25, 1.25001, 2e0, 3])
            return self.object(
                id=self.pick([MISSING, None, 7, *DEALS]), ID="d9", bidfloor=bid_floor
            )

        time = self.time()
        return building.bid_request(self.pick(REQUEST_IDS), time) | {
            "etl_batch_tag": self.arrival(time),
            "endpoint_source_id": self.rarely("s9", self.pick(BUYERS), one_in=100),
            "imp_pmp_json": self.text(
                self.object(deals=self.array(make_deal), private_auction=0)
            ),
            **{
                f"has_{name}_bid_request": self.pick([None, False, True])
                for name in ("native", "video", "banner")
            },
        }

    def response(self) -> dict:
        def make_bid() -> dict | None:
            price = self.pick(PRICES)
            advertiser = self.rarely(
                "z.example", self.pick([None, "a.example"]), one_in=100
            )
            values = {
                "deal_id": self.pick([None, *DEALS]),
                "price_cpm_usd": price and Decimal(price),
            }
            return self.rarely(self.pick([None, {}]), values | {"adomain": advertiser})

        time = self.time()
        return building.response(self.pick(REQUEST_IDS), time) | {
            "event_timestamp": self.rarely(
                self.pick([None, None, *EXTREME_TIMESTAMPS]), time
            ),
            "etl_batch_tag": self.arrival(time),
            "source_id": self.pick([None, *BUYERS]),
            "seat_id": self.pick(SEATS),
            "response_ms": self.pick([None, 0, 15, 2**31 - 1]),
            "bids": self.rarely(None, self.several(make_bid)),
        }

    def fact(self, **measures) -> dict:
        time = self.time()
        keys = {
            "source_id": self.pick(BUYERS),
            "seat_id": self.pick(SEATS),
            **self.attributes(),
        }
        row = building.fact_row(
            time, self.pick(DEALS), etl_batch_tag=self.arrival(time), **keys, **measures
        )
        return row | {
            "event_day": (
                time + self.rarely(self.pick([-1, 1]), 0, one_in=3) * HOUR
            ).date()
        }

    def count(self) -> int | None:
        return self.pick([None, 0, 1, 2, 10, -1, 2**33])

    def bid_fact(self) -> dict:
        advertiser = self.rarely("z.example", self.pick([None, "a.example"]), one_in=30)
        return self.fact(
            adomain=advertiser,
            bid_count=self.count(),
            bid_amount_usd=self.pick([*AMOUNTS, "1E-10"]),
        )

    def beacon_fact(self) -> dict:
        count_cols = (
            "impression_rendered_count",
            "server_impression_count",
            "click_count",
        )
        amount_cols = (
            "exchange_gross_revenue_usd",
            "publisher_earnings_usd",
            "fees_usd",
        )
        return self.fact(
            **{name: self.count() for name in count_cols},
            **{name: self.pick(AMOUNTS) for name in amount_cols},
        )

    def adserver_event(self) -> dict:
        def make_experiment() -> dict:
            group = self.pick(
                [MISSING, None, "control", "control", "g1", "G1", "\U0001f600", "～"]
            )
            return self.object(
                label=self.pick([MISSING, "a", "a", "a", "A", "b", 3]), group=group
            )

        def make_throttled_source() -> dict:
            return self.object(
                sourceId=self.pick([MISSING, *BUYERS]), reason=self.pick([None, "qps"])
            )

        time = self.time()
        timestamps = [
            time.isoformat(),
            f"{time.isoformat()}Z",
            (time - HOUR).isoformat(),
            (time + HOUR).isoformat(),
        ]
        edge_timestamps = [
            MISSING,
            None,
            "",
            "2024",
            1711929600,
            "2024-13-41T25:61:00",
            f"{time.isoformat()}+05:30",
        ]
        edge_timestamps.append(self.pick(EXTREME_TIMESTAMPS).isoformat())
        data = self.object(
            adserverRequestId=self.pick([MISSING, *REQUEST_IDS]),
            experiments=self.array(make_experiment),
            throttled=self.array(make_throttled_source),
            segments=self.array(
                lambda: self.pick(["a1", "a2", "", "\U0001f600", "～"])
            ),
            verdict=self.pick([MISSING, "fraud", "Fraud", "clean", "clean"]),
            sourceId=self.pick([MISSING, *BUYERS]),
            code=self.pick([None, "timeout", 500]),
        )
        event_types = [
            "fraud-lookup",
            "request-filter",
            "bid-error",
            "smart-throttling",
            "audience-segments",
        ]
        timestamp = self.rarely(
            self.pick(edge_timestamps), self.pick(timestamps), one_in=6
        )
        return {
            "event_type": self.rarely(
                self.pick([None, "", "Bid-Error", "a/b=c: é", "1"]),
                self.pick(event_types + ["experimental-group"] * 7),
            ),
            "event_hour": to_utc_hour(time),
            "event_timestamp": self.rarely(self.pick([None, self.time()]), time),
            "src": self.text(
                self.object(
                    timestamp=timestamp,
                    data=self.rarely(self.pick([MISSING, 1]), data, one_in=30),
                )
            ),
        }

    def beacon(self) -> dict:
        beacon_types = [
            None,
            "Served",
            "served",
            "rendered",
            "rendered",
            "visible",
            "video",
            "click",
            "share",
            "qr_scan",
        ]
        time, revenue = self.time(), self.pick(AMOUNTS)
        return building.beacon(
            self.pick(beacon_types), self.pick(REQUEST_IDS), time
        ) | {
            "event_timestamp": self.rarely(
                self.pick([None, None, *EXTREME_TIMESTAMPS]), time
            ),
            "source_bucket": self.rarely("archive", None),
            "source_id": self.pick([None, *BUYERS]),
            "deal_id": self.pick([None, *DEALS]),
            "duration_ms": self.pick([None, 14_999, 15_000]),
            "gross_revenue_usd": revenue and Decimal(revenue),
        }

    def request_body(self) -> dict:
        def make_section(*field_names: str, **extra_fields):
            return self.rarely(
                self.pick([MISSING, None, "text"]),
                self.object(
                    **{n: self.pick(JSON_FIELD_VALUES) for n in field_names},
                    **extra_fields,
                ),
            )

        time = self.time()
        body = self.object(
            id=self.pick([MISSING, *REQUEST_IDS]),
            site=make_section("domain", "page"),
            device=make_section("ua", "ip", geo=make_section("country")),
            user=make_section("id", "consent"),
            ext=self.pick(
                [
                    MISSING,
                    [[1, [-2.5e-7]], [], {"": None}],
                    {'a.b "1": 2,': {"[]": "\\"}, "é": {}},
                ]
            ),
        )
        return {
            "event_hour": to_utc_hour(time),
            "event_timestamp": self.rarely(None, time),
            "src": self.text(body),
        }

    def report_line(self, line_id: int, revision: int) -> dict:
        spends = [
            None,
            "",
            " ",
            "1",
            " -0.000005 ",
            "0.000004",
            "1.",
            ".5",
            "+1",
            "1e3",
            "1\n",
            "١",
            "1,204.50",
        ]
        edge_spends = [
            "99999999999.999994",
            "99999999999.999995",
            "0" * 45 + "1",
            "9" * 45,
        ]
        sent_times = [
            None,
            at("03-31 02:30"),
            at("03-31 23:59"),
            at("04-02 00:59"),
            at("04-02 01:00"),
            at("10-27 02:30"),
        ]
        return {
            "report_line_id": line_id,
            "revision": revision,
            "report_day": self.rarely(None, self.time().date()),
            "source_id": self.pick([None, *BUYERS]),
            "seat_id": self.pick(SEATS),
            "reported_impressions": self.count(),
            "reported_spend": self.pick(spends + edge_spends),
            "is_withdrawn": self.pick([None, False, False, True]),
            "sent_at_local": self.pick(sent_times),
            "time_zone": self.pick(
                [
                    None,
                    "local",
                    "+01:00",
                    "UTC",
                    "Europe/Berlin",
                    "Europe/Berlin",
                    "Asia/Kolkata",
                ]
            ),
        }
