"""Synthetic edge-case test data for every rule. Malformed rows are intentional."""

from datetime import date
from decimal import Decimal
from math import inf, nan

from meterlake.sources import schemas
from tests.samples import (
    csv_file,
    event,
    event_line,
    export,
    invoice,
    line,
    org,
    resource,
)

TRICKY_NAME = ' "Ñandú", \\ & Sons\r\n雲 '
# Valid timestamps whose UTC dates fall in the years 0 and 10000.
FIRST_TIME = "0001-01-01T00:00:00+01:00"
LAST_TIME = "9999-12-31T23:59:59-03:00"
TIMES = [
    "2025-08-10",
    " 2025-08-10 23:59:59.9999999 ",
    "2025-08-10T23:30:00-03:00",
    "2025-08-11T00:30:00.5+05:30",
    "2024-02-29T00:00:00Z",
    "1970-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    *(
        "2025-02-29",
        "2025-08-10T24:00:00",
        "2025-08-10T10:00",
        "2025-8-1",
        "2025",
        "2025-08-10Z",
        "2025-08-10\n",
    ),
    *(
        "2025-08-10t10:00:00z",
        "2025-08-10T10:00:60Z",
        "2025-08-10T10:00:00+0200",
        "0000-01-01",
        "now",
        "",
        None,
    ),
]
AMOUNTS = [
    "+.5",
    "7.",
    " -1.5E+2 ",
    "1e999",
    "1d",
    "0x10",
    "1_000",
    "٣",
    "Infinity",
    "\t3",
    "",
    None,
]
COSTS = [-0.01, -0.0100001, -0.0, 9000.0, nan, inf, -inf, None]

_retried_event = event("retried")
_CSV_DAY = date(2025, 9, 2)
_LAST_CSV_DAY = date(2025, 9, 3)

TABLES = {
    "usage_events": [
        *[event(f"time-{n}", timestamp) for n, timestamp in enumerate(TIMES)],
        *[event(f"amount-{n}", value_raw=amount) for n, amount in enumerate(AMOUNTS)],
        *[
            event(f"cost-{n}", cost_usd_increment=cost, carbon_kg=cost)
            for n, cost in enumerate(COSTS)
        ],
        *[_retried_event] * 3,
        *[event(None)] * 2,
        *[
            event(event_id)
            for event_id in ("", " ", "Retried", "retried ", "\U0001f600", "～")
        ],
        event("spoiled", "soon"),
        event("spoiled", delivered=1),
        event("moved", "2025-08-20T00:00:00Z", delivered=1),
        event("moved", "2025-08-01T00:00:00Z"),
        event(
            "bare",
            service=None,
            metric=None,
            unit=None,
            schema_version=None,
            cloud_region=None,
        ),
        event("blank", service="  ", metric="", unit=""),
        event("accents", service=" ÉTL\t", metric=" Requests ", unit=None),
        event("halves", service="GenAI", genai_tokens=-2.5),
        event("elsewhere", genai_tokens=9.0, source_file="no-folder.jsonl"),
        event("unnamed", org_id="", resource_id=""),
        event("stranger", org_id="Acme"),
        event("orphan", resource_id="retired"),
        event("timeless", None, source_file="meter/timeless.jsonl"),
    ],
    "usage_lines": [
        *[event_line(f"time-{n}", timestamp) for n, timestamp in enumerate(TIMES)],
        *[
            event_line(f"amount-{n}", value_raw=amount)
            for n, amount in enumerate([*AMOUNTS, 3, True, [1], {}])
        ],
        *[
            event_line(f"cost-{n}", cost_usd_increment=cost)
            for n, cost in enumerate([" 1.5 ", "NaN", "", True, [], 3])
        ],
        *[
            event_line(f"version-{n}", schema_version=version)
            for n, version in enumerate([2.5, "2", 2**31, -1])
        ],
        event_line("unset-clock", "1970-01-01", delivered=-90),
        event_line(17),
        event_line("", service=""),
        event_line("twice", cost_usd_increment=-5.0),
        event_line("twice", "2025-08-12"),
        event_line("late-then-timely", "2025-01-05"),
        event_line("late-then-timely", "2025-08-15"),
        line(
            '{"event_id": "first", "event_id": "last", "timestamp": "2025-08-10", "carbon_kg": "x", "carbon_kg": 1}'
        ),
        line(
            '{"event_id": "undone", "timestamp": "2025-08-10", "carbon_kg": 1, "carbon_kg": "x"}'
        ),
        line(
            '{"event_id": "nested-repeat", "timestamp": "2025-08-10", "value": {"a":1,"a":2}}'
        ),
        line(
            '\t{"EVENT_ID": "shouted", "event\\u005fid": "escaped", "nested": {"org_id": "inner"}} '
        ),
        *map(
            line,
            [
                '{"event_id": "a"}{"event_id": "b"}',
                '{"event_id": "a"},{}',
                '{"event_id": "a"}]',
                "{'a': 1}",
            ],
        ),
        *map(line, ['[{"event_id": "listed"}]', "{}", "null", "7", "\t", "", "   "]),
        line('{"event_id":"a"},null] junk'),
        line("", delivered=1),
        event_line("after-a-blank-delivery", "2025-06-01", delivered=2),
    ],
    "csv_lines": [
        *csv_file(
            schemas.ORGS,
            [
                'acme,"Acme, ""The"" \\",,EU-West , Pro,TRUE,2024-02-29,"",active,#1, 0.0005 ',
                "spoiled,Spoiled,,,,yes,,,,,",
                "spoiled,Sound,,,,true,,,,,",
                "padded,Padded,,,, true,2024-01-01 ,,,,1e2",
                "wide,Wide,,,,,,,,,,",
                'endless,"End, less",,,,,,,,,7' + ",x" * 24_990,
                "narrow,Narrow,,,,,,,,",
                " ,Space,,,,,2023-02-29,,,,NaN",
                ",,,,,,,,,,",
                "  ",
            ],
            _LAST_CSV_DAY,
        ),
        *csv_file(
            schemas.RESOURCES,
            ['vm-1,acme,compute,eu-west,,running,"[""pii:true""]"'],
            _CSV_DAY,
        ),
        *csv_file(
            schemas.BILLING,
            [
                "half,acme,2025-08-01,0.005,-0.005,1e2,ars,0.00095",
                "huge,acme,,9999999999.995,,,USD,1",
            ],
            _LAST_CSV_DAY,
        ),
        *csv_file(
            schemas.SURVEYS,
            [
                "acme,2025-08-01,1,",
                "acme,2025-08-01,2,",
                "acme,2025-08-02,3,",
                "acme,,4,",
            ],
            _CSV_DAY,
        ),
        *csv_file(schemas.USERS, [], _LAST_CSV_DAY),
        *csv_file(schemas.Source("price_list", (), {"sku": "string"}), ["a"], _CSV_DAY),
        *csv_file(
            schemas.Source("org_users", (), {"org_id": "string", "user_id": "string"}),
            [],
            _CSV_DAY,
            "swapped",
        ),
    ],
    "customer_orgs": [
        org(day=date(2025, 8, 11), nps_score=100.0),
        org(day=date(2025, 8, 12), nps_score=100.5, plan_tier=" Enterprise "),
        org(day=date(2025, 8, 13), nps_score=nan, plan_tier="enterprise"),
        org(day=date(2025, 8, 20), nps_score=100.0),
        org(org_name=TRICKY_NAME, lifecycle_stage=" At_Risk"),
        org(org_name="Second row of the snapshot"),
        org("", org_name="", plan_tier=None, is_enterprise=True),
        org(None),
    ],
    "cloud_resources": [
        resource(
            tags_json='["pii:\\u0074rue", null, 1, {"a": [true]}]', service=" COMPUTE"
        ),
        resource("", tags_json='["pii:true"] and more'),
        resource("nulls", tags_json='[null, "pii:true "]'),
        resource("retired", date(2025, 8, 18)),
        resource(None, date(2025, 9, 9)),
    ],
    "billing_monthly": [
        invoice("half", subtotal="1.00", exchange_rate_to_usd=1.005, currency=" usd "),
        invoice(
            "refund",
            subtotal="-1.00",
            exchange_rate_to_usd=1.015,
            credits=Decimal("0.50"),
        ),
        invoice(
            "overflow",
            subtotal="9999999999.99",
            exchange_rate_to_usd=1e7,
            currency=None,
        ),
        invoice("unpriced", exchange_rate_to_usd=inf, billing_month=date(2025, 8, 15)),
        invoice("empty", subtotal=None, org_id=None, billing_month=None),
        invoice("kept", date(2025, 6, 1), billing_month=date(2025, 1, 1)),
        invoice("half", billing_month=date(2025, 1, 1)),
    ],
    "org_users": [
        {
            "user_id": "ana",
            "org_id": "acme",
            "email": " ÁNA@Acme.example ",
            "active": True,
            **export(),
        },
        {
            "user_id": "bo",
            "email": "",
            "created_at": date(2025, 2, 1),
            "last_login": date(2025, 1, 1),
            **export(),
        },
    ],
    "support_tickets": [
        {
            "ticket_id": f"t-{day}",
            "org_id": "acme",
            "csat": csat,
            "created_at": day,
            **export(),
        }
        for csat, day in [
            (1.0, date(2025, 9, 1)),
            (5.5, date(2025, 8, 3)),
            (nan, date(2025, 8, 2)),
        ]
    ],
    "marketing_touches": [
        {"touch_id": "silent", "org_id": "acme", "converted": True, **export()}
    ],
    "nps_surveys": [
        {
            "org_id": "acme",
            "survey_date": date(2024, 12, 31),
            "nps_score": -inf,
            **export(),
        }
    ],
}

# Separate from TABLES: the maximum timestamp would make all subsequent events late and anchor every trailing window.
EXTREME_TABLES = {
    "usage_events": [
        event("first", FIRST_TIME),
        event("usual"),
        event("last", LAST_TIME, 1),
    ],
    "usage_lines": [
        event_line("first", FIRST_TIME),
        event_line("usual"),
        line('{"event_id":"a"},null] junk'),
        event_line("last", LAST_TIME, 1),
    ],
    "csv_lines": [
        *csv_file(
            schemas.ORGS,
            ["acme,Acme,,,,,,,,,", 'endless,"End, less",,,,,,,,,7' + ",x" * 24_990],
        ),
        *csv_file(schemas.RESOURCES, ["vm-1,acme,,,,,"]),
    ],
    "customer_orgs": [org()],
    "cloud_resources": [resource()],
}
