"""Small synthetic input tables containing ties, nulls, duplicates and malformed values.

Each column is sampled from a small set of values, so that keys collide and edge cases occur in combination.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import ABSENT, parse_instant, document, make_order

CUSTOMER_IDS = (
    ["cust-000000001"] * 12
    + [f"c{i}" for i in range(30)]
    + ["C1", " c1", "", "é", "😀", "￮"]
)
NAMES = ["Ada", "Ada", "Ada", " Ada　", "Bo", "Ñu", "{Bo}", "\t\xa0", "", None]
EMAILS = [
    "a@x.example",
    " A@X.Example ",
    "b@y.example",
    "c@d@z.example",
    "@.",
    "a.b@c",
    "plain",
    "",
    None,
]
SIGNUPS = ["2026-01-01T00:00:00Z"] * 4 + [
    "2026-07-01T00:00:00Z",
    "2026-07-01T00:00:00.000001Z",
    "2026-07-01T01:00:00+02:00",
    "2026-05-15T12:00:00.123456789",
    "soon",
    None,
]
RAW_DOCUMENTS = [
    "{}",
    "{}",
    " { } ",
    None,
    "null",
    "[]",
    '{"fields":',
    '{"fields":{}} x',
    '{"fields":7}',
    '{"fields":{"name":"bare","two":{"a":1,"b":2},"none":{}}}',
    '{"fields":{"name":{"stringValue":{"deep":1}},"Email":{"stringValue":"a@x.example"}}}',
    '{"fields":{"a":{"arrayValue":{"values":[{"mapValue":{"fields":{"b":{"arrayValue":{"values":'
    '[{"nullValue":null},7]}}}}},{"doubleValue":1.5},{"doubleValue":2.5}]}}}}',
]
AMOUNTS = [10.0, 10.0, 10.0, 12.5, 0.01, 160.0, 160.01, 5000.0, 0.0, -5.0]
ORDER_DATES = [
    "2026-04-01 00:00:00",
    "2026-04-01 00:30:00",
    "2026-04-30 23:59:59",
    "2026-5-1 0:0:0",
    " 2026-06-12 10:00:00\t",
    "2026-06-12 10:00:00",
    "2026-03-01 00:00:00",
    "2026-02-30 10:00:00",
    "2026-06-12T10:00:00Z",
    "pending",
]
DAYS = ["04-01", "04-30 23:00", "05-01", "06-01", "06-12 09:30", "06-30 23:30"]
HEADER = "id,customer_id,product_id,amount,order_date"
CSV_LINES = ["o1,c1,p1,1.5,d"] * 6 + [
    '"o,2","c""1", p ,"-1e2",d',
    "o3,c1,p1,NaN,d",
    "",
] * 3
BAD_CSV_LINES = [
    "o1,c1,p1,1.5",
    "o1,,p1,1,d",
    'o1,"",p1,1,d',
    'o1,"c1,p1,1,d',
    "o1,c1,p1, 1,d",
    "o1,c1,p1,1d,d",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        return parse_instant(choice(DAYS)) + timedelta(
            minutes=choice([0, 15, 30, 45, 60, 90]), microseconds=-choice([0, 0, 1])
        )

    def make_customer_payload():
        if rng.random() < 0.3:
            return choice(RAW_DOCUMENTS)
        email = (
            choice(EMAILS + [ABSENT])
            if rng.random() < 0.3
            else f"u{rng.randrange(400)}@x.example"
        )
        active = choice([True, True, True, False, "TRUE", "yes", None, ABSENT])
        phone = choice([ABSENT] * 9 + [" ", f"{rng.randrange(9)} "])
        return document(
            choice(NAMES + [ABSENT]), email, active, choice(SIGNUPS), phone=phone
        )

    def make_customer_event():
        event_time = make_timestamp()
        return (
            choice(CUSTOMER_IDS),
            choice(["written", "unknown"]),
            event_time,
            make_customer_payload(),
            choice([event_time + timedelta(hours=1), make_timestamp()]),
        )

    def make_order_fields():
        amount = choice(AMOUNTS + [math.nan])
        return (
            choice(CUSTOMER_IDS + ["guest", "c2\xa0"]),
            choice(["p1", "P1", " p2"]),
            amount,
            choice(ORDER_DATES),
        )

    def make_raw_order_id():
        return choice(["o{}", "o{}", "o{}", "O{}", " o{}　"]).format(rng.randrange(120))

    def make_stored_customer():
        signup = choice(
            [
                parse_instant("01-01"),
                parse_instant("02-28 23:59"),
                parse_instant("07-01"),
                parse_instant("08-01"),
                None,
            ]
        )
        return (
            choice(CUSTOMER_IDS),
            choice(NAMES),
            choice(EMAILS),
            choice([True, True, True, False, None]),
            signup,
            make_timestamp(),
        )

    def make_stored_order():
        product_id = choice(["P1", "P1", "P2", f"P{rng.randrange(25)}"])
        order_date = parse_instant(
            choice(
                [
                    "01-31 23:59:59",
                    "02-01",
                    "02-23",
                    "02-28",
                    "03-01",
                    "03-07 23:59:59",
                    "03-08",
                    "05-01",
                ]
            )
        )
        return (
            f"O{rng.randrange(80, 300)}",
            choice(CUSTOMER_IDS),
            product_id,
            choice(AMOUNTS),
            order_date,
            parse_instant("06-01"),
        )

    def make_invalid_record():
        entity = choice(["customers", "orders", "orders", "carts"])
        reason = choice(["name_missing", "Name_Missing ", "old"])
        if entity == "customers":
            return (
                entity,
                choice(CUSTOMER_IDS),
                reason,
                choice(["{}", "null", '{"fields":']),
                make_timestamp(),
            )
        fields = dict(
            zip(
                ["customer_id", "product_id", "amount", "order_date"],
                make_order_fields(),
            )
        )
        overrides = choice(
            [{}] * 6
            + [{"amount": "10"}, {"amount": 7}, {"product_id": 1}, {"order_date": None}]
        )
        payload = json.dumps(fields | overrides).replace("NaN", '"NaN"') + choice(
            [""] * 9 + ["}"]
        )
        return entity, make_raw_order_id(), reason, payload, make_timestamp()

    def make_api_user():
        user = {
            "id": choice([1, 2, 3, 4, 5, 6, -(2**63), 2**63, 1.0, "1", None]),
            "name": choice(["Ada", "Ada", "Ada", 7]),
            "email": choice(EMAILS),
            "address": choice(
                [{"city": "Town"}, {"city": "Town"}, {"city": ["Town"]}, "Town"]
            ),
        }
        return choice(
            [user] * 6 + [user | {"employer": {"name": "Works"}}, None, [1], "text"]
        )

    def make_api_response(response_id: int):
        users_json = json.dumps(
            [make_api_user() for _ in range(rng.randrange(6))], indent=1
        )
        body = choice(
            [users_json] * 12
            + [
                users_json + "]",
                users_json[:-1],
                "[]\r\n",
                "{}",
                "null",
                "1 2",
                "",
                "<html>",
                None,
            ]
        )
        return (
            response_id,
            choice(["u", "u", "u", "U", "v"]),
            make_timestamp(),
            choice([200] * 8 + [304, 400, 599, 600, None]),
            body,
        )

    def make_upload(upload_id: int):
        path_template = "batch_uploads/orders/" + choice(
            ["{}.csv"] * 6 + ["x/_{}.csv", "{}.CSV"]
        )
        lines = [choice([HEADER, "", '"open'])] + [
            choice(CSV_LINES * 3 + BAD_CSV_LINES) for _ in range(rng.randrange(6))
        ]
        content = choice(["\n", "\r\n"]).join(lines) + choice(["", "\n"])
        return (
            upload_id,
            path_template.format(choice("ab")),
            None,
            make_timestamp(),
            choice([content] * 9 + [None, ""]),
        )

    def generate_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    return {
        "customer_events": generate_with_duplicates(make_customer_event, 300),
        "orders_raw": generate_with_duplicates(
            lambda: (make_raw_order_id(), *make_order_fields(), make_timestamp(), None),
            400,
        ),
        "stored_customers": generate_with_duplicates(make_stored_customer, 40),
        "stored_orders": [
            *generate_with_duplicates(make_stored_order, 300),
            make_order("O1", CUSTOMER_IDS[0], "P9", math.nan, "01-31"),
        ],
        "invalid_records": generate_with_duplicates(make_invalid_record, 150),
        "api_responses": [make_api_response(i) for i in range(150)],
        "bucket_objects": [make_upload(i) for i in range(80)],
    }
