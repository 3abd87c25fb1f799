"""Generate a small random shop dataset covering the edge cases found in real feeds.

All data is synthetic, including the phone numbers, passwords and malformed JSON.
Low-cardinality keys and coarse timestamps make ties, duplicates and boundary values common.
"""

import datetime
import json
import random

from tests.support import local

BASE_TIMESTAMPS = [
    "2025-03-08 23:57:00",
    "2025-03-09 02:20:00",
    "2025-03-11 09:00:00",
    "2025-03-25 20:00:00",
]
DEVICES = ["hot"] * 4 + ["m1", "M1", "m1 ", "", "10", "9", "设备", None]
ACCOUNTS = ["7"] * 3 + ["1", "2", "10", "9", "m1", "", None]
ITEMS = ["1", "1", "2", "3", "10", "41", "", None]
ACTIONS = (
    ["coupon"] * 12
    + ["addCart"] * 4
    + ["clickItem", "clickItem", "Coupon", "share", None]
)
AMOUNTS = ["0.1", "0.2", "19.99", "-5", "0", "100.5", "999999999999.99"] * 3 + [
    "1.234",
    "1e3",
    " 1",
    "1\n",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-09",
    "2025-03-09 24:00:00",
    "2025-3-9 01:00:00",
    "",
    None,
]
BIRTHDAYS = [
    "2005-03-14",
    "2005-03-15",
    "1995-03-16",
    "1900-01-01",
    "2027-01-01",
    "1999-02-29",
    "1999-2-2",
    "",
    None,
]
PRODUCT_NAMES = [
    "red phone",
    "RED, red case",
    "智能手机",
    "相机x2",
    "bored",
    'a "red"\nline',
    "Лёгкий é",
    "?!",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "[]",
    "17",
    "null",
    '{"mid":"m1"',
    '{"id":"1"} x',
    "{'id':'1'}",
    '[{"id":"1"}]',
]
WRONG_TYPE_FIELDS = [
    {"age": "40"},
    {"age": 2**31},
    {"age": 4.0},
    {"balance": "1"},
    {"empid": 5},
]
SEARCHES = [
    ("2025-03-09", "red 手机"),
    ("2025-03-11", "RED!"),
    ("2025-03-09", None),
    ("9.3.2025", "red"),
]
COLLECTIONS = ["staff", "Staff", "a/b=c %20", "", "员工"]


class _ShopDataGenerator(random.Random):
    def moment(self):
        return local(self.choice(BASE_TIMESTAMPS)) + datetime.timedelta(
            seconds=self.choice([5, 5, 50]) * self.randrange(90)
        )

    def arrival(self):
        delay = datetime.timedelta(
            seconds=150 * self.randrange(5), microseconds=self.choice([0, 0, 0, 1])
        )
        return local(self.choice(BASE_TIMESTAMPS[:2])) + delay

    def key(self, num_keys):
        return self.choice(["1"] * 4 + ["", None] + [str(i) for i in range(num_keys)])

    def log(self, log_type):
        ts = round(self.moment().timestamp() * 1000) + self.choice([0, 0, 0, -1, 1])
        return {
            "mid": self.choice(DEVICES),
            "uid": self.choice(ACCOUNTS),
            "area": self.choice(["north", "North", "", None]),
            "os": self.choice(["ios", "android", None]),
            "type": self.choice([log_type] * 8 + ["Startup", None]),
            "ts": self.choice([ts] * 20 + [None]),
        }

    def startup(self):
        return self.log("startup") | {
            "ch": self.choice(["web", "store", "", None]),
            "vs": self.choice(["1.0", "1.1"]),
        }

    def event(self):
        pages = {
            name: self.choice(["1", "2", "3", "", None]) for name in ("pgid", "npgid")
        }
        return (
            self.log("event")
            | pages
            | {"evid": self.choice(ACTIONS), "itemid": self.choice(ITEMS)}
        )

    def order(self):
        create_time = f"{self.moment():%Y-%m-%d %H:%M:%S}"
        return {
            "id": self.key(40),
            "province_id": self.choice(["1", "2", "", None]),
            "consignee_tel": self.choice(
                [
                    "13900001111",
                    "1234567",
                    "139-0000-1111",
                    "１２３４５６７８",
                    "",
                    None,
                ]
            ),
            "order_status": self.choice(["1", "2", None]),
            "payment_way": self.choice(["1", "2", None]),
            "user_id": self.choice(ACCOUNTS + ["stranger"]),
            "total_amount": self.choice(AMOUNTS),
            "create_time": self.choice([create_time] * 30 + INVALID_TIMESTAMPS),
            "parent_order_id": self.key(45),
        }

    def order_line(self):
        return {
            "id": self.key(150),
            "order_id": self.key(45),
            "sku_name": self.choice(PRODUCT_NAMES),
            "sku_id": self.choice(ITEMS),
            "order_price": self.choice(AMOUNTS),
            "sku_num": self.choice(["1", "2", "0"] * 6 + ["-1", "two", None]),
        }

    def user(self):
        return {
            "id": self.choice(ACCOUNTS),
            "login_name": self.choice(["ann"] * 6 + ["", None]),
            "passwd": "made-up-secret",
            "user_level": self.choice(["1", "1", "1", "2"]),
            "birthday": self.choice(BIRTHDAYS[:1] * 12 + BIRTHDAYS),
            "gender": self.choice(["M"] * 6 + ["F", "m", "", None]),
        }

    def employee(self):
        return {
            "empid": self.key(50),
            "gender": self.choice(list("MMMFFabcdefghij") + ["", None]),
            "hobby": self.choice(
                ["购物", "周末购物、购书", "宠物 chess", "chess", "", None]
            ),
            "balance": self.choice([1.5, -2.0, None]),
            "age": self.choice([20, 31, None]),
        }

    def as_json(self, record):
        extra_fields = self.choice(
            [
                {},
                {},
                {"ext": {"type": "startup", "ts": 1, "tags": [True, None, "}"]}},
                {"Retry": 2.5},
            ]
        )
        payload = json.dumps(
            extra_fields | record,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        return self.choice(
            [payload] * 100 + [f" {payload}\r\n"] * 10 + MALFORMED_PAYLOADS
        )

    def image(self, record):
        columns = [{"name": name, "value": value} for name, value in record.items()]
        invalid_columns = [
            {"name": "id", "value": "shadowed"},
            {"name": None, "value": "nameless"},
            None,
        ]
        return self.choice([columns] * 12 + [invalid_columns + columns, [], None])

    def entry(self, seq):
        table, make_record = self.choice(
            [("order_info", self.order), ("order_detail", self.order_line)] * 4
            + [("user_info", self.user)] * 2
            + [("Order_Info", self.order), ("", self.order), (None, self.order)]
        )
        row_images = [self.image(make_record()) for _ in range(self.randrange(5))]
        return {
            "seq": seq,
            "logged_at": self.arrival(),
            "db_name": self.choice(["shop"] * 20 + ["staging", "shop.old", None]),
            "table_name": table,
            "entry_type": self.choice(["ROWDATA"] * 15 + ["TRANSACTIONEND"]),
            "event_type": self.choice(
                ["INSERT"] * 10 + ["UPDATE"] * 3 + ["DELETE", "DELETE", "ALTER", None]
            ),
            "row_images": self.choice([row_images] * 15 + [None]),
        }

    def action(self, seq):
        wrong_type_fields = self.choice([{}] * 20 + WRONG_TYPE_FIELDS)
        return {
            "seq": seq,
            "bulk_id": seq // 20,
            "op": self.choice(["index"] * 10 + ["delete"] * 4 + ["Index", None]),
            "index_name": self.choice(COLLECTIONS * 3 + [None]),
            "doc_type": self.choice(["worker"] * 15 + [None]),
            "doc_id": self.key(12),
            "doc": self.as_json(self.employee() | wrong_type_fields),
        }

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def records(self, make_record, count):
        # Sparse offsets spread a key's messages across several chunks of an ordered scan.
        return self.redelivered(
            [
                {"msg_offset": 9973 * i, "arrived_at": self.arrival()} | make_record()
                for i in range(count)
            ]
        )

    def messages(self, topic, make_record, count):
        def make_payload():
            return self.as_json(
                make_record()
                | self.choice([{}] * 30 + [{"ts": "1"}, {"ts": 1.5}, {"itemid": 41}])
            )

        return [
            {
                "topic": topic,
                "msg_offset": offset,
                "arrived_at": self.arrival(),
                "payload": make_payload(),
            }
            for offset in range(count)
        ]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    generator = _ShopDataGenerator(seed)
    topic_sizes = {
        "startup": 120,
        "event": 500,
        "order": 100,
        "order_line": 200,
        "user": 40,
    }
    messages = [
        row
        for topic, size in topic_sizes.items()
        for row in generator.messages(topic, getattr(generator, topic), size)
    ]
    messages += generator.messages("Order", generator.order, 2) + generator.messages(
        "", generator.order, 1
    )
    searches = [
        (day, page, size, keyword)
        for day, keyword in SEARCHES
        for page, size in [
            (1, 3),
            (2, 3),
            (2, 3),
            (2**31 - 1, 2**31 - 1),
            (1, 0),
            (0, 3),
            (1, None),
        ]
    ]
    return {
        "log_posts": [
            {
                "post_id": post_id,
                "received_at": generator.moment(),
                "body": generator.as_json(make_record()),
            }
            for post_id, make_record in enumerate(
                [generator.startup] * 100 + [generator.event] * 400
            )
        ],
        "change_entries": generator.redelivered(
            [generator.entry(seq) for seq in range(300)]
        ),
        "topic_messages": generator.sample(messages, len(messages)),
        "startup_logs": generator.records(generator.startup, 120),
        "event_logs": generator.records(generator.event, 600),
        "order_info": generator.records(generator.order, 100),
        "order_detail": generator.records(generator.order_line, 300),
        "user_info": generator.records(generator.user, 60),
        "device_reviews": [
            {
                "mid": mid,
                "reviewed_on": datetime.date(2025, 4, 6 + i),
                "abusive": generator.choice([True, False, None]),
            }
            for i, mid in enumerate(["hot", "m1", "", "10", "9", "unknown"])
        ],
        "staff_docs": [
            {"index_name": name, "doc_type": "worker", "doc_id": str(doc_id)}
            | generator.employee()
            for name in COLLECTIONS
            for doc_id in range(15)
        ],
        "doc_actions": generator.redelivered(
            [generator.action(seq) for seq in range(200)]
        ),
        "search_requests": [
            {
                "request_id": request_id,
                "req_date": day,
                "startpage": page,
                "page_size": size,
                "keyword": keyword,
            }
            for request_id, (day, page, size, keyword) in enumerate(searches)
        ],
    }
