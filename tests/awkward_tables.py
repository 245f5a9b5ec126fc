"""Generate a small dataset covering the edge cases that the table constraints allow.

All data is synthetic, including the malformed records. Any nullable value may be null, a third of each table
shares one hot key, timestamps tie and arrive out of order, and values sit on validation boundaries.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from feedmill.operators.orders import ORDER_TYPES
from feedmill.schemas import TABLES
from tests.support import make_arrow_table

# Just before the North American DST transition, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 10, 1, 59)

TOKENS = [
    *(f"w{i}" for i in range(12)),
    *(
        "Spark",
        "SPARK",
        "the",
        "RT",
        "_",
        "007",
        "wins,",
        "#Spain",
        "Spain's",
        "usa_2",
        "usage",
        "USA",
        "germany",
    ),
    *("\N{KELVIN SIGN}usa", "\N{KELVIN SIGN}", "İ", "éukraine", "Ukraine"),
    *("tab\tbed", "line\n", "no\N{NO-BREAK SPACE}break", "😀", ""),
    *(
        "c++",
        "C++x",
        "v2.0",
        "v2x0",
        "Правда",
        "правда",
        "(.*",
        "new",
        "york",
        "a\\Eb",
        "50%",
    ),
]
TAGS = [
    *(f"t{i}" for i in range(40)),
    "T1",
    "Ärger",
    "ärger",
    "two words",
    "",
    "the",
    "😀",
    "￮",
    None,
]
CREATED_AT_VALUES = [
    *(
        f"Sun Mar 10 0{hour}:{minute}:00 +0000 2024"
        for hour in range(4)
        for minute in ("00", "59")
    ),
    *(
        "Fri Mar 09 23:30:00 -0330 2024",
        "Mon Mar 11 01:00:00 +2300 2024",
        "Thu Feb 29 12:00:00 -0030 2024",
    ),
    *(
        "Wed Dec 31 23:59:59 +0000 1969",
        "Fri Feb 30 10:00:00 +0000 2024",
        "Sun Mar 10 10:00:60 +0000 2024",
    ),
    *(
        "Sun Mar 10 25:00:00 +0000 2024",
        "Sun Mar 10 10:00:00 +0000 2024\n",
        "2024-03-10T10:00:00Z",
        "",
        None,
    ),
]
MALFORMED_RECORDS = [
    *(None, "", " \t", "\n", "\N{NO-BREAK SPACE}", "null", "17", '"ping"'),
    *("[]", '[{"id":1,"text":"listed"}]', "{}", "<html>"),
    *(
        '{"id":1,"text":"cut',
        '{"id":1,"text":"twice"}{"id":2,"text":"twice"}',
        '{"id":1,"text":"tail"} x',
    ),
    *(
        '{"id":1,"text":"a"},{"id":2,"text":"b"}',
        "{'id':1,'text':'quotes'}",
        '{"id":01,"text":"zero"}',
    ),
    *(
        '{"id":"1","text":"quoted"}',
        '{"id":1.0,"text":"fraction"}',
        '{"id":1e3,"text":"exponent"}',
        '{"id":1}',
    ),
    *(
        '{"id":9223372036854775808,"text":"huge"}',
        '{"id":1,"text":5}',
        '{"id":null,"text":[]}',
        '{"ID":1,"text":"x"}',
    ),
    *(
        '{"limit":{"track":3}}',
        '{"delete":{"status":{"id":"4"}}}',
        '{"delete":7}',
        '{"id":1,"text":"raw\ttab"}',
    ),
]
PRICES = [
    "0",
    "1.005",
    "-1.005",
    "12.5",
    "999.994999",
    "999.995",
    "-999.995",
    "1000",
    "0.004999",
]
SYMBOLS = ["IBM", "IBM", "ibm", "IBM ", "", "ABCDEFGHIJ", "ABCDEFGHIJK", "😀" * 10]
QUANTITIES = [-4, 0, 2, 3, 5, 100, 100, 599, 2**31 - 1]


def write_awkward_tables(folder):
    """Write edge-case data for every table to ``folder`` as Parquet and return its path."""
    generator = _EdgeCaseTableGenerator()
    for name in TABLES:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(name, rows[part::2]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def write_empty_tables(folder):
    """Write an empty Parquet file for every table to ``folder`` and return its path."""
    for name in TABLES:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    return str(folder)


class _EdgeCaseTableGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, num_keys):
        return 1 if self.random() < 1 / 3 else self.randint(1, num_keys)

    def time(self):
        days = self.choice([-3, -1, 0, 0, 0])
        seconds = self.choice([0, 30, 90]) * self.randint(0, 60)
        return START + timedelta(
            days=days, seconds=seconds, microseconds=self.choice([0, 0, 1])
        )

    def arrivals(self, num_rows):
        return [(i * 3 - 20, self.time()) for i in range(num_rows)]

    def text(self):
        if self.random() < 0.02:
            return " ".join(f"rare{self.randint(0, 900)}" for _ in range(400))
        return " ".join(self.choices(TOKENS, k=self.randint(0, 9)))

    def entity_list(self, field, values, max_size):
        spans = [[], [4], [0, 5], [None, 5], [1, 2, 3]]
        size = self.choice([0, 1, 1, 1, 1, 2, 2, max_size])
        return self.maybe(
            [
                self.maybe({field: self.choice(values), "indices": self.pick(spans)})
                for _ in range(size)
            ]
        )

    def documents(self):
        return [(doc_id, self.maybe(self.text())) for doc_id in range(60)]

    def posts(self):
        rows = []
        for index, (arrival_no, received_at) in enumerate(self.arrivals(400)):
            post_id = 2**60 + (index if self.random() < 0.8 else self.key(400))
            author_id = self.maybe(self.key(25))
            user = {
                "id": author_id,
                "screen_name": self.pick("abc"),
                "followers_count": self.maybe(index),
            }
            entities = {
                "hashtags": self.entity_list("text", TAGS, 4),
                "urls": self.entity_list("url", ["http://a.example", None], 2),
                "user_mentions": self.entity_list("screen_name", ["a", None], 2),
            }
            retweeted_status = {
                "id": self.maybe(5),
                "user": self.maybe({"id": self.maybe(self.key(30))}),
            }
            rows.append(
                {
                    "arrival_no": arrival_no,
                    "feed_id": self.key(6),
                    "received_at": received_at,
                    "id": post_id,
                    "created_at": self.choice(CREATED_AT_VALUES),
                    "text": self.maybe(self.text()),
                    "lang": self.pick(["en", "EN", "und", ""]),
                    "user": self.maybe(user),
                    "entities": self.maybe(entities),
                    "in_reply_to_status_id": self.pick(
                        [*[post_id - 1] * 12, post_id, post_id + 1, 2**60 + 1, 3]
                    ),
                    "retweeted_status": (
                        retweeted_status if self.random() < 0.3 else None
                    ),
                }
            )
        return rows

    def raw_post(self, depth=0):
        post = {
            "id": self.choice([-(2**63), 2**63 - 1, *range(30)]),
            "text": self.text(),
            "lang": self.pick(["en"]),
        }
        if depth and self.random() < 0.3:
            post.update(id=self.pick(["7", 7.5, 2**63]), text=self.pick([7, {}]))
        if self.random() < 0.6:
            post["entities"] = self.maybe(
                {
                    "hashtags": self.maybe(
                        [{"text": tag} for tag in self.sample(TAGS, 4)]
                    )
                }
            )
            post["coordinates"] = self.maybe(
                {"coordinates": self.pick([[], [13.405, 52.52], [7, 8]])}
            )
        for field in ("retweeted_status", "quoted_status", "user"):
            if depth < 5 and self.random() < 0.3:
                nested = (
                    self.raw_post(depth + 1)
                    if depth or field != "retweeted_status"
                    else {"id": 9}
                )
                nested = self.pick([nested, nested, nested, {}, "text"])
                post[field] = (
                    {"id": self.maybe(2**53 + 1), "status": nested}
                    if field == "user"
                    else nested
                )
        return post

    def payload(self):
        if self.random() < 0.05:
            return json.dumps(
                {
                    "delete": {"status": {"id": self.randint(0, 35)}},
                    "text": self.pick([7, "note"]),
                }
            )
        padding = self.choice(["", " ", "\n"])
        return (
            padding
            + json.dumps(self.raw_post(), ensure_ascii=self.random() < 0.5)
            + self.choice(["", "\r"])
        )

    def feed_records(self):
        payloads = [*MALFORMED_RECORDS, *(self.payload() for _ in range(120))]
        self.shuffle(payloads)
        return [
            (seq, self.key(4), ts, payload)
            for (seq, ts), payload in zip(self.arrivals(len(payloads)), payloads)
        ]

    def feed_connections(self):
        rows = []
        for conn_id in range(1, 61):
            request_ts = START - timedelta(
                days=4, seconds=self.choice([0, 3, 3.6, 6]) * self.randint(0, 30)
            )
            status = 200 if conn_id == 1 else self.pick([200, 200, 420, 503])
            rows.append(
                (
                    conn_id,
                    self.key(12),
                    request_ts,
                    status,
                    self.pick([request_ts, request_ts, self.time()]),
                )
            )
        return rows

    def feed_chunks(self):
        rows = []
        for conn_id in (1, *range(30, 64)):
            records = [
                self.payload().encode()
                for _ in range(25 if conn_id == 1 else self.randint(0, 3))
            ]
            records += self.sample(
                [
                    b"",
                    b"\r",
                    b" \n",
                    b'{"id":1,"text":"bad \xff\xe2\x82 \xed\xa0\x80 bytes"}',
                ],
                2,
            )
            self.shuffle(records)
            data = b"\r\n".join(records) + self.choice([b"", b"\r", b"\r\n"])
            seq = -5
            while data:
                chunk_size = self.choice([0, 1, 2, 40, 300, data.find(b"\r") + 1])
                row = (conn_id, seq, self.time(), data[:chunk_size])
                rows += [row] * self.choice([1, 1, 1, 2])
                data = data[chunk_size:]
                seq = seq + self.choice([1, 1, 7])
        return rows

    def track_terms(self):
        keywords = [
            *TOKENS[10:],
            " new york ",
            "NEW YORK",
            "spain",
            "pain",
            "равда",
            "\tbed",
            " ",
            "w1 w2",
            "+",
            None,
        ]
        return [(self.key(8), keyword) for keyword in keywords * 2]

    def gateway_messages(self):
        json_literals = {
            "orderType": (
                ['"MARKET"', '"WITH_OR_WITHOUT"', "0", "4"],
                ['"limit"', "5", "-1", '"1"', "1.0", "4294967296"],
            ),
            "executionPrice": (
                PRICES[:5],
                [*PRICES[5:], '"1.5"', "1e2", "1e30", "true"],
            ),
            "symbol": ([json.dumps(symbol) for symbol in SYMBOLS], ["7"]),
            "userId": (["7", "-2147483648"], ["2147483648", '"7"', "7.0"]),
            "quantity": (["100", "-1"], ["1.5", "1e2", "[1]"]),
            "executionDate": (
                ['"2024-03-10T02:30:00"', "null"],
                ['"2024-02-30T10:00:00"', '"2024-03-10"', '""', "5"],
            ),
        }
        rows = []
        for arrival_no, received_at in self.arrivals(300):
            values = {
                key: (
                    self.choice(valid)
                    if self.random() < 0.85
                    else self.choice([*invalid, "null", None])
                )
                for key, (valid, invalid) in json_literals.items()
            }
            body = (
                "{"
                + ",".join(f'"{key}":{value}' for key, value in values.items() if value)
                + "}"
            )
            body = self.pick([*[body] * 12, body[:-1], body + body, f"[{body}]", ""])
            rows.append(
                (
                    arrival_no,
                    received_at,
                    self.pick([*["order"] * 8, "ORDER", "ping"]),
                    body,
                )
            )
        return rows

    def order_requests(self):
        def random_order():
            order_type = self.pick([*ORDER_TYPES * 3, "limit", " STOP"])
            price = self.maybe(Decimal(self.choice(PRICES + PRICES[:4] * 3)))
            order_ts = self.maybe(self.time())
            return (
                order_ts,
                order_type,
                price,
                self.pick(SYMBOLS),
                self.pick([1, 2**40]),
                self.pick(QUANTITIES),
            )

        duplicates = [
            (None, "LIMIT", None, None, None, 100),
            (START, "STOP", Decimal(1), "IBM", 1, None),
        ]
        return [
            (
                seq,
                ts,
                self.pick([-1, 5]),
                *(self.choice(duplicates) if self.random() < 1 / 3 else random_order()),
            )
            for seq, ts in self.arrivals(240)
        ]

    def order_log(self):
        order_ids = [-3, 0, *(i for i in range(3, 120) if self.random() < 0.85), 2**40]
        return [
            (
                order_id,
                self.maybe(self.time()),
                self.choice(["LIMIT", "limit", "", "X" * 30, "X" * 31]),
                self.pick(QUANTITIES),
                self.maybe(Decimal(self.choice(["0.01", "-5.50", "999.99", "12.34"]))),
                self.pick(SYMBOLS),
                self.maybe(self.choice([self.key(60), self.key(60), 2**40])),
                self.choice([None, None, None, date(2024, 1, 1)]),
            )
            for order_id in order_ids
        ]

    def order_executions(self):
        quantities = [-7, 0, 1, 32, 33, 2**31 - 1]
        order_ids = [
            -3,
            -1,
            2**39,
            2**40 + 5,
            *(self.key(125) + self.choice([0, 4]) for _ in range(450)),
        ]
        return [
            (2 * i - 9, order_id, self.maybe(self.time()), self.pick(quantities))
            for i, order_id in enumerate(order_ids)
        ]

    def sensor_time(self):
        return self.choice([1000, 30_000, 90_000]) * self.randint(
            -20, 40
        ) + self.choice([0, 0, 0, 1])

    def sensor_samples(self):
        readings = [0.0, -0.0, 0.25, 0.1, float("nan"), float("inf"), float("-inf")]
        continuous_rows = [(9, minute * 60_000, 0.5) for minute in range(100)]
        random_rows = [
            (self.key(6), self.sensor_time(), self.pick(readings)) for _ in range(250)
        ]
        return [
            *continuous_rows,
            *random_rows,
            *[(1, 0, reading) for reading in (*readings, None)] * 20,
        ]

    def status_messages(self):
        texts = ["ok", "", "Zebra", "￮", "😀"]
        random_rows = [
            (self.key(8), self.sensor_time(), self.pick(texts)) for _ in range(150)
        ]
        return random_rows + [(1, 0, text) for text in texts]
