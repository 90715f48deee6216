"""Builders for small shop test datasets. All people, codes and data errors are synthetic."""

import itertools
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from patronmart.crosscheck import REPORT_DATE
from patronmart.sources.schemas import DATE, SCHEMAS, TIME, YEN

_PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat, YEN: Decimal}
_line_ids = itertools.count(1_000_000)


def day(offset: int) -> date:
    """Return the date `offset` days after the report date."""
    return REPORT_DATE + timedelta(days=offset)


def line(order_dt: date | str | None, **overrides) -> dict:
    """Build an order line: by default one unit of G for customer A, at 100 yen plus current tax."""
    line_id = next(_line_ids)
    defaults = {"id": line_id, "order_id": f"W{line_id}", "customer": "A", "goods": "G"}
    return defaults | {"order_dt": order_dt, "qty": 1, "price": 110} | overrides


def coupon(code: str, expires_dt: date | str | None, **overrides) -> dict:
    """Build a coupon row: by default for customer A, with its code as the display name."""
    defaults = {
        "customer": "A",
        "coupon_event": "SEASON202003",
        "coupon_event_name": code,
    }
    return defaults | {"coupon": code, "expires_dt": expires_dt} | overrides


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows with a table's schema. Missing fields are null; dates and prices may be text."""
    schema = SCHEMAS[table]

    def cast_value(name: str, value):
        parse = _PARSERS.get(schema[name].dataType)
        return parse(str(value)) if parse and value is not None else value

    rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder`. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


class _RandomValueGenerator(random.Random):
    """Samples from small pools so that keys collide and dates hit business rule boundaries."""

    CUSTOMERS = [f"C{n:02d}" for n in range(60)] + ["", "c01", "C01 ", "Ｃ", "𠮷"]
    GOODS = [f"G{n:02d}" for n in range(24)] + ["", "g01", "Ｇ", "𠮷"]
    CONTRACTS = [f"R{n}" for n in range(25)]
    EVENTS = [
        "HBD202003",
        "HBD201903",
        "hbd202003",
        " HBD1",
        "VIP-HBD2",
        "APP201909",
        "APP2",
        "",
    ]
    DELIVERIES = ["0", "0", "1", " 2", "+3", "0.0", "1.0", "-1", "", "1e3", "１"]
    EDGES = [
        0,
        1,
        -1,
        7,
        8,
        -14,
        -15,
        16,
        17,
        -120,
        -121,
        -166,
        -167,
        -365,
        -366,
        -419,
        -420,
    ]
    GAPS = [
        0,
        0,
        1,
        2,
        -2,
        20,
        21,
        30,
        90,
        91,
        120,
        121,
        122,
        180,
        181,
        365,
        366,
        730,
        731,
    ]

    def holes(self, null_rate: float = 0.07, **fields) -> dict:
        return {
            name: None if self.random() < null_rate else v for name, v in fields.items()
        }

    def rarely(self, value, probability: float):
        return value if self.random() < probability else None

    def skewed(self, pool: list):
        """Sample a key with skew, reserving a third of all draws for the first key."""
        return (
            pool[0]
            if self.random() < 1 / 3
            else pool[int(len(pool) * self.random() ** 2)]
        )

    def day(self) -> date:
        return day(self.choice([self.choice(self.EDGES), self.randint(-1250, 10)]))

    def moment(self, base_date: date) -> datetime:
        return datetime.combine(base_date, self.choice([time.min, time(13), time.max]))

    def order_lines(self, line_ids: list[int]) -> list[dict]:
        """Generate the lines of a single order."""
        order_date = self.day()
        order_id = self.skewed([f"W{n}" for n in range(400)])
        customer = self.skewed([*self.CUSTOMERS, "stranger"])
        return [
            {"id": line_id, "order_id": self.rarely(order_id, 0.95)}
            | self.holes(
                customer=customer,
                order_dt=self.moment(order_date),
                ship_dt=self.moment(
                    order_date + timedelta(days=self.choice(self.GAPS))
                ),
                cancel_dt=self.rarely(self.moment(order_date), 0.1),
                return_dt=self.rarely(self.moment(order_date), 0.1),
                goods=self.skewed([*self.GOODS, "fee", "retired"]),
                sales=f"S{self.randrange(300)}",
                detail=self.randint(1, 3),
                regular_sales=self.rarely(self.skewed([*self.CONTRACTS, "lost"]), 0.4),
                regular=self.choice(self.DELIVERIES),
                qty=self.choice([1, 1, 2, 5, 0, -1]),
                price=self.choice(
                    ["1100", "1080", "3333", "0", "-550", "19.99", "987654.32"]
                ),
                method_name=self.choice(["card", "cash", ""]),
                source=self.choice(["search", "mail"]),
                coupon_event=self.rarely(self.choice(self.EVENTS), 0.5),
                status=self.choice(["open", "shipped"]),
                updated_at=self.moment(day(self.randint(0, 1))),
            )
            for line_id in line_ids
        ]

    def customer(self, code: str) -> dict:
        return {"customer": code} | self.holes(
            0.2,
            guid=self.choice(["", *[f"id{n}" for n in range(120)]]),
            line_id=self.choice(["", "", *[f"id{n}" for n in range(120)]]),
            birth=date(1984, 2, 29)
            + timedelta(days=self.choice([0, 14, 15, 30, 61, 62, 4000])),
            skin_type=self.choice(["dry", "oily"]),
            skin_trouble=",".join(
                self.choices(["dry", " dry ", "spots", "", "　dry"], k=3)
            ),
            point=self.randint(-50, 900),
            expires_dt=day(self.choice([-1, 0, 7, 30, 31, 200])),
        )

    def product(self, code: str) -> dict:
        return {"goods": code} | self.holes(
            0.12,
            category_medium=self.choice(
                "ローション セラム 仕上げ リップ ﾘｯﾌﾟ メイクトライアル モイスチャートライアル "
                "バランシングトライアル バイタライジングトライアル メイクトライアル限定".split()
            ),
            category_line=self.choice(
                ["モイスチャーライン", "モイスチャーライン ", "クリアライン", ""]
            ),
            product_kbn=self.choice(
                ["スキンケア本品", "メイク本品", "サンプル", "スキンケアメイク", ""]
            ),
            regular_flg=self.choice(["0", "0", "1", "1", "１"]),
            product_name=self.choice(
                [
                    "ローション",
                    "薬用ローション",
                    "セラム",
                    "ローション,セラム",
                    "",
                    "😀",
                    "ｾﾗﾑ",
                ]
                + [
                    "マットスムースミネラルファンデーション",
                    "ナイトミネラルファンデーション",
                ]
            ),
        )

    def coupon(self) -> dict:
        expiry = self.choice(
            [self.day(), day(self.choice([-1, 0, 0, 1, 7, 8, 40, 29000]))]
        )
        return {"coupon": self.skewed([f"K{n}" for n in range(500)])} | self.holes(
            customer=self.skewed([*self.CUSTOMERS, "stranger"]),
            coupon_event=self.choice(self.EVENTS),
            coupon_event_name=self.choice(["spring", "two\nlines"]),
            s_dt=min(expiry, day(20))
            - timedelta(days=self.choice(self.GAPS[:9] * 3 + self.GAPS)),
            expires_dt=expiry,
            used=self.random() < 0.2,
        )

    def export_row(self, row_number: int) -> dict:
        valid_times = [
            "2019-10-01",
            "2020/02/29 23:59:59",
            " 0001-01-01  ",
            "1582-10-10",
            "",
            " ",
        ]
        invalid_times = [
            "2019-02-29",
            "2019-10/01",
            "0000-01-01",
            "2019-1-1",
            "2019-10-01 24:00:00",
        ]
        invalid_times += [
            "2019-10-01T00:00:00",
            "2019-10-01\n",
            "2019-10-01 10:00:60",
            "２０１９-10-01",
        ]
        valid_numbers = ["1", "-0.5", " 12.25 ", "007", "", "999999999999999.99"]
        invalid_numbers = [
            "+1",
            "1.",
            ".5",
            "1.234",
            "1e3",
            "¥1",
            "１",
            "1\n",
            "\t1",
            "1" * 16,
            "NaN",
        ]
        times = valid_times * 12 + invalid_times
        numbers = valid_numbers * 12 + invalid_numbers
        return {"export_row": row_number} | self.holes(
            order_id=" W1",
            customer=self.choice(self.CUSTOMERS),
            **{
                f"{name}_dt": self.choice(times)
                for name in ("order", "ship", "cancel", "return")
            },
            **{
                name: self.choice(numbers)
                for name in ("price", "qty", "amt", "regular")
            },
        )


def generate_dirty_shop(seed: int) -> dict[str, list[dict]]:
    """Generate source tables with nulls, duplicates, hot keys and deliberately malformed text."""
    rng = _RandomValueGenerator(seed)
    line_ids = itertools.count()
    orders = [list(itertools.islice(line_ids, rng.randint(1, 5))) for _ in range(500)]
    updates = [
        {"update_seq": seq} | rng.order_lines([rng.skewed(range(1300, 1800))])[0]
        for seq in range(300)
    ]
    updates += rng.sample(updates, 40)
    rng.shuffle(updates)
    coupons = [rng.coupon() for _ in range(500)]
    return {
        "order_lines": [row for order in orders for row in rng.order_lines(order)],
        "customers": [
            rng.customer(code) for code in rng.CUSTOMERS + rng.CUSTOMERS[::7]
        ],
        "goods_work": [rng.product(code) for code in rng.GOODS + rng.GOODS[::4]],
        "regulars": [
            rng.holes(
                regular_sales=rng.skewed(rng.CONTRACTS), create_dt=rng.moment(rng.day())
            )
            for _ in range(70)
        ],
        "coupons": coupons + rng.sample(coupons, 50),
        "order_updates": updates,
        "order_export": [rng.export_row(row_number) for row_number in range(400)],
        "registrations": [
            {"registration_id": registration_id}
            | rng.holes(customer=rng.choice(rng.CUSTOMERS), registered_dt=rng.day())
            for registration_id in range(60)
        ],
        "coupon_holdouts": [
            {"holdout_id": holdout_id}
            | rng.holes(
                customer=rng.choice(rng.CUSTOMERS),
                coupon_event=rng.choice(rng.EVENTS),
                s_dt=rng.day(),
            )
            for holdout_id in range(300)
        ],
    }
