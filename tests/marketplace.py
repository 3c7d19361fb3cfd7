"""Small synthetic marketplace datasets for tests. Some CSV records are intentionally malformed."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from stallwise.functions.numbers import MONEY
from stallwise.models.catalog import Tables
from stallwise.sources.schemas import INPUT_TABLES, SOURCE_TABLES, schema_ddl

Marketplace = Mapping[str, Sequence[tuple]]
RecordsByTable = Mapping[str, Sequence[str]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(38, 9),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}

# CSV data records, by table, for a complete export that passes every data test.
VALID_EXPORT = {
    "orders": [
        "o1,c1,delivered,2018-03-05 10:00:00,,,2018-03-09 08:00:00,",
        '"o2","c2","delivered","2018-03-12 23:59:59","","","",""',
        "o3,c2,canceled,2018-04-01 00:00:00,,,,",
    ],
    "order_items": [
        "o1,1,p1,s1,,10.50,1",
        "o1,2,p2,s2,,0.000000001,",
        "o2,1,p1,s1,2018-03-15 00:00:00,-3,0",
    ],
    "order_payments": [
        "o1,1,credit_card,3,11.50",
        "o2,1,boleto,1,007.10",
        "o3,1,voucher,,5",
    ],
    "order_reviews": [
        'r1,o1,5,NULL,"two\nlines, a ""quote"", a \\ and\r\n\nmore",,2018-03-10 00:00:00',
        'r2,o2,1, ,"""",,',
    ],
    "products": ["p1,casa,1,2,3,4,5,6,7", "p2,,,,,,,,"],
    "sellers": ["s1,01310,são paulo,SP", 's2,1310," mogi-guacu, sp",sp'],
    "customers": ["c1,u1,01310,rio,RJ", "c2,u1,,,"],
    "geolocation": ["01310,-23.5,-46.6,são paulo,SP", "01310,191,0,,"],
    "category_translation": ["casa,home"],
}


def arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert input rows to an Arrow table, padding short rows with nulls and parsing dates, timestamps and money."""
    rows = [row + (None,) * (len(INPUT_TABLES[table]) - len(row)) for row in rows]
    columns = {}
    for index, (column, data_type) in enumerate(INPUT_TABLES[table].items()):
        parse = _PARSERS.get(data_type)
        values = [
            parse(str(row[index])) if parse and row[index] is not None else row[index]
            for row in rows
        ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_tables(spark: SparkSession, **marketplace: Sequence[tuple]) -> Tables:
    """Create a model catalog backed by the given raw tables. Omitted tables are empty."""
    return Tables(
        spark,
        lambda name: spark.createDataFrame(
            arrow_table(name, marketplace.get(name, ())), schema_ddl(name)
        ),
    )


def write_data_folder(folder: Path, marketplace: Marketplace) -> str:
    """Write one Parquet file per input table and return the folder path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, marketplace.get(table, ())),
            folder / f"{table}.parquet",
            row_group_size=100,
        )
    return str(folder)


def write_export(folder: Path, export: RecordsByTable) -> str:
    """Write one CSV file per table and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, records in export.items():
        lines = [",".join(SOURCE_TABLES[table]), *records]
        (folder / f"shop_{table}_full.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def make_export_records(
    exports: Mapping[str, RecordsByTable], headers: Mapping[str, str] | None = None
) -> list[tuple]:
    """Build ``export_records`` rows from exports keyed by date. ``headers`` overrides CSV headers by file name."""
    rows = []
    for export_date, export in exports.items():
        for table, records in export.items():
            file_name = f"{export_date}/{table}.csv"
            header = (headers or {}).get(
                file_name, ",".join(SOURCE_TABLES.get(table, ()))
            )
            rows += [
                (export_date, table, file_name, index, text)
                for index, text in enumerate([header, *records])
            ]
    return [(record_id, *row) for record_id, row in enumerate(rows)]


def make_edge_case_marketplace(seed: int = 7) -> Marketplace:
    """Generate low-cardinality data so that nulls, ties, duplicates, orphan rows and hot keys occur together."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_key(prefix: str, num_keys: int) -> str | None:
        """Return a skewed key: the first key about a third of the time, and occasionally a null or unmatched one."""
        return (
            f"{prefix}0"
            if rng.random() < 1 / 3
            else pick(None, "", *(f"{prefix}{n}" for n in range(num_keys + 2)))
        )

    def random_time() -> datetime | None:
        day = pick(
            "2017-01-01",
            "2017-01-02",
            "2018-05-31",
            "2018-06-04",
            "2018-07-02",
            "2018-08-19",
            "2018-08-20",
        )
        return pick(
            None,
            *(
                datetime.fromisoformat(f"{day} {time}")
                for time in ("00:00", "12:00", "23:59:59") * 3
            ),
        )

    def random_amount() -> str | None:
        return pick(None, "0", "-10", "10", "10", "20", "0.000000001", "1234.56")

    def random_order(order_id: str) -> tuple:
        status = pick(*["delivered"] * 8, "canceled", "shipped", "Delivered", "", None)
        return order_id, random_key("c", 12), status, *(random_time() for _ in range(5))

    def random_address() -> tuple:
        city = pick(
            "SÃO-joão d'el rei",
            " a  b\tc",
            "",
            None,
            "x_y/z(w)",
            "évora 2a",
            "ÉCOLE.é",
        )
        return (
            pick("01234", "1234", "99999", "50000", None),
            city,
            pick("SP", "sp", None),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), k=len(rows) + len(rows) // 4
        )

    def random_update(update_id: int) -> tuple:
        changed_at = datetime(2018, pick(10, 11), pick(1, 2))
        received_at = changed_at + pick(
            timedelta(0), timedelta(hours=24), timedelta(hours=24, seconds=1)
        )
        return (
            update_id,
            changed_at,
            received_at,
            *random_order(f"o{rng.randrange(1, 42)}"),
        )

    categories = ("casa", "lar", "bebe", "Bebe", "", "unknown", "sem_nome", None)
    payment_types = (
        "credit_card",
        "credit_card",
        "boleto",
        "BOLETO",
        " voucher",
        "not_defined",
        None,
    )
    return {
        "raw_orders": add_duplicates(
            [
                ("o0", "c0", "delivered", "2018-06-04"),
                *(random_order(f"o{n}") for n in range(1, 40)),
            ]
        ),
        "raw_order_items": add_duplicates(
            [
                (
                    random_key("o", 40),
                    pick(None, *range(1, 9)),
                    random_key("p", 15),
                    random_key("s", 12),
                    random_time(),
                    random_amount(),
                    random_amount(),
                )
                for _ in range(400)
            ]
        ),
        "raw_order_payments": add_duplicates(
            [
                (
                    random_key("o", 40),
                    pick(1, 2, None),
                    pick(*payment_types),
                    pick(0, 1, 3, None),
                    random_amount(),
                )
                for _ in range(120)
            ]
        ),
        "raw_order_reviews": add_duplicates(
            [
                (
                    random_key("r", 3),
                    random_key("o", 40),
                    pick(1, 5, 0, 9, None),
                    None,
                    "a\nb",
                    random_time(),
                    random_time(),
                )
                for _ in range(120)
            ]
        ),
        "raw_products": [
            (f"p{n}", pick(*categories), 1, None, pick(0, 2), pick(0, None))
            for n in range(16)
        ],
        "raw_sellers": [(f"s{n}", *random_address()) for n in (*range(12), 99)],
        "raw_customers": [
            (f"c{n}", random_key("u", 4), *random_address()) for n in range(12)
        ],
        "raw_geolocation": add_duplicates(
            [
                (
                    random_address()[0],
                    pick(-23.5, -3.0, 0.0, 90.0, 90.1, None, float("nan")),
                    pick(-46.6, 0.0, 180.0, -181.0),
                )
                for _ in range(60)
            ]
        ),
        "raw_category_translation": [
            ("casa", "home"),
            ("lar", "home"),
            ("bebe", "baby"),
            ("sem_nome", None),
        ],
        "raw_order_updates": add_duplicates(
            [random_update(update_id) for update_id in range(30)]
        ),
        "export_records": _make_edge_case_export_records(),
    }


def _make_edge_case_export_records() -> list[tuple]:
    first, second, third = VALID_EXPORT["orders"]
    incomplete = {
        "orders": [
            first.replace("o1", '"o1"'),
            second.replace("delivered", "x"),
            third + ",",
            ",c9,created,,,,,",
        ],
        "products": [],
        "notes": ['not "a known table'],
    }
    malformed = VALID_EXPORT | {
        "orders": [first, "o4,c1,created,,,,,", "o4,c1,shipped,,,,,", first],
        "order_payments": [
            'o1,1,boleto,1,"12,50"',
            "o1,1.5,boleto,x,1",
            "o1,9223372036854775808,,,",
            "",
        ],
        "order_reviews": [
            "r3,o1,4,,,2017-02-30 10:00:00,",
            'r4,o1,4,,"open,,',
            'r5,o1,4,,a"b,,',
        ],
        "products": [],
        # Both records are malformed, although they would look valid if read as lines of a file.
        "sellers": ["s1,1,a,SP\ns2,2,b,SP"],
        "customers": ["\N{BYTE ORDER MARK}c1,u1,01310,rio,RJ"],
    }
    headers = {
        "2018-09-01/sellers.csv": '\N{BYTE ORDER MARK}"seller_id",seller_zip_code_prefix,seller_city,seller_state',
        "2018-09-01/products.csv": '"product_id',
        "2018-09-03/sellers.csv": "seller_id,seller_zip_code_prefix,seller_state,seller_city",
        "2018-09-03/customers.csv": "CUSTOMER_ID,customer_city,customer_city",
    }
    return make_export_records(
        {"2018-09-01": VALID_EXPORT, "2018-09-02": incomplete, "2018-09-03": malformed},
        headers,
    )
