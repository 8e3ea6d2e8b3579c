"""Small test tables of edge-case rows. All values, including the corrupt ones, are synthetic."""

import datetime as dt
import json
import random
import sqlite3
from collections.abc import Mapping, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLE_SCHEMAS, DATABASE_TABLES, RAW_TABLES, to_ddl

SOURCES = [name for name in TABLE_SCHEMAS if name not in RAW_TABLES]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Some run IDs look like numbers.
LOADS = {
    dt.date(2025, 4, 30): "000000000012",
    dt.date(2025, 5, 31): "12345e678901",
    dt.date(2025, 6, 30): "abcdef012345",
    dt.date(2025, 7, 1): "000000000000",
}

TIMESTAMPS = [
    None,
    "",
    "2025",
    "ontem",
    "01/06/2025 10:00",
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06-01 10:00",
    "2025-06-01T10:00:00.1234567",
    "2025-06-01Z",
    "2025-03-31",
    "\xa02025-04-30 09:00:00\n",
    "2025-05-31 08:59:59.999999",
    "2025-05-31T09:00:00Z",
    "2025-05-31T22:30:00-03:00",
    "2025-06-01T01:00:00.5+05:30",
    "2025-06-12 12:00:00",
    "2025-06-20 12:00:00",
    "2025-06-30 09:00:00",
    "1970-01-01 00:00:00",
    "2035-01-01 00:00:00",
]
PRICES = [
    None,
    "",
    " ",
    "NaN",
    "1.2.3",
    ".",
    "sob consulta",
    "0",
    "10",
    "10.005",
    "-3.20",
    "+4.5",
    "1.0049996",
    "0.0000005",
    " 19.90\t",
    "1e2",
    ".5",
    "5.",
    "R$ 9.90",
    "9,90",
    "7,5",
    "7,50 ",
    "R$ 2.480,15",
    "2,480.15",
    "48.90 BRL",
    "1,2,34",
    "999999999999.5",
    "9999999999999",
]
CATEGORIES = [
    None,
    "",
    " \t",
    "Áudio",
    "Audio",
    "áudio",
    " Cozinha\xa0",
    "Cozinha",
    "sem_categoria",
]
SIGNUP_DATES = [None, "2020-01-05", " 2020-01-05", "2021-02-29", "2020-1-5", "2022"]
STATUSES = [
    None,
    " ",
    "pago",
    " PAGO\n",
    "cancelado",
    "reembolsado",
    "pendente",
    "págo",
]
OFFER_PRICES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -1.5,
    9.75,
    9.75,
    20.5,
]
NAMES = [
    "",
    "★",
    "Panela Inox KM757 Preto",
    "PRETO km757 panela-inox",
    "Panela Inox KM757",
    "Rádio Bambu AB1 Leve",
    "Rádio Bambu AB1 Leve Novo",
    " Rádio Bambu ",
    "Vaso",
    "vaso!",
    "a b c d e f g h i j k l",
    "a b c d e f g h i",
    "b c d e f g h i j k l m n",
]

PAGES = [
    None,
    "",
    "<html><body><div>nothing to see</div></body></html>",
    "<dl><dt>Vaso</dt><dd>39.32</dd></dl><script>var p = '<div><b>x</b> 19.90</div>';</script>",
    '<div data-product=" Tênis " data-store=" Loja A ">'
    '<span class="pc-cat"> Cal <b>çados</b></span>'
    "<span>R$&nbsp;354.69</span><span>Em estoque</span></div>"
    '<A DATA-PRODUCT="A &amp; B" data-store><i class=LOCATION></i><i class="cat">x</i>esgotado</A>',
    '<div data-product="Sem preço">consulte</div><table><tr><td>x</td><td>1,00</td></tr></table>',
    '<div data-product="\xa0"><h3>Card</h3>2,480.15</div><img data-product="Foto" src=a/>3,50',
    "<table><tr><th>p</th></tr><tr><td>Mesa</td><td></td><td>Móveis</td><td>1.202,18</td></tr>"
    "<tr><td><table><tr><td>Inner<td>58,68 sem estoque</table></td></tr><tr><td>2.480.15</td></tr>",
    "<tr><td>outside</td><td>9,99</td></tr>"
    "<ul><li><span>Um</span> 1,00<li><span>Dois</span> 2,00</ul>",
    '<div><div title=" T "><h3>H</h3><p>41.25<!-- 9,99 --></p></font></div></div>'
    '<article title=""><strong> A <b>B</b> </strong>2480.15 Disponível</article>'
    "<li><span></span><h1>late</h1>5,00</li><div><h2>Two</h2>1,00 2,00</div>",
    "<!DOCTYPE html><style>.a{opacity:0.85}</style><div class='a>b'><h4>1 < 2 &lt; 3</h4>"
    "12,<sup>50</sup> 7,77<br/><span/></div><div><h4>Cut off</h4>8,88",
    "<table><tr><td>1,00 sem</td><td>estoque</td></tr>"
    "<tr><td>2,00 sem<td></td></td><td>estoque</tr>"
    "<tr><td>3,00 em</td>esgotado<td><b>Estoque</b></td></tr><tr>4,00<td>no price</td></tr>"
    "<tr><td>5,00<td>estoque sem</tr></table>",
    "sem<div title=a>estoque 1,00 <b>em</b></div><div title=b>estoque 2,00 sem<i>estoque</i></div>",
]

BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '[{"data": [], "has_next": true}]',
    "<html>sem resposta</html>",
    '{"data": [{"order_id": 1',
    '{"data": [], "has_next": true} trailing',
    '{"data": [], "has_next": true}, {}',
    '{"data": [{"order_id": 77}], "has_next": true},{"end_of_body":true}] junk',
    "{'data': [], 'has_next': true}",
    '{"data": [{"order_id": 01}], "has_next": true}',
    '{"data": [{"unit_price": NaN}], "has_next": true}',
    "{}",
    '{"data": {"order_id": 1}, "has_next": true, "total_records": "3"}',
    '{"data": null, "has_next": "true", "total_records": 3.0}',
    '{"data": [5, "{\\"order_id\\": 9}", null, [{"order_id": 8}], {}], "has_next": true}',
    '{"has_next": true, "total_records": 2, "data": [{"order_id": 2, "unit_price": 151.30,'
    ' "quantity": 1.0, "status": 7, "order_ts": true, "updated_at": 1E+2},'
    ' {"order_id": "3", "customer_id": 9223372036854775808, "product_id": -9223372036854775808,'
    ' "unit_price": -0.0, "status": {"a": [1.50, "x|"], "status": "no"}, "order_ts": [1, "2"]}]}',
    '{\n "data" : [ {"order_id"\t: 4, "note": "a \\"12\\": 3 {", "status": "n\\u00e3o | 1|",'
    ' "unit_price": "", "order_ts": "\\\\", "updated_at": "true"} ],\n "has_next": 1\n}',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table. Low cardinality makes ties and duplicates common."""
    choice = random.Random(seed).choice

    def make_id(upper_bound: int) -> int | None:
        return choice([None, -1, 1, 1, *range(1, upper_bound)])

    def make_customer() -> dict:
        return {
            "customer_id": choice([None, *range(1, 20)]),
            "customer_name": choice(
                [" Ana ", "Ana", "Ana", "ana", "Zé", "Zé", "\U0001f33f", "Ａ"]
            ),
            "tax_id": choice(
                [None, " ", "111", " 111", "222", "a@x", *map(str, range(25))]
            ),
            "email": choice([None, "", "A@x ", "a@x", *(f"{n}@x" for n in range(12))]),
            "city": choice(["Recife", "Recife\n", None]),
            "state_code": choice([" pe", "PE"]),
            "signup_date": choice(SIGNUP_DATES),
            "segment": choice([None, "\t", "varejo", "varejo ", "VAREJO", "atacado"]),
        }

    def make_product() -> dict:
        return {
            "product_id": choice([None, *range(1, 22)]),
            "product_name": choice([None, *NAMES]),
            "category": choice(CATEGORIES),
            "list_price": choice([*PRICES, "12,34\n"]),
            "active": choice(
                [None, "1", " S ", "NÃO", "não", "nao", "True", "0", "?", ""]
            ),
        }

    def make_item() -> dict:
        return {
            "item_id": choice([None, *range(1, 150)]),
            "order_id": make_id(2),
            "customer_id": make_id(24),
            "product_id": make_id(26),
            "item_ts": choice(TIMESTAMPS),
            "quantity": choice([None, -2, 0, 1, 1, 2, 3, 40]),
            "unit_price": choice(PRICES + ["10", "25.5"] * 10),
        }

    def make_order() -> dict:
        return {
            "order_id": choice([None, *range(1, 50)]),
            "customer_id": make_id(4),
            "product_id": choice([None, 1, 2]),
            "quantity": choice([None, -1, 1, 3]),
            "unit_price": choice(PRICES),
            "status": choice(STATUSES),
            "order_ts": choice(TIMESTAMPS),
            "updated_at": choice(TIMESTAMPS[:3] + TIMESTAMPS[-2:]),
        }

    def make_offer() -> dict:
        return {
            "product_name": choice(NAMES),
            "store": choice([None, "A", "a"]),
            "category": choice([*CATEGORIES, "Usados"]),
            "price": choice(OFFER_PRICES),
            "stock_status": choice([None, "em_estoque", "indisponivel", "outro"]),
        }

    def make_raw_rows(
        make_row, rows_per_load: int, missing_date: dt.date | None = None
    ) -> list[dict]:
        rows = []
        for date, run_id in LOADS.items():
            load = [
                make_row() | {"ingestion_date": date, "run_id": run_id}
                for _ in range(rows_per_load)
            ]
            rows += [] if date == missing_date else load + load[:3]
        # Re-ingest some rows unchanged in a later load.
        return rows + [
            row | rows[-1] | {k: row[k] for k in make_row()} for row in rows[:12]
        ]

    def make_valid_body() -> str:
        records = [make_order() for _ in range(choice([0, 1, 3]))]
        has_next = choice([True] * 4 + [False])
        return json.dumps(
            {"data": records, "has_next": has_next, "total_records": choice([1, 3])}
        )

    def make_body() -> str | None:
        return choice(
            [make_valid_body(), make_valid_body(), make_valid_body(), choice(BODIES)]
        )

    start = dt.datetime(2025, 7, 1, 9, tzinfo=dt.UTC)
    http_statuses = [200] * 6 + [429, 500]
    requests = [
        (choice(range(1, 16)), choice(range(1, 6)), choice(http_statuses))
        for _ in range(110)
    ]
    responses = [(*request, make_body()) for request in requests]
    responses += [(100 + n, 1, 200, body) for n, body in enumerate(BODIES)]
    urls = [
        "https://A.example/x?y",
        "https://a.example#z",
        "http://b.example",
        "://",
        "no-scheme",
    ]
    return {
        "src_customers": [
            make_customer() | {"customer_id": make_id(26)} for _ in range(25)
        ],
        "src_products": [make_product() for _ in range(15)],
        "src_order_items": [make_item() for _ in range(70)],
        "raw_customers": make_raw_rows(make_customer, 22),
        "raw_products": make_raw_rows(
            make_product, 16, missing_date=dt.date(2025, 5, 31)
        ),
        "raw_order_items": make_raw_rows(make_item, 110),
        "raw_orders": make_raw_rows(make_order, 45, missing_date=dt.date(2025, 4, 30)),
        "raw_competitor_prices": make_raw_rows(
            make_offer, 40, missing_date=dt.date(2025, 6, 30)
        ),
        "order_feed_pages": [
            dict(
                zip(
                    TABLE_SCHEMAS["order_feed_pages"],
                    (n, pull_id, page, start, status, body),
                )
            )
            for n, (pull_id, page, status, body) in enumerate(responses)
        ],
        "price_pages": [
            {
                "page_id": n,
                "url": choice(urls) if html else "http://closed.example/",
                "fetched_at": start + dt.timedelta(minutes=choice([0, 9, 10, 35])),
                "html": html,
            }
            for n, html in enumerate(
                PAGES * 2 + [generate_tag_soup(choice) for _ in range(60)]
            )
        ],
    }


def generate_tag_soup(choice) -> str:
    """Generate a malformed HTML page from randomly ordered tags and text."""
    tags = [
        "div",
        "LI",
        "article",
        "table",
        "tr",
        "tr",
        "td",
        "td",
        "th",
        "span",
        "h2",
        "p",
        "br",
    ]
    attributes = [""] * 12 + [
        ' data-product="P"',
        ' class="Cat"',
        ' title="T"',
        " data-store=S",
    ]
    texts = [
        "1,50",
        "2.480,15",
        "3.99",
        "Mesa",
        "em estoque",
        "sem",
        " ",
        "&amp;",
        "<!-- 9,99 -->",
    ]

    def make_fragment() -> str:
        start_tag = f"<{choice(tags)}{choice(attributes)}>"
        return choice(
            [start_tag] * 3 + [f"</{choice(tags)}>", choice(texts), choice(texts)]
        )

    return "".join(make_fragment() for _ in range(choice([8, 20, 40])))


def create_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        create_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def generate_two_day_dataset() -> dict[str, list[dict]]:
    """Generate all tables, plus a next-day snapshot of each source table."""
    next_day = tables(seed=99)
    return tables() | {f"{name}_next": next_day[name][:-1] for name in SOURCES}


def write_folder(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    for name in SOURCES:
        next_day_table = create_arrow_table(name, rows_by_table.get(f"{name}_next", []))
        pq.write_table(next_day_table, data_dir / f"{name}_next.parquet")
    return str(data_dir)


def write_database(path: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the three extracts to a SQLite file, using untyped columns that accept any value."""
    with closing(sqlite3.connect(path)) as connection, connection:
        for extract, table in DATABASE_TABLES.items():
            columns = list(TABLE_SCHEMAS[extract])
            connection.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            insert_sql = f"INSERT INTO {table} VALUES ({', '.join(f':{name}' for name in columns)})"
            connection.executemany(insert_sql, rows_by_table[extract])
    return str(path)
