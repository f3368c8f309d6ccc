"""Source exports for a small test shop. All names and data quality issues are synthetic."""

import csv
import json
import uuid
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martspark.sources import datasets

FIRST_LOAD = date(2026, 8, 11)
SECOND_LOAD = date(2026, 8, 15)
EARLY, LATE = date(2026, 8, 10), date(2026, 8, 14)


def make_order_line(transaction_id, **overrides):
    """Build a valid order line, then apply ``overrides``."""
    return {
        "transaction_id": transaction_id,
        "order_id": 1,
        "transaction_date": "2026-07-15",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": "2",
        "unit_price": "50.00",
        "discount": "0.00",
        "tax": "0.00",
        "gross_amount": "100.00",
        "net_amount": "100.00",
        "currency": "USD",
        "region_id": "R901",
        "sales_rep_id": "SR9001",
        "transaction_status": "Completed",
        "source_system": "TILL",
        "dt": EARLY,
    } | overrides


def order(order_id, **overrides):
    """Build a valid order header, then apply ``overrides``."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "order_date": "2026-07-15",
        "order_status": "Completed",
        "total_amount": "100.00",
        "currency": "USD",
        "region_id": "R901",
        "sales_rep_id": "SR9001",
        "source_system": "TILL",
        "dt": EARLY,
    } | overrides


def make_customer(customer_id, **overrides):
    """Build a default customer record, then apply ``overrides``."""
    return {
        "customer_id": customer_id,
        "customer_name": f" Shop {customer_id} ",
        "customer_type": "RETAIL",
        "customer_segment": "LONG-TAIL buyer",
        "country": "Narnia",
        "state": None,
        "city": "Lantern",
        "region": "R901",
        "industry": "Toys",
        "sales_rep_id": "SR9001",
        "customer_status": "Active",
        "created_date": "2025-01-01",
        "updated_date": "2025-06-01",
    } | overrides


def make_product(product_id, **overrides):
    """Build a default product record, then apply ``overrides``."""
    return {
        "product_id": product_id,
        "product_name": "Kite",
        "product_category": "Toys",
        "product_subcategory": "Outdoor",
        "brand": "Breeze",
        "unit_price": "50",
        "cost": "30",
        "product_status": "Active",
        "effective_date": "2025-01-01",
        "updated_date": "2025-01-01",
    } | overrides


FIRST_DELIVERY = {
    datasets.CUSTOMER: [
        make_customer("C1"),
        make_customer("C1"),
        make_customer("C1", city="Older", updated_date="2025-02-01"),
        make_customer("C2", updated_date=None),
        make_customer("C3", created_date="01/01/2025"),
        make_customer("C5", updated_date="2025-01-01"),
    ],
    datasets.PRODUCT: [
        make_product("P1"),
        make_product("P2", cost="10.005"),
        make_product("P3", cost="n/a", effective_date=None),
        make_product("P5", effective_date="2026-08-01"),
    ],
    datasets.REGION: [
        {"region_id": "R901", "region_name": "Moor", "territory": "Upland"},
        {"region_id": "R902", "region_name": "Moor", "state": ""},
    ],
    datasets.SALES_REP: [
        {
            "sales_rep_id": "SR9001",
            "sales_rep_name": 'Ash "Ace", Jr.',
            "region_id": "R901",
        },
        {"sales_rep_id": "SR9002", "hire_date": "2020-02-30"},
    ],
    datasets.CURRENCY: [
        {"currency_code": "USD", "exchange_rate_to_usd": "1"},
        {"currency_code": "EUR", "exchange_rate_to_usd": "1.1E0"},
        {"currency_code": "MXN", "exchange_rate_to_usd": ""},
    ],
    datasets.ORDER: [
        order(1),
        order(2, order_date="2026-03-01", currency="EUR"),
        order(3, order_status=" cancelled ", total_amount="0"),
        order(4, total_amount="-1"),
    ],
    datasets.TRANSACTION: [
        make_order_line("plain"),
        make_order_line("plain"),
        make_order_line("plain", dt=FIRST_LOAD),
        make_order_line(
            "messy",
            currency=" eur",
            transaction_status="  shipped ",
            net_amount=" 1.005e2",
        ),
        make_order_line(
            "no rate", currency="MXN", transaction_status="Returned", order_id=None
        ),
        make_order_line("rivals", net_amount="9.00"),
        make_order_line("rivals", net_amount="10.00"),
        make_order_line("corrected", net_amount="12,50"),
        make_order_line(
            "overtaken", customer_id="C4", transaction_date="2026-08-05", net_amount="7"
        ),
        make_order_line("overtaken", transaction_date="2026-02-03", dt=FIRST_LOAD),
        make_order_line("ahead", transaction_date="2026-08-13"),
        make_order_line("new product", product_id="P4"),
        make_order_line("half cured", product_id="P4", quantity="-1"),
        make_order_line(
            "recosted", product_id="P2", transaction_date="2026-06-20", quantity="0.5"
        ),
        make_order_line(
            "recategorized",
            product_id="P2",
            transaction_date="2026-01-20",
            customer_id="C2",
        ),
        make_order_line(
            "uncosted", product_id="P3", transaction_date="2025-11-05", quantity=""
        ),
        make_order_line(
            "before its product", product_id="P5", source_system='a,"b"\n\\ \u00fc'
        ),
        make_order_line(
            "undated customer", customer_id="C3", transaction_date="2026-05-20"
        ),
        make_order_line(
            "nowhere",
            region_id="r901",
            sales_rep_id=None,
            transaction_date="2023-12-31",
        ),
        make_order_line(None, customer_id=None, product_id="X"),
        make_order_line(None, customer_id="X", product_id=None),
    ],
}

SECOND_DELIVERY = {
    datasets.CUSTOMER_UPDATE: [
        make_customer("C1", region="R902", updated_date="2026-07-15"),
        make_customer("C2", state="Lantern", city=None, updated_date=None),
        make_customer("C3", industry="Games", updated_date="2026-05-01"),
        make_customer("C4", updated_date="2026-08-01"),
        make_customer("C5", industry="Games", updated_date="2025-01-01"),
    ],
    datasets.PRODUCT_UPDATE: [
        make_product(
            "P2", cost="20", product_category="Games", updated_date="2026-06-01"
        ),
        make_product("P4", updated_date="2026-08-12"),
        make_product("P5", cost="1", updated_date="2026-07-01"),
    ],
    datasets.ORDER: [
        order(1, order_status="Returned", dt=LATE),
        order(1, dt=SECOND_LOAD),
        order(2, order_date="2026-04-01", currency="EUR", dt=LATE),
        order(3, total_amount="n/a", dt=LATE),
        order(5, order_date="soon", customer_id="C99", dt=LATE),
    ],
    datasets.TRANSACTION: [
        make_order_line("plain", dt=SECOND_LOAD),
        make_order_line("plain", net_amount="1.00", dt=LATE),
        make_order_line("corrected", net_amount="12.50", dt=LATE),
        make_order_line(
            "late", transaction_date="2026-04-02", region_id="R902", dt=LATE
        ),
        make_order_line("future", transaction_date="2026-08-16", dt=LATE),
        make_order_line(None, customer_id=None, product_id="X", dt=LATE),
    ],
}


def get_all_rows(dataset):
    """Return the dataset's rows from both deliveries."""
    return FIRST_DELIVERY.get(dataset, []) + SECOND_DELIVERY.get(dataset, [])


def to_arrow_table(dataset, rows):
    """Convert records to an Arrow table with the schema of the dataset's Parquet export."""
    column_types = {"order_id": pa.int64(), "dt": pa.date32()}
    columns = [*dataset.columns, "dt"] if dataset.daily else dataset.columns
    return pa.Table.from_pylist(
        rows, pa.schema([(c, column_types.get(c, pa.string())) for c in columns])
    )


def write_exports(folder: Path, extra_rows=None) -> str:
    """Write both deliveries, plus any ``extra_rows``, to ``folder`` as Parquet exports."""
    for dataset in (*datasets.SOURCES, *datasets.UPDATE_FEEDS):
        rows = get_all_rows(dataset) + (extra_rows or {}).get(dataset, [])
        pq.write_table(
            to_arrow_table(dataset, rows), folder / f"{dataset.export}.parquet"
        )
    return str(folder)


def write_to_landing_zone(landing_dir: Path, delivery) -> str:
    """Add a delivery to the landing zone as CSV or JSON files, written without Spark."""
    for dataset, rows in delivery.items():
        rows_by_partition = defaultdict(list)
        for row in rows:
            rows_by_partition[f"dt={row['dt']}" if dataset.daily else ""].append(row)
        for partition, records in rows_by_partition.items():
            path = (
                landing_dir
                / dataset.folder
                / partition
                / f"{uuid.uuid4().hex}.{dataset.file_format}"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("w", newline="", encoding="utf-8") as file:
                if dataset.file_format == "json":
                    file.writelines(json.dumps(record) + "\n" for record in records)
                else:
                    values = (
                        [record.get(name) for name in dataset.columns]
                        for record in records
                    )
                    csv.writer(file, lineterminator="\n").writerows(
                        [dataset.columns, *values]
                    )
    return str(landing_dir)
