"""Input table schemas: landed documents and the archive of raw records from earlier runs."""

from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table, to_ddl

# Catalog record keys as they appear in exports. Table columns use the lowercase form.
RECORD_KEYS = (
    "resourceType",
    "name",
    "locations",
    "capabilities",
    "locationInfo",
    "restrictions",
    "apiVersions",
    "capacity",
    "costs",
    "family",
    "kind",
    "size",
    "tier",
)

# Savings plan keys as they appear in price pages, with their data types.
PLAN_KEYS = {"unitPrice": DECIMAL, "retailPrice": DECIMAL, "term": "string"}

# Scalar price item keys as they appear in price pages, with their data types.
ITEM_KEYS = {
    "currencyCode": "string",
    "tierMinimumUnits": DECIMAL,
    "reservationTerm": "string",
    "retailPrice": DECIMAL,
    "unitPrice": DECIMAL,
    "armRegionName": "string",
    "location": "string",
    "effectiveStartDate": "string",
    "meterId": "string",
    "meterName": "string",
    "productId": "string",
    "skuId": "string",
    "productName": "string",
    "skuName": "string",
    "serviceName": "string",
    "serviceId": "string",
    "serviceFamily": "string",
    "unitOfMeasure": "string",
    "type": "string",
    "isPrimaryMeterRegion": "boolean",
    "armSkuName": "string",
}

RECORD_FIELDS = {key.lower(): "string" for key in RECORD_KEYS}
PLAN_FIELDS = {key.lower(): dtype for key, dtype in PLAN_KEYS.items()}
ITEM_FIELDS = {
    **{key.lower(): dtype for key, dtype in ITEM_KEYS.items()},
    "savingsplan": f"array<struct<{to_ddl(PLAN_FIELDS)}>>",
}

SKU_EXPORTS = Table(
    "sku_exports",
    {
        "export_id": "bigint",
        "subscriptionid": "string",
        "landed_at": TIMESTAMP,
        "body": "string",
    },
)
PRICE_CRAWLS = Table(
    "price_crawls",
    {"crawl_id": "bigint", "start_url": "string", "started_at": TIMESTAMP},
)
PRICE_PAGES = Table(
    "price_pages",
    {
        "page_id": "bigint",
        "crawl_id": "bigint",
        "page_url": "string",
        "landed_at": TIMESTAMP,
        "body": "string",
    },
)
SKU_RECORDS = Table(
    "sku_records",
    {
        "record_id": "bigint",
        "run_ts": TIMESTAMP,
        "landed_at": TIMESTAMP,
        "subscriptionid": "string",
        **RECORD_FIELDS,
    },
)
PRICE_ITEMS = Table(
    "price_items",
    {"item_id": "bigint", "run_ts": TIMESTAMP, "landed_at": TIMESTAMP, **ITEM_FIELDS},
)
DELIVERIES = Table(
    "deliveries",
    {
        "run_ts": TIMESTAMP,
        "completed_at": TIMESTAMP,
        "sku_path": "string",
        "price_path": "string",
    },
)
