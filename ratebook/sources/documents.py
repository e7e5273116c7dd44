"""Raw documents in the landing area, stored as one JSON file each.

    sku_exports.json/<subscription>/<any name>.json
    price_pages.json/<crawl id>/<percent-encoded URL>.json

A document's ID is a hash of its relative path, and ``landed_at`` is the file's modification time.
Every file must be listed and opened, so land feeds with many millions of documents as a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from ratebook.schemas.table import Table

FILE_SCHEMA = "body string"


def to_landing_schema(files_df: DataFrame, table: Table) -> DataFrame:
    """Map whole-text file rows to the ``sku_exports`` or ``price_pages`` schema."""
    # Spark returns paths as URIs with literal plus signs, which url_decode would turn into spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substring_index(path, "/", -2)
    folder, file_name = (
        substring_index(relative_path, "/", index) for index in (1, -1)
    )
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"
    )
    columns = {
        "export_id": xxhash64(relative_path),
        "page_id": xxhash64(relative_path),
        "subscriptionid": folder,
        "crawl_id": folder.cast("bigint"),
        "page_url": url_decode(regexp_replace(file_name, r"\.json\z", "")),
        "landed_at": expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}"),
        "body": col("body"),
    }
    return files_df.select(*[columns[name].alias(name) for name in table.columns])
