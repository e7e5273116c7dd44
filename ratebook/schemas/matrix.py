"""Schemas for the price matrix and its history.

An *offer* is a VM size (``name``) in a region (``location``). A *measure* is its hourly price for
one operating system and purchase model. A *snapshot* is the full matrix for one run.
"""

from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table

OFFER_KEY = ("name", "location")
OPERATING_SYSTEMS = ("linux", "windows")
PURCHASE_MODELS = (
    "on_demand_cost",
    "savings_price_1_year",
    "savings_price_3_years",
    "reservation_1_year",
    "reservation_3_years",
    "spot_cost",
)
MEASURES = tuple(
    f"{os_name}_{model}" for os_name in OPERATING_SYSTEMS for model in PURCHASE_MODELS
)

VM_PRICING = Table(
    "vm_pricing",
    {
        "name": "string",
        "location": "string",
        "instance_memory": DECIMAL,
        "vcpus": "int",
        # Despite its name, this is the GPU count; downstream reports depend on the name.
        "instance_storage": DECIMAL,
        **dict.fromkeys(MEASURES, DECIMAL),
        "run_timestamp": TIMESTAMP,
    },
    partition_by="run_timestamp",
)
HISTORY = Table("vm_pricing_history", VM_PRICING.columns, partition_by="run_timestamp")
