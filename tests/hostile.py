"""A small, mostly dirty dataset: nulls, duplicates, ties, cycles and malformed JSON.

All data is synthetic, and the corrupted text is intentional. Values are sampled from short
lists, so that keys collide and prices tie far more often than in real feeds.
"""

import json
from datetime import datetime, timedelta
from random import Random

from ratebook.schemas import inputs
from ratebook.schemas.matrix import HISTORY, MEASURES
from tests import builders
from tests.builders import DataFolder, day, plans

_SKU_NAMES = ["A", "a", "B", "C", "D", "É", "G1", "G10", "G2", "😀", "ﬁ"]
_REGIONS = ["east", "east", "East", "west"]
_RUNS = [day(17), day(18), day(18.75), day(20)]
_MALFORMED_JSON = [
    None,
    "null",
    "NULL",
    "",
    " ",
    "[]",
    "{}",
    "7",
    '"[]"',
    '[{"a',
    "[1]]",
    "['east']",
]
_CAPABILITY_VALUES = {
    "vCPUs": ["2", "2", "4", " 8 ", "+16", "064", "0", "-1", 4, "null", None, "1.5"],
    "MemoryGB": ["8", "8", "3.5", "1e1", ".5", "0.00000000005", "null", "3,5"],
    "GPUs": ["0", "1", "1", "4", "null", "3000000000"],
    "PremiumIO": ["True", "FALSE", " y ", "of", "0", "tru", True, "o"],
    "RdmaEnabled": ["True", "False", "on"],
    "CpuArchitectureType": ["Arm64", "arm64", "x64", " Arm64"],
    "ConfidentialComputingType": ["SNP", "", "null"],
    "MaxNetworkInterfaces": ["2", "null", "4"],
    "MaxNetworkInterfaceS": ["8", "8", "8", "many"],
    "MaxSizeGiB": ["64", "64", "512", "4096", "x"],
    "MaxIOps": ["200", "2000", "15000", "199"],
    "MaximumPlatformFaultDomainCount": ["03", "2", "\t2"],
    "SupportsAutoplacement": ["true", "N", "maybe"],
    "vcpus": ["99"],
    None: ["nameless"],
}
_PARENTS = {
    "A": "B",
    "B": "C",
    "a": "gone",
    "G1": "G2",
    "G2": "G1",
    "G10": "G1",
    "D": "D",
}
_RETIREMENT_DATES = ["2027-09-30", " 9/3/2026 ", "2027-02-30", "13/1/2027", "2027"]


def shuffled(rows: list, random: Random) -> list:
    rows = list(rows)
    random.shuffle(rows)
    return rows


def populate_inputs(data: DataFolder, seed: int) -> None:
    random = Random(seed)
    for _ in range(2):
        data.add(inputs.SKU_RECORDS, [_random_record(random) for _ in range(400)])
        items = [_random_item(random) for _ in range(600)]
        duplicates = [
            {**item, "item_id": -item["item_id"]}
            for item in shuffled(items, random)[:30]
        ]
        data.add(inputs.PRICE_ITEMS, items + duplicates)
        data.add(inputs.SKU_EXPORTS, _random_exports(random))
        data.add(inputs.PRICE_PAGES, _random_pages(random))
        history = [_random_history_row(random) for _ in range(500)]
        data.add(HISTORY, history + shuffled(history, random)[:30])
    data.add(
        inputs.SKU_RECORDS, [builders.sku_record(f"twin {f}", family=f) for f in "xy"]
    )
    data.add(
        inputs.PRICE_CRAWLS,
        [builders.crawl(crawl_id, "page-0") for crawl_id in range(1, 9)],
    )
    deliveries = [
        (_RUNS[0], day(17.1)),
        (_RUNS[2], day(19)),
        (_RUNS[1], day(19)),
        (day(19), day(19.5)),
    ]
    data.add(
        inputs.DELIVERIES,
        [builders.manifest(*times) for times in [*deliveries, *deliveries[:1]]],
    )
    data.add(inputs.DELIVERIES, [builders.manifest(_RUNS[3], day(20.001))])


def _maybe_edge_case(
    random: Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _random_capabilities(random: Random, name: str) -> str | None:
    names = [capability for capability in _CAPABILITY_VALUES if random.random() < 0.6]
    names += _maybe_edge_case(
        random, [], [["vCPUs"], ["vcpus"], ["MaxNetworkInterfaceS"]]
    )
    entries = [
        {"name": n, "value": random.choice(_CAPABILITY_VALUES[n])} for n in names
    ]
    if name in _PARENTS:
        entries.append(
            {"name": "ParentSize", "value": random.choice([_PARENTS[name], "null"])}
        )
    if name in ("B", "G1", "É"):
        entries.append(
            {"name": "RetirementDateUtc", "value": random.choice(_RETIREMENT_DATES)}
        )
    entries += _maybe_edge_case(
        random, [], [[None], [3], [{"name": "GPUs"}], ['{"name": "GPUs"}'], [[]]]
    )
    random.shuffle(entries)
    return _maybe_edge_case(random, json.dumps(entries), _MALFORMED_JSON)


def _random_record(random: Random) -> dict:
    name = random.choice(_SKU_NAMES)
    region = random.choice(_REGIONS)
    types = [
        "disks",
        "hostGroups/hosts",
        "snapshots",
        "availabilitySets",
        "DISKS",
        None,
    ]
    location_info = {
        "location": region,
        "zones": random.choice([["1", "2"], ["1", "1"], [], None]),
    }
    restriction = {
        "type": random.choice(["Location", "Zone", "Zone", "zone", None]),
        "values": random.choice([[region.upper()], ["north"], None]),
        "restrictionInfo": random.choice([{"zones": ["1"]}, {}, None]),
        "reasonCode": random.choice(["Quota", "NotAvailable", None]),
    }
    edge_case_locations = [
        *_MALFORMED_JSON,
        '["east", "west"]',
        "[null]",
        "[1]",
        "[ ]",
        ' [ "west" ] ',
    ]
    return builders.sku_record(
        _maybe_edge_case(random, name, [None, "null", "NULL", ""]),
        run_ts=(run_ts := random.choice(_RUNS)),
        landed_at=run_ts + timedelta(minutes=random.choice([0, 1, 5000])),
        subscriptionid=_maybe_edge_case(random, "sub-a", ["sub-b"]),
        resourcetype=_maybe_edge_case(random, "virtualMachines", types, 0.5),
        family=random.choice(["one", "one", "two", "null", None]),
        size=random.choice(["P4", "null", None]),
        locations=_maybe_edge_case(random, json.dumps([region]), edge_case_locations),
        capabilities=_random_capabilities(random, name),
        locationinfo=_maybe_edge_case(
            random, json.dumps([location_info]), _MALFORMED_JSON
        ),
        restrictions=_maybe_edge_case(
            random, json.dumps([restriction]), _MALFORMED_JSON, 0.4
        ),
    )


def _price(random: Random) -> str | None:
    edge_cases = [None, "0", "-0.5", "0.0000000001", "12345678.0123456789"]
    return _maybe_edge_case(
        random,
        random.choice(["0.1", "0.19", "0.2", "0.3", "1", "1.5"]),
        edge_cases,
        0.2,
    )


def _random_item(random: Random) -> dict:
    sku_names = [
        "D2",
        "D2 v3",
        "Spot",
        "D2 Spot",
        "D2\tv3 ",
        "D2 v3 x",
        "D v Low Priority",
        "",
    ]
    start_dates = [
        "2025-02-18",
        "2025-02-19T23:30:00-05:00",
        "2025-02-30",
        "2025-2-1",
        "",
        None,
    ]
    one_year = ("1 Year", _price(random))
    three_year = ("3 Years", _price(random))
    edge_case_plans = [
        [],
        plans(one_year),
        plans(one_year, three_year),
        [None, *plans(one_year, one_year)],
        plans(("x" * 51, 1)),
    ]
    return builders.price_item(
        _price(random),
        _maybe_edge_case(
            random, random.choice(_SKU_NAMES[:5]), [None, "", "unlisted", "é"]
        ),
        _maybe_edge_case(random, random.choice(_REGIONS), [None, "", "WEST"]),
        run_ts=(run_ts := random.choice([*_RUNS, day(21)])),
        landed_at=run_ts + timedelta(minutes=random.choice([0, 9.999, 10, 5000])),
        meterid=random.choice(["m1", "m2", "M1", "", None]),
        productid=random.choice(["p1", "p2", None]),
        metername=_maybe_edge_case(random, "meter", ["😀" * 100, "é" * 101, "null"]),
        productname=random.choice(
            ["D Series", "D Basic", "D Series Windows", "D series", None]
        ),
        skuname=_maybe_edge_case(random, random.choice(sku_names), [None]),
        servicefamily=random.choice(["Compute", None]),
        servicename=_maybe_edge_case(random, "Virtual Machines", ["Storage", None]),
        type=_maybe_edge_case(
            random, "Consumption", ["Reservation", "Reservation", "DevTest", None], 0.4
        ),
        reservationterm=random.choice([None, "1 Year", "3 Years", "5 Years"]),
        currencycode=_maybe_edge_case(random, "USD", ["EUR", None, "USD-PREVIEW"]),
        tierminimumunits=_maybe_edge_case(
            random, 0, [100, 5000.5, 2_000_000, -1, None], 0.3
        ),
        effectivestartdate=_maybe_edge_case(
            random, "2024-03-01T00:00:00Z", start_dates, 0.3
        ),
        isprimarymeterregion=random.choice([True, False, None]),
        savingsplan=_maybe_edge_case(
            random,
            random.choice([None, plans(three_year, one_year)]),
            edge_case_plans,
            0.3,
        ),
    )


def _random_exports(random: Random) -> list[dict]:
    nested = {
        "resourceType": "disks",
        "capacity": {"z": 1, "a": ["é"]},
        "size": 4,
        "Name": "x",
    }
    mixed_type_body = json.dumps(
        [1, nested, None, '{"name": "quoted"}', [nested]], indent=1
    )
    bodies = [[_random_record(random) for _ in range(40)] for _ in range(5)] + [
        mixed_type_body,
        *_MALFORMED_JSON,
    ]
    return [
        builders.export(b, subscriptionid=_maybe_edge_case(random, "sub-a", ["sub-b"]))
        for b in bodies
    ]


def _random_pages(random: Random) -> list[dict]:
    def random_api_item() -> dict:
        item = _random_item(random)
        item["unitprice"] = _maybe_edge_case(
            random, item["unitprice"], [1.5e-05, 12, " 2 ", "n/a", True]
        )
        item["isprimarymeterregion"] = random.choice(
            [True, False, "Yes", 0, None] * 5 + ["?"]
        )
        return item

    malformed_bodies = [
        '{"Items": [5, {"unitPrice": 2}, null], "NextPageLink": "page-1"}',
        '{"Items": {"unitPrice": 2}, "NextPageLink": "page-2"}',
        '{"Items": "[{}]", "nextPageLink": "page-3"}',
        '{"Items": [{"unitPrice": 3, "savingsPlan": "none"}]}',
        '{"Items": [{"unitPrice": 4}]}}',
        '{"Items": [{"unitPrice": 4}]',
        '[{"Items": [{"unitPrice": 4}]}]',
    ]
    well_formed_bodies = [
        [random_api_item() for _ in range(random.randrange(12))] for _ in range(30)
    ]
    return [
        builders.page(
            body,
            f"page-{(page_number := random.randrange(5))}",
            _maybe_edge_case(
                random,
                f"page-{(page_number + 1) % 5}",
                [None, "", 3, "page-9", "page-1"],
                0.3,
            ),
            crawl_id=random.randrange(8),
            landed_at=day(22) + timedelta(seconds=random.randrange(2)),
        )
        for body in [*well_formed_bodies, *malformed_bodies, *_MALFORMED_JSON]
    ]


def _random_history_row(random: Random) -> dict:
    # Ordinary days plus edge cases: two timestamps on one day, exactly noon, a one-week gap to the
    # microsecond, an announced run, the landed run, and a time in New York's DST gap.
    timestamps = [
        day(n) for n in (-14, -13, 1, 1.5, 2, 3, 4, 5.25, 5.75, 8, 9, 12, 17, 22)
    ]
    timestamps += [day(10) - timedelta(microseconds=1), datetime(2025, 3, 9, 2, 30)]
    return builders.history_row(
        random.choice(timestamps),
        random.choice(_SKU_NAMES),
        random.choice(_REGIONS),
        vcpus=_maybe_edge_case(random, random.choice([2, 3, 8, 32]), [None, 0]),
        instance_memory=_maybe_edge_case(
            random, random.choice([3.5, 16, 64, 128]), [None, -1]
        ),
        instance_storage=random.choice([None, None, 0, 1, 4]),
        **{measure: _price(random) for measure in MEASURES},
    )
