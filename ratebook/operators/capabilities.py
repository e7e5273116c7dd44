"""Pivot each record's capability list into typed columns."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    struct,
)

from ratebook.functions.capabilities import (
    capability_entries,
    parse_values,
    find_duplicate_names,
)
from ratebook.functions.json_text import is_malformed
from ratebook.functions.values import NULL_MARKER
from ratebook.operators.faults import fault_sql, concat_faults
from ratebook.operators.projection import record, with_computed
from ratebook.schemas.catalog import Capability


def with_capabilities(
    records: DataFrame, capabilities: Sequence[Capability]
) -> DataFrame:
    """Parse the capability list once and add a typed column per capability, plus ``faults``.

    Capabilities that are absent, marked missing, duplicated or unparseable become null. The last
    two are reported as faults, as is malformed JSON. Valid non-array JSON is treated as empty.

    Raw values are collected into one array per type and parsed together. Parsing each column
    separately would produce a plan that takes longer to compile than to run.
    """
    slots = _slots_by_kind(capabilities)
    raw_json = col("capabilities")
    entries = col("_entries")
    raw_values = {
        kind: array(*[expr(slot.lookup) for slot in slots[kind]]) for kind in slots
    }
    parsed_values = {kind: parse_values(col("_texts")[kind], kind) for kind in slots}

    candidates = defaultdict(list)
    faults = [fault_sql("capabilities", malformed="_is_malformed")]
    for slot in chain(*slots.values()):
        candidates[slot.capability.column].append(expr(slot.value))
        faults.append(
            fault_sql(
                slot.name, repeated=slot.is_repeated, unreadable=slot.is_unreadable
            )
        )
    columns = {column: coalesce(*exprs) for column, exprs in candidates.items()}

    extracted = records.withColumn(
        "_entries", capability_entries(raw_json)
    ).withColumns(
        {"_texts": record(**raw_values), "_repeated": find_duplicate_names(entries)}
    )
    is_invalid_json = entries.isNull() & is_malformed(raw_json)
    return (
        with_computed(
            extracted, _values=record(**parsed_values), _is_malformed=is_invalid_json
        )
        .withColumns({**columns, "faults": concat_faults(faults)})
        .drop("_entries", "_texts", "_repeated", "_values", "_is_malformed")
    )


class _CapabilitySlot:
    """SQL expressions for one capability spelling, stored at ``index`` in its type's arrays."""

    def __init__(self, capability: Capability, name: str, index: int):
        # Use a misspelling only if no entry has the canonical name. If any entry has a null name,
        # array_contains returns null instead of false when there is no match.
        has_canonical_name = f"array_contains(_entries.name, '{capability.name}')"
        is_applicable = (
            "true" if name == capability.name else f"{has_canonical_name} IS NOT TRUE"
        )
        position = f"CAST(array_position(_entries.name, '{name}') AS int)"
        path = f"`{capability.kind}`[{index}]"

        self.capability, self.name = capability, name
        self.lookup = f"IF({is_applicable}, get(_entries.value, {position} - 1), NULL)"
        self.is_repeated = f"array_contains(_repeated, '{name}') AND {is_applicable}"
        self.is_unreadable = (
            f"_values.{path} IS NULL AND _texts.{path} != '{NULL_MARKER}'"
        )
        self.value = f"IF({self.is_repeated}, NULL, _values.{path})"


def _slots_by_kind(
    capabilities: Sequence[Capability],
) -> dict[str, list[_CapabilitySlot]]:
    slots = defaultdict(list)
    for capability in capabilities:
        kind_slots = slots[capability.kind]
        for name in capability.spellings:
            kind_slots.append(_CapabilitySlot(capability, name, len(kind_slots)))
    return slots


def parse_distinct_capabilities(
    records: DataFrame,
    occurrence_cols: Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``parse`` once per distinct (``name``, ``capabilities``) pair instead of per record.

    A VM size repeats its list in every region and run, and parsing dominates the cost.
    ``occurrence_cols`` identify where a list appeared, and the result has one row per distinct
    occurrence. A list's occurrences are collected into one array, so these columns must have low
    cardinality, as runs and regions do.
    """
    distinct_lists = records.groupBy("name", "capabilities").agg(
        collect_set(struct(*occurrence_cols)).alias("places")
    )
    return parse(distinct_lists).select("*", inline("places")).drop("places")
