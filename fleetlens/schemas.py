"""Declared schemas of every input table.

Inputs are always read with these schemas instead of inferred ones: inference
drops fields that no row happens to contain, and a typo in a file would
otherwise change a column's type for every downstream job.

``tags`` and ``softwareTechnologies`` stay JSON text: the API never fixes
their shape, so a guessed struct could silently lose keys.
"""

from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

STR = StringType()
STR_LIST = ArrayType(StringType())


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


HOSTS = _fields(
    ("entityId", STR), ("displayName", STR), ("tags", STR),
    ("ipAddresses", STR_LIST), ("_ord", LongType()))

PROCESSES = _fields(
    ("entityId", STR), ("displayName", STR), ("softwareTechnologies", STR),
    ("fromRelationships", _fields(("isProcessOf", STR_LIST), ("isInstanceOf", STR_LIST))),
    ("tags", STR), ("_ord", LongType()))

PROCESS_GROUPS = _fields(
    ("entityId", STR), ("displayName", STR), ("softwareTechnologies", STR),
    ("fromRelationships", _fields(("runsOn", STR_LIST))),
    ("toRelationships", _fields(("isInstanceOf", STR_LIST))),
    ("tags", STR), ("_ord", LongType()))

SERVICES = _fields(
    ("entityId", STR), ("displayName", STR), ("softwareTechnologies", STR),
    ("webApplicationId", STR), ("webServerName", STR),
    ("fromRelationships", _fields(("runsOn", STR_LIST))),
    ("tags", STR), ("_ord", LongType()))

RESPONSES = _fields(
    ("response_id", LongType()), ("kind", STR), ("url", STR), ("status", IntegerType()),
    ("body", STR), ("fetched_at", TimestampType()))

LINK_LISTINGS = _fields(("host", STR), ("captured_at", TimestampType()), ("output", STR))

PROBES = _fields(
    ("probe_id", LongType()), ("host", STR), ("interface", STR),
    ("ts", TimestampType()), ("received_at", TimestampType()), ("output", STR))

EXPLICIT_INTERFACES = _fields(("host", STR), ("interface", STR))

ENDPOINTS = _fields(("url", STR), ("kind", STR))

ENDPOINT_FILES = _fields(("url", STR), ("status", IntegerType()), ("body", STR))

#: Entity schemas without the input position, as found inside API responses.
ENTITY_OBJECTS = {
    "hosts": StructType(HOSTS.fields[:-1]),
    "processes": StructType(PROCESSES.fields[:-1]),
    "process_groups": StructType(PROCESS_GROUPS.fields[:-1]),
    "services": StructType(SERVICES.fields[:-1]),
}

TABLES = {
    "hosts": HOSTS,
    "processes": PROCESSES,
    "process_groups": PROCESS_GROUPS,
    "services": SERVICES,
    "responses": RESPONSES,
    "link_listings": LINK_LISTINGS,
    "probes": PROBES,
    "explicit_interfaces": EXPLICIT_INTERFACES,
    "endpoints": ENDPOINTS,
    "endpoint_files": ENDPOINT_FILES,
}
