"""Explicit table schemas, which avoid the extra pass over the data that schema inference requires."""

from collections.abc import Mapping

INCIDENT_TYPES = {
    "incident_id": "bigint",
    "case_number": "string",
    "date_text": "string",
    "block": "string",
    "primary_type": "string",
    "description": "string",
    "location_description": "string",
    "arrest": "boolean",
    "domestic": "boolean",
    "district": "int",
    "x_coord": "int",
    "y_coord": "int",
    "incident_year": "int",
    "updated_at": "timestamp_ntz",
}
INCIDENT_COLUMNS = tuple(INCIDENT_TYPES)

# CSV export header names for the incident columns, in the same order as INCIDENT_COLUMNS.
EXPORT_HEADER = (
    "ID",
    "Case Number",
    "Date",
    "Block",
    "Primary Type",
    "Description",
    "Location Description",
    "Arrest",
    "Domestic",
    "District",
    "X Coordinate",
    "Y Coordinate",
    "Year",
    "Updated On",
)

TABLE_TYPES = {
    "incidents": INCIDENT_TYPES,
    "incident_csv": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "incident_feed": {
        "message_id": "bigint",
        "change_kind": "string",
        **INCIDENT_TYPES,
    },
    "legacy_incidents": {
        "incident_id": "bigint",
        "primary_type": "string",
        "location_description": "string",
        "arrest": "boolean",
        "incident_year": "int",
    },
    "model_runs": {
        "run_id": "bigint",
        "sweep_id": "bigint",
        "model_name": "string",
        "train_order": "int",
        "started_at": "timestamp_ntz",
        "train_seconds": "double",
    },
    "model_scores": {
        "run_id": "bigint",
        "incident_id": "bigint",
        "label": "int",
        "score": "double",
        "prediction": "int",
        "scored_at": "timestamp_ntz",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers. Column names may contain spaces and dots."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )
