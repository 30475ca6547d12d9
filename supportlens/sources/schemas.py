"""Declared schemas of the eight support tables.

Every column is nullable and no key is enforced, so dirty rows load as they
are and the audit can find them.  Money, distance and minutes are exact
decimals; timestamps carry no zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S, _TS, _DEC, _INT, _BOOL, _DATE = (
    StringType(),
    TimestampNTZType(),
    DecimalType(10, 2),
    IntegerType(),
    BooleanType(),
    DateType(),
)

_COLUMNS = {
    "riders": [
        ("rider_id", _S), ("signup_date", _DATE), ("home_city", _S), ("customer_segment", _S),
    ],
    "agents": [
        ("agent_id", _S), ("support_team", _S), ("tenure_months", _INT),
        ("cost_per_hour", _DEC), ("location", _S), ("active_flag", _BOOL),
    ],
    "trips": [
        ("trip_id", _S), ("rider_id", _S), ("city", _S), ("ride_type", _S),
        ("requested_at", _TS), ("started_at", _TS), ("completed_at", _TS), ("cancelled_at", _TS),
        ("trip_status", _S), ("fare_amount", _DEC), ("distance_km", _DEC),
    ],
    "support_tickets": [
        ("ticket_id", _S), ("trip_id", _S), ("rider_id", _S), ("parent_ticket_id", _S),
        ("opened_at", _TS), ("resolved_at", _TS), ("issue_type", _S), ("channel", _S),
        ("priority", _S), ("status", _S), ("initial_agent_id", _S),
    ],
    "support_events": [
        ("event_id", _S), ("ticket_id", _S), ("event_time", _TS), ("event_type", _S),
        ("agent_id", _S), ("escalation_flag", _BOOL), ("handling_minutes", _DEC),
    ],
    "financial_adjustments": [
        ("adjustment_id", _S), ("ticket_id", _S), ("trip_id", _S), ("adjustment_type", _S),
        ("amount", _DEC), ("reason", _S), ("created_at", _TS), ("currency", _S),
    ],
    "customer_feedback": [
        ("feedback_id", _S), ("ticket_id", _S), ("rider_id", _S), ("csat_score", _INT),
        ("submitted_at", _TS), ("feedback_category", _S),
    ],
    "experiment_assignments": [
        ("assignment_id", _S), ("ticket_id", _S), ("experiment_name", _S),
        ("experiment_group", _S), ("assigned_at", _TS), ("eligibility_flag", _BOOL),
    ],
}

TABLE_NAMES = tuple(_COLUMNS)

# The primary key of each table is its first column.
PRIMARY_KEYS = {name: cols[0][0] for name, cols in _COLUMNS.items()}


def schema_of(table: str) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in _COLUMNS[table]])


def timestamp_columns(table: str) -> list[str]:
    return [name for name, dtype in _COLUMNS[table] if dtype == _TS]
