"""Schema definitions for the input tables and the tables written by jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def required_columns(**types: DataType) -> StructType:
    """Build a schema with one non-nullable field per keyword argument."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in types.items()
        ]
    )


PAYMENT_FIELDS = columns(
    merchant_id=STRING,
    customer_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    payment_method=STRING,
    status=STRING,
)
BANK_FIELDS = columns(bank_reference_number=STRING, routing_details=STRING)
BASE_EVENT = columns(
    columns(event_id=STRING, transaction_id=STRING, event_type=STRING),
    columns(event_timestamp=TIMESTAMP, ingested_at=TIMESTAMP),
    PAYMENT_FIELDS,
)
EVENT = columns(BASE_EVENT, BANK_FIELDS)
DELIVERY = columns(EVENT, dt=DATE)
FEED_LINE = columns(dt=DATE, line=STRING)
QUARANTINED_LINE = columns(FEED_LINE, reason=STRING, rejected=BOOLEAN)
STATE = columns(
    columns(transaction_id=STRING),
    PAYMENT_FIELDS,
    columns(last_event_type=STRING, last_updated_at=TIMESTAMP),
    BANK_FIELDS,
)
HISTORY = columns(STATE, op=STRING, batch_id=LONG, loaded_at=TIMESTAMP)

TRIP = columns(
    vendorid=LONG,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    source_month=STRING,
)

PERMIT = columns(
    permit_id=STRING,
    borough=STRING,
    category=STRING,
    subcategory=STRING,
    permit_type=STRING,
    agency=STRING,
    entered_at=STRING,
    starts_at=STRING,
    ends_at=STRING,
    streets=STRING,
    community_boards=STRING,
    precincts=STRING,
    zip_codes=STRING,
    country=STRING,
)

CODE_CHANGE = required_columns(
    id=LONG, name=STRING, state=STRING, additions=LONG, deletes=LONG
)
LOG_RECORD = columns(
    required_columns(level=STRING, event_time=TIMESTAMP, message=STRING),
    call_stack=ArrayType(STRING, containsNull=False),
)

INPUT_TABLES = {
    "payment_events": DELIVERY,
    "payment_lines": FEED_LINE,
    "followup_lines": columns(dt=DATE, arrived_on=DATE, line=STRING),
    "event_log": BASE_EVENT,
    "transaction_state": STATE,
    "transaction_history": HISTORY,
    "recovered_history": HISTORY,
    "table_commits": columns(
        batch_id=LONG,
        parent_batch_id=LONG,
        committed_ms=LONG,
        operation=STRING,
        summary=MapType(STRING, STRING),
    ),
    "staged_changes": columns(
        columns(stage_id=STRING),
        STATE,
        op=STRING,
        base_batch_id=LONG,
        staged_at=TIMESTAMP,
    ),
    "correction_requests": columns(
        request_id=LONG, transaction_id=STRING, requested_at=TIMESTAMP, reason=STRING
    ),
    "taxi_trips": TRIP,
    "film_permits": PERMIT,
    "code_commits": columns(CODE_CHANGE.toNullable(), load_no=INT),
    "app_logs": LOG_RECORD.toNullable(),
}
