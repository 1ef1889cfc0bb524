"""Schema definitions for the extracts and the fact table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(20, 4)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EXTRACT_SCHEMAS = {
    "geo": make_schema(
        location_id=TEXT, unit=TEXT, city=TEXT, country=TEXT, region=TEXT
    ),
    "spend": make_schema(
        campaign_date=DATE,
        market=TEXT,
        product=TEXT,
        team=DECIMAL,
        share=DECIMAL,
        meet=DECIMAL,
        campaign=TEXT,
        received_at=TIME,
    ),
    "visits": make_schema(
        anonymous_id=TEXT,
        dau_date=DATE,
        unit=TEXT,
        city=TEXT,
        product_orig=TEXT,
        true_paid=INT,
        received_at=TIME,
    ),
    "contacts": make_schema(
        contact_id=LONG,
        acquisition_channel=TEXT,
        digital_channel=TEXT,
        product=TEXT,
        location=TEXT,
        create_date=DATE,
        acquisition_source=TEXT,
        email=TEXT,
        service_interest=TEXT,
        location_interest=TEXT,
        analytics_source=TEXT,
        anonymous_id=TEXT,
    ),
    "deals": make_schema(
        deal_id=LONG,
        acquisition_channel=TEXT,
        digital_channel=TEXT,
        pipeline_stage=TEXT,
        product=TEXT,
        unit=TEXT,
        city=TEXT,
        region=TEXT,
        contact_create_date=DATE,
        create_date=DATE,
        close_date=DATE,
        monthly_amount=DECIMAL,
        lease_term=INT,
        location=TEXT,
        acquisition_source=TEXT,
        contact_id=LONG,
    ),
    "engagements": make_schema(id=LONG, created_at=TIME),
    "meetings": make_schema(engagement_id=LONG, title=TEXT, start_time=TIME),
    "meeting_contacts": make_schema(engagement_id=LONG, contact_id=LONG),
    "isr_summary": make_schema(
        contact_id=LONG,
        first_task_create_date=DATE,
        product=TEXT,
        city=TEXT,
        isr_review=TEXT,
        time_to_first_engagement=DOUBLE,
        time_to_first_completed_task=DOUBLE,
        num_tasks=LONG,
        completed_tasks=LONG,
        location=TEXT,
    ),
    "isr_detail": make_schema(
        engagement_date=DATE,
        engagement_type=TEXT,
        product=TEXT,
        city=TEXT,
        engagements=LONG,
        location=TEXT,
    ),
    "sessions": make_schema(
        visit_id=LONG,
        visit_start_time=TIME,
        medium=TEXT,
        source=TEXT,
        campaign=TEXT,
        continent=TEXT,
        visitor_id=LONG,
    ),
    "hits": make_schema(visit_id=LONG, page_path=TEXT, hit_number=INT),
}

FACT_SCHEMA = make_schema(
    funnel_date=DATE,
    funnel_week=DATE,
    funnel_month=DATE,
    funnel_quarter=DATE,
    funnel_mtd=INT,
    funnel_qtd=INT,
    funnel_wtd=INT,
    true_paid=INT,
    unit=TEXT,
    city=TEXT,
    region=TEXT,
    product_orig=TEXT,
    product=TEXT,
    value=DECIMAL,
    measure=TEXT,
    cohort_date=DATE,
    cohort_week=DATE,
    cohort_month=DATE,
    cohort_quarter=DATE,
)


def check_schema(table: str, found: StructType, declared: StructType) -> None:
    """Raise a SchemaError listing every missing column and type mismatch. Extra columns are allowed.

    TimestampType is accepted in place of TimestampNTZType and is read as UTC wall-clock time.
    """
    dtypes = {
        field.name.lower(): (
            TIME if field.dataType == TimestampType() else field.dataType
        )
        for field in found
    }
    errors = []
    for field in declared:
        actual_type = dtypes.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
