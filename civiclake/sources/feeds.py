"""The five feeds delivered by public entities and their expected schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Ingestion metadata columns, added to every raw row.
INGEST_TS = "_ingest_ts"
SOURCE_FILE = "_source_file"
DELIVERY_NO = "_delivery_no"
RESCUED = "_rescued"
LOAD_COLUMNS = {
    INGEST_TS: "timestamp_ntz",
    SOURCE_FILE: "string",
    DELIVERY_NO: "int",
    RESCUED: "struct<reason string, bad_values string, raw_line string>",
}

OVERALL_SCORE = "overall_satisfaction_score"
ASPECTS = (
    "service_quality",
    "ease_of_access",
    "response_time",
    "communication",
    "digital_experience",
)
ASPECT_SCORES = tuple(f"{aspect}_score" for aspect in ASPECTS)
SCORES = (OVERALL_SCORE, *ASPECT_SCORES)


@dataclass(frozen=True)
class Feed:
    """A source of records. `name` is used for both its landing folder and its raw table.

    `key` is the record ID column. `date` is the business date column of an event feed, or None for
    master data. `columns` maps the raw columns, in order, to the types they are loaded as.
    """

    name: str
    subject: str
    key: str
    date: str | None
    columns: Mapping[str, str] = field(compare=False)


ENTITIES = Feed(
    name="public_entities",
    subject="public entities",
    key="entity_id",
    date=None,
    columns={
        "entity_id": "string",
        "entity_name_en": "string",
        "sector": "string",
        "category": "string",
        "establishment_date": "date",
        "status": "string",
        "region": "string",
        "contact_email": "string",
        "contact_phone": "string",
    },
)

INDICATORS = Feed(
    name="performance_indicators",
    subject="indicator definitions",
    key="indicator_id",
    date=None,
    columns={
        "indicator_id": "string",
        "indicator_code": "string",
        "indicator_name_en": "string",
        "category": "string",
        "subcategory": "string",
        "unit": "string",
        "measurement_frequency": "string",
        "target_value_2024": "double",
        "baseline_value_2023": "string",
        "status": "string",
        "entity_id": "string",
        "vision_2030_program": "string",
    },
)

MEASUREMENTS = Feed(
    name="performance_measurements",
    subject="indicator measurements",
    key="measurement_id",
    date="measurement_date",
    columns={
        "measurement_id": "string",
        "indicator_id": "string",
        "entity_id": "string",
        "measurement_date": "date",
        "measurement_period": "string",
        "actual_value": "double",
        "target_value": "double",
        "baseline_value": "double",
        "variance_percentage": "string",
        "status": "string",
        "performance_level": "string",
        "trend": "string",
        "data_source": "string",
        "verified_date": "date",
        "verified_by": "string",
        "notes": "string",
    },
)

SURVEYS = Feed(
    name="beneficiary_satisfaction",
    subject="satisfaction surveys",
    key="survey_id",
    date="survey_date",
    columns={
        "survey_id": "string",
        "entity_id": "string",
        "survey_date": "date",
        "beneficiary_id": "bigint",
        "beneficiary_type": "string",
        "service_category": "string",
        **dict.fromkeys(SCORES, "double"),
        "would_recommend": "string",
        "additional_comments": "string",
        "response_channel": "string",
        "survey_type": "string",
    },
)

COURSES = Feed(
    name="training_programs",
    subject="staff courses",
    key="training_id",
    date="start_date",
    columns={
        "training_id": "string",
        "entity_id": "string",
        "training_name_en": "string",
        "training_type": "string",
        "delivery_method": "string",
        "start_date": "date",
        "end_date": "date",
        "duration_hours": "string",
        "instructor_name": "string",
        "trainer_organization": "string",
        "number_of_participants": "int",
        "number_completed": "int",
        "cost_per_participant": "double",
        "overall_rating": "double",
        "category": "string",
        "topic_area": "string",
        "status": "string",
        "location": "string",
    },
)

MASTER_FEEDS = (ENTITIES, INDICATORS)
EVENT_FEEDS = (MEASUREMENTS, SURVEYS, COURSES)
FEEDS = (*MASTER_FEEDS, *EVENT_FEEDS)
