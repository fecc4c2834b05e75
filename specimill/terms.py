"""The Darwin Core terms that the library interprets, and the columns that hold them."""

RECORD_COLUMNS = (
    "basis_of_record",
    "sex",
    "life_stage",
    "establishment_means",
    "type_status",
    "individual_count",
)
DATE_COLUMNS = ("event_date", "event_year", "event_month", "event_day")
PLACE_COLUMNS = (
    "decimal_latitude",
    "decimal_longitude",
    "country_code",
    "country",
    "locality",
    "coordinate_uncertainty_in_meters",
    "minimum_elevation_in_meters",
    "maximum_elevation_in_meters",
    "minimum_depth_in_meters",
    "maximum_depth_in_meters",
)
NAME_COLUMNS = ("scientific_name", "kingdom", "family", "genus", "specific_epithet")
OTHER_COLUMNS = (
    "associated_media",
    "recorded_by",
    "catalog_number",
    "occurrence_remarks",
)

# All text columns of an occurrence record.
CORE_COLUMNS = (
    RECORD_COLUMNS + DATE_COLUMNS + PLACE_COLUMNS + NAME_COLUMNS + OTHER_COLUMNS
)

# Rows with the same id are duplicates if they match on these columns.
CONTENT_COLUMNS = ("dataset_key", *CORE_COLUMNS)

OCCURRENCE = "Occurrence"
MULTIMEDIA = "Multimedia"
MEASUREMENT = "MeasurementOrFact"

# Text columns of each interpreted extension, in the order used to sort a record's extension rows.
EXTENSION_COLUMNS = {
    MULTIMEDIA: ("media_identifier", "media_format", "title", "creator", "license"),
    MEASUREMENT: (
        "measurement_type",
        "measurement_value",
        "measurement_unit",
        "measurement_method",
        "measurement_determined_date",
    ),
}

# Columns whose term is not simply their name in camelCase.
_IRREGULAR_TERMS = {
    "event_year": "year",
    "event_month": "month",
    "event_day": "day",
    "media_identifier": "identifier",
    "media_format": "format",
}


def term_of(column: str) -> str:
    """Return the Darwin Core term for a column, such as ``eventDate`` for ``event_date``."""
    first, *rest = column.split("_")
    return _IRREGULAR_TERMS.get(
        column, first + "".join(word.capitalize() for word in rest)
    )
