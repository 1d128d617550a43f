"""Column definitions and categorical values of the inspection source."""

DATA_COLUMNS = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "grade_date",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "building_ref",
    "lot_ref",
    "nta",
    "location_point",
)

# A download missing any of these is rejected.
REQUIRED_COLUMNS = ("camis", "dba", "boro", "inspection_date", "score", "grade")

# Normalised names of the map region columns that the endpoint adds to each record.
COMPUTED_COLUMNS = (
    "computed_region_f5dn_yrer",
    "computed_region_yeji_bk3q",
    "computed_region_sbqj_enih",
    "computed_region_92fq_4b7q",
)

# Origin columns record a row's lineage: a landed table, a paginated download, a CSV export or a folder of
# exports. They define the row order used to pick first values and break ties, and are never compared
# when detecting duplicates. Ingestion prepends one of these sets to the source columns.
TABLE_ORIGIN = {"row_seq": "bigint"}
DOWNLOAD_ORIGIN = {"pull_id": "bigint", "page_offset": "bigint", "position": "int"}
EXPORT_ORIGIN = {"file_id": "bigint", "record_no": "int"}
FOLDER_ORIGIN = TABLE_ORIGIN | EXPORT_ORIGIN
ORIGINS = (FOLDER_ORIGIN, TABLE_ORIGIN, DOWNLOAD_ORIGIN, EXPORT_ORIGIN)

# Columns that are cast during cleaning. All others remain strings.
CLEANED_TYPES = {
    "inspection_date": "timestamp_ntz",
    "score": "bigint",
    "grade_date": "timestamp_ntz",
    "record_date": "timestamp_ntz",
}

VISIT_KEY = ("camis", "inspection_date", "inspection_type")

# Sort order of a restaurant's visits.
VISIT_ORDER = ("inspection_date", "inspection_type")

# Visit-level fields that the source repeats on each citation row.
VISIT_FIELDS = ("action", "score", "grade", "grade_date")

RESTAURANT_ATTRIBUTES = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "latitude",
    "longitude",
    "cuisine_description",
    "nta",
    "community_board",
    "council_district",
)

# Attributes that reports use to label and group restaurants.
RESTAURANT_LABELS = ("dba", "boro", "cuisine_description")

# Boroughs in report display order.
BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")
UNKNOWN_BOROUGH = "UNKNOWN"

LETTER_GRADES = ("A", "B", "C")
CRITICAL = "Critical"
NOT_CRITICAL = "Not Critical"


def origin_types(columns: list[str]) -> dict[str, str]:
    """Map the leading origin columns to their types. Any later column is source data, regardless of its name."""
    return next(
        (origin for origin in ORIGINS if columns[: len(origin)] == list(origin)), {}
    )


def origin_columns(columns: list[str]) -> list[str]:
    """Return the origin columns in `columns`, most significant first."""
    return list(origin_types(columns))


def content_columns(columns: list[str]) -> list[str]:
    """Return the source columns, including any outside the known schema."""
    return columns[len(origin_types(columns)) :]
