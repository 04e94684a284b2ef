"""Column definitions for the raw and cleaned rental listings."""

KEY = "listing_id"
PRICE_COL = "price"
NEIGHBOURHOOD_COL = "neighbourhood_cleansed"

CATEGORICAL_COLS = [
    "host_is_superhost",
    "cancellation_policy",
    "instant_bookable",
    NEIGHBOURHOOD_COL,
    "property_type",
    "room_type",
    "bed_type",
]
# Detailed review scores are out of 10; the overall rating is out of 100.
DETAIL_SCORE_COLS = [
    f"review_scores_{aspect}"
    for aspect in (
        "accuracy",
        "cleanliness",
        "checkin",
        "communication",
        "location",
        "value",
    )
]
NUMERIC_COLS = [
    "host_total_listings_count",
    "latitude",
    "longitude",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    *DETAIL_SCORE_COLS,
]
# Columns whose missing values are flagged and imputed in the cleaned table.
IMPUTED_COLS = [
    "bedrooms",
    "bathrooms",
    "beds",
    "review_scores_rating",
    *DETAIL_SCORE_COLS,
]
MISSING_INDICATOR_COLS = [f"{name}_na" for name in IMPUTED_COLS]
FEATURES = [*CATEGORICAL_COLS, *NUMERIC_COLS, *MISSING_INDICATOR_COLS]

# Data types of the non-string columns in the CSV export.
EXPORT_TYPES = {KEY: "bigint", **dict.fromkeys(NUMERIC_COLS, "double")}
