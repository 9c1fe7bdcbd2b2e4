"""Business constants shared by the two rule profiles.

``validated`` is the cleaning path (first-line attributes, zone filter,
unparseable money as 0).  ``as_billed`` is the relational path (per-column
minimum attributes, no zone filter, null money skipped).
"""

# Charge classes that carry money; INF lines are information only.
FREIGHT = "FRT"
FUEL = "FSC"
ACCESSORIAL = "ACC"
INFORMATION = "INF"
BILLABLE_CLASSES = (FREIGHT, FUEL, ACCESSORIAL)

# Text the carrier file uses for a missing value.  Matching is exact and
# case-sensitive, so "Null" or "none" stay text and a lone space is kept.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Contiguous rate zones; anything else (204 AK, 306 HI, 402 PR) is a special zone.
MIN_ZONE = 1
MAX_ZONE = 8

# Weight tier labels (en dash), lightest first.
WEIGHT_TIERS = ("Under 1 lb", "1–5 lbs", "5–20 lbs", "20+ lbs")
# Upper bounds of the validated tiers: [0, 1], (1, 5], (5, 20], (20, 300].
WEIGHT_TIER_EDGES = (0, 1, 5, 20, 300)

# Zone group labels (en dash), nearest first, with their zone ranges.
ZONE_GROUPS = ("Near (Z1–3)", "Mid (Z4–6)", "Far (Z7–8)")
ZONE_GROUP_RANGES = ((1, 3), (4, 6), (7, 8))

# Receiver regions by two-letter state code.
REGIONS = {
    "Northeast": ("CT", "DE", "MA", "MD", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"),
    "Southeast": ("AL", "AR", "FL", "GA", "KY", "LA", "MS", "NC", "SC", "TN", "VA", "WV"),
    "Midwest": ("IA", "IL", "IN", "KS", "MI", "MN", "MO", "ND", "NE", "OH", "SD", "WI"),
    "South": ("OK", "TX"),
    "West": ("AK", "AZ", "CA", "CO", "HI", "ID", "MT", "NM", "NV", "OR", "UT", "WA", "WY"),
}
OTHER_REGION = "Other"
AS_BILLED_DEFAULT_REGION = "West"

# Label of a package without extra fees in the primary fee column.
NO_FEE_LABEL = "None"

# The warehouse that ships now and the one it is compared with, by state.
CURRENT_ORIGIN = "NJ"
CANDIDATE_ORIGIN = "TX"

# Warehouse-switch recommendations (em dash).
SAVINGS_LABEL = "Savings — Use TX"
INCREASE_LABEL = "Cost Increase — Keep NJ"
NEUTRAL_LABEL = "Neutral"

# Report sizes.
TOP_STATES = 15
OUTLIER_FACTOR = 2
OUTLIER_LIMIT = 20

# Invoice currency and billing week length.
CURRENCY = "USD"
BILLING_WEEK_DAYS = 6

# Unit the carrier bills weight in.
WEIGHT_UNIT = "LB"
