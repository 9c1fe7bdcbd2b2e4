"""Column expressions used by the operators; all are Spark built-ins."""

from freightlens.functions.measures import (
    cost_per_lb,
    div_round,
    has_accessorial,
    iso_week,
    iso_year,
    mean_round,
    money,
    region,
    ship_month,
    transit_days,
    weight_tier,
    weight_tier_as_billed,
    zone_group,
    zone_group_as_billed,
)
from freightlens.functions.parse import (
    nullify_tokens,
    number_text,
    parse_amount,
    parse_timestamp,
    parse_weight,
    parse_zone,
    postal5,
)
