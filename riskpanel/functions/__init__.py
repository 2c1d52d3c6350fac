"""JVM-side column expressions: code normalisation, measures, bands and flags."""

from riskpanel.functions.codes import (
    display_name, dotted_code, normalize_code, pad_code, province_of, slugify,
)
from riskpanel.functions.measures import (
    annualize_units, finite_or_null, frequency_band, label_lookup, nonneg_sum, occurrence_flag,
    rain_band, rate_null_if_zero, row_total, unit_era,
)
