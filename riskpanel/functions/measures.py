"""Column expressions for derived measures, bands and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskpanel import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and infinities are missing)."""
    x = _col(c).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)


def rate_null_if_zero(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either is null or den is not above 0."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(n.isNotNull() & (d > 0), finite_or_null(F.try_divide(n, d)))


def annualize_units(value: Column | str, year: Column | str,
                    annual_years=presets.ANNUAL_WASTE_YEARS,
                    days: int = presets.DAYS_PER_YEAR) -> Column:
    """Waste in tonnes per year: annual-unit years unchanged, other years times ``days``."""
    v = _col(value).cast("double")
    return F.when(v.isNull(), F.lit(None).cast("double")) \
        .when(_col(year).isin(list(annual_years)), v) \
        .otherwise(v * days)


def unit_era(year: Column | str, annual_years=presets.ANNUAL_WASTE_YEARS) -> Column:
    """Label of the unit era a waste year belongs to."""
    return F.when(_col(year).isin(list(annual_years)), F.lit(presets.WASTE_ERA_ANNUAL)) \
        .otherwise(F.lit(presets.WASTE_ERA_DAILY))


def rain_band(mm: Column | str, bands=presets.RAIN_BANDS) -> Column:
    """Left-closed annual rainfall band; null stays null."""
    x = _col(mm)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for label, upper in bands:
        expr = expr.when(x < upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def frequency_band(count: Column | str) -> Column:
    """Flood-frequency band: missing, none, then right-closed bands."""
    x = _col(count)
    expr = F.when(x.isNull(), F.lit(presets.FLOOD_BAND_NULL)).when(x == 0, F.lit(presets.FLOOD_BAND_ZERO))
    for label, upper in presets.FLOOD_BANDS:
        expr = expr.when(x <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def occurrence_flag(count: Column | str) -> Column:
    """1 when the count is above 0, else 0 (null gives 0)."""
    return F.when(_col(count) > 0, F.lit(1)).otherwise(F.lit(0))


def row_total(columns: list[str]) -> Column:
    """Sum of the columns with nulls counted as 0."""
    total = F.lit(0).cast("long")
    for c in columns:
        total = total + F.coalesce(F.col(f"`{c}`").cast("long"), F.lit(0))
    return total


def label_lookup(c: Column | str, mapping: dict) -> Column:
    """Value of ``mapping`` for the column's key; an unknown key gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def nonneg_sum(c: Column | str) -> Column:
    """Aggregate sum that skips nulls and is 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
