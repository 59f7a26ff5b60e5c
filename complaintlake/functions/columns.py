"""Column expressions for typing and labelling complaint rows.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's own functions, so they run inside whole-stage code generation and never
leave the JVM.  Rounding and percentage labels are done in integer arithmetic so
that results do not depend on floating-point rounding of half-way values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlake.functions.dimensions import BOROUGH_BY_DIGIT

# Month/day/four-digit-year text, zero padding optional (5/7/2019 or 05/07/2019).
US_DATE_PATTERN = "M/d/yyyy"
US_DATE_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Publication stamps are yyyyMMddHHmmss; the first eight characters carry the date.
RUN_DATE_PATTERN = "yyyyMMdd"

# Disposition codes with their own outcome; every other code is a violation.
DEFAULT_ACTIONS = {"I2": "No Violation", "XX": "Other"}
DEFAULT_ACTION = "Violation"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty string becomes NULL; every other value is kept as is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def sentence_case(c) -> Column:
    """First character upper case, the rest lower case; NULL gives ''."""
    c = _col(c)
    return F.concat_ws("", F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def zip5(c) -> Column:
    """First five characters of a postal code, without padding or validation."""
    return F.substring(_col(c).cast("string"), 1, 5)


def street_address(number, street) -> Column:
    """House number, one space, street; a NULL part counts as empty text."""
    return F.concat_ws("", _col(number), F.lit(" "), _col(street))


def parse_us_date(c, strict: bool = True) -> Column:
    """Parse month/day/four-digit-year text into a date.

    With ``strict`` a non-NULL text that is not a real date in that form fails
    the job; otherwise it gives NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, US_DATE_PATTERN)
    if not strict:
        return parsed
    # parse once: only a failed parse of a present text reaches the error branch
    failure = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("unreadable month/day/year date: "), c)))
    return F.coalesce(parsed, failure.cast("date"))


def is_valid_us_date(c) -> Column:
    """True when the text is a real calendar date written month/day/four-digit year."""
    c = _col(c)
    return c.rlike(US_DATE_REGEX) & F.try_to_date(c, US_DATE_PATTERN).isNotNull()


def parse_run_date(c, strict: bool = True) -> Column:
    """Date written by the first eight characters of a publication stamp."""
    head = F.substring(_col(c), 1, 8)
    parsed = F.try_to_date(head, RUN_DATE_PATTERN)
    if not strict:
        return parsed
    failure = F.when(head.isNotNull(), F.raise_error(F.concat(F.lit("unreadable publication stamp: "), _col(c))))
    return F.coalesce(parsed, failure.cast("date"))


def is_valid_run_stamp(c) -> Column:
    """True when the stamp begins with a real yyyyMMdd date."""
    c = _col(c)
    return c.rlike("^[0-9]{8}") & F.try_to_date(F.substring(c, 1, 8), RUN_DATE_PATTERN).isNotNull()


def days_to_inspection(status, entered, inspected, open_statuses: Iterable[str] = ("Active",)) -> Column:
    """Signed days from entry to inspection; NULL for an open raw status.

    ``entered`` and ``inspected`` are date columns.  The status test is exact:
    only the listed spellings count as open.
    """
    days = F.datediff(_col(inspected), _col(entered)).cast("long")
    return F.when(_col(status).isin(list(open_statuses)), F.lit(None).cast("long")).otherwise(days)


def report_month(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def report_year(c) -> Column:
    """Calendar year of a date, as a long."""
    return F.year(_col(c)).cast("long")


def default_special_district(c, default: str = "No") -> Column:
    """NULL becomes the default; other values are unchanged."""
    return F.coalesce(_col(c), F.lit(default))


def resolution_status(inspection_date) -> Column:
    """'Pending' without an inspection date, 'Resolved' with one."""
    return F.when(_col(inspection_date).isNull(), F.lit("Pending")).otherwise(F.lit("Resolved"))


def classify_action(code, actions: Mapping[str, str] = DEFAULT_ACTIONS, default: str = DEFAULT_ACTION) -> Column:
    """Outcome action of a disposition code; exact, case-sensitive match."""
    code = _col(code)
    expr = None
    for key, label in actions.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(key), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def borough_of(complaint_number, boroughs: Mapping[str, str] = BOROUGH_BY_DIGIT) -> Column:
    """Borough named by the first character of a complaint number, else NULL.

    The five-entry code table is a literal map, so the lookup is an expression
    evaluated in place rather than a join.
    """
    mapping = F.create_map(*[F.lit(x) for kv in boroughs.items() for x in kv])
    return F.try_element_at(mapping, F.substring(_col(complaint_number), 1, 1))


def _int_div(num: Column, den: Column) -> Column:
    """Exact integer quotient of two non-negative decimals, as a long."""
    return F.call_function("div", num, den)


def _hundredths_half_up(num, den) -> Column:
    """round(num / den, 2) as a whole number of hundredths, halves rounded up.

    Computed in 38-digit decimals so it is exact for any count a table can hold.
    """
    num = _col(num).cast("decimal(38,0)")
    den = _col(den).cast("decimal(38,0)")
    return _int_div(num * F.lit(200) + den, den * F.lit(2))


def per_capita_rate(n, population, per: int = 100000) -> Column:
    """n * per / population to 2 decimals, exact halves rounded up."""
    scaled = _col(n).cast("decimal(38,0)") * F.lit(per)
    return _hundredths_half_up(scaled, population).cast("double") / F.lit(100.0)


def hundredths_text(h) -> Column:
    """Shortest decimal text of h / 100 with at least one digit after the point."""
    h = _col(h)
    whole = _int_div(h, F.lit(100)).cast("string")
    frac = F.pmod(h, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit("0"))
        .when(F.pmod(frac, F.lit(10)) == 0, (frac / 10).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.concat(whole, F.lit("."), frac_text)


def percent_label(part, whole) -> Column:
    """part * 100 / whole to 2 decimals, halves up, written like '33.33%'."""
    scaled = _col(part).cast("decimal(38,0)") * F.lit(100)
    return F.concat(hundredths_text(_hundredths_half_up(scaled, whole)), F.lit("%"))


def round_half_away(total, n) -> Column:
    """total / n rounded to a whole number, halves away from zero, as a double."""
    total = _col(total).cast("decimal(38,0)")
    n = _col(n).cast("decimal(38,0)")
    magnitude = _int_div(F.abs(total) * F.lit(2) + n, n * F.lit(2))
    return (F.signum(total) * magnitude).cast("double")
