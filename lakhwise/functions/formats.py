"""Price and label formatting as column expressions.

Rounding follows round-half-even on the stored binary value (as Python's
``round`` and ``format`` do), not Spark's ``round`` (half-up).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakhwise.config import FORM_PRICE_LIMIT_LAKH, RUPEES_PER_LAKH

RUPEE = "₹"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lakh_to_rupees(price_lakh: str | Column) -> Column:
    """Lakh to whole rupees; an exact half goes to the even neighbour."""
    return F.rint(_col(price_lakh) * RUPEES_PER_LAKH).cast("long")


def indian_digits(digits: str | Column) -> Column:
    """Group a plain digit string the Indian way: last three, then pairs."""
    return F.regexp_replace(_col(digits), r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def rupee_text(rupees: str | Column) -> Column:
    """'₹' + sign + Indian-grouped digits of a whole-rupee amount."""
    r = _col(rupees)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit(RUPEE), sign, indian_digits(F.abs(r).cast("string")))


def two_decimals(x: str | Column) -> Column:
    """Exactly two decimals, correctly rounded, without digit grouping."""
    return F.call_function("format_number", _col(x), F.lit("0.00"))


def price_label(price_lakh: str | Column) -> Column:
    """'₹x.xx Crore' from 100 lakh up, otherwise '₹x.xx Lakh'."""
    x = _col(price_lakh)
    return (F.when(x >= 100, F.concat(F.lit(RUPEE), two_decimals(x / 100), F.lit(" Crore")))
            .otherwise(F.concat(F.lit(RUPEE), two_decimals(x), F.lit(" Lakh"))))


def kms_label(kms: str | Column) -> Column:
    """Kilometres with a comma every three digits: '30,000 km'."""
    return F.concat(F.format_number(_col(kms).cast("long"), 0), F.lit(" km"))


def age_label(age: str | Column) -> Column:
    return F.concat(_col(age).cast("string"), F.lit(" years"))


def price_caption(price_lakh: str | Column) -> Column:
    """'You selected ₹6.00 Lakh (₹6,00,000) · you can go up to ₹3.00 Crore'."""
    x = _col(price_lakh)
    limit = f"{RUPEE}{FORM_PRICE_LIMIT_LAKH / 100:.2f} Crore"
    return F.concat(F.lit("You selected "), price_label(x), F.lit(" ("),
                    rupee_text(lakh_to_rupees(x)), F.lit(f") · you can go up to {limit}"))


def signed3(x: str | Column) -> Column:
    """Signed three-decimal text such as '+0.880'."""
    c = _col(x)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), F.call_function("format_number", c, F.lit("0.000")))
