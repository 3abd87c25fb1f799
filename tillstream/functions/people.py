"""Phone number masking and age calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import parse_date

# Number of leading and trailing characters left unmasked in each run of word characters.
SHOWN_FIRST, SHOWN_LAST = 3, 4


def mask_phone(phone: Column | str) -> Column:
    """Replace the middle of every run of seven or more ASCII word characters with four asterisks."""
    return F.regexp_replace(
        phone, rf"(\w{{{SHOWN_FIRST}}})\w*(\w{{{SHOWN_LAST}}})", "$1****$2"
    )


def mask_outcome(phone: Column) -> Column:
    """Classify the effect of `mask_phone`: 'hidden', 'padded' (asterisks hide nothing), 'unchanged' or 'missing'."""
    unmasked_length = SHOWN_FIRST + SHOWN_LAST
    return (
        F.when(phone.rlike(rf"\w{{{unmasked_length + 1}}}"), "hidden")
        .when(phone.rlike(rf"\w{{{unmasked_length}}}"), "padded")
        .when(phone != "", "unchanged")
        .otherwise("missing")
    )


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Return the age on `as_of` in 365-day years, truncated toward zero; 0 if the birthday is missing or invalid."""
    age_days = F.datediff(F.to_date(as_of), parse_date(birthday))
    return F.coalesce((age_days / 365).cast("int"), F.lit(0))
