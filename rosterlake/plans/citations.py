"""Transform raw inspection findings into the clean citation table."""

from pyspark.sql import DataFrame

from rosterlake.functions.dates import parse_iso_date
from rosterlake.functions.numbers import parse_int
from rosterlake.functions.text import zero_pad
from rosterlake.operators.cleaning import strip_quotes

# Severity codes range from A to L; G and above indicate actual harm or immediate jeopardy.
IS_SERIOUS = r"scope_severity_code RLIKE r'^[G-Lg-l]\z'"
IS_STANDARD = "is_standard_deficiency IN ('Y', 'y')"
IS_COMPLAINT = "is_complaint_deficiency IN ('Y', 'y')"


def clean_citations(bronze_df: DataFrame) -> DataFrame:
    """Return citations that have a CCN, keeping duplicates. Bad dates and numbers become null."""
    valid_df = strip_quotes(bronze_df).filter("ccn <> ''")
    return valid_df.selectExpr(
        f"{zero_pad('ccn')} AS ccn",
        f"{parse_iso_date('survey_date')} AS survey_date",
        f"{parse_int('deficiency_tag_number')} AS deficiency_tag_number",
        "scope_severity_code",
        "deficiency_description",
        "deficiency_category",
        f"{parse_int('inspection_cycle')} AS inspection_cycle",
        "standard_deficiency AS is_standard_deficiency",
        "complaint_deficiency AS is_complaint_deficiency",
    )
