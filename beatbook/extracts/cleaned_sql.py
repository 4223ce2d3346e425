"""DuckDB SQL equivalents of the cleaning extracts."""

from beatbook.plans.shared_sql import INCIDENTS, descent_label, first_integer

YEARS_AND_MONTHS = f"SELECT dr_no, date_occ, year, month FROM {INCIDENTS}"

REPORT_DELAYS = f"""
    SELECT dr_no, occ_day AS date_occ, report_day AS date_rptd,
           (report_day - occ_day)::INTEGER AS delay_days
    FROM {INCIDENTS}"""

HOURS = f"SELECT dr_no, time_occ, floor(time_occ / 100)::INTEGER AS hour_no FROM {INCIDENTS}"

DAY_PARTS = f"SELECT dr_no, time_occ, day_part FROM {INCIDENTS}"

DESCENT_LABELS = f"""
    SELECT dr_no, vict_descent, {descent_label("vict_descent")} AS victim_descent
    FROM {INCIDENTS}"""

METHOD_CODE_LISTS = f"""
    SELECT dr_no, mocodes,
           list_sort(list_distinct(regexp_extract_all(coalesce(mocodes, ''), '[^ ]+'))) AS codes
    FROM {INCIDENTS}"""

LEADING_METHOD_CODES = f"""
    SELECT dr_no, mocodes, nullif(regexp_extract(mocodes, '[^ ]+'), '') AS leading_code
    FROM {INCIDENTS}"""

ZIP_NUMBERS = f"SELECT *, {first_integer('zipcode')} AS zip_code FROM geocode"
