"""DuckDB SQL equivalents of the incident selection extracts."""

from beatbook.plans.shared_sql import INCIDENT_ROWS, date_part

OLDER_INCIDENTS = "SELECT * FROM incidents_old"

INCIDENTS_WITH_SHARD = """
    SELECT *, 'old' AS shard FROM incidents_old UNION ALL SELECT *, 'new' FROM incidents_new"""

BOTH_SHARDS = f"SELECT * FROM {INCIDENT_ROWS}"

STREET_INCIDENTS = f"{BOTH_SHARDS} WHERE premis_desc = 'STREET'"

INCIDENTS_OF_2015 = f"{BOTH_SHARDS} WHERE {date_part('date_occ', 3)} = 2015"

INCIDENTS_WITH_DESCENT = f"{BOTH_SHARDS} WHERE vict_descent IS NOT NULL"

INCIDENTS_WITH_KNOWN_DESCENT = f"{BOTH_SHARDS} WHERE vict_descent <> 'X'"

INCIDENTS_OFF_NULL_ISLAND = f"{BOTH_SHARDS} WHERE lat <> 0 OR lon <> 0"

INCIDENTS_WITH_SEVERAL_OFFENCES = f"{BOTH_SHARDS} WHERE crm_cd_2 IS NOT NULL"

TIMES_AND_PREMISES = (
    f"SELECT dr_no, date_occ, time_occ, premis_desc FROM {INCIDENT_ROWS}"
)

WITHOUT_PERSONAL_DETAILS = f"""
    SELECT * EXCLUDE (vict_age, vict_sex, vict_descent, address, cross_street)
    FROM {INCIDENT_ROWS}"""

WITH_READABLE_NAMES = f"""
    SELECT * RENAME (dr_no AS record_number, rpt_dist_no AS reporting_district,
                     crm_cd AS offence_code, crm_cd_desc AS offence, mocodes AS method_codes,
                     premis_desc AS premise)
    FROM {INCIDENT_ROWS}"""

WITH_AREA_FIRST = (
    f"SELECT area, area_name, * EXCLUDE (area, area_name) FROM {INCIDENT_ROWS}"
)
