"""DuckDB queries equivalent to the payroll jobs."""

from __future__ import annotations

_NUMBER_COLUMNS = (
    "check_in check_out break_time_check_in break_time_check_out ot_check_in ot_check_out "
    "salary_per_month salary_per_hour bonus"
).split()


def _parse_number_sql(cell: str) -> str:
    cleaned = f"trim(replace({cell}, ',', ''), ' ')"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({cleaned}, '{decimal_pattern}') THEN try_cast({cleaned} AS DOUBLE) END"


def _parse_date_sql(cell: str) -> str:
    matches_format = f"regexp_full_match({cell}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') AND {cell} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_strptime({cell}, '%Y/%m/%d')::DATE END"


_CLEANED_LINES = f"""(
    SELECT * REPLACE ({", ".join(f"{_parse_number_sql(cell)} AS {cell}" for cell in _NUMBER_COLUMNS)}), {_parse_date_sql("date")} AS work_date
    FROM timesheet_rows)"""


def _monthly_pay_sql(
    full_name: str = "first_name || ' ' || middle_name || ' ' || last_name",
    also: str = "",
) -> str:
    return f"""
        SELECT *, monthly_salary / 21 * total_work_days + total_ot_hours * salary_per_hour + bonus AS salary
        FROM (
            SELECT {full_name} AS full_name, month(work_date)::INT AS month, year(work_date)::INT AS year,
                   company_id, company_name, count(DISTINCT date) AS total_work_days,
                   sum(check_out - check_in - (break_time_check_out - break_time_check_in)) AS total_work_hours,
                   sum(ot_check_out - ot_check_in) AS total_ot_hours,
                   arg_min_null(salary_per_month, line_id) AS monthly_salary,
                   arg_min_null(salary_per_hour, line_id) AS salary_per_hour,
                   arg_min_null(bonus, line_id) AS bonus {also}
            FROM {_CLEANED_LINES} GROUP BY ALL)"""


PAYROLL_MONTHLY_SQL = _monthly_pay_sql()

PAYROLL_PARTIAL_NAMES_SQL = _monthly_pay_sql(
    "nullif(concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')), '')"
)

PAYROLL_KEYED_UPSERT_SQL = f"""
    SELECT * EXCLUDE (upload_id, uploaded_at), upload_id
    FROM ({_monthly_pay_sql(also=", upload_id, max(uploaded_at) AS uploaded_at")})
    QUALIFY row_number() OVER (
        PARTITION BY full_name, month, year, company_id, company_name ORDER BY uploaded_at DESC, upload_id DESC) = 1"""

PAYROLL_LINE_ARCHIVE_SQL = f"""
    SELECT line_id, id, first_name, middle_name, last_name, date, company_id, company_name, work_date,
           {", ".join(_NUMBER_COLUMNS)}
    FROM {_CLEANED_LINES}"""

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT upload_id, line_id, '{name}' AS column_name, {name} AS cell FROM timesheet_rows"
    for name in ("date", *_NUMBER_COLUMNS)
)

PAYROLL_CELL_VALIDATION_SQL = f"""
    SELECT upload_id, column_name, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (bad) AS n_unreadable, min(line_id) FILTER (bad) AS first_bad_line,
           arg_min(cell, line_id) FILTER (bad) AS first_bad_text
    FROM (
        SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank,
               NOT blank AND if(column_name = 'date', {_parse_date_sql("cell")} IS NULL, {_parse_number_sql("cell")} IS NULL) AS bad
        FROM ({_UNPIVOTED_CELLS}))
    GROUP BY ALL"""
