"""Staff reports stated as SQL over named tables.

The inputs are an HR schema: ``employees`` (emp_no, hire_date),
``dept_emp`` (emp_no, dept_no), ``departments`` (dept_no, dept_name) and
``salaries`` (emp_no, salary), one salary row per pay record. The queries
are SQL text whose ``{name}`` placeholders Spark binds to the DataFrames
passed in, and the hiring cohort is picked before anything is joined to it.
A hiring cohort is everyone hired strictly between two dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orchard.sources.catalog import sql_over_views

COHORT_COUNT_QUERY = """
SELECT count(*) AS hired
FROM {employees}
WHERE hire_date > :start AND hire_date < :end
"""

COHORT_PAY_QUERY = """
WITH cohort AS (
  SELECT emp_no AS member FROM {employees} WHERE hire_date > :start AND hire_date < :end
), placed AS (
  SELECT member, dept_name
  FROM cohort JOIN {dept_emp} AS post ON post.emp_no = member JOIN {departments} AS unit USING (dept_no)
)
SELECT dept_name, count(*) AS salary_rows, CAST(avg(salary) AS DOUBLE) AS avg_salary
FROM placed JOIN {salaries} AS pay ON pay.emp_no = member
GROUP BY dept_name
"""

BEST_PAYING_QUERY = """
SELECT dept_name, avg_salary
FROM ({pay})
ORDER BY avg_salary DESC, dept_name ASC
LIMIT 1
"""


def cohort_count(spark: SparkSession, employees: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: employees hired strictly between ``start`` and ``end``; a
    null hire date never counts."""
    return sql_over_views(spark, COHORT_COUNT_QUERY, {"start": start, "end": end}, employees=employees)


def cohort_pay_by_department(spark: SparkSession, employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                             departments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per department with cohort members: the number of their salary rows
    and the mean over all of those rows (not a mean of personal means)."""
    return sql_over_views(
        spark, COHORT_PAY_QUERY, {"start": start, "end": end},
        employees=employees, dept_emp=dept_emp, salaries=salaries, departments=departments,
    )


def best_paying_department(spark: SparkSession, employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                           departments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The department whose cohort has the highest mean salary, ties going
    to the smallest name; no row when the cohort is empty."""
    pay = cohort_pay_by_department(spark, employees, dept_emp, salaries, departments, start, end)
    return sql_over_views(spark, BEST_PAYING_QUERY, pay=pay)
