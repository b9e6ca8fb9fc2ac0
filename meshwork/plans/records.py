"""Employee and department jobs over the stored ``employees`` and
``departments`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import relational as rel
from meshwork.schemas import DEPARTMENTS, EMPLOYEES
from meshwork.session import new_work_dir
from meshwork.sources.tables import read_table, table_path
from meshwork.sources.text import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, read_records, write_key_value

EMPLOYEE_DEPARTMENT_SQL = """
SELECT e.dno, e.name AS ename, d.name AS dname
FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEES_PER_DEPARTMENT_SQL = """
SELECT d.name AS dname, d.dno, COUNT(e.dno) AS employees
FROM departments d LEFT JOIN employees e ON e.dno = d.dno
GROUP BY d.name, d.dno
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """
SELECT e.name, e.dno, e.address FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = """
SELECT d.name, d.dno FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dno = d.dno)
"""

REPEATED_EMPLOYEE_ROWS_SQL = """
SELECT name, dno, address, COUNT(*) AS copies FROM employees
GROUP BY name, dno, address HAVING COUNT(*) >= 2
"""


def _read(spark: SparkSession, path: str, parquet_schema, text_schema) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(parquet_schema).parquet(path)
    return read_records(spark, path, text_schema, strict=True)


def run_employee_department_join(
    spark: SparkSession, employees_path: str, departments_path: str, output: str
) -> DataFrame:
    """The whole join job: pairs of employee and department with the same
    number, written as ``dno<TAB>ename dname`` lines. Returns the pairs."""
    employees = _read(spark, employees_path, EMPLOYEES, EMPLOYEE_SCHEMA)
    departments = _read(spark, departments_path, DEPARTMENTS, DEPARTMENT_SCHEMA)
    pairs = rel.join_records(employees, departments, "dno")
    saved = f"{output.rstrip('/')}_table"
    pairs.write.parquet(saved)
    result = spark.read.schema("dno int, ename string, dname string").parquet(saved)
    write_key_value(result, output, ["dno"], ["ename", "dname"])
    return result


def employee_department_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee paired with every department of the same number."""
    work = new_work_dir(spark, "employee-join")
    return run_employee_department_join(
        spark, table_path(data_dir, "employees"), table_path(data_dir, "departments"),
        f"{work}/output",
    )


def employees_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count of every department, zero included."""
    employees = read_table(spark, data_dir, "employees")
    departments = read_table(spark, data_dir, "departments")
    return rel.count_per_key(
        departments.select(F.col("name").alias("dname"), "dno"), employees.select("dno"),
        "dno", "employees",
    ).select("dname", "dno", "employees")


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows whose department number matches no department."""
    employees = read_table(spark, data_dir, "employees")
    departments = read_table(spark, data_dir, "departments")
    return rel.without_match(employees, departments, "dno").select("name", "dno", "address")


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose number no employee row carries."""
    employees = read_table(spark, data_dir, "employees")
    departments = read_table(spark, data_dir, "departments")
    return rel.without_match(departments, employees, "dno").select("name", "dno")


def repeated_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows stored more than once, with their number of copies."""
    employees = read_table(spark, data_dir, "employees")
    return rel.repeated_rows(employees, ["name", "dno", "address"])
