import os

import pytest
from meshwork.plans import records as jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.employee_department_join_job, jobs.EMPLOYEE_DEPARTMENT_SQL),
    (jobs.employees_per_department, jobs.EMPLOYEES_PER_DEPARTMENT_SQL),
    (jobs.employees_without_department, jobs.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    (jobs.departments_without_employees, jobs.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (jobs.repeated_employee_rows, jobs.REPEATED_EMPLOYEE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(sf_small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql))


def test_join_job_writes_key_value_lines(spark, scratch_dir):
    emp = os.path.join(scratch_dir, "emp.txt")
    dep = os.path.join(scratch_dir, "dep.txt")
    # made-up names and addresses for the test
    with open(emp, "w") as fh:
        fh.write("Ann Lee,1,12 Oak St\nBo,2,x\n\nCy,1,3 Elm\n")
    with open(dep, "w") as fh:
        fh.write("Sales,1\nLegal,3\n")
    out = os.path.join(scratch_dir, "out")
    jobs.run_employee_department_join(spark, emp, dep, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["1\tAnn Lee Sales", "1\tCy Sales"]
